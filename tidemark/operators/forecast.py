"""Where young cohorts will end, from how earlier assignments developed.

A young cohort's curve looks flat because many of its assignments are still
open. Each day's chance of a first success is taken from all assignments of the
campaign's test group that were seen on that day without an earlier one. An
open assignment then succeeds unless it misses every day that it has left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage


def success_forecast(attributed: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected successes at the end of their windows, for cohorts with assignments that are open on ``as_of``.

    Later successes count as unknown. Rows are counted by window, days seen and
    day of success first, so all further work is bounded by the calendar.
    """
    today = F.lit(as_of).cast("date")
    known = attributed.where("cohort IS NOT NULL AND test_group IS NOT NULL AND window_days >= 0").where(F.col("start_date") <= today)
    seen = known.withColumn("seen", F.least("window_days", F.datediff(today, F.col("start_date"))))
    day = F.when(F.col("days_to_first_success") <= F.col("seen"), F.col("days_to_first_success"))
    kinds = seen.groupBy("campaign", "cohort", "test_group", "window_days", "seen", day.alias("day")).agg(F.count("*").alias("n"))
    kinds = cut_lineage(kinds, "days-seen")
    # Rows leave the watch with their success or on the last day seen.
    last = kinds.groupBy("campaign", "test_group", F.coalesce("day", "seen").alias("on")).agg(
        F.sum("n").alias("left"), F.sum(F.when(F.col("day").isNotNull(), F.col("n"))).alias("succeeded")
    )
    watched = F.sum("left").over(Window.partitionBy("campaign", "test_group").orderBy(F.desc("on")))
    chances = last.select("campaign", "test_group", "on", (F.col("succeeded") / watched).alias("chance")).where("chance > 0")
    chances = chances.groupBy("campaign", "test_group").agg(F.sort_array(F.collect_list(F.struct("on", "chance"))).alias("chances"))
    ahead = F.filter("chances", lambda c: (c["on"] > F.col("seen")) & (c["on"] <= F.col("window_days")))
    missed = F.coalesce(F.aggregate(ahead, F.lit(1.0), lambda rest, c: rest * (1 - c["chance"])), F.lit(1.0))
    is_open = F.col("day").isNull() & (F.col("seen") < F.col("window_days"))
    sums = kinds.join(chances, ["campaign", "test_group"], "left").groupBy("campaign", "cohort", "test_group").agg(
        F.sum("n").alias("assignments"),
        F.coalesce(F.sum(F.when(is_open, F.col("n"))), F.lit(0)).alias("open_assignments"),
        F.coalesce(F.sum(F.when(F.col("day").isNotNull(), F.col("n"))), F.lit(0)).alias("successes"),
        F.coalesce(F.sum(F.when(is_open, F.col("n") * (1 - missed))), F.lit(0.0)).alias("expected"),
    )
    forecast = sums.where("open_assignments > 0").withColumn("forecast_successes", F.col("successes") + F.col("expected")).drop("expected")
    return forecast.withColumn("forecast_rate", F.col("forecast_successes") / F.col("assignments") * F.lit(100.0))
