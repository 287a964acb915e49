"""Health of the assignment history: how loads repeat, and how mature cohorts are.

Curves run over the full window even when it has not yet elapsed, so a young
cohort looks flat; ``cohort_maturity`` says which cohorts are still open. The
history repeats rows and reloads them on later load dates;
``duplicate_load_report`` counts both per load date, so a feed that starts
repeating itself is seen early even though the population drops the copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.curves import exact_cell_totals
from tidemark.operators.population import assignment_projection
from tidemark.schemas import POPULATION_COLUMNS


def cohort_maturity(population: DataFrame, as_of: dt.date) -> DataFrame:
    """Per campaign and cohort: rows, last start and end, median window, days elapsed, status.

    ``elapsed_days`` counts from the cohort's last treatment start to
    ``as_of``; a cohort is OPEN while any of its windows ends on or after
    ``as_of``.
    """
    keys = ("campaign", "cohort")
    spans = population.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("assignment_rows"),
        F.max("start_date").alias("last_start_date"),
        F.max("end_date").alias("last_end_date"),
    )
    medians = exact_cell_totals(population, keys).select(*keys, F.col("window_days").alias("median_window"))
    day = F.lit(as_of).cast("date")
    return spans.join(medians, [spans[k].eqNullSafe(medians[k]) for k in keys], "left").select(
        *[spans[k] for k in keys],
        "assignment_rows",
        "last_start_date",
        "last_end_date",
        "median_window",
        F.datediff(day, F.col("last_start_date")).alias("elapsed_days"),
        F.when(F.col("last_end_date") >= day, F.lit("OPEN")).otherwise(F.lit("CLOSED")).alias("status"),
    )


def latest_load_date(history: DataFrame) -> dt.date | None:
    """The newest load date in the history: a one-value aggregate."""
    return history.agg(F.max("event_date").alias("d")).first()["d"]


def duplicate_load_report(history: DataFrame) -> DataFrame:
    """Per load date: rows, exact repeats within the load, and reloads of earlier assignments.

    An exact repeat is a row identical (all stored columns) to an earlier row
    of the same load; a reload is a row whose assignment (the population's
    columns) first appeared on an earlier load date. Identical rows are
    counted together first, then each assignment's first load is found with a
    window over that assignment's own rows, which stay few however large the
    history grows.
    """
    # The free text can be several KB long; its digest tells rows apart as well.
    digested = history.withColumn("decision_info", F.sha2("decision_info", 256))
    per_row = digested.groupBy(*digested.columns).agg(F.count(F.lit(1)).alias("_copies"))
    projected = per_row.select("event_date", "_copies", *assignment_projection())
    first = Window.partitionBy(*POPULATION_COLUMNS)
    marked = projected.withColumn("_first_load", F.min("event_date").over(first))
    copies = F.col("_copies")
    return marked.groupBy("event_date").agg(
        F.sum(copies).cast("bigint").alias("rows"),
        F.sum(copies - 1).cast("bigint").alias("exact_repeats"),
        F.sum(F.when(F.col("event_date") > F.col("_first_load"), copies).otherwise(0)).cast("bigint").alias("reloaded_rows"),
        F.sum(F.when(F.col("event_date") == F.col("_first_load"), copies).otherwise(0)).cast("bigint").alias("first_load_rows"),
    )
