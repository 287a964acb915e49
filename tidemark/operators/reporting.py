"""Slicing, rolling up and summarising curve results.

Curve tables are small next to the inputs (cells x days), but every step
here is still a Spark aggregation or window keyed by campaign, so results
for hundreds of campaigns roll up in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import CURVE_RATE_DECIMALS, rate_percent
from tidemark.schemas import METRIC_ORDER

AXES = ("test_group", "report_group")
GROUP_KEYS = ("campaign", "cohort", "metric", "axis", "group_code")
ROLLUP_COLUMNS = (*GROUP_KEYS, "day", "client_count", "success_count", "rate")


def _by_axis(curves: DataFrame, axes: Sequence[str] = AXES) -> DataFrame:
    """Each curve row once per axis, with that axis's code as ``group_code``."""
    pairs = F.array(*[F.struct(F.lit(a).alias("axis"), F.col(a).alias("group_code")) for a in axes])
    return curves.select("campaign", "cohort", "metric", "day", "client_count", "success_count", F.inline(pairs))


def _with_rate(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rate", F.coalesce(rate_percent("success_count", "client_count", CURVE_RATE_DECIMALS), F.lit(0.0))
    )


def rollup_curves(curves: DataFrame, carry_forward: bool = False, axes: Sequence[str] = AXES) -> DataFrame:
    """Sum counts per group and day on each axis, then recompute the rate.

    Without carrying forward, a day sums only the cells that have a row that
    day, so the denominator shrinks once shorter cells end. With
    ``carry_forward`` a cell that has ended keeps contributing its last day's
    counts: those are added from the day after it ends by a running sum over
    the ended cells, without expanding any cell beyond its own days.
    """
    stacked = _by_axis(curves, axes)
    base = stacked.groupBy(*GROUP_KEYS, "day").agg(
        F.sum("client_count").cast("bigint").alias("client_count"),
        F.sum("success_count").cast("bigint").alias("success_count"),
    )
    if carry_forward:
        ended = (
            _by_axis(curves.filter(F.col("day") == F.col("window_days")), axes)
            .groupBy(*GROUP_KEYS, (F.col("day") + 1).alias("day"))
            .agg(F.sum("client_count").alias("_end_clients"), F.sum("success_count").alias("_end_successes"))
        )
        running = Window.partitionBy(*GROUP_KEYS).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        base = (
            base.join(ended, [*GROUP_KEYS, "day"], "left")
            .withColumn("client_count", (F.col("client_count") + F.sum(F.coalesce("_end_clients", F.lit(0))).over(running)).cast("bigint"))
            .withColumn("success_count", (F.col("success_count") + F.sum(F.coalesce("_end_successes", F.lit(0))).over(running)).cast("bigint"))
            .drop("_end_clients", "_end_successes")
        )
    return _with_rate(base).select(*ROLLUP_COLUMNS)


def final_day_summary(rolled: DataFrame) -> DataFrame:
    """Each rolled-up group's row on its greatest day."""
    last = F.max_by(F.struct("day", "client_count", "success_count", "rate"), "day")
    return rolled.groupBy(*GROUP_KEYS).agg(last.alias("_last")).select(*GROUP_KEYS, "_last.*")


def slice_curves(
    curves: DataFrame,
    campaign: str,
    cohort: str,
    metric: str,
    test_groups: Sequence[str] | None = None,
    report_groups: Sequence[str] | None = None,
) -> DataFrame:
    """One campaign, cohort and metric; chosen codes on each axis (None = all)."""
    cond = (F.col("campaign") == campaign) & (F.col("cohort") == cohort) & (F.col("metric") == metric)
    if test_groups is not None:
        cond = cond & F.col("test_group").isin(list(test_groups))
    if report_groups is not None:
        cond = cond & F.col("report_group").isin(list(report_groups))
    return curves.filter(cond)


def _sorted_set(c: str):
    return F.sort_array(F.collect_set(F.col(c)))


def curve_dimensions(curves: DataFrame) -> DataFrame:
    """Per campaign: sorted distinct cohorts, metrics, test groups and report groups.

    The distinct values are reduced per campaign before collecting, so each
    array is bounded by the number of codes, not by rows.
    """
    cols = ("cohort", "metric", "test_group", "report_group")
    names = ("cohorts", "metrics", "test_groups", "report_groups")
    return curves.groupBy("campaign").agg(*[_sorted_set(c).alias(n) for c, n in zip(cols, names)])


def run_summary(curves: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Per campaign: curve and breakdown row counts, metrics, test groups, cohort count."""
    c = curves.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("curve_rows"),
        _sorted_set("metric").alias("metrics"),
        _sorted_set("test_group").alias("test_groups"),
        F.count_distinct("cohort").alias("cohort_count"),
    )
    b = breakdown.groupBy(F.col("campaign").alias("_b_campaign")).agg(F.count(F.lit(1)).alias("breakdown_rows"))
    empty = F.array().cast("array<string>")
    return c.join(b, F.col("campaign").eqNullSafe(F.col("_b_campaign")), "full").select(
        F.coalesce(F.col("campaign"), F.col("_b_campaign")).alias("campaign"),
        F.coalesce("curve_rows", F.lit(0)).cast("bigint").alias("curve_rows"),
        F.coalesce("breakdown_rows", F.lit(0)).cast("bigint").alias("breakdown_rows"),
        F.coalesce("metrics", empty).alias("metrics"),
        F.coalesce("test_groups", empty).alias("test_groups"),
        F.coalesce("cohort_count", F.lit(0)).cast("bigint").alias("cohort_count"),
    )


def latest_cohorts(curves: DataFrame, n: int | str = 3) -> DataFrame:
    """Curve rows of each campaign's ``n`` newest cohorts (``'all'`` keeps everything)."""
    if n == "all":
        return curves
    cohorts = curves.select("campaign", "cohort").filter(F.col("cohort").isNotNull()).distinct()
    newest = Window.partitionBy("campaign").orderBy(F.col("cohort").desc())
    keep = cohorts.withColumn("_rank", F.dense_rank().over(newest)).filter(F.col("_rank") <= int(n))
    return curves.join(keep.select("campaign", "cohort"), ["campaign", "cohort"], "left_semi")


def top_values(df: DataFrame, columns: Sequence[str], k: int = 50) -> DataFrame:
    """The ``k`` most frequent values of each column, ties by value (nulls first).

    Values are counted with partial aggregation; the rank filter becomes a
    per-partition group limit before the final sort, so no column's values
    are gathered in one task beyond its top ``k``.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    order = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("column_name", "value", "row_count", F.col("rank").cast("int").alias("rank"))
    )


def _pct(num: str, den: str):
    return rate_percent(num, den, 2)


def engagement_funnel(facts: DataFrame) -> DataFrame:
    """Per campaign: assignments, then sent, opened, clicked and fulfilled counts and rates."""
    agg = facts.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum("email_sent").cast("bigint").alias("sent"),
        F.sum("email_opened").cast("bigint").alias("opened"),
        F.sum("email_clicked").cast("bigint").alias("clicked"),
        F.sum("fulfilled").cast("bigint").alias("fulfilled"),
    )
    return agg.select(
        "campaign", "total", "sent", "opened", "clicked", "fulfilled",
        _pct("sent", "total").alias("sent_rate"),
        _pct("opened", "sent").alias("open_rate"),
        _pct("clicked", "sent").alias("click_rate"),
        _pct("fulfilled", "total").alias("fulfilled_rate"),
    )


SCORECARD_METRICS = (
    ("PRIMARY", "primary_rate"), ("SECONDARY", "secondary_rate"), ("EMAIL_SENT", "email_sent_rate"),
    ("EMAIL_OPEN", "email_open_rate"), ("EMAIL_CLICK", "email_click_rate"), ("EMAIL_UNSUB", "email_unsub_rate"),
)


def campaign_scorecard(final_day: DataFrame) -> DataFrame:
    """One row per campaign, cohort and test group with each metric's final-day rate."""
    tg = final_day.filter(F.col("axis") == "test_group")
    aggs = [F.max(F.when(F.col("metric") == m, F.col("rate"))).alias(name) for m, name in SCORECARD_METRICS]
    return tg.groupBy("campaign", "cohort", F.col("group_code").alias("test_group")).agg(*aggs)


def label_groups(curves: DataFrame, labels: DataFrame) -> DataFrame:
    """Add campaign-specific labels and roles of the test and report group codes."""
    lab = labels.select("campaign", "axis", "code", "label", "role").dropDuplicates(["campaign", "axis", "code"])
    tg = lab.filter(F.col("axis") == "test_group").select(
            F.col("campaign").alias("_t_campaign"), F.col("code").alias("_t_code"),
            F.col("label").alias("test_group_label"), F.col("role").alias("test_group_role"),
        )
    rg = lab.filter(F.col("axis") == "report_group").select(
            F.col("campaign").alias("_r_campaign"), F.col("code").alias("_r_code"),
            F.col("label").alias("report_group_label"),
        )
    out = curves.join(tg, (curves["campaign"] == tg["_t_campaign"]) & (curves["test_group"] == tg["_t_code"]), "left")
    out = out.join(rg, (out["campaign"] == rg["_r_campaign"]) & (out["report_group"] == rg["_r_code"]), "left")
    return out.select(*curves.columns, "test_group_label", "test_group_role", "report_group_label")


def metric_rank():
    """Position of a metric in export order: primary, secondary, then the email curves."""
    return F.coalesce(
        F.array_position(F.array(*[F.lit(m) for m in METRIC_ORDER]), F.col("metric")), F.lit(len(METRIC_ORDER) + 1)
    )


EXPORT_ORDER = ("campaign", "cohort", "test_group", "report_group", "day")


def sort_curves(curves: DataFrame) -> DataFrame:
    """Export order: metric blocks (primary, secondary, email), then cell and day."""
    return curves.orderBy(metric_rank(), "metric", *EXPORT_ORDER)
