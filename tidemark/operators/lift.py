"""Test-versus-control comparison of rolled-up curves.

Lift is the test arm's rate minus the control arm's rate, in percentage
points, per campaign, cohort, metric and day, for every treated arm and for
all treated arms pooled. The interval is the normal (Wald) interval of a
difference of two proportions.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.curves import channel_label, cumulative_curves, curve_input, offset_when

# Two-sided 95% normal quantile.
Z_95 = 1.959964
LIFT_KEYS = ("campaign", "cohort", "metric", "day")
LIFT_COLUMNS = (
    "campaign", "cohort", "metric", "day", "arm", "control", "test_clients", "test_successes",
    "control_clients", "control_successes", "test_rate", "control_rate", "lift",
)


def campaign_controls(codes: DataFrame, labels: DataFrame) -> DataFrame:
    """(campaign, control): the label marked CONTROL, else the campaign's last code.

    ``codes`` holds (campaign, test_group) pairs seen in the data.
    """
    fallback = codes.filter(F.col("test_group").isNotNull()).groupBy("campaign").agg(F.max("test_group").alias("_fallback"))
    labelled = (
        labels.filter((F.col("axis") == "test_group") & (F.col("role") == "CONTROL"))
        .groupBy("campaign")
        .agg(F.min("code").alias("_labelled"))
    )
    return fallback.join(labelled, "campaign", "left").select(
        "campaign", F.coalesce("_labelled", "_fallback").alias("control")
    )


def lift_curves(rolled: DataFrame, labels: DataFrame, control_code: str | None = None) -> DataFrame:
    """Lift of each treated arm and of the pooled arms against the campaign's control.

    ``rolled`` is a test-group roll-up (carried forward, so denominators stay
    whole). The control is ``control_code`` when given, else the campaign's
    label marked CONTROL, else its alphabetically last code. A row is produced
    where both sides have clients that day; rates are unrounded percentages.
    """
    tg = rolled.filter(F.col("axis") == "test_group")
    if control_code is None:
        controls = campaign_controls(tg.select("campaign", F.col("group_code").alias("test_group")).distinct(), labels)
    else:
        controls = tg.select("campaign").distinct().withColumn("control", F.lit(control_code))
    t = tg.join(controls, "campaign", "inner")
    ctrl = t.filter(F.col("group_code") == F.col("control")).select(
        *LIFT_KEYS, F.col("client_count").alias("control_clients"), F.col("success_count").alias("control_successes")
    )
    arms = t.filter(F.col("group_code") != F.col("control")).select(
        *LIFT_KEYS, F.col("group_code").alias("arm"), "control",
        F.col("client_count").alias("test_clients"), F.col("success_count").alias("test_successes"),
    )
    pooled = arms.groupBy(*LIFT_KEYS, "control").agg(
        F.sum("test_clients").cast("bigint").alias("test_clients"),
        F.sum("test_successes").cast("bigint").alias("test_successes"),
    ).withColumn("arm", F.lit("POOLED"))
    both = arms.unionByName(pooled).join(ctrl, list(LIFT_KEYS), "inner")
    both = both.filter((F.col("test_clients") > 0) & (F.col("control_clients") > 0))
    test_rate = F.col("test_successes") / F.col("test_clients") * F.lit(100.0)
    control_rate = F.col("control_successes") / F.col("control_clients") * F.lit(100.0)
    return both.withColumn("test_rate", test_rate).withColumn("control_rate", control_rate).withColumn(
        "lift", F.col("test_rate") - F.col("control_rate")
    ).select(*LIFT_COLUMNS)


def lift_confidence(lift: DataFrame, z: float = Z_95, level: float | None = None) -> DataFrame:
    """Add Wald interval bounds (points) and whether the interval excludes zero.

    ``level`` (e.g. 0.9) replaces the default 95% quantile ``z`` with the
    two-sided normal quantile of that level.
    """
    if level is not None:
        z = NormalDist().inv_cdf(0.5 + level / 2)
    p1 = F.col("test_successes") / F.col("test_clients")
    p0 = F.col("control_successes") / F.col("control_clients")
    se = F.sqrt(p1 * (F.lit(1.0) - p1) / F.col("test_clients") + p0 * (F.lit(1.0) - p0) / F.col("control_clients"))
    half = F.lit(z) * F.lit(100.0) * se
    out = lift.withColumn("lower", F.col("lift") - half).withColumn("upper", F.col("lift") + half)
    return out.withColumn("significant", (F.col("lower") > 0) | (F.col("upper") < 0))


def lift_summary(confidence: DataFrame) -> DataFrame:
    """Each (campaign, cohort, metric, arm) on its final day, all columns kept."""
    last = Window.partitionBy("campaign", "cohort", "metric", "arm").orderBy(F.col("day").desc())
    return confidence.withColumn("_r", F.row_number().over(last)).filter(F.col("_r") == 1).drop("_r")


def compare_groups(curves: DataFrame, axis: str = "report_group", a: str = "RG1", b: str = "RG2") -> DataFrame:
    """Group ``a`` against group ``b`` on one axis, within each code of the other axis.

    One conditional aggregation per (campaign, cohort, metric, other code,
    day) instead of a self-join.
    """
    other = "test_group" if axis == "report_group" else "report_group"
    is_a, is_b = F.col(axis) == a, F.col(axis) == b
    agg = curves.groupBy("campaign", "cohort", "metric", other, "day").agg(
        F.max(is_a.cast("int")).alias("_has_a"),
        F.max(is_b.cast("int")).alias("_has_b"),
        F.max(F.when(is_a, F.col("client_count"))).alias("clients_a"),
        F.max(F.when(is_b, F.col("client_count"))).alias("clients_b"),
        F.max(F.when(is_a, F.col("rate"))).alias("rate_a"),
        F.max(F.when(is_b, F.col("rate"))).alias("rate_b"),
    )
    return agg.filter((F.col("_has_a") == 1) & (F.col("_has_b") == 1)).select(
        "campaign", "cohort", "metric", other, "day", "clients_a", "clients_b", "rate_a", "rate_b",
        (F.col("rate_a") - F.col("rate_b")).alias("difference"),
    )


def compare_arms(curves: DataFrame, controls: DataFrame) -> DataFrame:
    """Every treatment arm against every later one by name, within a report group, day by day.

    Only days that both arms have are compared. The arms of one group and day
    are few, so they are paired inside one row instead of by a self-join.
    """
    keys = ["campaign", "cohort", "metric", "report_group", "day"]
    treated = curves.join(controls, "campaign").where(F.col("test_group") != F.col("control"))
    arms = treated.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("test_group", "client_count", "success_count"))).alias("arms"))

    def with_later(a: Column) -> Column:
        later = F.filter("arms", lambda b: b["test_group"] > a["test_group"])
        return F.transform(later, lambda b: F.struct(a.alias("a"), b.alias("b")))

    pairs = F.flatten(F.transform("arms", with_later))
    sides = arms.select(*keys, F.inline(pairs)).select(
        *keys, F.col("a.test_group").alias("arm_a"), F.col("b.test_group").alias("arm_b"),
        F.col("a.client_count").alias("test_clients"), F.col("a.success_count").alias("test_successes"),
        F.col("b.client_count").alias("control_clients"), F.col("b.success_count").alias("control_successes"),
    )
    rate_a = F.col("test_successes") / F.col("test_clients") * F.lit(100.0)
    rate_b = F.col("control_successes") / F.col("control_clients") * F.lit(100.0)
    rated = lift_confidence(sides.withColumn("rate_a", rate_a).withColumn("rate_b", rate_b).withColumn("lift", F.col("rate_a") - F.col("rate_b")))
    return rated.select(
        "campaign", "cohort", "metric", "report_group", "arm_a", "arm_b", "day",
        F.col("test_clients").alias("clients_a"), F.col("control_clients").alias("clients_b"),
        F.col("test_successes").alias("successes_a"), F.col("control_successes").alias("successes_b"),
        "rate_a", "rate_b", F.col("lift").alias("difference"), "lower", "upper", "significant",
    )


def lift_by_channel(attributed: DataFrame, controls: DataFrame) -> DataFrame:
    """Lift of each treated channel against the campaign's control, per cohort and day.

    A holdout gets no contact, so it has no channel of its own: every channel
    is compared with all control rows of its cohort. Days run to the channel's
    median window. A cohort without control rows gives none.
    """
    rows = attributed.join(controls, "campaign").withColumn("channel", channel_label())
    offset, is_control = offset_when("success_flag", "first_success_date"), F.col("test_group") == F.col("control")
    cell = ("campaign", "cohort", "channel")
    treated = cumulative_curves(curve_input(rows.where(~is_control), "PRIMARY", offset, cell), cell)
    # A cohort's control as one row: its size, and its successes by day offset.
    by_day = rows.where(is_control).groupBy("campaign", "cohort", offset.alias("offset")).agg(F.count("*").alias("n"))
    holdout = by_day.groupBy("campaign", "cohort").agg(
        F.sum("n").alias("control_clients"), F.collect_list(F.when(F.col("offset") >= 0, F.struct("offset", "n"))).alias("_offsets")
    )
    so_far = F.aggregate("_offsets", F.lit(0).cast("bigint"), lambda acc, x: acc + F.when(x["offset"] <= F.col("day"), x["n"]).otherwise(F.lit(0)))
    both = treated.join(holdout, ["campaign", "cohort"]).select(
        *cell, "day", F.col("client_count").alias("test_clients"), F.col("success_count").alias("test_successes"),
        "control_clients", so_far.alias("control_successes"),
    )
    test_rate = F.col("test_successes") / F.col("test_clients") * F.lit(100.0)
    control_rate = F.col("control_successes") / F.col("control_clients") * F.lit(100.0)
    rated = both.withColumn("test_rate", test_rate).withColumn("control_rate", control_rate)
    return lift_confidence(rated.withColumn("lift", F.col("test_rate") - F.col("control_rate")))
