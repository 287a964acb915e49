"""What a campaign brought in, and whether its clients spend more.

Counts and sums are taken per cohort and test group first, so the comparison
with the holdout works on a few rows per campaign.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import client_id_from_card, month_index, trimmed
from tidemark.operators.attribution import window_buckets
from tidemark.operators.lift import Z_95
from tidemark.operators.outcomes import apply_metric_filters, card_usage


def percent(part: str, whole: str) -> Column:
    return F.col(part) / F.col(whole) * F.lit(100.0)


def lift_over_control(rates: DataFrame, controls: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``lift``: each test group's rate minus that of the campaign's control in the same group of rows.

    It is null for the control itself, for rows without a test group and where
    there is no control to compare with.
    """
    of_control = F.max(F.when(F.col("test_group") == F.col("control"), F.col("rate"))).over(Window.partitionBy(*within))
    lift = F.when(F.col("test_group") != F.col("control"), F.col("rate") - of_control)
    return rates.join(controls, "campaign", "left").withColumn("lift", lift).drop("control")


def campaign_value(attributed: DataFrame, controls: DataFrame, fulfillment: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per campaign and cohort: successes beyond what the holdout predicts, rewards paid, and cost per extra success.

    The holdout's success rate tells how many treated clients would have
    succeeded anyway. A reward counts once per cohort, however many of its
    assignments share the client and tactic. Cohorts without both treated and
    control rows have no row.
    """
    is_control = F.col("test_group") == F.col("control")
    rows = attributed.where("cohort IS NOT NULL AND test_group IS NOT NULL").join(controls, "campaign").withColumn("_control", is_control)
    success = F.col("success_flag").cast("bigint")
    counts = rows.groupBy("campaign", "cohort").agg(
        F.count_if(~F.col("_control")).alias("treated_clients"),
        F.coalesce(F.sum(F.when(~F.col("_control"), success)), F.lit(0)).alias("treated_successes"),
        F.count_if("_control").alias("control_clients"),
        F.coalesce(F.sum(F.when(F.col("_control"), success)), F.lit(0)).alias("control_successes"),
    ).where("treated_clients > 0 AND control_clients > 0")
    paid = fulfillment.groupBy("client_id", "tactic_id").agg(F.sum("amount").alias("amount"))
    treated = rows.where(~F.col("_control")).select("campaign", "cohort", "client_id", "tactic_id").distinct()
    rewards = treated.join(paid, ["client_id", "tactic_id"]).groupBy("campaign", "cohort").agg(F.sum("amount").cast("decimal(28,2)").alias("fulfillment_amount"))
    names = catalog.select(trimmed("campaign").alias("_code"), trimmed("campaign_name").alias("campaign_name"))
    out = counts.join(rewards, ["campaign", "cohort"], "left")
    extra = F.col("treated_successes") - F.col("treated_clients") * F.col("control_successes") / F.col("control_clients")
    return out.join(names, trimmed(out["campaign"]) == names["_code"], "left").withColumn("incremental_successes", extra).select(
        "campaign", "cohort", "campaign_name", "treated_clients", "treated_successes", "control_clients", "control_successes",
        "incremental_successes", "fulfillment_amount",
        F.when(F.col("incremental_successes") > 0, F.col("fulfillment_amount").cast("double") / F.col("incremental_successes")).alias("cost_per_success"),
    )


def daily_purchases(txns: DataFrame) -> DataFrame:
    """Purchases and spend per client and day. A transaction that was loaded again counts once."""
    accepted = apply_metric_filters(txns, card_usage().rules)
    once = accepted.select("card_no", "txn_date", "service_code", "txn_type", "msg_type", "amount").distinct()
    return once.groupBy(client_id_from_card("card_no").alias("client_id"), "txn_date").agg(F.count("*").alias("purchases"), F.sum("amount").alias("spend"))


def spend_per_assignment(population: DataFrame, daily: DataFrame) -> DataFrame:
    """The population with each row's purchases and spend inside its window; 0 without any.

    Assignments are expanded to the months they touch, so a client with many
    purchases or assignments spreads over many join keys.
    """
    bought = daily.select(
        F.col("client_id").alias("_client"), month_index("txn_date").alias("_month"), F.col("txn_date").alias("_date"), "purchases", "spend"
    )
    months = window_buckets(population)
    match = (months["client_id"] == bought["_client"]) & (months["_bucket"] == bought["_month"]) & bought["_date"].between(months["start_date"], months["end_date"])
    return months.join(bought, match, "left").groupBy(*population.columns).agg(
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("purchases"), F.coalesce(F.sum("spend").cast("double"), F.lit(0.0)).alias("spend")
    )


def spend_lift(spending: DataFrame, controls: DataFrame, z: float = Z_95) -> DataFrame:
    """Mean spend per assignment of each treated arm minus the control's, per cohort, with a confidence interval.

    The interval is the normal one of a difference of means. Arms or controls
    with fewer than two rows have no variance and are left out.
    """
    arms = spending.where("campaign IS NOT NULL AND cohort IS NOT NULL AND test_group IS NOT NULL").groupBy("campaign", "cohort", "test_group").agg(
        F.count("*").alias("clients"), F.sum("purchases").alias("purchases"), F.avg("spend").alias("spend"), F.var_samp("spend").alias("variance")
    )
    both = arms.where("clients >= 2").join(controls, "campaign")
    side = F.when(F.col("test_group") == F.col("control"), F.struct("clients", "purchases", "spend", "variance"))
    both = both.withColumn("c", F.max(side).over(Window.partitionBy("campaign", "cohort")))
    compared = both.where((F.col("test_group") != F.col("control")) & F.col("c").isNotNull()).withColumn("lift", F.col("spend") - F.col("c.spend"))
    half = F.lit(z) * F.sqrt(F.col("variance") / F.col("clients") + F.col("c.variance") / F.col("c.clients"))
    bounded = compared.withColumn("lower", F.col("lift") - half).withColumn("upper", F.col("lift") + half)
    return bounded.select(
        "campaign", "cohort", F.col("test_group").alias("arm"),
        F.col("clients").alias("test_clients"), F.col("purchases").alias("test_purchases"), F.col("spend").alias("test_spend"),
        F.col("c.clients").alias("control_clients"), F.col("c.purchases").alias("control_purchases"), F.col("c.spend").alias("control_spend"),
        "lift", "lower", "upper", ((F.col("lower") > 0) | (F.col("upper") < 0)).alias("significant"),
    )
