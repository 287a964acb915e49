"""Whether the arms of a campaign hold comparable clients.

A difference in success means little if the arms differ from the start. For
each client attribute the standardised difference of means is reported:
numbers as they are, and one 0/1 variable per value of a text attribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage

NUMERIC = ("tenure_months",)
CATEGORICAL = ("region", "age_band", "segment")
UNKNOWN = "UNKNOWN"


def attribute_sums(population: DataFrame, profiles: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Per campaign, test group and variable: number of values, their sum and the sum of their squares.

    A client's attributes give one row per variable only after equal clients
    were counted, so the data is read once and shuffled as counts.
    """
    known = profiles.select(F.col("client_id").cast("string").alias("_client"), *numeric, *categorical)
    kinds = population.join(known, population["client_id"] == known["_client"], "left").groupBy("campaign", "test_group", *numeric, *categorical).count()
    variables = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("bigint").alias("value")) for c in numeric]
    variables += [F.struct(F.concat(F.lit(f"{c}="), F.coalesce(c, F.lit(UNKNOWN))).alias("variable"), F.lit(1).cast("bigint").alias("value")) for c in categorical]
    each = kinds.select("campaign", "test_group", F.col("count").alias("n"), F.inline(F.array(*variables)))
    known_n = F.when(F.col("value").isNotNull(), F.col("n"))
    return each.groupBy("campaign", "test_group", "variable").agg(
        F.coalesce(F.sum(known_n), F.lit(0)).cast("double").alias("n"),
        F.sum(F.col("value") * F.col("n")).cast("double").alias("total"),
        F.sum(F.col("value") * F.col("value") * F.col("n")).cast("double").alias("squares"),
    )


def arm_balance(
    population: DataFrame, profiles: DataFrame, controls: DataFrame, numeric: Sequence[str] = NUMERIC, categorical: Sequence[str] = CATEGORICAL
) -> DataFrame:
    """Means of each whole-number or text attribute in every arm and its control, and their standardised difference.

    The difference is divided by the root of the mean variance of both sides.
    A text attribute is one variable per value that either side has; clients
    without a value or a profile count as ``UNKNOWN``. Missing numbers are left
    out. Campaigns without control rows have no row.
    """
    rows = population.where("campaign IS NOT NULL AND test_group IS NOT NULL")
    sums = cut_lineage(attribute_sums(rows, profiles, numeric, categorical), "attribute-sums").join(controls, "campaign")
    # Every row has exactly one value of a text attribute, so those add up to the group's size.
    size = F.sum(F.when(F.col("variable").startswith(f"{categorical[0]}="), F.col("n"))) if categorical else F.max("n")
    sizes = sums.groupBy("campaign", "test_group", "control").agg(size.alias("size"))
    arms = sizes.where("test_group != control").select("campaign", F.col("test_group").alias("arm"), F.col("size").alias("arm_size"))
    held = sizes.where("test_group = control").select("campaign", F.col("size").alias("control_size"))
    own = sums.where("test_group != control").select("campaign", F.col("test_group").alias("arm"), "variable", F.struct("n", "total", "squares").alias("a"))
    other = sums.where("test_group = control").join(arms, "campaign").select("campaign", "arm", "variable", F.struct("n", "total", "squares").alias("c"))
    both = own.join(other, ["campaign", "arm", "variable"], "full").join(arms, ["campaign", "arm"]).join(held, "campaign")

    def mean_and_variance(side: str, size: str):
        """A text value's rows are those that have it, out of the whole group."""
        n = F.when(F.col("variable").isin(*numeric), F.col(f"{side}.n")).otherwise(F.col(size))
        total, squares = (F.coalesce(f"{side}.{c}", F.when(~F.col("variable").isin(*numeric), F.lit(0.0))) for c in ("total", "squares"))
        # Whole sums are exact, so equal values have a variance of exactly 0.
        return F.try_divide(total, n), F.try_divide(n * squares - total * total, n * n)

    arm_mean, v1 = mean_and_variance("a", "arm_size")
    control_mean, v0 = mean_and_variance("c", "control_size")
    difference = F.try_divide(arm_mean - control_mean, F.sqrt((v1 + v0) / 2))
    return both.select("campaign", "arm", "variable", arm_mean.alias("arm_mean"), control_mean.alias("control_mean"), difference.alias("std_difference"))
