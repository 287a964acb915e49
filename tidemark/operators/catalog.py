"""The campaign catalog: which success metrics measure each campaign.

The catalog is held in long form, one row per campaign and metric role
(PRIMARY, SECONDARY), so that a single join attaches every metric of every
campaign to the population and all campaigns run in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import trimmed

METRIC_ROLES = ("PRIMARY", "SECONDARY")


def catalog_metrics(catalog: DataFrame, roles: Sequence[str] = METRIC_ROLES) -> DataFrame:
    """Long form: (campaign, campaign_name, success_type, metric_role, metric_name).

    Campaign codes and names are trimmed; roles without a metric are dropped.
    """
    source = {"PRIMARY": "primary_metric", "SECONDARY": "secondary_metric"}
    entries = F.array(
        *[F.struct(F.lit(r).alias("metric_role"), F.col(source[r]).alias("metric_name")) for r in roles]
    )
    return (
        catalog.select(
            trimmed("campaign").alias("campaign"),
            trimmed("campaign_name").alias("campaign_name"),
            "success_type",
            F.inline(entries),
        )
        .filter(F.col("metric_name").isNotNull())
    )


def measured_campaigns(catalog: DataFrame) -> DataFrame:
    """Trimmed codes of campaigns that have a primary metric."""
    return catalog_metrics(catalog, ("PRIMARY",)).select("campaign").distinct()


def attach_metrics(population: DataFrame, catalog: DataFrame, roles: Sequence[str] = METRIC_ROLES) -> DataFrame:
    """Population rows times their campaign's metrics of the given roles.

    Adds ``metric_role`` and ``metric_name``; rows of campaigns without such a
    metric are dropped.
    """
    metrics = catalog_metrics(catalog, roles).select(
        F.col("campaign").alias("_m_campaign"), "metric_role", "metric_name"
    )
    return population.join(metrics, trimmed(population["campaign"]) == metrics["_m_campaign"], "inner").drop(
        "_m_campaign"
    )


def resolve_campaign_metrics(population: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each population campaign with its catalog name, success type and metrics."""
    counts = population.groupBy(trimmed("campaign").alias("campaign")).agg(
        F.count(F.lit(1)).alias("population_rows")
    )
    metrics = catalog_metrics(catalog)
    return counts.join(metrics, "campaign", "inner").select(
        "campaign", "campaign_name", "success_type", "metric_role", "metric_name", "population_rows"
    )


def catalog_summary(catalog: DataFrame, dimensions: Sequence[str] = ("business_line", "category", "measurement_category")) -> DataFrame:
    """Number of catalog campaigns per value of each descriptive column."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])
    return (
        catalog.select(F.inline(pairs))
        .groupBy("dimension", "value")
        .agg(F.count(F.lit(1)).alias("campaign_count"))
    )


def catalog_coverage(population: DataFrame, catalog: DataFrame) -> DataFrame:
    """Campaigns with data but no catalog entry, and catalog entries with no data."""
    data = population.groupBy(trimmed("campaign").alias("campaign")).agg(
        F.count(F.lit(1)).alias("population_rows")
    )
    cat = catalog.select(trimmed("campaign").alias("campaign")).distinct()
    data_only = data.join(cat, "campaign", "left_anti").withColumn("side", F.lit("DATA_ONLY"))
    catalog_only = (
        cat.join(data, "campaign", "left_anti")
        .withColumn("side", F.lit("CATALOG_ONLY"))
        .withColumn("population_rows", F.lit(0).cast("bigint"))
    )
    return data_only.select("campaign", "side", "population_rows").unionByName(
        catalog_only.select("campaign", "side", "population_rows")
    )


CATALOG_METRICS_SQL = """
catalog_metrics AS (
  SELECT trim(campaign) AS campaign, trim(campaign_name) AS campaign_name, success_type,
         'PRIMARY' AS metric_role, primary_metric AS metric_name
  FROM campaign_catalog WHERE primary_metric IS NOT NULL
  UNION ALL
  SELECT trim(campaign), trim(campaign_name), success_type, 'SECONDARY', secondary_metric
  FROM campaign_catalog WHERE secondary_metric IS NOT NULL
)"""

CATALOG_SUMMARY_SQL = """
SELECT 'business_line' AS dimension, business_line AS value, count(*) AS campaign_count FROM campaign_catalog GROUP BY ALL
UNION ALL SELECT 'category', category, count(*) FROM campaign_catalog GROUP BY ALL
UNION ALL SELECT 'measurement_category', measurement_category, count(*) FROM campaign_catalog GROUP BY ALL"""


SUCCESS_TYPES = ("ACQUISITION", "ACTIVATION", "USAGE", "TOKENIZATION")


def validate_catalog(catalog: DataFrame, defined_metrics: Sequence[str]) -> DataFrame:
    """Catalog entries that a run can't use: one row per campaign and rule that it breaks, with the offending value.

    A campaign needs a name, a known success type and a defined primary metric;
    a secondary metric may be missing but not undefined. Values count as stored.
    """
    name, success, primary, secondary = (F.col(c) for c in ("campaign_name", "success_type", "primary_metric", "secondary_metric"))
    broken = {
        "campaign_name": name.isNull() | (F.trim(name) == ""),
        "success_type": success.isNull() | ~success.isin(*SUCCESS_TYPES),
        "primary_metric": primary.isNull() | ~primary.isin(*defined_metrics),
        "secondary_metric": secondary.isNotNull() & ~secondary.isin(*defined_metrics),
    }
    rules = F.array(*[F.when(test, F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("value"))) for rule, test in broken.items()])
    return catalog.select("campaign", F.inline(F.filter(rules, lambda r: r.isNotNull())))


def measurable_campaigns(catalog: DataFrame) -> DataFrame:
    """Campaigns marked as measurable, by business line."""
    measurable = catalog.where(F.upper(F.trim("measurement_category")) == "MEASURABLE")
    return measurable.select("business_line", "campaign", F.trim("campaign_name").alias("campaign_name"), "measurement_category").orderBy("business_line", "campaign")
