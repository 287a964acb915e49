"""Campaigns that reach the same client at the same time.

One outcome event credits every assignment whose window holds it, so clients
under several campaigns count as successes of each. Windows are compared as
calendars: one bit per day of a month, so whether two campaigns share a day is
a bitwise AND, and a client's work is bounded by the number of campaigns and
months, however many assignments it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import month_index
from tidemark.operators.attribution import window_buckets
from tidemark.plans.workspace import cut_lineage


def monthly_calendars(population: DataFrame) -> DataFrame:
    """Per client, month, campaign and test group: the days under treatment, as bits."""
    months = window_buckets(population)
    first = F.when(month_index("start_date") == F.col("_bucket"), F.dayofmonth("start_date")).otherwise(F.lit(1))
    last = F.when(month_index("end_date") == F.col("_bucket"), F.dayofmonth("end_date")).otherwise(F.lit(31))
    spans = months.select("client_id", "campaign", "test_group", F.col("_bucket").alias("month"), first.alias("first"), last.alias("last"))
    # All groupings up to the client's month happen in one place.
    return (
        spans.repartition("client_id", "month")
        .groupBy("client_id", "month", "campaign", "test_group")
        .agg(F.bit_or(F.expr("shiftleft(1L, last) - shiftleft(1L, first - 1)")).alias("days"))
    )


def campaign_overlap(population: DataFrame) -> DataFrame:
    """Per pair of campaigns: clients under both on the same day, and clients of each.

    A campaign paired with itself counts clients that are in two of its test
    groups at once. Rows without a campaign, a client or a valid window are
    left out; pairs that share no client have no row.
    """
    valid = population.where("campaign IS NOT NULL AND client_id IS NOT NULL AND start_date <= end_date")
    arms = F.collect_list(F.when(F.col("test_group").isNotNull(), F.col("days")))
    campaigns = monthly_calendars(valid).groupBy("client_id", "month", "campaign").agg(F.bit_or("days").alias("days"), arms.alias("arms"))
    # Days seen in one arm so far, and those seen again in another.
    seen = F.expr(
        """aggregate(arms, struct(0L AS once, 0L AS again),
             (a, d) -> struct(a.once | d AS once, a.again | (a.once & d) AS again), a -> a.again != 0)"""
    )
    month = campaigns.groupBy("client_id", "month").agg(F.collect_list(F.struct("campaign", "days", seen.alias("in_two_arms"))).alias("c"))
    pairs = F.expr(
        """flatten(transform(c, a -> concat(
             array(struct(a.campaign AS a, CAST(NULL AS STRING) AS b)),
             IF(a.in_two_arms, array(struct(a.campaign AS a, a.campaign AS b)), array()),
             transform(filter(c, b -> b.campaign > a.campaign AND (b.days & a.days) != 0), b -> struct(a.campaign AS a, b.campaign AS b)))))"""
    )
    per_client = month.select("client_id", F.inline(pairs)).distinct()
    # One row per pair, and one without ``b`` for all clients of a campaign.
    clients = cut_lineage(per_client.groupBy("a", "b").agg(F.count("*").alias("n")), "overlap")
    of = clients.where("b IS NULL")
    return (
        clients.where("b IS NOT NULL")
        .select(F.col("a").alias("campaign_a"), F.col("b").alias("campaign_b"), F.col("n").alias("shared_clients"))
        .join(of.select(F.col("a").alias("campaign_a"), F.col("n").alias("clients_a")), "campaign_a")
        .join(of.select(F.col("a").alias("campaign_b"), F.col("n").alias("clients_b")), "campaign_b")
        .select("campaign_a", "campaign_b", "shared_clients", "clients_a", "clients_b")
    )


# Reference SQL (DuckDB): overlapping rows as a plain self-join.
CAMPAIGN_OVERLAP_SQL = """
rows_in AS (
  SELECT DISTINCT campaign, client_id, start_date, end_date, test_group FROM population
  WHERE campaign IS NOT NULL AND client_id IS NOT NULL AND start_date <= end_date
),
clients AS (SELECT campaign, count(DISTINCT client_id) AS n FROM rows_in GROUP BY 1),
shared AS (
  SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, count(DISTINCT a.client_id) AS shared_clients
  FROM rows_in a JOIN rows_in b ON a.client_id = b.client_id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
   AND (a.campaign < b.campaign OR (a.campaign = b.campaign AND a.test_group < b.test_group))
  GROUP BY ALL
)
SELECT o.*, a.n AS clients_a, b.n AS clients_b
FROM shared o JOIN clients a ON a.campaign = o.campaign_a JOIN clients b ON b.campaign = o.campaign_b"""
