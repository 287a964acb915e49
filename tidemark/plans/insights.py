"""Jobs that explain a campaign's results: what it was worth, whom it shares, and whether its arms compare.

Like those in ``jobs``, each takes a session and the folder holding the input
tables, reads them whole and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import balance, email_effect, forecast, journeys, offers, overlap, score_deciles, value
from tidemark.operators.attribution import detect_success
from tidemark.operators.catalog import attach_metrics
from tidemark.operators.engagement import STANDARD_CODES
from tidemark.operators.lift import campaign_controls
from tidemark.operators.outcomes import Metric, example_custom_metrics, outcome_events
from tidemark.operators.population import load_fulfillment
from tidemark.plans.analysis import Analysis
from tidemark.plans.workspace import cut_lineage
from tidemark.sources.tables import Tables


def controls_of(rows: DataFrame, tables: Tables) -> DataFrame:
    """Each campaign's holdout: the group labelled so, else its last test group."""
    return campaign_controls(rows.select("campaign", "test_group").distinct(), tables["group_labels"])


def stored_attribution(tables: Tables) -> DataFrame:
    """Primary attribution, written once: the jobs below read it for their controls and again for their rows."""
    return Analysis(tables, include_engagement=False).materialize().attributed


def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Clients under two campaigns, or in two arms of one, at the same time."""
    return overlap.campaign_overlap(Analysis(Tables(spark, root)).population)


def spend_lift(spark: SparkSession, root: str) -> DataFrame:
    """Mean card spend per assignment of each arm against the holdout."""
    t = Tables(spark, root)
    spending = cut_lineage(value.spend_per_assignment(Analysis(t).population, value.daily_purchases(t["card_txns"])), "spending")
    return value.spend_lift(spending, controls_of(spending, t))


def client_journey_paths(spark: SparkSession, root: str) -> DataFrame:
    """The paths that assignments take from email to success and reward; their dated touchpoints are stored as a table."""
    a = Analysis(Tables(spark, root))
    steps = journeys.dated_touchpoints(a.attributed, a.engagement_pivot(STANDARD_CODES, "first"), load_fulfillment(a.history))
    return journeys.count_paths(cut_lineage(steps, "journeys"))


def experiment_results(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and lift of every experiment tagged in the offer store."""
    t = Tables(spark, root)
    attributed = stored_attribution(t)
    return offers.experiment_results(attributed, offers.experiment_members(t["offer_snapshots"]), controls_of(attributed, t))


def campaign_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Extra successes, rewards paid and cost per extra success, per campaign and cohort."""
    t = Tables(spark, root)
    attributed = stored_attribution(t)
    return value.campaign_value(attributed, controls_of(attributed, t), load_fulfillment(t["tactic_history"]), t["campaign_catalog"])


def arm_balance(spark: SparkSession, root: str) -> DataFrame:
    """How far each arm's clients differ from the holdout's before any treatment."""
    t = Tables(spark, root)
    population = cut_lineage(Analysis(t).population, "population")
    return balance.arm_balance(population, t["client_profiles"], controls_of(population, t))


def custom_metric_results(spark: SparkSession, root: str, metrics: Mapping[str, Metric] | None = None) -> DataFrame:
    """Every campaign measured by success metrics that users define: as rules, as SQL text or as a function."""
    t = Tables(spark, root)
    metrics = dict(metrics or example_custom_metrics())
    population = cut_lineage(Analysis(t).population.where("campaign IS NOT NULL"), "population")
    measured = population.withColumn("metric_name", F.explode(F.array(*map(F.lit, metrics))))
    attributed = detect_success(measured, outcome_events(t, metrics, metrics))
    counts = attributed.groupBy(F.col("metric_name").alias("metric"), "campaign", "test_group").agg(
        F.count("*").alias("assignments"), F.sum("success_flag").alias("successes")
    )
    rates = counts.withColumn("rate", value.percent("successes", "assignments"))
    return value.lift_over_control(rates, controls_of(population, t), ("metric", "campaign")).select(
        "metric", "campaign", "test_group", "assignments", "successes", "rate", "lift"
    )


def success_forecast(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 7, 31)) -> DataFrame:
    """Where young cohorts will end, from how earlier assignments developed."""
    return forecast.success_forecast(Analysis(Tables(spark, root)).attributed, as_of)


def delivered_email_effect(spark: SparkSession, root: str) -> DataFrame:
    """The gain in success per email that arrived, against the holdout."""
    t = Tables(spark, root)
    a = Analysis(t).materialize()
    return email_effect.delivered_email_effect(a.enriched, controls_of(a.attributed, t))


def email_pressure(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """How clients react to an email, by how many others they had just been sent."""
    return email_effect.email_pressure(Analysis(Tables(spark, root)).engagement_pivot(STANDARD_CODES, "first"), days)


def model_score_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Success rate and lift by decile of the model score that assignments were targeted by."""
    t = Tables(spark, root)
    a = Analysis(t)
    primary = attach_metrics(score_deciles.scored_population(a.history), a.catalog).where(
        (F.col("metric_role") == "PRIMARY") & F.col("metric_name").isin(a.metric_names)
    )
    attributed = cut_lineage(detect_success(primary, a.events), "scored-assignments")
    return score_deciles.score_deciles(attributed, controls_of(attributed, t))
