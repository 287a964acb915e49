"""The jobs that explain results, against their reference SQL and by hand."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_views, scale_dir
from tidemark.operators.outcomes import FunctionMetric, SqlMetric
from tidemark.operators.overlap import campaign_overlap
from tidemark.operators.score_deciles import score_deciles
from tidemark.operators.value import campaign_value
from tidemark.plans import insight_sql as q
from tidemark.plans import insights
from tidemark.plans.analysis import Analysis
from tidemark.plans.offer_history import OFFER_STATUS_HISTORY_SQL, add_snapshots, create_history_table, status_history
from tidemark.plans.outcome_store import add_load, create_outcome_table, nightly_load
from tidemark.plans.workspace import new_run_dir
from tidemark.sources.tables import MissingColumnsError, Tables

CASES = {
    "campaign_overlap": (insights.campaign_overlap, q.CAMPAIGN_OVERLAP_SQL),
    "spend_lift": (insights.spend_lift, q.SPEND_LIFT_SQL),
    "client_journey_paths": (insights.client_journey_paths, q.CLIENT_JOURNEY_PATHS_SQL),
    "experiment_results": (insights.experiment_results, q.EXPERIMENT_RESULTS_SQL),
    "campaign_value_report": (insights.campaign_value_report, q.CAMPAIGN_VALUE_REPORT_SQL),
    "arm_balance": (insights.arm_balance, q.ARM_BALANCE_SQL),
    "success_forecast": (insights.success_forecast, q.SUCCESS_FORECAST_SQL),
    "delivered_email_effect": (insights.delivered_email_effect, q.DELIVERED_EMAIL_EFFECT_SQL),
    "email_pressure": (insights.email_pressure, q.EMAIL_PRESSURE_SQL),
    "model_score_deciles": (insights.model_score_deciles, q.MODEL_SCORE_DECILES_SQL),
    "custom_metric_results": (insights.custom_metric_results, q.CUSTOM_METRIC_RESULTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = scale_dir(scale)
    assert_same_rows(job(spark, folder), duck_views(folder), sql)


def _rows(spark, rows):
    """Made-up population rows: campaign, client, test group, first and last day."""
    return spark.createDataFrame(rows, "campaign string, client_id string, test_group string, start_date string, end_date string").selectExpr(
        "campaign", "client_id", "test_group", "CAST(start_date AS DATE) AS start_date", "CAST(end_date AS DATE) AS end_date"
    )


def test_overlap_needs_a_shared_day_and_counts_clients_once(spark):
    rows = [
        ("A", "1", "T1", "2025-01-20", "2025-03-05"), ("B", "1", "T1", "2025-03-05", "2025-03-31"),
        ("B", "1", "T1", "2025-02-01", "2025-02-02"),  # a second overlap of the same client
        ("A", "2", "T1", "2025-01-01", "2025-01-31"), ("B", "2", "T1", "2025-02-01", "2025-02-28"),  # adjacent days
        ("A", "3", "T1", "2025-01-01", "2025-01-10"), ("A", "3", "T2", "2025-01-10", "2025-01-20"),
        ("A", "4", "T1", "2025-01-01", "2025-01-10"), ("A", "4", None, "2025-01-01", "2025-01-10"), ("A", "4", "T1", "2025-01-05", "2025-01-20"),
        ("B", "5", "T1", "2025-01-10", "2025-01-01"), (None, "1", "T1", "2025-01-20", "2025-03-05"),
    ]
    got = {tuple(r) for r in campaign_overlap(_rows(spark, rows)).collect()}
    assert got == {("A", "B", 1, 4, 2), ("A", "A", 1, 4, 4)}


def test_custom_metrics_name_the_metric_that_lacks_a_column(spark, sf0001):
    tables = Tables(spark, sf0001)
    broken = [
        SqlMetric("by_text", "SELECT card_no AS client_id FROM {card_txns}", ("card_txns",)),
        FunctionMetric("by_function", lambda t: t["card_txns"].select("txn_date")),
    ]
    for metric in broken:
        with pytest.raises(MissingColumnsError, match=metric.name):
            metric.events(tables)


def test_a_reward_counts_once_per_cohort(spark):
    attributed = spark.createDataFrame(
        [("A", "2025-01", "T1", "1", "t", 1), ("A", "2025-01", "T2", "1", "t", 1), ("A", "2025-01", "T1", "2", "t", 0), ("A", "2025-01", "T9", "3", "t", 0),
         ("A", "2025-02", "T1", "4", "t", 1), (None, "2025-01", "T1", "5", "t", 1)],
        "campaign string, cohort string, test_group string, client_id string, tactic_id string, success_flag int",
    )
    controls = spark.createDataFrame([("A", "T9")], "campaign string, control string")
    rewards = spark.createDataFrame([("1", "t", 10.0), ("1", "t", 5.0), ("3", "t", 99.0)], "client_id string, tactic_id string, amount double").selectExpr("client_id", "tactic_id", "CAST(amount AS DECIMAL(18,2)) AS amount")
    catalog = spark.createDataFrame([("A ", " Name")], "campaign string, campaign_name string")
    (row,) = campaign_value(attributed, controls, rewards, catalog).collect()
    assert tuple(row)[:7] == ("A", "2025-01", "Name", 3, 2, 1, 0)
    assert row.incremental_successes == 2.0 and float(row.fulfillment_amount) == 15.0 and row.cost_per_success == 7.5


@pytest.fixture
def stored_outcomes(spark, sf0001):
    """A table with the events of all source rows that arrived by September 2025."""
    table = f"outcomes_{uuid.uuid4().hex}"
    create_outcome_table(spark, table, new_run_dir(spark, "outcomes"), 4)
    add_load(Tables(spark, sf0001), table, LOADED)
    yield table
    spark.sql(f"DROP TABLE {table}")


LOADED = dt.date(2025, 9, 30)


def _counted(df):
    return Counter(map(tuple, df.collect()))


def test_stored_outcomes_give_the_same_results_and_stay_in_place(spark, sf0001, stored_outcomes):
    tables = Tables(spark, sf0001)
    first = _counted(nightly_load(tables, stored_outcomes))
    stored = Analysis(tables, outcomes=spark.table(stored_outcomes))
    assert _counted(stored.attributed) == _counted(Analysis(tables).attributed)
    rows = _counted(spark.table(stored_outcomes))
    again = _counted(nightly_load(tables, stored_outcomes))
    assert _counted(spark.table(stored_outcomes)) == rows
    assert {r[:3] + r[4:5] for r in again} == {r[:3] + r[4:5] for r in first}
    # The events are read from their buckets and joined without being moved: only the assignments are shuffled.
    plan = stored.attributed._jdf.queryExecution().executedPlan().toString()
    events_side = plan[plan.rindex("Sort [_e_metric") :]
    assert "Bucketed: true" in events_side and "Exchange" not in events_side


def test_equal_scores_share_a_decile(spark):
    scores = [("A", "T1", 0.9, 1), ("A", "T9", 0.5, 1), ("A", "T1", 0.5, 0), ("A", "T1", 0.5, 1), ("A", "T1", 0.2, 0),
              ("A", None, 0.95, 1), ("A", "T1", None, 1), ("B", "T1", -3.0, 1)]
    rows = spark.createDataFrame(scores, "campaign string, test_group string, score double, success_flag int").selectExpr("*", "CAST(score AS DECIMAL(15,6)) AS model_score")
    controls = spark.createDataFrame([("A", "T9"), ("B", "T9")], "campaign string, control string")
    got = {tuple(r)[:2] + tuple(r)[4:] for r in score_deciles(rows, controls).collect()}
    assert got == {
        ("A", 2, 1, 1, 0, 0, 100.0, None, None), ("A", 8, 2, 1, 1, 1, 50.0, 100.0, -50.0),
        ("A", 10, 1, 0, 0, 0, 0.0, None, None), ("B", 10, 1, 1, 0, 0, 100.0, None, None),
    }


@pytest.fixture
def offer_table(spark):
    table = f"offers_{uuid.uuid4().hex}"
    create_history_table(spark, table, new_run_dir(spark, "offers"))
    yield table
    spark.sql(f"DROP TABLE {table}")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_offer_history_matches_reference_sql(spark, scale, offer_table):
    folder = scale_dir(scale)
    offers = Tables(spark, folder)["offer_snapshots"]
    for day in ("2025-12-04", "2025-12-05", "2025-12-31"):
        add_snapshots(offers.where(F.col("snapshot_date") <= F.lit(day).cast("date")), offer_table)
    assert_same_rows(status_history(spark, offer_table), duck_views(folder), OFFER_STATUS_HISTORY_SQL)


@pytest.mark.parametrize("loads", [["2025-01-09"], ["2025-01-01", "2025-01-02", "2025-01-05", "2025-01-05", "2025-01-09"]])
def test_offer_history_is_the_same_however_it_was_loaded(spark, offer_table, loads):
    """Made-up snapshots of four days; the calendar days between them have none."""
    snapshots = [
        ("steady", 1, "a", "2025-01-01"), ("steady", 1, "a", "2025-01-02"), ("steady", 1, "a", "2025-01-05"), ("steady", 1, "a", "2025-01-09"),
        ("returns", 1, "a", "2025-01-01"), ("returns", 1, "a", "2025-01-05"),
        ("to null", 1, "a", "2025-01-01"), ("to null", None, "a", "2025-01-02"), ("to null", None, "a", "2025-01-05"),
        ("twice", 7, None, "2025-01-02"), ("twice", 2, "a", "2025-01-02"), ("twice", 3, "a", "2025-01-02"), ("twice", 3, "a", "2025-01-02"),
        (None, 1, "a", "2025-01-09"),
    ]
    offers = spark.createDataFrame(snapshots, "offer_id string, status_code int, update_ts string, day string").withColumn("snapshot_date", F.col("day").cast("date"))
    for day in loads:
        # A later load must not need the earlier snapshots, so they are taken away.
        stored = spark.table(offer_table).agg(F.max("loaded_to")).first()[0] or dt.date(2000, 1, 1)
        add_snapshots(offers.where(F.col("snapshot_date").between(F.lit(stored), F.lit(day).cast("date"))), offer_table)
    got = {(r.offer_id, r.status_code, r.first_date.day, r.last_date.day, r.snapshots, r.ended) for r in status_history(spark, offer_table).collect()}
    assert got == {
        ("steady", 1, 1, 9, 4, "CURRENT"), ("returns", 1, 1, 1, 1, "GONE"), ("returns", 1, 5, 5, 1, "GONE"),
        ("to null", 1, 1, 1, 1, "CHANGED"), ("to null", None, 2, 5, 2, "GONE"), ("twice", 3, 2, 2, 1, "GONE"),
    }
