"""Source checks: missing columns fail early, metric rules are validated, stored SQL binds tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tidemark.operators.outcomes import apply_metric_filters
from tidemark.plans import jobs
from tidemark.sources.tables import MissingColumnsError, Tables, read_table


def test_a_table_missing_a_required_column_fails_before_work(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tidemark-missing-")
    Tables(spark, sf0001)["card_txns"].drop("txn_date").write.parquet(f"{folder}/card_txns.parquet")
    with pytest.raises(MissingColumnsError, match="txn_date"):
        read_table(spark, folder, "card_txns")


def test_optional_columns_missing_from_storage_read_as_nulls(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tidemark-optional-")
    Tables(spark, sf0001)["tactic_history"].drop("decision_info", "model_score").write.parquet(
        f"{folder}/tactic_history.parquet"
    )
    df = read_table(spark, folder, "tactic_history")
    assert "decision_info" in df.columns and df.filter(F.col("decision_info").isNotNull()).count() == 0


def test_unknown_metric_rule_raises(spark, sf0001):
    with pytest.raises(ValueError, match="unknown metric rule"):
        apply_metric_filters(Tables(spark, sf0001)["card_txns"], {"between": {"amount": (1, 2)}})


def test_metric_rule_on_a_missing_column_raises(spark, sf0001):
    with pytest.raises(MissingColumnsError):
        apply_metric_filters(Tables(spark, sf0001)["card_txns"], {"equals": {"no_such_column": 1}})


def test_latest_snapshot_holds_only_the_newest_date(spark, sf0001):
    df = jobs.offer_snapshot_latest(spark, sf0001)
    newest = Tables(spark, sf0001)["offer_snapshots"].agg(F.max("snapshot_date")).first()[0]
    assert df.select("snapshot_date").distinct().collect()[0][0] == newest
