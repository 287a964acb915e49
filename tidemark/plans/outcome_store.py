"""Success events kept in a table that each nightly load adds to.

Runs that measure from this table don't read the sources again. It holds one
row per metric, client and day of each load, in buckets by metric and client:
the join with assignments then moves the assignments only, and never the
events. A load replaces its own partition, so it can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.attribution import daily_event_hits, match_events
from tidemark.operators.outcomes import outcome_events
from tidemark.plans.analysis import Analysis
from tidemark.schemas import POPULATION_COLUMNS
from tidemark.sources.tables import FrameSet

#: When a source row arrived. The terminal log has no load date, so its rows count from the day they happened.
ARRIVED = {"card_txns": "snapshot_date", "card_snapshots": "capture_date", "pos_log": "txn_date"}


def create_outcome_table(spark: SparkSession, table: str, path: str, buckets: int) -> None:
    """An empty event table in the session's catalog, unless it exists. Give it a bucket per core that will read it, or more."""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} (metric STRING, client_id STRING, success_date DATE, hits BIGINT, loaded_to DATE)
        USING parquet PARTITIONED BY (loaded_to) CLUSTERED BY (metric, client_id) INTO {int(buckets)} BUCKETS LOCATION '{path}'"""
    )


def newest_load(spark: SparkSession, table: str) -> dt.date | None:
    return spark.table(table).agg(F.max("loaded_to")).first()[0]


def newest_arrival(tables) -> dt.date | None:
    """The last day on which any source row arrived."""
    days = [tables[name].agg(F.max(column)).first()[0] for name, column in ARRIVED.items()]
    return max((d for d in days if d is not None), default=None)


def add_load(tables, table: str, upto: dt.date) -> None:
    """Store the events of source rows that arrived after the newest stored load, up to a day.

    Earlier rows are skipped by their arrival date, which the sources are
    partitioned by. With nothing new the table stays as it is.
    """
    spark = tables.spark
    stored = newest_load(spark, table)
    if stored is not None and upto <= stored:
        return

    def new_rows(name: str) -> DataFrame:
        arrived = F.col(ARRIVED[name])
        rows = tables[name].where(arrived <= F.lit(upto))
        return rows if stored is None else rows.where(arrived > F.lit(stored))

    sources = FrameSet(spark, {**{name: new_rows(name) for name in ARRIVED}, "wallet_tokens": tables["wallet_tokens"]})
    metrics = Analysis(tables).metric_names
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Num Buckets'").first()["data_type"])
    # Dealt out as the buckets are, so each gets one file.
    daily = daily_event_hits(outcome_events(sources, metrics)).repartition(buckets, "metric", "client_id")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (loaded_to = DATE '{upto}') SELECT metric, client_id, success_date, hits FROM {{daily}}", daily=daily)


def moved_results(tables, table: str, before: dt.date) -> DataFrame:
    """Per campaign and cohort: assignments with a success by the loads up to ``before`` and by all loads.

    ``moved_earlier`` counts those whose first success is now earlier than it was.
    """
    stored = tables.spark.table(table)
    analysis = Analysis(tables, outcomes=stored)
    primary = analysis.population_metrics.where("metric_role = 'PRIMARY'")
    matched = match_events(primary, analysis.events, by_month=False, carry=("loaded_to",))
    first = matched.groupBy(*POPULATION_COLUMNS).agg(
        F.min(F.when(F.col("_e_loaded_to") <= F.lit(before), F.col("_e_date"))).alias("was"), F.min("_e_date").alias("now")
    )
    return first.groupBy("campaign", "cohort").agg(
        F.count("*").alias("assignments"), F.count("was").alias("successes_before"), F.count("now").alias("successes_after"),
        F.count_if(F.col("now") < F.col("was")).alias("moved_earlier"),
    )


def nightly_load(tables, table: str) -> DataFrame:
    """Add all rows that arrived since the newest stored load, and show whose results moved."""
    before, upto = newest_load(tables.spark, table), newest_arrival(tables)
    if upto is not None:
        add_load(tables, table, upto)
    return moved_results(tables, table, before or dt.date.min)
