"""Streams that stop and start again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.plans.analysis import Analysis
from tidemark.plans.workspace import new_run_dir
from tidemark.schemas import INPUT_SCHEMAS, POPULATION_COLUMNS
from tidemark.sources.tables import Tables
from tidemark.streaming.engagement import ENGAGEMENT_KEYS, ENGAGEMENT_OUTPUT, start_engagement_flags
from tidemark.streaming.upserts import ChangeLogTable
from tidemark.streaming.usage import attributed_view, matched_assignments, start_usage_attribution


def test_usage_stream_resumes_without_losing_or_double_counting(spark, sf0001):
    tables = Tables(spark, sf0001)
    usage = Analysis(tables).attributed_all.where("metric_role = 'PRIMARY' AND metric_name = 'card_usage'").drop("metric_role", "metric_name")
    population = usage.select(*POPULATION_COLUMNS)
    arriving, table, checkpoint = new_run_dir(spark, "txns"), ChangeLogTable(new_run_dir(spark, "usage"), POPULATION_COLUMNS), new_run_dir(spark, "progress")
    parts = tables["card_txns"].withColumn("part", F.pmod(F.xxhash64("card_no", "txn_date", "amount"), F.lit(3)))

    def run():
        stream = spark.readStream.schema(INPUT_SCHEMAS["card_txns"]).option("maxFilesPerTrigger", 2).parquet(arriving)
        start_usage_attribution(stream, population, table, checkpoint).awaitTermination()

    for part in range(3):
        parts.where(F.col("part") == part).drop("part").repartition(2).write.mode("append").parquet(arriving)
        run()
    run()
    got = attributed_view(population, matched_assignments(population, table))
    assert got.exceptAll(usage.select(*got.columns)).isEmpty() and usage.select(*got.columns).exceptAll(got).isEmpty()


def test_engagement_stream_keeps_flags_and_latest_dates_without_state(spark):
    events = INPUT_SCHEMAS["email_events"]

    def feedback(*rows):
        given = spark.createDataFrame([("h1", "T1", code, dt.datetime(2024, month, 5)) for code, month in rows], "recipient_hash string, tactic_id string, disposition int, event_ts timestamp")
        return given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in events])

    recipients = spark.createDataFrame([("h1", "T1", "0001")], "recipient_hash string, tactic_id string, raw_client_id string")
    tactics = spark.createDataFrame([("T1",)], "tactic_id string")
    arriving, table, checkpoint = new_run_dir(spark, "events"), ChangeLogTable(new_run_dir(spark, "flags"), ENGAGEMENT_KEYS), new_run_dir(spark, "progress")
    # The second batch brings an older opening, the third one only a click.
    for rows in ([(1, 3), (2, 6)], [(2, 4)], [(3, 7), (3, 7)]):
        feedback(*rows).coalesce(1).write.mode("append").parquet(arriving)
        query = start_engagement_flags(spark.readStream.schema(events).parquet(arriving), recipients, tactics, table, checkpoint)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    (row,) = table.read(spark, ENGAGEMENT_OUTPUT).collect()
    assert (row.email_sent, row.email_opened, row.email_clicked, row.email_unsubscribed) == (1, 1, 1, 0)
    assert (row.sent_date, row.opened_date, row.clicked_date, row.unsubscribed_date) == (dt.date(2024, 3, 5), dt.date(2024, 6, 5), dt.date(2024, 7, 5), None)
