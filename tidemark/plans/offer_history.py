"""The status history of every offer, kept in a table that each new snapshot extends.

The offer store's snapshots hold current offers only: an expired one is
missing from later snapshots. This table keeps one row per offer and unbroken
run of snapshots with the same status. Each load writes a partition of its
own, with the runs that ended and those that go on. The next load reads the
latter and the new snapshots, and nothing older.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage

RUN_COLUMNS = ("offer_id", "status_code", "first_date", "last_date", "snapshots")
CURRENT, CHANGED, GONE = "CURRENT", "CHANGED", "GONE"


def create_history_table(spark: SparkSession, table: str, path: str) -> None:
    """An empty status history in the session's catalog, unless it exists."""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table} (offer_id STRING, status_code INT, first_date DATE, last_date DATE, snapshots BIGINT, loaded_to DATE, ended STRING)
        USING parquet PARTITIONED BY (loaded_to, ended) LOCATION '{path}'"""
    )


def newest_snapshot(spark: SparkSession, table: str) -> dt.date | None:
    return spark.table(table).agg(F.max("loaded_to")).first()[0]


def snapshot_runs(offers: DataFrame) -> DataFrame:
    """Each offer's status in each snapshot, as a run of one. Of several rows the one updated last counts, then the greatest status."""
    latest = F.max(F.struct(F.col("update_ts").cast("string").alias("update_ts"), "status_code"))
    one = offers.where("offer_id IS NOT NULL").groupBy("offer_id", "snapshot_date").agg(latest.alias("_latest"))
    day = F.col("snapshot_date")
    return one.select("offer_id", "_latest.status_code", day.alias("first_date"), day.alias("last_date"), F.lit(1).cast("bigint").alias("snapshots"))


def merge_runs(runs: DataFrame, dates: DataFrame) -> DataFrame:
    """Join runs that follow each other with the same status, and say how each ended.

    ``dates`` holds the date of every snapshot on which a run ends
    (``last_date``) and that of the next one (``next_date``, null for the newest).
    """
    offer = Window.partitionBy("offer_id").orderBy("first_date")
    dated = runs.join(dates, "last_date")
    goes_on = (F.lag("next_date").over(offer) == F.col("first_date")) & F.lag("status_code").over(offer).eqNullSafe(F.col("status_code"))
    followed = F.lead("first_date").over(offer) == F.col("next_date")
    ended = F.when(F.col("next_date").isNull(), CURRENT).when(followed, CHANGED).otherwise(GONE)
    marked = dated.select(*RUN_COLUMNS, ended.alias("ended"), F.when(goes_on, 0).otherwise(1).alias("_new"))
    return marked.withColumn("_run", F.sum("_new").over(offer)).groupBy("offer_id", "_run").agg(
        F.min("status_code").alias("status_code"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("snapshots").alias("snapshots"), F.max_by("ended", "last_date").alias("ended"),
    ).select(*RUN_COLUMNS, "ended")


def add_snapshots(offers: DataFrame, table: str) -> None:
    """Extend the history by all snapshots newer than the stored ones: usually one, all of them at first.

    With nothing new the table stays as it is. Runs that went on at an earlier
    load stay in its partition; ``status_history`` skips them.
    """
    spark = offers.sparkSession
    stored = newest_snapshot(spark, table)
    new = offers if stored is None else offers.where(F.col("snapshot_date") > F.lit(stored))
    upto = new.agg(F.max("snapshot_date")).first()[0]
    if upto is None:
        return
    runs, days = snapshot_runs(new), new.select(F.col("snapshot_date").alias("last_date")).distinct()
    if stored is not None:
        going_on = spark.table(table).where((F.col("loaded_to") == F.lit(stored)) & (F.col("ended") == CURRENT))
        runs = runs.unionByName(going_on.select(*RUN_COLUMNS))
        days = days.union(spark.range(1).select(F.lit(stored)))
    # One row per day, so ordering them in one task is cheap.
    dates = days.withColumn("next_date", F.lead("last_date").over(Window.orderBy("last_date")))
    # Spark doesn't overwrite a partition of a table that the same statement reads.
    merged = cut_lineage(merge_runs(runs, dates), "offer-runs")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (loaded_to = DATE '{upto}', ended) SELECT * FROM {{merged}}", merged=merged)


def status_history(spark: SparkSession, table: str) -> DataFrame:
    """One row per offer and run of snapshots: its status, first and last snapshot, their number and how it ended.

    ``CURRENT``: the newest snapshot holds it. ``CHANGED``: the next one has
    another status. ``GONE``: the next one lacks the offer.
    """
    newest = newest_snapshot(spark, table)
    return spark.table(table).where((F.col("ended") != CURRENT) | (F.col("loaded_to") == F.lit(newest))).select(*RUN_COLUMNS, "ended")


OFFER_STATUS_HISTORY_SQL = """WITH days AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day FROM (SELECT DISTINCT snapshot_date FROM offer_snapshots)),
held AS (
  SELECT offer_id, status_code, snapshot_date, day FROM offer_snapshots JOIN days USING (snapshot_date) WHERE offer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY offer_id, day ORDER BY CAST(update_ts AS VARCHAR) DESC NULLS LAST, status_code DESC NULLS LAST) = 1
),
runs AS (
  SELECT offer_id, status_code, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS snapshots, max(day) AS last_day
  FROM (SELECT *, day - row_number() OVER (PARTITION BY offer_id, status_code ORDER BY day) AS island FROM held) GROUP BY offer_id, status_code, island
)
SELECT * EXCLUDE (last_day), CASE WHEN last_day = (SELECT max(day) FROM days) THEN 'CURRENT'
  WHEN EXISTS (SELECT 1 FROM held h WHERE h.offer_id = runs.offer_id AND h.day = last_day + 1) THEN 'CHANGED' ELSE 'GONE' END AS ended
FROM runs"""
