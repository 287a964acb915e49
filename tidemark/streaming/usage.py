"""Assignment success of usage campaigns updated as card transactions stream in.

Each micro-batch of transactions is first reduced to one row per client and
day, so a card with very many transactions adds few, and then joined with the
population of the campaigns measured by card usage, as in batch attribution.
The table keeps what each batch found: the earliest matching day and the number
of matching rows per assignment. Adding these up gives the current result, so
the stream itself holds no state, however long it runs. Late rows in later
snapshot partitions count like any other. The checkpoint makes the stream
resume where it stopped, and a batch that runs again replaces its own rows.

``matched_assignments`` holds assignments that have matched at least once;
``attributed_view`` completes it with the assignments that have not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import days_between
from tidemark.operators.attribution import daily_event_hits, match_events
from tidemark.operators.outcomes import MetricDefinition, card_usage
from tidemark.plans.workspace import cut_lineage
from tidemark.schemas import POPULATION_COLUMNS
from tidemark.sources.tables import FrameSet
from tidemark.streaming.upserts import BATCH_COLUMN, ChangeLogTable


def batch_matches(txns: DataFrame, population: DataFrame, metric: MetricDefinition | None = None, keys: Sequence[str] = POPULATION_COLUMNS) -> DataFrame:
    """(assignment keys, first_success_date, success_hits) of the assignments that some of these transactions match."""
    metric = metric or card_usage()
    events = metric.events(FrameSet(txns.sparkSession, {metric.source: txns}))
    daily = daily_event_hits(events.withColumn("metric", F.lit("usage")))
    matched = match_events(population.select(*keys).withColumn("_metric", F.lit("usage")), daily, "_metric").where("_e_date IS NOT NULL")
    return matched.groupBy(*keys).agg(F.min("_e_date").alias("first_success_date"), F.sum("_e_hits").alias("success_hits"))


def start_usage_attribution(
    txn_stream: DataFrame,
    population: DataFrame,
    table: ChangeLogTable,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that adds the matches of each batch to ``table``.

    The static population is written once as a table first, as every
    micro-batch reads it.
    """
    stored = cut_lineage(population, "usage-population")

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch_matches(batch, stored), batch_id)

    writer = txn_stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def matched_assignments(population: DataFrame, table: ChangeLogTable) -> DataFrame:
    """Earliest matching day and number of matching rows of each assignment, over all batches so far."""
    schema = population.select(*table.keys).schema.add("first_success_date", "date").add("success_hits", "long").add(BATCH_COLUMN, "long")
    found = population.sparkSession.read.schema(schema).parquet(table.log_path)
    return found.groupBy(*table.keys).agg(F.min("first_success_date").alias("first_success_date"), F.sum("success_hits").alias("success_hits"))


def attributed_view(population: DataFrame, matched: DataFrame, keys: Sequence[str] = POPULATION_COLUMNS) -> DataFrame:
    """Every population row with its streamed success, or none (null-safe key match)."""
    m = matched.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "first_success_date", "success_hits")
    cond = None
    for k in keys:
        term = population[k].eqNullSafe(m[f"_m_{k}"])
        cond = term if cond is None else cond & term
    joined = population.join(m, cond, "left")
    return joined.select(
        *[population[k] for k in keys],
        F.col("first_success_date").isNotNull().cast("int").alias("success_flag"),
        "first_success_date",
        days_between("first_success_date", population["start_date"]).alias("days_to_first_success"),
        F.coalesce("success_hits", F.lit(0)).cast("bigint").alias("success_hits"),
    )
