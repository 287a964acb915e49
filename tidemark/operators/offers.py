"""The offer snapshot store: daily captures of client offers with JSON tags.

The store is partitioned by snapshot date. Reading the newest capture is a
partition filter; telling full snapshots from appended rows compares the
offer keys of two captures; experiment tags are parsed from a JSON column
with Spark's JSON reader (invalid or truncated documents parse to null and
give no rows).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from tidemark.operators.value import lift_over_control, percent

EXPERIMENT_ATTRIBUTES = ("type", "performance", "level", "impact", "method")
_ATTRIBUTE_SCHEMA = StructType([StructField(a, StringType(), True) for a in EXPERIMENT_ATTRIBUTES])


def latest_partition_value(df: DataFrame, partition_col: str = "snapshot_date"):
    """The greatest value of the partition column (a metadata-sized query)."""
    return df.agg(F.max(partition_col).alias("m")).first()["m"]


def scan_latest_snapshot(offers: DataFrame, partition_col: str = "snapshot_date") -> DataFrame:
    """Rows of the newest snapshot only.

    The newest date is resolved first and applied as a literal, so the scan
    prunes every other partition and pushes the filter into Parquet.
    """
    latest = latest_partition_value(offers, partition_col)
    if latest is None:
        return offers.limit(0)
    return offers.filter(F.col(partition_col) == F.lit(latest))


def two_latest_dates(offers: DataFrame, partition_col: str = "snapshot_date") -> tuple[dt.date | None, dt.date | None]:
    rows = offers.select(partition_col).distinct().orderBy(F.col(partition_col).desc()).limit(2).collect()
    dates = sorted(r[0] for r in rows if r[0] is not None)
    if len(dates) < 2:
        return (dates[0] if dates else None, dates[0] if dates else None)
    return dates[0], dates[1]


def snapshot_overlap(
    offers: DataFrame,
    earlier: dt.date | None = None,
    later: dt.date | None = None,
    key: str = "offer_id",
    partition_col: str = "snapshot_date",
) -> DataFrame:
    """Shared and unshared keys of two snapshots, and what that says about the store.

    ``APPEND`` when no key is shared, ``SNAPSHOT`` when keys are shared and new
    ones appear, ``UNCLEAR`` otherwise. One tagged aggregation over the two
    partitions; no set operation gathers keys anywhere.
    """
    if earlier is None or later is None:
        earlier, later = two_latest_dates(offers, partition_col)
    e, l = F.lit(earlier).cast("date"), F.lit(later).cast("date")
    part = offers.filter(F.col(partition_col).isin(e, l) & F.col(key).isNotNull())
    per_key = part.groupBy(key).agg(
        F.max((F.col(partition_col) == e).cast("int")).alias("_in_e"),
        F.max((F.col(partition_col) == l).cast("int")).alias("_in_l"),
    )
    both, only_e, only_l = (
        (F.col("_in_e") == 1) & (F.col("_in_l") == 1),
        (F.col("_in_e") == 1) & (F.col("_in_l") == 0),
        (F.col("_in_e") == 0) & (F.col("_in_l") == 1),
    )
    counts = per_key.agg(
        F.coalesce(F.sum(both.cast("bigint")), F.lit(0)).alias("shared_keys"),
        F.coalesce(F.sum(only_e.cast("bigint")), F.lit(0)).alias("only_earlier"),
        F.coalesce(F.sum(only_l.cast("bigint")), F.lit(0)).alias("only_later"),
    )
    pattern = (
        F.when(F.col("shared_keys") == 0, "APPEND").when(F.col("only_later") > 0, "SNAPSHOT").otherwise("UNCLEAR")
    )
    return counts.select(
        e.alias("earlier_date"), l.alias("later_date"), "shared_keys", "only_earlier", "only_later", pattern.alias("pattern")
    )


def experiment_names(json_col: str = "detail_json") -> Column:
    """The array under ``Experiments`` of a JSON text; null unless the whole text is one valid document.

    The parser stops at the end of the first document. Inside an array or an
    object, whatever follows it breaks the outer one or adds an element.
    """
    text = F.col(json_col)
    in_array = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    in_object = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}")))
    names = F.try_variant_get(F.try_parse_json(text), "$.Experiments", "array<string>")
    return F.when((F.size(in_array) == 1) & in_object.isNotNull(), names)


def explode_experiment_tags(offers: DataFrame, json_col: str = "detail_json") -> DataFrame:
    """One row per offer row and experiment named in its JSON detail.

    Only valid JSON with an array under ``Experiments`` counts; its entries are
    names, and each name's own entry is an object of the five attributes.
    """
    doc = F.from_json(F.col(json_col), MapType(StringType(), StringType()))
    names = experiment_names(json_col)
    exploded = offers.select("offer_id", "client_id", "snapshot_date", doc.alias("_doc"), F.explode(names).alias("experiment"))
    attrs = F.from_json(F.col("_doc").getItem(F.col("experiment")), _ATTRIBUTE_SCHEMA)
    return exploded.select(
        "offer_id", "client_id", "snapshot_date", "experiment",
        *[attrs.getField(a).alias(a) for a in EXPERIMENT_ATTRIBUTES],
    )


def join_offer_history(population: DataFrame, offers: DataFrame) -> DataFrame:
    """Population rows with the offer channel and status of matching offers.

    Offers match on tactic id and on the client, comparing the offer's
    numeric client id as decimal text with the population's normalised id.
    """
    o = offers.select(
        F.col("tactic_id").alias("_o_tactic"),
        F.col("client_id").cast("string").alias("_o_client"),
        "offer_id", "channel_code", "status_code",
    )
    cond = (population["tactic_id"] == o["_o_tactic"]) & (population["client_id"] == o["_o_client"])
    return population.join(o, cond, "left").select(*population.columns, "offer_id", "channel_code", "status_code")


def experiment_members(offers: DataFrame, json_col: str = "detail_json") -> DataFrame:
    """Distinct (client_id, tactic_id, experiment): who was under which experiment, by any offer of any snapshot."""
    tagged = offers.where(F.col("client_id").isNotNull() & F.col("tactic_id").isNotNull())
    named = tagged.select(F.col("client_id").cast("string").alias("client_id"), "tactic_id", F.explode(experiment_names(json_col)).alias("experiment"))
    return named.where(F.col("experiment").isNotNull()).distinct()


def experiment_results(attributed: DataFrame, members: DataFrame, controls: DataFrame) -> DataFrame:
    """Success rate of every experiment per campaign and test group, and its lift over the campaign's control in it.

    An assignment counts once in each experiment that its client and tactic
    belong to. The control is compared within the same experiment.
    """
    rows = attributed.join(members, ["client_id", "tactic_id"])
    counts = rows.groupBy("experiment", "campaign", "test_group").agg(F.count("*").alias("assignments"), F.sum("success_flag").alias("successes"))
    return lift_over_control(counts.withColumn("rate", percent("successes", "assignments")), controls, ("experiment", "campaign")).select(
        "experiment", "campaign", "test_group", "assignments", "successes", "rate", "lift"
    )
