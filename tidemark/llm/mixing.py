"""Mixing sources so that each has its share of the training text.

The mixture is a row of slots of ``BLOCK_WORDS`` words. Golden-ratio points,
taken from a lattice with as many points as there are slots, are mapped through
the sources' cumulative shares: every source gets exactly the slots it needs,
and any stretch of the mixture holds them in proportion. The n-th slot of a
source takes the n-th block of its shuffled documents, which start again from
the first when they run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage

#: Words that follow each other in the mixture before the source changes.
BLOCK_WORDS = 1024
#: Parts in which running totals of a source are taken, so that a large source doesn't meet in one task.
PARTS = 4096
#: Slots made from one row at a time.
SLOTS_AT_ONCE = 1 << 16
GOLDEN = (5**0.5 - 1) / 2

PRECEDING = (Window.unboundedPreceding, -1)


def document_sizes(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """doc_id, source, size (words between white space, 0 for null) and draw (a random number that reruns repeat)."""
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(id_col, text_col).alias("draw"))


def source_targets(sized: DataFrame, weights: DataFrame, most_passes: int = 3) -> DataFrame:
    """source, source_size and target: the words each source gives to a mixture as large as all sources together.

    ``weights`` has a positive weight for each source (null is a source too). A
    target is at most ``most_passes`` times the source; what lies above goes to
    the other sources by weight. One row per source is sorted in one task.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.join(weights.withColumnRenamed("source", "_source"), totals["source"].eqNullSafe(F.col("_source"))).drop("_source")
    most = F.col("source_size") * F.lit(float(most_passes))
    # From the source that is full first: the level at which the rest could all be filled in proportion.
    by_fullness = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before, every = by_fullness.rowsBetween(*PRECEDING), Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(most).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = known.withColumn("level", level).withColumn("n", F.row_number().over(by_fullness))
    first = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct("n", "level"))).over(every)["level"]
    return levels.select("source", "source_size", F.least(most, F.coalesce(first * F.col("weight"), most)).alias("target"))


def running_total(rows: DataFrame, part: Column, order: list[str], value: str) -> DataFrame:
    """Add ``start``: the sum of ``value`` over all earlier rows of the same source.

    ``part`` numbers consecutive stretches of the order. Each is summed on its
    own, after the totals of those before it.
    """
    rows = rows.withColumn("part", part)
    parts = rows.groupBy("number", "part").agg(F.sum(value).alias("in_part"))
    earlier = F.coalesce(F.sum("in_part").over(Window.partitionBy("number").orderBy("part").rowsBetween(*PRECEDING)), F.lit(0))
    within = F.coalesce(F.sum(value).over(Window.partitionBy("number", "part").orderBy(*order).rowsBetween(*PRECEDING)), F.lit(0))
    return rows.join(parts.select("number", "part", earlier.alias("earlier")), ["number", "part"]).withColumn("start", F.col("earlier") + within).drop("part", "earlier")


def golden_step(total: int) -> int:
    """A step without common divisor with ``total``, near its golden section, whose multiples spread most evenly over it.

    They do if the quotients of Euclid's algorithm are small, as they are for the golden ratio.
    """

    def largest_quotient(step: int) -> float:
        a, b, largest = total, step, 0
        while b:
            largest = max(largest, a // b)
            a, b = b, a % b
        return largest if a == 1 else float("inf")

    middle = round(total * GOLDEN)
    return min(range(max(1, middle - 100), middle + 100), key=lambda step: (largest_quotient(step), abs(step - middle)))


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mixture: slot (its place), number (of the source) and block (how many slots the source had before)."""
    total = sources.agg(F.sum("slots")).first()[0] or 0
    own = F.col("slots")
    # The source's points on the lattice, and the slot at which the sequence meets each of them.
    starts = sources.select("number", "first_slot", own, F.explode(F.sequence(F.lit(0).cast("long"), own - 1, F.lit(SLOTS_AT_ONCE).cast("long"))).alias("from"))
    points = starts.repartition("number", "from").select("number", "first_slot", F.explode(F.sequence("from", F.least(own, F.col("from") + SLOTS_AT_ONCE) - 1)).alias("n"))
    slot = ((F.col("first_slot") + F.col("n")).cast("decimal(19,0)") * F.lit(pow(golden_step(total), -1, total) if total > 1 else 0).cast("decimal(19,0)")) % F.lit(max(total, 1)).cast("decimal(19,0)")
    slots = points.select("number", slot.cast("long").alias("slot"), F.lit(1).alias("one"))
    ranked = running_total(slots, F.floor(F.col("slot") / F.lit(max(total, 1) / PARTS)), ["slot"], "one")
    return ranked.select("slot", "number", F.col("start").alias("block"))


def mix(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """The mixture as pieces of documents: slot, doc_id, first_word, words.

    ``sized`` comes from ``document_sizes`` and ``targets`` from
    ``source_targets``. Read in order of slot, the pieces give each source's
    target, rounded down to whole words; no document is taken more often than
    its target allows. Documents without words give no piece, repeated rows
    count as documents of their own, and an empty table gives no rows.
    """
    taken = F.floor("target").cast("long")
    sources = targets.where("target >= 1").select("source", "source_size", taken.alias("taken"), F.ceil(taken / BLOCK_WORDS).alias("slots"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    numbered = sources.withColumn("number", F.row_number().over(in_order)).withColumn("first_slot", F.coalesce(F.sum("slots").over(in_order.rowsBetween(*PRECEDING)), F.lit(0)))
    numbered = cut_lineage(numbered, "sources")
    own = sized.where("size > 0").join(numbered.withColumnRenamed("source", "_source"), sized["source"].eqNullSafe(F.col("_source")))
    placed = running_total(own, F.shiftright("draw", 64 - PARTS.bit_length() + 1), ["draw", "doc_id"], "size")
    # Each pass over the source puts the document further along, until the source has given its words.
    passes = F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("source_size")))
    at = placed.select("*", F.explode(passes).alias("pass")).withColumn("at", F.col("start") + F.col("pass") * F.col("source_size")).where("at < taken")
    end = F.least(F.col("at") + F.col("size"), F.col("taken"))
    blocks = F.explode(F.sequence(F.floor(F.col("at") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS)))
    pieces = at.select("number", "doc_id", "at", end.alias("end"), blocks.alias("block"))
    first, last = F.greatest("at", F.col("block") * BLOCK_WORDS), F.least("end", (F.col("block") + 1) * BLOCK_WORDS)
    return pieces.join(schedule(numbered), ["number", "block"]).select("slot", "doc_id", (first - F.col("at")).alias("first_word"), (last - first).alias("words"))
