"""Deleting passages that documents repeat line for line.

The lines of all documents form one sequence of line ids. Prefix doubling
sorts its suffixes: the rank of a suffix by its first 2n lines follows from
the ranks, by n lines, of itself and of the suffix n lines on. Suffixes that
agree on their first m lines form an interval of the suffix array, which two
overlapping ranks identify. The first text in such an interval is the original
and the others are later copies of it.

Lines that occur once can't belong to a repeated run, so they are left out
before the sorting. Ranks are counted on distinct pairs, so a line that fills
a third of the corpus adds few rows to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage

#: Shorter runs are left: headings, licence lines and set phrases.
MIN_WORDS = 50
#: Words lie between white space of any kind and length; a line without one is blank.
WORD = r"\S++"
#: A task orders at most 2**20 different followers of a line. A trillion lines give it as many blocks of them.
FOLLOWERS_BITS = 20


def shared_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once (doc, row_key, i, pos, words, rank); i counts a document's lines without blank ones.

    The first rank is the number of lines in the corpus with a smaller id.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, pos: F.struct(pos.alias("pos"), line.alias("line")))
    filled = F.filter(numbered, lambda x: x["line"].rlike(WORD))
    lines = docs.select("doc", "row_key", F.posexplode(filled).alias("i", "x")).select(
        "doc", "row_key", "i", "x.pos",
        F.regexp_count("x.line", F.lit(WORD)).alias("words"),
        F.xxhash64(F.lit(1), "x.line").alias("line"), F.xxhash64(F.lit(2), "x.line").alias("line_2"),
    )
    lines = cut_lineage(lines, "lines")
    counts = lines.groupBy("line", "line_2").count().where("count > 1").withColumn("block", F.shiftrightunsigned("line", 52))
    counts = cut_lineage(counts, "line-counts")
    # Two steps, so that no task sees all lines: 4096 blocks, then the lines of each.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("block").agg(F.sum("count").alias("n")).select("block", F.coalesce(F.sum("n").over(before.orderBy("block")), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("count").over(before.partitionBy("block").orderBy("line", "line_2")), F.lit(0))
    ranks = counts.select("line", "line_2", "block", within.alias("within")).join(blocks, "block").select("line", "line_2", (F.col("start") + F.col("within")).alias("rank_0"))
    return lines.join(ranks, ["line", "line_2"]).drop("line", "line_2").distinct()


def doubled(lines: DataFrame, level: int) -> DataFrame:
    """Add the ranks by 2**(level + 1) lines to those by 2**level. A suffix that ends before counts as smallest."""
    rank, ahead = f"rank_{level}", 1 << level
    there = F.lead(F.struct("i", rank), ahead).over(Window.partitionBy("doc", "row_key").orderBy("i"))
    pairs = lines.withColumn("there", there).withColumn("next", F.when(F.col("there.i") == F.col("i") + ahead, F.col(f"there.{rank}")).otherwise(-1)).drop("there")
    pairs = cut_lineage(pairs, "pairs")
    # In two steps again: a common line can be followed by very many others.
    distinct = pairs.groupBy(rank, "next").count().withColumn("block", F.shiftright("next", FOLLOWERS_BITS))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)

    def smaller(counts: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(counts).over(window), F.lit(0))

    blocks = distinct.groupBy(rank, "block").agg(F.sum("count").alias("n")).select(rank, "block", smaller("n", before.partitionBy(rank).orderBy("block")).alias("start"))
    within = distinct.select(rank, "next", "block", smaller("count", before.partitionBy(rank, "block").orderBy("next")).alias("within"))
    ranks = within.join(blocks, [rank, "block"]).select(rank, "next", (F.col(rank) + F.col("start") + F.col("within")).alias(f"rank_{level + 1}"))
    return pairs.join(ranks, [rank, "next"]).drop("next")


def shortest_run(lines: Column, min_words: int, step: int) -> Column:
    """Number of neighbouring lines, from the first of ``lines`` on, that hold ``min_words`` words; null if there aren't enough."""

    def add(state: Column, line: Column) -> Column:
        joined = (state["words"] < min_words) & ((state["n"] == 0) | (line["i"] == state["i"] + step))
        return F.when(
            joined, F.struct((state["n"] + 1).alias("n"), (state["words"] + line["words"]).alias("words"), line["i"].alias("i"))
        ).otherwise(state)

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("words"), F.lit(0).alias("i"))
    return F.aggregate(lines, start, add, lambda state: F.when(state["words"] >= min_words, state["n"]))


def later_copies(lines: DataFrame, min_words: int, levels: int) -> DataFrame:
    """Positions of all lines in repeated runs of ``min_words`` words, but for each run's first occurrence.

    Every such run is the union of the shortest runs that start or end at one
    of its lines, so only those are looked up in the suffix array.
    """
    columns = ["i", "pos", "words", *[f"rank_{k}" for k in range(levels + 1)]]
    by_doc = lines.groupBy("doc", "row_key").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("lines"))

    def run(first: Column, n: Column) -> Column:
        """The run of n lines from the given one (from 0), named by two ranks that cover it."""
        names = []
        for k in range(levels + 1):
            head, tail = F.get("lines", first), F.get("lines", first + n - (1 << k))
            names.append(F.when(F.floor(F.log2(n)) == k, F.struct(n.alias("n"), head[f"rank_{k}"].alias("head"), tail[f"rank_{k}"].alias("tail"))))
        return F.struct(F.coalesce(*names).alias("name"), first.alias("first"), n.alias("n"))

    def forward(line: Column, at: Column) -> Column:
        return run(at, shortest_run(F.slice("lines", at + 1, F.lit(min_words)), min_words, 1))

    def backward(line: Column, at: Column) -> Column:
        from_line = F.greatest(at + 2 - min_words, F.lit(1))
        n = shortest_run(F.reverse(F.slice("lines", from_line, at + 2 - from_line)), min_words, -1)
        return run(at + 1 - n, n)

    runs = F.filter(F.array_distinct(F.concat(F.transform("lines", forward), F.transform("lines", backward))), lambda r: r["n"].isNotNull())
    runs = by_doc.select("doc", "row_key", F.col("lines.pos").alias("places"), F.explode(runs).alias("run"))
    runs = cut_lineage(runs.select("doc", "row_key", "run.name", "run.first", F.slice("places", F.col("run.first") + 1, F.col("run.n")).alias("places")), "runs")
    place = F.struct("doc", "row_key", "first")
    originals = runs.groupBy("name").agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return runs.join(originals, "name").where(place != F.col("original")).select("doc", "row_key", F.explode("places").alias("pos"))


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies of repeated passages.

    A passage is a run of lines with ``min_words`` words or more; blank lines
    don't count and don't interrupt it. Its occurrence with the smallest id,
    and then the first in the text, stays. Documents keep all their columns. A
    document left without any text by this is dropped; texts without copies
    stay as they are, null and empty ones too. Rows equal in id and text count
    as one document and stay or change together. An empty table gives none.
    """
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), F.col(id_col).alias("doc"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    levels = max(1, min_words).bit_length() - 1
    lines = shared_lines(keyed)
    for level in range(levels):
        lines = doubled(lines, level)
    copies = later_copies(cut_lineage(lines, "suffixes"), min_words, levels)
    deleted = copies.groupBy("row_key").agg(F.collect_set("pos").alias("deleted"))
    joined = keyed.join(deleted, "row_key", "left")
    lines_of = F.split("text", "\n")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines_of) - 1), "deleted"), lambda pos: F.get(lines_of, pos))
    joined = joined.withColumn("text", F.when(F.col("deleted").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    joined = joined.where(F.col("deleted").isNull() | F.col("text").rlike(WORD))
    return joined.select(*[F.col("text").alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns])
