"""Ranked search for many queries at once, by comparing two trees.

The queries (items) and a block of documents are each arranged in a tree. A
node holds, for every term, the greatest value that the texts below it have.
The product of two nodes is therefore at least the score of any pair below
them. Where it is lower than the weakest score that the items below still need
to improve on, the whole batch of pairs is left out, and nothing is lost.

A score is the sum over the item's terms of the term's weight (rare terms weigh
more) times a value that grows with the term's share of the document. All sums
are of whole numbers, so they don't depend on their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.decontamination import IS_WORD, fingerprint_bitmap, in_bitmap
from tidemark.llm.text_batches import find_words, text_pieces
from tidemark.plans.workspace import cut_lineage

#: Documents and items whose trees are compared in one step.
BLOCK_DOCS, BLOCK_ITEMS = 4096, 256
#: Children of a node.
FAN = 8


class Rows(NamedTuple):
    """Sparse rows: the terms of row i, and their values, lie from bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    terms: np.ndarray
    values: np.ndarray


def sparse_rows(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> Rows:
    """Rows 0 to n - 1 with the greatest value of each term."""
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1]))[: len(rows)])
    greatest = np.maximum.reduceat(values[order], first) if len(first) else values[:0]
    return Rows(np.searchsorted(rows[first], np.arange(n + 1)), terms[first], greatest)


def tree(leaves: Rows) -> list[Rows]:
    """The levels of a tree from its leaves to its root."""
    levels = [leaves]
    while (n := len(levels[-1].bounds) - 1) > 1:
        bounds, terms, values = levels[-1]
        levels.append(sparse_rows(np.repeat(np.arange(n) // FAN, np.diff(bounds)), terms, values, -(-n // FAN)))
    return levels


def products(rows: Rows, chosen: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The product of each chosen row, none of them empty, with a dense one."""
    starts, lengths = rows.bounds[chosen], rows.bounds[chosen + 1] - rows.bounds[chosen]
    ends = np.cumsum(lengths)
    at = np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])
    return np.add.reduceat(rows.values[at] * other[rows.terms[at]], ends - lengths)


def side_by_side(rows: np.ndarray, terms: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """The place of each row in an order that puts rows with the same strongest term together."""
    strongest = np.full(n, -1)
    order = np.lexsort((values, rows))
    last = np.flatnonzero(np.append(rows[order][1:] != rows[order][:-1], True)[: len(rows)])
    strongest[rows[order][last]] = terms[order][last]
    place = np.empty(n, np.int64)
    place[np.argsort(strongest, kind="stable")] = np.arange(n)
    return place


def best_pairs(docs: Rows, items: Rows, needed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents, items and scores of all pairs that may be among an item's ``k`` best.

    ``needed`` is a score that each item already has ``k`` documents for.
    """
    docs, items = tree(docs), tree(items)
    best = np.repeat(needed[:, None], k, axis=1)
    weakest = [needed.copy()]
    for level in items[1:]:
        weakest.append(np.minimum.reduceat(weakest[-1], np.arange(0, len(weakest[-1]), FAN)))
    dense, found = np.zeros(max(len(docs[0].terms) and docs[0].terms.max(), items[0].terms.max()) + 1, np.int64), [[np.empty(0, np.int64)] * 3]
    height = min(len(docs), len(items)) - 1
    stack = [(len(docs) - 1, 0, np.arange(len(items[height].bounds) - 1))]
    while stack:
        level, node, others = stack.pop()
        other_level = min(level, len(items) - 1)
        a, b = docs[level].bounds[node : node + 2]
        dense[docs[level].terms[a:b]] = docs[level].values[a:b]
        most = products(items[other_level], others, dense)
        dense[docs[level].terms[a:b]] = 0
        kept = (most >= weakest[other_level][others]) & (most > 0)
        others, most = others[kept], most[kept]
        if not len(others):
            continue
        if level:
            if level <= len(items) - 1:
                others = (others[:, None] * FAN + np.arange(FAN)).ravel()
                others = others[others < len(items[level - 1].bounds) - 1]
            stack += [(level - 1, child, others) for child in range(node * FAN, min(node * FAN + FAN, len(docs[level - 1].bounds) - 1))]
            continue
        found.append([np.full(len(others), node), others, most])
        best[others, best[others].argmin(axis=1)] = most
        weakest[0][others] = best[others].min(axis=1)
        for i in range(1, len(weakest)):
            weakest[i] = np.minimum.reduceat(weakest[i - 1], np.arange(0, len(weakest[i - 1]), FAN))
    nodes, others, scores = map(np.concatenate, zip(*found, strict=True))
    kept = scores >= weakest[0][others]
    return nodes[kept], others[kept], scores[kept]


def term_counts(texts: DataFrame, keys: list[str], text_col: str, bitmap: np.ndarray | None = None) -> DataFrame:
    """``keys``, n_terms (with repeats), and the distinct terms, as hashes, with their counts; only those in ``bitmap``, if given."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, lengths, terms, counts = ([np.empty(0, np.int64)] for _ in range(4))
            for _, bounds, data in text_pieces(batch.column(len(keys))):
                words = find_words(bounds, data, IS_WORD)
                n = np.diff(words.bounds)
                rows, hashes = np.repeat(np.arange(len(n)), n), words.hashes
                if shared.value is not None:
                    known = in_bitmap(shared.value, hashes)
                    rows, hashes = rows[known], hashes[known]
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1]))[: len(rows)])
                totals.append(n)
                lengths.append(np.bincount(rows[first], minlength=len(n)))
                terms.append(hashes[first].view(np.int64))
                counts.append(np.diff(np.append(first, len(rows))))
            ends = pa.array(np.append(0, np.cumsum(np.concatenate(lengths))), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), pa.int64())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], pa.array(np.concatenate(totals), pa.int64()), *lists], [*keys, "n_terms", "terms", "counts"])

    fields = T._parse_datatype_string("n_terms long, terms array<long>, counts array<long>").fields
    return texts.select(*keys, text_col).mapInArrow(count, T.StructType([*texts.select(*keys).schema, *fields]))


def weighted_items(items: DataFrame, docs: DataFrame, n_docs: int) -> DataFrame:
    """item, item_id, terms and the weight of each term times its count in the item. Terms that no document has are left out."""
    with_term = docs.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    each = items.select("item", "item_id", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("counts").alias("count"))).alias("term", "count"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))) * F.col("count")
    known = each.join(with_term, "term").withColumn("weight", weight).where("weight > 0")
    both = known.groupBy("item", "item_id").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("t"))
    return both.select("item", "item_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))


def search_blocks(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The pairs of each block of documents with each block of items that may be among an item's ``k`` best: item, item_id, doc_id, score."""
    schema = T.StructType([*items.select("item", "item_id").schema, docs.schema["doc_id"], T.StructField("score", T.LongType())])

    def flat(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        column = column.combine_chunks()
        return np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), column.flatten().to_numpy()

    def search(docs: pa.Table, items: pa.Table) -> pa.Table:
        if not len(docs) or not len(items):
            return pa.Table.from_batches([], pa.schema([*items.select(["item", "item_id"]).schema, docs.schema.field("doc_id"), ("score", pa.int64())]))
        docs = docs.sort_by("doc_id")
        (item_rows, item_terms), (_, weights) = flat(items["terms"]), flat(items["weights"])
        (rows, terms), (_, counts) = flat(docs["terms"]), flat(docs["counts"])
        vocabulary, item_terms = np.unique(item_terms, return_inverse=True)
        at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        known = vocabulary[at] == terms
        rows, terms, counts = rows[known], at[known], counts[known]
        values = 1_000_000_000 * counts // (1000 * counts + 8 * docs["damping"].to_numpy()[rows])
        # Texts with the same strongest term lie side by side: their nodes then have lower maxima.
        rarity = np.zeros(len(vocabulary), np.int64)
        np.maximum.at(rarity, item_terms, weights)
        doc_place, item_place = side_by_side(rows, terms, values * rarity[terms], len(docs)), side_by_side(item_rows, item_terms, weights, len(items))
        doc_at, item_at = np.argsort(doc_place), np.argsort(item_place)
        found = best_pairs(
            sparse_rows(doc_place[rows], terms, values, len(docs)), sparse_rows(item_place[item_rows], item_terms, weights, len(items)), items["needed"].to_numpy()[item_at], k
        )
        of_docs, of_items, scores = doc_at[found[0]], item_at[found[1]], found[2]
        # Equal scores are ranked by id, which is the documents' order here.
        order = np.lexsort((of_docs, -scores, of_items))
        of_docs, of_items, scores = of_docs[order], of_items[order], scores[order]
        order = np.flatnonzero(np.arange(len(of_items)) - np.searchsorted(of_items, of_items) < k)
        chosen = items.select(["item", "item_id"]).take(pa.array(of_items[order]))
        return chosen.append_column("doc_id", docs["doc_id"].take(pa.array(of_docs[order]))).append_column("score", pa.array(scores[order], pa.int64()))

    return docs.groupBy("doc_block", "item_block").cogroup(items.groupBy("doc_block", "item_block")).applyInArrow(search, schema)


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. Only scores above 0 count, so an item may have fewer documents
    or none; equal scores are ranked by doc_id. Null and empty texts have no
    terms. Documents that share an id are ranked each on their own; items equal
    in id and text count once, other items that share an id each get a ranking.
    An empty table on either side gives no rows. Other columns are not read.
    """
    queries = items.select(F.xxhash64(item_id_col, item_text_col).alias("item"), F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text")).distinct()
    queries = cut_lineage(term_counts(queries, ["item", "item_id"], "text"), "items")
    bitmap = fingerprint_bitmap(queries.select(F.col("terms").alias("fingerprints")))
    vectors = cut_lineage(term_counts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), ["doc_id"], "text", bitmap), "term-counts")
    n_docs, n_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weighted = cut_lineage(weighted_items(queries, vectors, n_docs), "weighted-items")
    item_blocks, doc_blocks = -(-weighted.count() // BLOCK_ITEMS) or 1, -(-n_docs // BLOCK_DOCS) or 1
    # Longer documents need a term more often for the same value.
    damping = F.lit(25) + F.expr(f"(75 * n_terms * {n_docs}L) div {max(n_terms, 1)}L")
    # Rows of a stored table are numbered alike whenever a task is repeated.
    dealt = vectors.where(F.size("terms") > 0).select("doc_id", "terms", "counts", damping.alias("damping"), F.pmod(F.monotonically_increasing_id(), F.lit(doc_blocks)).alias("doc_block"))
    every_item_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(item_blocks - 1).cast("long"))).alias("item_block")
    dealt = dealt.select("*", every_item_block)
    own_block = weighted.withColumn("item_block", F.pmod("item", F.lit(item_blocks)))

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    # The first block alone shows which scores an item has to improve on.
    start = own_block.withColumn("doc_block", F.lit(0).cast("long")).withColumn("needed", F.lit(1).cast("long"))
    first = best(search_blocks(dealt.where("doc_block = 0"), start, k)).where(F.col("rank") == k).select("item", F.col("score").alias("needed"))
    own_block = cut_lineage(own_block.join(first, "item", "left").withColumn("needed", F.coalesce("needed", F.lit(1).cast("long"))), "needed-scores")
    everywhere = own_block.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(doc_blocks - 1).cast("long"))).alias("doc_block"))
    return best(search_blocks(dealt, everywhere, k)).select("item_id", "rank", "doc_id", "score")
