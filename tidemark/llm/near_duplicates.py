"""Groups of near-identical documents by a chosen-path similarity join.

Documents are sets of word shingles. Documents with equal sets form one class,
and only one of each class goes on. A minwise token is shared by two sets with
a probability equal to their similarity. Each tree deals the classes to nodes
by tokens of its own: two, as long as similar classes still meet in some tree.
Classes that merely have a passage in common rarely share two tokens.

The members of each node are first compared with a pivot. What that connects
needs no more work, so a connected group of any size costs time in proportion
to it. A node in which many members are left over branches by further tokens:
each member follows two of them, which similar classes rarely both differ in,
while classes that are too far apart scatter. Small nodes, and what is left of
large ones after ``LEVELS`` branchings, are compared exhaustively, by a bitmap
of each set, which bounds the similarity of two sets from above. Every link is
confirmed on the full sets.

A pair at similarity 0.8 stays together in a tree with a probability of 0.6
however often it branches. The 16 trees are independent of each other: less
than one such pair in a million is missed by all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import connected_components
from tidemark.llm.decontamination import fingerprint_bitmap, in_bitmap
from tidemark.llm.text_batches import byte_class, find_words, mixed, run_hashes, small_batches, text_pieces
from tidemark.plans.workspace import cut_lineage

IS_WORD = byte_class(b" \t\n\v\f\r", others=True)
#: Minwise tokens of a document, dealt out to the trees.
TOKENS = 32
#: Each bit of a set's bitmap tells whether the number of its shingles that fall there is odd.
BITMAP_BITS = 512
#: A node of which more than the square of this would have to be compared branches further.
SMALL_NODE = 2048
#: How often a node branches at most.
LEVELS = 4
#: Nodes are compared in blocks of about so many members, each pair of blocks on its own.
BLOCK_MEMBERS = 2048
#: Of the pairs just similar enough, at most this share is skipped for having too few tokens in common.
MISSED = 1e-6

_tokens = mixed(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64))
MULTIPLIERS, SHIFTS = _tokens[:TOKENS] | np.uint64(1), _tokens[TOKENS:]


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    for _, bounds, data in text_pieces(texts):
        words = find_words(bounds, data, IS_WORD)
        runs = run_hashes(words.hashes, shingle_words)
        for a, b in zip(words.bounds, words.bounds[1:], strict=False):
            yield np.unique(runs[a : b - shingle_words + 1]) if b - a >= shingle_words else run_hashes(words.hashes[a:b], b - a) if b > a else runs[:0]


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    lowest = np.full(TOKENS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        np.minimum(lowest, (shingles[i : i + 4096, None] * MULTIPLIERS + SHIFTS).min(axis=0), out=lowest)
    return lowest.view(np.int64)


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(BITMAP_BITS)).astype(np.int64), minlength=BITMAP_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: key, n_shingles, a digest of its set, its minwise tokens and its bitmap."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sizes, sums, folds, tokens, bitmaps = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                sums.append(np.add.reduce(shingles))
                folds.append(np.bitwise_xor.reduce(mixed(shingles)))
                tokens.append(minwise_tokens(shingles))
                bitmaps.append(parity_bitmap(shingles))
            digests = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (sums, folds)]
            lists = [pa.array(tokens, pa.list_(pa.int64())), pa.array(bitmaps, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *digests, *lists], ["key", "n_shingles", "sum", "fold", "tokens", "bitmap"])

    fields = T._parse_datatype_string("n_shingles long, sum long, fold long, tokens array<long>, bitmap array<long>").fields
    return docs.mapInArrow(sign, T.StructType([docs.schema[0], *fields]))


def tokens_per_tree(similarity_pct: int) -> int:
    """As many as leave at most ``MISSED`` of the pairs of this similarity without a common node; at least one."""
    p, n = similarity_pct / 100, 1
    while (1 - p ** (n + 1)) ** (TOKENS // (n + 1)) <= MISSED:
        n += 1
    return n


def least_shared(similarity_pct: int) -> int:
    """The number of common tokens that pairs of this similarity have, but for ``MISSED`` of them."""
    p, fewer = similarity_pct / 100, 0.0
    for n in range(TOKENS):
        fewer += comb(TOKENS, n) * p**n * (1 - p) ** (TOKENS - n)
        if fewer > MISSED:
            return n
    return TOKENS


def likely(a: Column, b: Column, similarity_pct: int) -> Column:
    """Whether two classes, given by their sketches, are worth comparing in full.

    Each bit in which the bitmaps differ stands for a shingle that only one of
    the sets has, so no similar pair is lost by them. They tell little about
    sets of thousands of shingles; for those the shared tokens are counted.
    """
    unlike = reduce(Column.__add__, [F.bit_count(F.get(a["bitmap"], F.lit(i)).bitwiseXOR(F.get(b["bitmap"], F.lit(i)))) for i in range(BITMAP_BITS // 64)])
    most = (100 - similarity_pct) * (a["n_shingles"] + b["n_shingles"])
    close = ((100 + similarity_pct) * F.abs(a["n_shingles"] - b["n_shingles"]) <= most) & ((100 + similarity_pct) * unlike <= most)
    return close & (F.size(F.filter(F.zip_with(a["tokens"], b["tokens"], lambda x, y: x == y), lambda same: same)) >= least_shared(similarity_pct))


def confirmed(pairs: DataFrame, docs: DataFrame, shingle_words: int, similarity_pct: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    pairs = cut_lineage(pairs.select("a", "b"), "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    # Texts stay where they lie: a bitmap of fixed size tells most of those that are in no pair, and only sets are moved.
    shared = docs.sparkSession.sparkContext.broadcast(fingerprint_bitmap(ids.select(F.array(F.xxhash64("id")).alias("fingerprints"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            batch = batch.filter(pa.array(in_bitmap(shared.value, batch.column(2).to_numpy().view(np.uint64))))
            packed = [s.tobytes() for s in shingle_sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                similar.append(100 * common >= similarity_pct * (len(a) + len(b) - common))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    schema = T.StructType([T.StructField("id", docs.schema[0].dataType), T.StructField("shingles", T.BinaryType())])
    likely_in_pairs = docs.select(docs[0], docs[1], F.xxhash64(docs[0]).alias("hash")).mapInArrow(sets, schema)
    found = cut_lineage(likely_in_pairs.join(ids, "id", "left_semi").dropDuplicates(["id"]), "shingles")
    both = pairs.join(found.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a").join(found.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
    return cut_lineage(both.select("a", "b", "of_a", "of_b").mapInArrow(compare, pairs.schema), "links")


def pivot_pairs(nodes: DataFrame, similarity_pct: int) -> DataFrame:
    """Each class with a pivot of every node that it is in, if the two are likely similar. Every node has a pivot of its own."""
    first = F.min_by(F.struct("id", "sketch"), F.xxhash64("node", "id"))
    pivots = nodes.groupBy("node").agg(first.alias("pivot"))
    pairs = nodes.join(pivots, "node").where((F.col("id") != F.col("pivot.id")) & likely(F.col("sketch"), F.col("pivot.sketch"), similarity_pct))
    return pairs.select(F.col("id").alias("a"), F.col("pivot.id").alias("b")).distinct()


def open_sizes(nodes: DataFrame) -> DataFrame:
    """Nodes with members that aren't connected yet: their size, their largest component and the number of members outside of it."""
    parts = nodes.groupBy("node", "component").agg(F.count("*").alias("n"))
    sizes = parts.groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest")).where("largest.n < n")
    return sizes.select("node", "n", F.col("largest.component").alias("largest"), (F.col("n") - F.col("largest.n")).alias("outside"))


def small_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes to compare: small ones as they are, large ones after branching. Columns as in ``nodes``, with n and largest."""
    found = []
    for level in range(LEVELS + 1):
        sized = cut_lineage(nodes.join(open_sizes(nodes), "node"), "open-nodes")
        large = F.col("n") * F.col("outside") > SMALL_NODE**2
        if level == LEVELS or sized.where(large).isEmpty():
            return reduce(DataFrame.union, [*found, sized.drop("outside")])
        found.append(sized.where(~large).drop("outside"))
        # All members of a node follow the same two tokens.
        tokens = [F.get("sketch.tokens", F.pmod(F.xxhash64("node", F.lit(i)), F.lit(TOKENS)).cast("int")) for i in range(2)]
        children = F.array(*[F.xxhash64("node", F.lit(i), token) for i, token in enumerate(tokens)])
        nodes = cut_lineage(sized.where(large).select(F.explode(children).alias("node"), "id", "sketch", "component"), "branches")


def pairs_between(nodes: DataFrame, components: DataFrame, similarity_pct: int) -> DataFrame:
    """All likely pairs of classes that meet in a small node and are not connected yet.

    The largest component of a node is not compared with itself, so the work
    is the number of members outside it times the number of all members.
    """
    nodes = nodes.join(components.withColumnRenamed("vertex", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    leaves = small_nodes(nodes.select("node", "id", "sketch", "component")).withColumn("blocks", F.ceil(F.col("n") / BLOCK_MEMBERS))
    # A pair that meets in several nodes is taken from the first of them.
    own_nodes = leaves.groupBy("id").agg(F.collect_set("node").alias("met"))
    leaves = cut_lineage(leaves.join(own_nodes, "id"), "leaves")
    own, every = F.pmod(F.xxhash64("id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    outside = leaves.where("component != largest").select("node", own.alias("row"), every.alias("column"), F.col("id").alias("a"), F.col("component").alias("of_a"), F.col("sketch").alias("sketch_a"), F.col("met").alias("met_a"))
    members = leaves.select("node", every.alias("row"), own.alias("column"), "largest", F.col("id").alias("b"), F.col("component").alias("of_b"), F.col("sketch").alias("sketch_b"), F.col("met").alias("met_b"))
    apart = (F.col("of_a") != F.col("of_b")) & ((F.col("of_b") == F.col("largest")) | (F.col("a") < F.col("b")))
    first = F.array_min(F.array_intersect("met_a", "met_b")) == F.col("node")
    return outside.join(members, ["node", "row", "column"]).where(apart & likely(F.col("sketch_a"), F.col("sketch_b"), similarity_pct) & first).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_pct: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-identical documents that each document belongs to.

    Two documents are linked if their sets of distinct ``shingle_words``-word
    shingles (A-Z in lower case, words between white space) have a Jaccard
    similarity of at least ``similarity_pct`` hundredths; a text with fewer
    words is one shingle. Returns one row per document: doc_id, n_shingles,
    component_id (the smallest id reachable over links) and kept (whether the
    document is the one that stands for its group). Null and empty texts and
    texts without words are linked with nothing. Different texts that share an
    id, or have none, count as documents of their own; a null id is smaller
    than others. Repeated rows give repeated rows. An empty table gives none.
    Other columns are not read.
    """
    key = F.struct(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"))
    return grouped(docs.select(key.alias("key"), F.col(text_col).alias("text")), shingle_words, similarity_pct).select(
        "key.doc_id", "n_shingles", F.col("component.doc_id").alias("component_id"), (F.col("key") == F.col("component")).alias("kept")
    )


def grouped(docs: DataFrame, shingle_words: int, similarity_pct: int) -> DataFrame:
    """key, n_shingles and component (the smallest key of the group) of each (key, text); equal keys have equal texts."""
    signed = cut_lineage(signatures(docs, shingle_words), "signatures")
    digest = ["n_shingles", "sum", "fold"]
    classes = signed.where("n_shingles > 0").groupBy(*digest).agg(F.min("key").alias("id"), F.any_value(F.struct("n_shingles", "tokens", "bitmap")).alias("sketch"))
    classes = cut_lineage(classes, "classes")
    length = tokens_per_tree(similarity_pct)
    trees = F.array(*[F.xxhash64(F.lit(first), F.slice("sketch.tokens", first + 1, length)) for first in range(0, TOKENS - length + 1, length)])
    nodes = classes.select("id", F.explode(trees).alias("node"))
    shared = nodes.groupBy("node").count().where("count > 1").select("node")
    # Only classes that share a node need their sketches.
    nodes = cut_lineage(cut_lineage(nodes.join(shared, "node"), "shared-nodes").join(classes.select("id", "sketch"), "id"), "nodes")
    links = confirmed(pivot_pairs(nodes, similarity_pct), docs, shingle_words, similarity_pct)
    further = pairs_between(nodes, connected_components(links), similarity_pct)
    links = links.union(confirmed(further, docs, shingle_words, similarity_pct))
    components = connected_components(links).withColumnRenamed("vertex", "id")
    of_class = classes.join(components, "id", "left").select(*digest, F.coalesce("component", "id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("key"))
    return signed.select("key", *digest).join(of_class, digest, "left").select("key", "n_shingles", own.alias("component"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, without near copies of others: of each group the one with the smallest id stays.

    Of equal rows without words one stays as well.
    """
    key = F.struct(docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_hash"))
    keys = cut_lineage(grouped(docs.select(key.alias("key"), docs[text_col].alias("text")), 5, 80), "groups")
    counts = keys.groupBy("key").agg(F.any_value(F.col("key") != F.col("component")).alias("copy"), F.count("*").alias("n"))
    # Most rows neither go nor repeat, so they stay where they are.
    special = cut_lineage(counts.where("copy OR n > 1"), "copies")
    unique = docs.join(special, key == special["key"], "left_anti")
    repeated = docs.withColumn("_key", key).join(special.where("NOT copy").select(F.col("key").alias("_key")), "_key", "left_semi").dropDuplicates(["_key"])
    return unique.union(repeated.select(*docs.columns))
