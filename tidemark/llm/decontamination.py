"""Finding passages of benchmark items in training documents, by winnowing.

Of the hashes of consecutive short word runs, each text keeps the smallest in
every sliding window. Two texts that share a run of ``WINDOW_WORDS`` words
share all hashes of one such window, so they keep the same smallest one: no
shared run is missed. The kept fingerprints of the documents are matched with
those of the items, and each match is extended to the full windows around it,
which are then compared word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_batches import Words, byte_class, find_words, run_hashes, text_pieces
from tidemark.plans.workspace import cut_lineage

#: Consecutive words that count as contamination.
WINDOW_WORDS = 13
#: Words of a fingerprint; a window of 13 words holds 9 of them.
RUN_WORDS = 5
RUNS = WINDOW_WORDS - RUN_WORDS + 1
#: The fingerprints' bitmap has this many 64-bit slots (2 MB), however many items there are.
BITMAP_SLOTS = 1 << 18

IS_WORD = byte_class(bytes(range(ord("a"), ord("z") + 1)) + b"0123456789" + bytes(range(128, 256)))


def sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The reduction of each ``width`` consecutive values."""
    n = len(values) - width + 1
    out = values[:n].copy()
    for i in range(1, width):
        reduce(out, values[i : i + n], out=out)
    return out


def winnowed(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs kept from all rows. Equal smallest hashes in a window are all kept."""
    runs = run_hashes(words.hashes, RUN_WORDS)
    if len(runs) < RUNS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = sliding(np.minimum, runs, RUNS)
    smallest[np.arange(len(smallest)) + WINDOW_WORDS > words.row_ends()[: len(smallest)]] = 0  # windows across rows
    edge = np.zeros(RUNS - 1, np.uint64)
    kept = np.flatnonzero(sliding(np.maximum, np.concatenate([edge, smallest, edge]), RUNS) == runs)
    return kept, runs[kept]


def short_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all runs of ``length`` words: an item with fewer words than a window is compared whole."""
    runs = run_hashes(words.hashes, length)
    first = np.flatnonzero(np.arange(len(runs)) + length <= words.row_ends()[: len(runs)])
    return first, runs[first]


def window_text(words: Words, first: int, length: int) -> str:
    data = words.data
    return b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[first : first + length], words.ends[first : first + length], strict=True)).decode()


def item_windows(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All windows of the items (item_id, words, n) with the fingerprints that lead to them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, bounds, data in text_pieces(batch.column(1)):
                words = find_words(bounds, data, IS_WORD)
                kept, hashes = winnowed(words)
                rows, texts, lengths, prints = [], [], [], []
                for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)):
                    n = min(b - a, WINDOW_WORDS)
                    own = hashes[(kept >= a) & (kept < b)] if n == WINDOW_WORDS else run_hashes(words.hashes[a:b], n) if n else []
                    for first in range(a, b - n + 1 if n else a):
                        rows.append(first_row + row)
                        texts.append(window_text(words, first, n))
                        lengths.append(n)
                        prints.append(own.view(np.int64).tolist() if first == a else [])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(texts, pa.string()), pa.array(lengths, pa.int32()), pa.array(prints, pa.list_(pa.int64()))],
                    ["item_id", "words", "n", "fingerprints"],
                )

    schema = T.StructType([items.select(F.col(id_col).alias("item_id")).schema[0], *T._parse_datatype_string("words string, n int, fingerprints array<long>").fields])
    return items.select(F.col(id_col), F.col(text_col)).mapInArrow(find, schema)


def fingerprint_bitmap(windows: DataFrame) -> np.ndarray:
    """The items' fingerprints as a bitmap of fixed size, for a first match inside the tasks."""
    bits = windows.select(F.explode("fingerprints").alias("h")).select(
        F.expr(f"h & {BITMAP_SLOTS - 1}").alias("slot"), F.expr("shiftleft(1L, CAST(shiftrightunsigned(h, 58) AS INT))").alias("bit")
    )
    bitmap = np.zeros(BITMAP_SLOTS, np.uint64)
    for row in bits.groupBy("slot").agg(F.bit_or("bit").alias("bits")).collect():
        bitmap[row["slot"]] = row["bits"] & 0xFFFFFFFFFFFFFFFF
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[hashes & np.uint64(BITMAP_SLOTS - 1)] >> (hashes >> np.uint64(58))) & np.uint64(1) == 1


def document_windows(docs: DataFrame, bitmap: np.ndarray, short_lengths: list[int], id_col: str, text_col: str) -> DataFrame:
    """One row per document: its number of words, and the windows that hold a fingerprint of some item."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def match(words: Words) -> Iterator[tuple[np.ndarray, int]]:
        kept, hashes = winnowed(words)
        kept = kept[in_bitmap(shared.value, hashes)]
        if len(kept):
            ends = words.row_ends()
            row_firsts = np.repeat(words.bounds[:-1], np.diff(words.bounds))
            around = kept[:, None] - np.arange(RUNS)
            around = around[(around >= row_firsts[kept][:, None]) & (around + WINDOW_WORDS <= ends[kept][:, None])]
            yield np.unique(around), WINDOW_WORDS
        for length in short_lengths:
            first, hashes = short_runs(words, length)
            yield first[in_bitmap(shared.value, hashes)], length

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], [[] for _ in range(batch.num_rows)]
            for first_row, bounds, data in text_pieces(batch.column(1)):
                words = find_words(bounds, data, IS_WORD)
                counts.append(np.diff(words.bounds))
                for firsts, length in match(words):
                    rows = np.searchsorted(words.bounds, firsts, "right") - 1
                    for row, first in zip(rows.tolist(), firsts.tolist(), strict=True):
                        found[first_row + row].append((first - int(words.bounds[row]), length, window_text(words, first, length)))
            ends = np.cumsum([0, *map(len, found)])
            flat = [window for own in found for window in own]
            structs = pa.StructArray.from_arrays(
                [pa.array([w[i] for w in flat], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.string()))], ["first", "n", "words"]
            )
            n_words = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), n_words, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)], ["doc_id", "row_key", "n_words", "windows"]
            )

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col), F.xxhash64(id_col, text_col).alias("row_key"))
    fields = T._parse_datatype_string("row_key long, n_words long, windows array<struct<first int, n int, words string>>").fields
    return own.mapInArrow(find, T.StructType([own.schema[0], *fields]))


def find_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """How much of each document occurs in benchmark items.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. A document word is hit if it lies in 13 consecutive words that
    an item also has, or in a whole item of fewer words. Returns one row per
    document: doc_id, n_words, n_hit and item_ids (the items found, as sorted
    strings). Null and empty texts have no words and no hits, nor do items
    without words. Equal rows get equal results, each its own row; an empty
    table of items gives zero hits. Other columns are not read.
    """
    windows = cut_lineage(item_windows(items, item_id_col, item_text_col), "item-windows")
    short = [r["n"] for r in windows.where(F.col("n") < WINDOW_WORDS).select("n").distinct().collect()]
    found = cut_lineage(document_windows(docs, fingerprint_bitmap(windows), short, id_col, text_col), "document-windows")
    per_row = found.where(F.size("windows") > 0).select("row_key", F.inline("windows"))
    hits = per_row.join(windows.select("item_id", "words", "n").distinct(), ["words", "n"])
    by_row = hits.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("first", (F.col("first") + F.col("n")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
    )
    # Windows overlap: each adds only the words beyond the furthest end so far.
    covered = F.expr(
        """aggregate(spans, struct(0L AS hit, 0 AS reach),
             (a, s) -> struct(a.hit + greatest(0, s.end - greatest(s.first, a.reach)) AS hit, greatest(a.reach, s.end) AS reach),
             a -> a.hit)"""
    )
    by_row = by_row.select("row_key", covered.alias("n_hit"), "item_ids")
    return found.select("doc_id", "row_key", "n_words").join(by_row, "row_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def is_contaminated() -> F.Column:
    """At least a twentieth of the document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, of which less than a twentieth occurs in benchmark items.

    Rows that share an id, or have none, are judged each on its own.
    """
    row_key = F.xxhash64(docs[id_col], docs[text_col])
    keyed = docs.select(row_key.alias("row_key"), docs[text_col].alias("text"))
    bad = find_contamination(keyed, items, "row_key", "text").where(is_contaminated()).select(F.col("doc_id").alias("contaminated_key")).distinct()
    # As a table its size is known: a short list then goes to the documents, and not they to it.
    bad = cut_lineage(bad, "contaminated")
    return docs.join(bad, row_key == bad["contaminated_key"], "left_anti")
