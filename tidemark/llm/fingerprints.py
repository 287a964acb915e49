"""Document fingerprints that survive insertions, by content-defined chunking.

A gear hash of the last 32 bytes decides where a chunk ends, so an edit moves
only the borders near it and all other chunks keep their digests. Borders are
normalised: the condition is strict up to the wanted chunk length and lenient
after it, which keeps lengths close together. A fingerprint is the set of
distinct chunk digests with their lengths; how much of one text another
contains is the share of its length in common chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.text_batches import PIECE_BYTES, mixed, span_hashes, text_pieces

LEAST_BYTES, WANTED_BYTES, MOST_BYTES = 8, 32, 128
STRICT, LENIENT = np.uint32(0x3F << 26), np.uint32(0xF << 28)
GEAR = (mixed(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)

Fingerprint = dict[int, int]  #: chunk digest to length in bytes


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash of the 32 bytes up to it: each older byte counts shifted by one more bit."""
    hashes = GEAR[data]
    for width in (1, 2, 4, 8, 16):
        shifted = hashes[:-width] << np.uint32(width)
        hashes[width:] += shifted
    return hashes


def next_places(marked: np.ndarray) -> np.ndarray:
    """For each position, the first marked one from there on; the length if there is none."""
    places = np.where(marked, np.arange(len(marked)), len(marked))
    return np.append(np.minimum.accumulate(places[::-1])[::-1], len(marked))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """For each position, where a chunk that starts there ends, were the data endless."""
    hashes, n = gear_hashes(data), len(data)
    strict, lenient = next_places(hashes & STRICT == 0), next_places(hashes & LENIENT == 0)
    starts = np.arange(n)
    early = strict[np.minimum(starts + LEAST_BYTES - 1, n)]
    late = lenient[np.minimum(starts + WANTED_BYTES - 1, n)]
    return np.minimum(np.where(early < starts + WANTED_BYTES - 1, early, late) + 1, starts + MOST_BYTES)


def fingerprints(texts: list[str]) -> Iterator[Fingerprint]:
    """The fingerprint of each text. The hash forgets what lies before a text after 32 bytes, so each text is led by as many zero bytes."""
    lead = "\0" * 32
    for _, bounds, data in text_pieces(pa.array([lead + text for text in texts], pa.string())):
        ends, starts, counts = chunk_ends(data), [], []
        jump = memoryview(ends)
        limits = []
        for at, end in zip((bounds[:-1] + len(lead)).tolist(), bounds[1:].tolist(), strict=True):
            n = len(starts)
            while at < end:
                starts.append(at)
                at = jump[at]
            counts.append(len(starts) - n)
            limits += starts[n + 1 :] + [end] * (counts[-1] > 0)
        starts, limits = np.array(starts, np.int64), np.array(limits, np.int64)
        digests, lengths, first = (span_hashes(data, starts, limits) >> np.uint64(32)).tolist(), (limits - starts).tolist(), 0
        for count in counts:
            yield dict(zip(digests[first : first + count], lengths[first : first + count], strict=True))
            first += count


def containment(a: Fingerprint, b: Fingerprint) -> float:
    """The share of ``a``'s length that lies in chunks of ``b``; two empty fingerprints are alike."""
    return sum(a[k] for k in a.keys() & b.keys()) / sum(a.values()) if a else float(not b)


def written(fingerprint: Fingerprint) -> str:
    """digest:length of each chunk, in hexadecimal and sorted."""
    return ",".join(f"{k:08x}:{n:x}" for k, n in sorted(fingerprint.items()))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_chars (code points) and the fingerprint of each whole text.

    Equal texts have equal fingerprints; null and empty ones an empty string.
    Repeated rows give repeated rows, an empty table none. Other columns are
    not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            columns = pa.array(map(len, texts), pa.int64()), pa.array(map(written, fingerprints(texts)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_chars", "fingerprint"])

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
    return own.mapInArrow(find, T.StructType([own.schema[0], *T._parse_datatype_string("n_chars long, fingerprint string").fields]))


def in_descending_order(docs: DataFrame) -> DataFrame:
    """Deal (doc_id, text) out in ranges of descending ids, each followed by a copy of the document after it.

    After the last document comes the first one again. The ranges are cut at
    quantiles of the ids; one row per range tells where its first document is
    also needed.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / (8 * partitions) for i in range(1, 8 * partitions)]
    borders = docs.select(F.percentile_approx("doc_id", cuts, 100 * partitions)).first()[0] or []
    splits = [-float("inf"), *sorted(set(map(float, borders or [0]))), float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    dealt = bucketizer.transform(docs.withColumn("place", F.col("doc_id").cast("double"))).drop("place")
    ranges = dealt.groupBy("range").agg(F.max("doc_id").alias("first_id"))
    in_order = Window.orderBy("range")
    ranges = ranges.select("first_id", F.coalesce(F.lead("range").over(in_order), F.first("range").over(in_order)).alias("also_in"))
    # At most eight rows per shuffle partition.
    copies = docs.join(F.broadcast(ranges), docs["doc_id"].eqNullSafe(ranges["first_id"])).select("doc_id", "text", F.col("also_in").alias("range"), F.lit(True).alias("copy"))
    every = dealt.select("doc_id", "text", "range", F.lit(False).alias("copy")).union(copies)
    return every.repartition(partitions, "range").sortWithinPartitions("range", "copy", F.desc("doc_id"), "text")


def edit_resistance(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well the fingerprint of each document tells an edited version from another document.

    The edit replaces the last third of the text by as much of the beginning of
    the next document, in descending order of the numeric id. Returns doc_id,
    n_chars (code points), edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next: how much of the document its edited version and
    the next document contain, from 0 to 1. Null texts count as empty; rows
    that share an id are ordered by text and null ids come first; an empty
    table gives no rows. Other columns are not read.
    """

    def compared(rows: list[tuple[object, str, bool]]) -> pa.RecordBatch:
        """Each row but the last against the one after it."""
        texts = [text for _, text, _ in rows]
        edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:], strict=False)]
        prints, changed = list(fingerprints(texts)), list(fingerprints(edited))
        out = [
            (rows[i][0], len(texts[i]), sha256(edited[i].encode()).hexdigest(), written(prints[i]), written(changed[i]), containment(prints[i], changed[i]), containment(prints[i], prints[i + 1]))
            for i in range(len(rows) - 1)
            if not rows[i][2]
        ]
        columns = list(zip(*out, strict=True)) or [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for batch in batches:
            for doc_id, text, copy in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3)), strict=True):
                rows.append((doc_id, text or "", copy))
                chars += len(text or "")
                if chars > PIECE_BYTES:
                    yield compared(rows)
                    rows, chars = rows[-1:], 0
        if rows:
            yield compared(rows)

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    more = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    schema = T.StructType([own.schema[0], *T._parse_datatype_string(more).fields])
    types = [to_arrow_type(f.dataType) for f in schema]
    return in_descending_order(own).select("doc_id", "text", "range", "copy").mapInArrow(compare, schema)
