"""Token ids of a corpus in compact files that can be read from any place.

Each task writes the ids of a range of documents in chunks of whole
documents. Within a chunk, fixed-size blocks of ids are transposed into byte
planes: all first bytes, then all second bytes, and so on. Each plane is
compressed on its own; the high bytes of ids repeat, so they almost vanish.

The chunks are rows of a Parquet table, which every store that Spark reaches
can hold. Its columns without the planes are the chunk index: shard, chunk,
place in the shard, and the documents with their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tokenizing import share_tokenizer, task_encoder

BLOCK_IDS = 1 << 16
ID_BYTES = 4
CHUNKS = "shard int, chunk int, start long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


def to_planes(ids: bytes, level: int = 3) -> list[bytes]:
    """Compressed byte planes of little-endian 32-bit ids, block after block."""
    compress, values = zstandard.ZstdCompressor(level=level).compress, np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
    return [compress(values[i : i + BLOCK_IDS, plane].tobytes()) for i in range(0, len(values), BLOCK_IDS) for plane in range(ID_BYTES)]


def from_planes(planes: list[bytes]) -> bytes:
    decompress = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(decompress(p), np.uint8) for p in planes[i : i + ID_BYTES]], axis=1) for i in range(0, len(planes), ID_BYTES)]
    return b"".join(block.tobytes() for block in blocks)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, with ``end_id`` after it, and store the ids in ascending order of the integer ``id_col``.

    Null ids come first; rows that share an id are kept, ordered by text. Null
    and empty texts hold the end id alone. An empty table gives an empty store.
    Other columns are not read.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(ID_BYTES, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        chunk = start = n_ids = 0
        doc_ids, parts = [], []

        def row() -> pa.RecordBatch:
            lengths = [len(p) // ID_BYTES for p in parts]
            values = (shard, chunk, start, n_ids, doc_ids, lengths, to_planes(b"".join(parts)))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()))
            names = ("shard", "chunk", "start", "n_ids", "doc_ids", "lengths", "planes")
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

        with task_encoder(name) as encoder:
            for batch in batches:
                texts = [text or "" for text in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                    doc_ids.append(doc_id)
                    parts.append(ids + end)
                    n_ids += len(ids) // ID_BYTES + 1
                    if n_ids >= 4 * BLOCK_IDS:
                        yield row()
                        chunk, start, n_ids, doc_ids, parts = chunk + 1, start + n_ids, 0, [], []
        if parts:
            yield row()

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it) and ids (little-endian 32-bit integers)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    # One row per shard, read from the chunk index alone.
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("in_shard"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("in_shard").over(earlier), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = from_planes(row["planes"]), np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                own = [ids[ID_BYTES * a : ID_BYTES * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                columns = [pa.array([row["shard"]] * len(own), pa.int32()), pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "place", "ids"])

    docs = chunks.select("shard", "start", "doc_ids", "lengths", "planes").mapInArrow(decode, "shard int, doc_id long, place long, ids binary")
    return docs.join(F.broadcast(shards), "shard").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "ids")
