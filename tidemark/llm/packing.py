"""Packing documents into fixed-length token sequences.

Documents are tokenized where they lie. Only a count for each possible length
reaches the driver, never more than ``capacity`` numbers, and the packing is
planned on those counts: a plan for a billion documents costs as much as one
for a thousand. First, sets of lengths that provably dominate every
alternative (the reduction of Martello and Toth) are fixed for as many
sequences as the counts allow. What is left is packed both by best-fit
decreasing and by filling each sequence as far as it goes; the shorter plan counts.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.text_batches import small_batches
from tidemark.llm.tokenizing import share_tokenizer, task_encoder
from tidemark.plans.workspace import cut_lineage


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """A document longer than a sequence is cut into full sequences, of which the first may be shorter."""
    first = n_tokens % capacity or capacity
    return [first] + [capacity] * ((n_tokens - first) // capacity)


def dominating_partner(length: int, capacity: int, counts: Counter) -> int | None:
    """The length that shares a sequence with ``length`` in some best packing; 0 for none, None if that isn't certain.

    A single partner dominates all other ways to fill the gap if it fills it
    exactly, or if no three documents fit there and no two are longer together.
    """
    gap = capacity - length
    left = sorted(k for k, n in counts.items() if n - (k == length) > 0 and k <= gap)
    if not left:
        return 0
    if left[-1] == gap:
        return gap
    shortest = [k for k in left[:3] for _ in range(min(3, counts[k] - (k == length)))][:3]
    if len(shortest) == 3 and sum(shortest) <= gap:
        return None
    low, high, best = 0, len(left) - 1, 0
    while low <= high:
        pair = left[low] + left[high]
        if pair > gap:
            high -= 1
        else:
            if low != high or counts[left[low]] - (left[low] == length) > 1:
                best = max(best, pair)
            low += 1
    return left[-1] if left[-1] >= best else None


def best_fit(length: int, capacity: int, counts: Counter) -> Counter:
    """Fill a sequence that holds ``length`` with the longest documents that still fit."""
    chosen, gap = Counter({length: 1}), capacity - length
    for k in sorted((k for k in counts if k <= gap), reverse=True):
        if n := min(gap // k, counts[k] - chosen[k]):
            chosen[k] += n
            gap -= n * k
    return chosen


def fullest(length: int, capacity: int, counts: Counter) -> Counter:
    """Fill a sequence that holds ``length`` as far as any choice of documents can."""
    gap, sums, steps = capacity - length, 1, []  # bit n of sums: some documents have n tokens together
    for k in sorted((k for k in counts if k <= gap), reverse=True):
        n, part = min(gap // k, counts[k] - (k == length)), 1
        while n > 0:
            part = min(part, n)
            steps.append((k, part, sums))
            sums |= (sums << k * part) & ((1 << gap + 1) - 1)
            n, part = n - part, 2 * part
        if sums >> gap:
            break
    chosen, total = Counter({length: 1}), sums.bit_length() - 1
    for k, part, before in reversed(steps):
        if not before >> total & 1:
            chosen[k] += part
            total -= k * part
    return chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Contents of the sequences as (count of each length, number of such sequences): the shorter plan of two ways to fill them."""
    return min((plan_by(fill, histogram, capacity) for fill in (best_fit, fullest)), key=lambda plan: sum(times for _, times in plan))


def plan_by(fill: Callable[[int, int, Counter], Counter], histogram: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Fix the sequences that are certain, then ``fill`` one after another."""
    counts, plan = Counter({k: n for k, n in histogram.items() if n > 0}), []

    def fix(chosen: Counter) -> None:
        times = min(counts[k] // n for k, n in chosen.items())
        plan.append((chosen, times))
        for k, n in chosen.items():
            counts[k] -= n * times
            if not counts[k]:
                del counts[k]

    for length in sorted(counts, reverse=True):
        while counts[length] and (partner := dominating_partner(length, capacity, counts)) is not None:
            fix(Counter([length, partner] if partner else [length]))
    while counts:
        fix(fill(max(counts), capacity, counts))
    return plan


def plan_slots(plan: list[tuple[Counter, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, rank after the last, first sequence, pieces per sequence, offset)."""
    slots, placed, sequence = [], Counter(), 0
    for chosen, times in plan:
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            slots.append((length, placed[length], placed[length] + n * times, sequence, n, offset))
            placed[length] += n * times
            offset += n * length
        sequence += times
    return slots


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """One row per piece, numbered among the pieces of its length within its task."""
    name = share_tokenizer(docs.sparkSession, tokenizer_path)
    end = end_id.to_bytes(4, "little")
    fields = [
        docs.select(F.col(id_col).alias("doc_id")).schema[0],
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("task", T.IntegerType()),
        T.StructField("rank_in_task", T.LongType()),
    ] + [T.StructField("ids", T.BinaryType())] * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), Counter()
        with task_encoder(name) as encoder:
            for batch in small_batches(batches):
                rows, columns = [], [[] for _ in range(6 + with_ids)]
                for row, ids in enumerate(encoder.encode([text or "" for text in batch.column(1).to_pylist()])):
                    ids, start = ids + end, 0
                    for piece, length in enumerate(piece_lengths(len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + length)]
                        rows.append(row)
                        values = (piece, start, length, zlib.crc32(own), task, seen[length], own)
                        for column, value in zip(columns, values, strict=False):
                            column.append(value)
                        seen[length] += 1
                        start += length
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()), strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *arrays], [f.name for f in fields])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, T.StructType(fields))


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False
) -> DataFrame:
    """Pack every document, with ``end_id`` after it, into as few sequences of ``capacity`` tokens as it can.

    Returns one row per piece: doc_id, piece (from 0), start (ids of its
    document before it), length, ids_crc32, sequence_id and offset (its place),
    and with ``with_ids`` the piece's ids as little-endian 32-bit integers.
    Only documents longer than a sequence are cut. Null and empty texts hold
    the end id alone; rows that share an id are packed each on its own; an
    empty table gives no rows. Other columns are not read.
    """
    spark = docs.sparkSession
    pieces = cut_lineage(tokenized_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col, with_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan_slots(plan_sequences(histogram, capacity)),
        "length long, first_rank long, end_rank long, first_sequence long, each long, first_offset long",
    )
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks_before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks_before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("rank_in_task"))
    # The slots are bounded by the number of possible lengths, not by the data.
    placed = ranked.join(F.broadcast(slots), "length").where("rank >= first_rank AND rank < end_rank")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        F.expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
        *["ids"] * with_ids,
    )
