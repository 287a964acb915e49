"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pack.

``run(spark, root)`` reads ``{root}/documents.parquet`` and applies ``STAGES``
in order. Each stage takes (spark, docs, root), works on all documents that the
stage before it kept, and returns them with the same columns; the last one
returns where each document's tokens lie in the training sequences. Results
between stages are written to the shared folder and read again, so a lost
executor costs no more than a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, near_duplicates, packing, quality, queries, repeated_lines
from tidemark.plans.workspace import cut_lineage


def quality_filter(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = queries.table(spark, root, "labels").where(~queries.held_out())
    return quality.keep_good(docs, quality.learn_quality(docs, labels))


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of passages that repeat line for line."""
    return repeated_lines.delete_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_contaminated(docs, queries.table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_filter", quality_filter),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = queries.table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, root), name.replace("_", "-"))
    return STAGES[-1][1](spark, docs, root)
