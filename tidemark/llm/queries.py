"""The corpus operators applied to the tables of a folder.

Each function takes (spark, root), reads ``{root}/documents.parquet`` and the
tables it needs beside it, and returns one row per document unless it says
otherwise. Long results (spans, texts) are joined by digests that make two
runs easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import decontamination, fingerprints, language, lexical_search, mixing, near_duplicates, packing, personal_data, quality, repeated_lines, secret_scan, token_files
from tidemark.llm.spans import listed
from tidemark.plans.workspace import cut_lineage, new_run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A third of the documents, chosen by id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def span_report(found: DataFrame, base: dict[str, str]) -> DataFrame:
    """Counts per base kind (column name by kind), a digest of the base spans, and all spans as text."""
    of_base = F.filter("spans", lambda s: s["kind"].isin(*base))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(column) for kind, column in base.items()]
    return found.select("doc_id", *counts, F.sha2(listed(of_base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where personal data lies in each document."""
    found = personal_data.find_personal_data(table(spark, root, "documents"))
    return span_report(found, {"email": "n_email", "ip": "n_ip", "card": "n_card", "phone": "n_phone"})


def secrets_report(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials lie in each document."""
    found = secret_scan.find_secrets(table(spark, root, "documents"))
    return span_report(found, {"assign": "n_assign", "access": "n_access", "hex": "n_hex"})


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of good quality, learned from the labels that aren't held out."""
    docs = table(spark, root, "documents")
    model = quality.learn_quality(docs, table(spark, root, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the documents that aren't held out."""
    docs = table(spark, root, "documents")
    dictionaries = language.learn_dictionaries(docs.where(~held_out()))
    return language.identify_languages(docs, dictionaries).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "certain")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs in the benchmark's items."""
    found = decontamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens; one row per piece."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all token ids to files in the shared folder and describe each document as read back from them."""
    path = new_run_dir(spark, "token-ids")
    token_files.write_token_files(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    ids = F.col("ids")
    return token_files.read_token_files(spark, path).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The documents without later copies of repeated passages."""
    return repeated_lines.delete_repeated_lines(table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, on shingles of four words."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), shingle_words=4)


def fingerprint_resistance(spark: SparkSession, root: str) -> DataFrame:
    """How well each document's fingerprint tells an edited version from another document."""
    return fingerprints.edit_resistance(table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes; the sources weigh 1, 2, 3 and again from 1, in order of name."""
    sized = cut_lineage(mixing.document_sizes(table(spark, root, "documents")), "sizes")
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = sized.select("source").distinct().select("source", (F.pmod(in_order - 1, F.lit(3)) + 1).cast("double").alias("weight"))
    targets = cut_lineage(mixing.source_targets(sized, weights), "targets")
    taken = mixing.mix(sized, targets).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    of_source = targets.withColumnRenamed("source", "_source")
    known = sized.join(of_source, sized["source"].eqNullSafe(of_source["_source"])).join(taken, "doc_id", "left")
    return known.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))
