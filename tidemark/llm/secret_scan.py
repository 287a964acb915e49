"""Finding credentials in texts, also those that only their company gives away.

Assignments to password-like names, access identifiers and long hexadecimal
strings are reported as they are. A bare random-looking string is a weak
candidate: it is reported only if a complementary part, an access identifier
or an endpoint, lies within ``SCOPE_CHARS`` of it in the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import SpanKind, matches, placed
from tidemark.plans.workspace import cut_lineage

SCOPE_CHARS = 256

ASSIGNMENT = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""


def mixed_characters(value: Column) -> Column:
    """Random strings hold digits and letters of either case; words and paths rarely do."""
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


BASE_KINDS = (
    SpanKind("assign", ASSIGNMENT + "[A-Za-z0-9+/_.=-]++", lambda v: F.length(F.regexp_replace(v, "^" + ASSIGNMENT, "")) >= 12),
    SpanKind("access", "AKIA[A-Z0-9]++", lambda v: F.length(v) >= 18, needs="AKIA"),
    SpanKind("hex", "(?<![0-9a-f])[0-9a-f]{16,}+"),
)
WEAK = SpanKind("linked_secret", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}+", mixed_characters)
ENDPOINT = SpanKind("endpoint", r"""(?i)\b(?:https?|jdbc:[a-z]++|postgres|mysql|mongodb|redis|s3|amqps?)://[^\s"'<>]++""", needs="://")


def linked_candidates(scanned: DataFrame) -> DataFrame:
    """Weak candidates with a complementary part within the scope, per row key.

    An interval join on blocks of the scope's length: a block keeps only the
    first and last place of the parts in it, which is all that a candidate in
    it or beside it needs, so no pairs are listed.
    """
    width = F.lit(SCOPE_CHARS)
    both = scanned.where((F.size("weak") > 0) & (F.size("parts") > 0)).select("row_key", "weak", "parts").distinct()
    blocks = both.select("row_key", F.explode("parts").alias("part")).groupBy("row_key", F.floor(F.col("part.start") / width).alias("block"))
    blocks = blocks.agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    weak = both.select("row_key", F.explode("weak").alias("span")).withColumn("own_block", F.floor(F.col("span.start") / width))
    weak = weak.select("*", F.explode(F.array(F.col("own_block") - 1, F.col("own_block"), F.col("own_block") + 1)).alias("block"))
    near = (F.col("block") == F.col("own_block")) | (F.col("span.start") - F.col("last")).between(0, width) | (F.col("first") - F.col("span.start")).between(0, width)
    return weak.join(blocks, ["row_key", "block"]).where(near).groupBy("row_key").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every credential in each whole text.

    Returns one row per document: doc_id and spans (start, rank of the kind,
    end, kind, value, score), ordered by start, then kind; kind
    ``linked_secret`` marks weak candidates reported for their company. Places
    are code points, ends exclusive. Null and empty texts have no spans; equal
    rows give equal rows; an empty table gives none. Other columns are not read.
    """
    kinds = [*BASE_KINDS, WEAK, ENDPOINT]
    own = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.xxhash64(id_col, text_col).alias("row_key"))
    found = own.select("*", *[matches(F.col("text"), kind).alias(f"found_{i}") for i, kind in enumerate(kinds)])
    assign, access, hexes, weak, endpoint = (placed(F.col("text"), F.col(f"found_{i}"), kind, i) for i, kind in enumerate(kinds))
    placed_spans = found.select("doc_id", "row_key", F.concat(assign, access, hexes).alias("base"), access.alias("access"), weak.alias("weak"), endpoint.alias("endpoint"))
    # A candidate inside a reported span is no news.
    outside = F.filter("weak", lambda w: ~F.exists("base", lambda b: (w["start"] < b["end"]) & (b["start"] < w["end"])))
    scanned = cut_lineage(placed_spans.select("doc_id", "row_key", "base", outside.alias("weak"), F.concat("access", "endpoint").alias("parts")), "secrets")
    linked = scanned.select("doc_id", "row_key", "base").join(linked_candidates(scanned), "row_key", "left")
    return linked.select("doc_id", F.array_sort(F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.concat("base", "linked"))).alias("spans"))
