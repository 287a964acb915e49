"""Pattern matches with their places in a text, in Spark's own functions.

Spark returns the matches of a pattern but not where they lie. The texts
between them, which ``split`` gives for the same pattern, tell: a match starts
after all gaps and matches before it. Places are counted in code points.

Patterns use possessive quantifiers, which never give characters back, so a
text of any length takes time in proportion to it and no deep recursion.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start int, rank int, end int, kind string, value string, score double>"


@dataclass(frozen=True)
class SpanKind:
    """What one kind of span looks like.

    ``accept`` checks a match by its value; ``context`` is a pattern of words
    that, found shortly before the match, add ``context_score`` to ``score``.
    Matches under the threshold are dropped. ``needs`` is a string that every
    match contains: texts without it are not searched.
    """

    name: str
    pattern: str
    accept: Callable[[Column], Column] = lambda value: F.lit(True)
    score: float = 0.6
    context: str = ""
    context_score: float = 0.3
    needs: str = ""


CONTEXT_CHARS = 48
#: What stands between the entries of a list; an entry has the context of the one before it.
LIST_GAP = r"^[^\p{L}\p{N}]*+(?:(?:and|or)[^\p{L}\p{N}]++)?+$"
THRESHOLD = 0.5


def matches(text: Column, kind: SpanKind) -> Column:
    """All leftmost, non-overlapping matches; null for a text that can't have any."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(text.contains(kind.needs), found) if kind.needs else found


def placed(text: Column, found: Column, kind: SpanKind, rank: int) -> Column:
    """The accepted matches as an array of ``SPAN``. ``rank`` orders kinds that start at one place."""
    pairs = F.zip_with(F.split(text, kind.pattern, -1), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))

    def step(state: Column, pair: Column) -> Column:
        value = pair["value"]
        start = state["reached"] + F.char_length(pair["gap"])
        end = start + F.char_length(value)
        score, near = F.lit(kind.score), F.lit(False)
        if kind.context:
            before = F.lower(F.right(pair["gap"], F.lit(CONTEXT_CHARS)))
            near = before.rlike(kind.context) | (state["near"] & (F.char_length(pair["gap"]) <= CONTEXT_CHARS) & before.rlike(LIST_GAP))
            score += F.when(near, F.lit(kind.context_score)).otherwise(F.lit(0.0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), value.alias("value"), score.alias("score")
        )
        kept = value.isNotNull() & kind.accept(value) & (score >= THRESHOLD)
        spans = F.when(kept, F.concat(state["spans"], F.array(span).cast(f"array<{SPAN}>"))).otherwise(state["spans"])
        return F.struct(end.alias("reached"), near.alias("near"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("reached"), F.lit(False).alias("near"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step, lambda state: state["spans"])).otherwise(none)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
