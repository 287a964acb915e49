"""Grouping spelling variants of words.

The vocabulary is a finite-state acceptor: an automaton whose paths spell the
words, in which equal sets of endings are one state. Composed with a transducer
that changes one letter, and with the acceptor again, it yields exactly the
pairs of words that are one edit apart, without comparing other pairs.

Two such words agree in the first half or in the second half of their letters.
So the words are dealt out by either half, and each task starts the composition
in the states which that half leads to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.workspace import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
#: Words that one acceptor holds; of more that share a half, each pair of blocks is composed on its own.
BLOCK_WORDS = 4096
#: A form must be so many times as frequent as its variant.
TIMES_MORE = 5


def lower_ascii(word: str) -> str:
    return word.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """word and n: runs of Latin letters with A-Z in lower case, and how often all texts have them."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch.column(0):
                found.update(run.findall(text.as_py() or ""))
            counts: Counter[str] = Counter()
            for word, n in found.items():
                counts[lower_ascii(word)] += n
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    partial = docs.select(text_col).mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class State(NamedTuple):
    final: bool
    size: int  #: words that can be spelled from here
    edges: dict[str, tuple[int, int]]  #: by letter: the next state, and the number of words that come before those by way of it


class Acceptor:
    """A minimal automaton of sorted lists of words. A path's numbers add up to the word's place in its list."""

    def __init__(self) -> None:
        self.states: list[State] = []
        self.known: dict[tuple, int] = {}

    def state(self, final: bool, edges: dict[str, int]) -> int:
        key = (final, *edges.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            before, numbered = int(final), {}
            for letter, state in edges.items():
                numbered[letter] = state, before
                before += self.states[state].size
            self.states.append(State(final, before, numbered))
        return self.known[key]

    def accept(self, words: list[str]) -> int:
        """The initial state of a sorted list of distinct words, none of them empty."""
        path, last = [[False, {}]], ""
        for word in [*words, ""]:
            shared = len(commonprefix([last, word]))
            while len(path) > shared + 1:
                final, edges = path.pop()
                path[-1][1][last[len(path) - 1]] = self.state(final, edges)
            path += [[False, {}] for _ in word[shared:]]
            path[-1][0] |= word != ""
            last = word
        return self.state(*path[0])

    def one_edit_apart(self, left: int, right: int) -> Iterator[tuple[int, int]]:
        """Places of all pairs, one word from each initial state, that one inserted, deleted or replaced letter tells apart.

        The edit is always made where the two words first differ, so each pair
        comes once. ``barred`` is a letter that would continue what they share.
        """
        stack = [(left, right, 0, 0, False, "")]
        while stack:
            p, q, i, j, edited, barred = stack.pop()
            a, b = self.states[p], self.states[q]
            if edited and p == q and not barred:
                yield from ((i + n, j + n) for n in range(a.size))
                continue
            if edited and a.final and b.final:
                yield i, j
            for letter in a.edges.keys() & b.edges.keys():
                if letter != barred:
                    (p2, m), (q2, n) = a.edges[letter], b.edges[letter]
                    stack.append((p2, q2, i + m, j + n, edited, ""))
            if not edited:
                for x, (p2, m) in a.edges.items():
                    stack.append((p2, q, i + m, j, True, x))
                    stack += [(p2, q2, i + m, j + n, True, "") for y, (q2, n) in b.edges.items() if x != y]
                stack += [(p, q2, i, j + n, True, y) for y, (q2, n) in b.edges.items()]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that are one edit apart, in both directions: word, near and near_n."""
    # A pair whose shorter word has ``letters`` letters shares the first or the last half of so many.
    length = F.length("word")
    ways = [F.struct(letters.alias("letters"), F.lit(backwards).alias("backwards")) for letters in (length, length - 1) for backwards in (False, True)]
    keyed = words.select("word", "n", F.inline(F.array(*ways)))
    spelled = F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
    half = F.floor(F.col("letters") / 2).cast("int")
    keyed = keyed.withColumn("half", F.substring(spelled, F.lit(1), half)).withColumn("rest", F.substring(spelled, half + 1, length))
    key = ["half", "letters", "backwards"]
    sizes = keyed.groupBy(*key).count().where("count > 1").select(*key, F.ceil(F.col("count") / BLOCK_WORDS).alias("blocks"))
    own, other = F.pmod(F.xxhash64("word"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = keyed.join(sizes, key).select(*key, "word", "n", "rest", own.alias("own"), other.alias("other"))
    dealt = dealt.select(*key, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), (F.col("own") > F.col("other")).alias("second"), "rest", "word", "n")
    key += ["a", "b"]

    def compose(key: tuple, rows: list[tuple]) -> Iterator[tuple[str, str, int]]:
        half, letters, backwards, a, b = key
        acceptor, blocks = Acceptor(), [[r for r in rows if not r[0]], [r for r in rows if r[0]]]
        if a == b:
            blocks[1] = blocks[0]
        states = [acceptor.accept([r[1] for r in block]) for block in blocks]
        for i, j in acceptor.one_edit_apart(*states):
            (_, _, v, v_n), (_, _, w, w_n) = blocks[0][i], blocks[1][j]
            # Pairs of longer words, and those that the first half has found, belong elsewhere.
            if min(len(v), len(w)) == letters and not (backwards and v[: len(half)] == w[: len(half)]):
                yield v, w, w_n
                if a != b:
                    yield w, v, v_n

    def batch(pairs: list[tuple[str, str, int]]) -> pa.RecordBatch:
        words, near, counts = zip(*pairs, strict=True) if pairs else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(near, pa.string()), pa.array(counts, pa.int64())], ["word", "near", "near_n"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(9)), strict=True))
        pairs = []
        for key, group in groupby(rows, key=lambda row: row[:5]):
            for pair in compose(key, [row[5:] for row in group]):
                pairs.append(pair)
                if len(pairs) == 1 << 16:
                    yield batch(pairs)
                    pairs = []
        yield batch(pairs)

    return dealt.repartition(*key).sortWithinPartitions(*key, "second", "rest").mapInArrow(find, "word string, near string, near_n long")


def with_roots(forms: DataFrame) -> DataFrame:
    """word and root: where the forms lead from each word that has one. Each round doubles the steps taken."""
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is likely a variant of.

    Returns word, n, n_near (words one edit apart), form (the most frequent of
    those, the first in code-point order among equals, if it is at least
    ``TIMES_MORE`` times as frequent as the word; else null), form_n and root
    (where the forms lead; the word itself if it has none). Null and empty
    texts have no words; repeated rows count again. Other columns are not read.
    """
    words = cut_lineage(count_words(docs, text_col, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = -F.col("best.fewer") >= TIMES_MORE * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.fewer")).alias("form_n")
    )
    forms = cut_lineage(forms, "forms")
    return forms.join(with_roots(forms), "word", "left").withColumn("root", F.coalesce("root", "word"))
