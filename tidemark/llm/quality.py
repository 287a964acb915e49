"""A quality classifier: support vectors on Naive Bayes features.

A text is the set of its n-grams, of words and of word shapes (capitals,
punctuation, digits, length, repetition of the word before). Each n-gram is
scaled by the logarithm of how much more often good texts have it than bad
ones, and a linear model with hinge loss is fitted to these features by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.samples import sample_per_label
from tidemark.llm.text_batches import byte_class, find_words, mixed, run_hashes, small_batches, text_pieces

#: Features are hashed to so many numbers; the model takes 2 MB.
FEATURES = 1 << 18
#: Labelled texts per class that the model is fitted to.
SAMPLE_DOCS = 2000
EPOCHS = 10
COST = 1.0
#: How steeply the score follows the distance from the separating plane.
STEEPNESS = 4.0

IS_WORD = byte_class(b" \t\n\v\f\r", others=True)
UPPER = byte_class(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGIT = byte_class(b"0123456789")
MARK = byte_class(bytes(b for b in range(33, 127) if not chr(b).isalnum()))


class Model(NamedTuple):
    ratios: np.ndarray  #: log-count ratio of each feature
    weights: np.ndarray
    bias: float


def indicators(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of rows, and the row and number of each distinct feature, piece by piece."""
    for _, bounds, data in text_pieces(texts):
        words = find_words(bounds, data, IS_WORD)
        n = len(words.starts)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))

        def count(table: np.ndarray, data: np.ndarray = data, words=words) -> np.ndarray:
            sums = np.append(0, np.cumsum(table[data]))
            return sums[words.ends] - sums[words.starts]

        length = words.ends - words.starts
        again = np.append(False, words.hashes[1:] == words.hashes[:-1])[:n]
        shape = np.minimum(count(UPPER), 3) + 4 * np.minimum(count(MARK), 3) + 16 * (count(DIGIT) > 0) + 32 * np.minimum(length // 4, 7) + 256 * again
        shapes = mixed(shape.astype(np.uint64) + np.uint64(1))
        grams = [words.hashes, shapes, run_hashes(words.hashes, 2), run_hashes(shapes, 2), run_hashes(shapes, 3)]
        found = []
        for extra, gram in zip((0, 0, 1, 1, 2), grams, strict=True):
            inside = rows[: len(gram)] == rows[extra : extra + len(gram)]
            found.append(rows[: len(gram)][inside] * FEATURES + (gram[inside] % np.uint64(FEATURES)).astype(np.int64))
        found = np.unique(np.concatenate(found))
        yield len(bounds) - 1, found // FEATURES, found % FEATURES


def margins(model: Model, texts: pa.Array) -> np.ndarray:
    """Distance of each text from the separating plane; texts are scaled to length one."""
    out = [np.empty(0)]
    for n, rows, features in indicators(texts):
        values = model.ratios[features]
        norms = np.sqrt(np.bincount(rows, values**2, n))
        out.append(np.bincount(rows, values * model.weights[features], n) / np.maximum(norms, 1e-9) + model.bias)
    return np.concatenate(out)


def score_of(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-STEEPNESS * margins))


def fit(texts: pa.Array, good: np.ndarray) -> Model:
    """Fit the model to labelled texts. Without texts of both classes it gives the class there is, or 1."""
    docs = []
    for n, rows, features in indicators(texts):
        docs += np.split(features, np.searchsorted(rows, np.arange(1, n)))
    if good.all() or not good.any():
        return Model(np.zeros(FEATURES), np.zeros(FEATURES), 1.0 if good.all() else -1.0)
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for features, label in zip(docs, good, strict=True):
        counts[int(label)][features] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = np.zeros(FEATURES), 0.0
    values = [ratios[features] / max(np.linalg.norm(ratios[features]), 1e-9) for features in docs]
    signs, alphas, order = np.where(good, 1.0, -1.0), np.zeros(len(docs)), np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(docs)):
            features, x, y = docs[i], values[i], signs[i]
            # The bias is one more feature that every text has.
            gradient = y * (weights[features] @ x + bias) - 1
            alpha = min(max(alphas[i] - gradient / (x @ x + 1), 0.0), COST)
            weights[features] += (alpha - alphas[i]) * y * x
            bias += (alpha - alphas[i]) * y
            alphas[i] = alpha
    return Model(ratios, weights, bias)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit the model to up to ``SAMPLE_DOCS`` texts of each class (1 is good)."""
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("label IN (0, 1)")
    sample = sample_per_label(own, known, SAMPLE_DOCS).toPandas().sort_values("id")
    return fit(pa.array(sample["text"], pa.string()), sample["label"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and score of each whole text, from 0 to 1; a higher one makes a good text likelier.

    Null and empty texts have no features and get the score of the bias alone.
    Repeated rows give repeated rows, an empty table none. Other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_of(margins(shared.value, batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], ["doc_id", "score"])

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
    return own.mapInArrow(find, T.StructType([own.schema[0], T.StructField("score", T.DoubleType())]))


def keep_good(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that the model doesn't reject. Each row is judged where it lies."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(score_of(margins(shared.value, batch.column(at))) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)
