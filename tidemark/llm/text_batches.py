"""Words and rolling hashes of whole batches of texts, computed with numpy.

The texts of an Arrow column lie one after another in a single byte buffer.
Working on that buffer gives the words of thousands of documents in a few
array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 18
#: Rows are passed on in batches of about so many bytes.
BATCH_BYTES = 16 * PIECE_BYTES

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def byte_class(members: bytes, others: bool = False) -> np.ndarray:
    """A table telling for each byte value whether it is one of ``members`` (or, with ``others``, none of them)."""
    table = np.full(256, others)
    table[np.frombuffer(members, np.uint8)] = not others
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES``, so that what is made of each batch takes little memory here and in Spark."""
    for batch in batches:
        rows = max(1, batch.num_rows * BATCH_BYTES // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_pieces(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a text column into pieces of about ``PIECE_BYTES``.

    Yields the first row, the byte bounds of each row's text (one more than
    rows) and the bytes. Nulls count as empty texts.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    rows = len(texts)
    if not rows:
        return
    offsets = np.frombuffer(offsets, np.int64, rows + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        first = last


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        n = max(n, PIECE_BYTES + 1)
        up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
        up[0] = down[0] = 1
        _powers = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return _powers


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal spans have equal hashes wherever they lie."""
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


class Words(NamedTuple):
    data: np.ndarray  #: the bytes, with A-Z in lower case
    starts: np.ndarray  #: byte position of each word
    ends: np.ndarray
    bounds: np.ndarray  #: number of words before each row, and of all
    hashes: np.ndarray

    def row_ends(self) -> np.ndarray:
        """For each word, the number of the word after its row's last."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds))


def find_words(bounds: np.ndarray, data: np.ndarray, is_word: np.ndarray) -> Words:
    """The maximal runs of ``is_word`` bytes within each row."""
    lower = LOWER_ASCII[data]
    inside = is_word[lower]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[bounds < len(data)]] = False
    after[bounds[bounds > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(lower, starts, ends, np.searchsorted(starts, bounds), span_hashes(lower, starts, ends))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes, by the run's first word."""
    n = max(0, len(hashes) - length + 1)
    total = np.full(n, np.uint64(length))
    for i in range(length):
        total = total * _BASE + hashes[i : i + n]
    return mixed(total)
