"""Token ids of texts, encoded in the tasks with a public tokenizer file.

A byte-pair tokenizer first splits a text at white space and never merges
across that split, so the ids of a text are those of its space-separated
parts. Frequent parts are encoded once per task and then looked up.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Parts remembered per task: about 150 MB.
REMEMBERED_PARTS = 700_000

#: A word of Latin or Cyrillic letters, and marks that a tokenizer always splits from the word before them.
_WORD = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f\u0400-\u0481\u048a-\u052f]+)([.,;:!?%&$#*|)\"]*)")

#: The characters that byte-level tokenizers write for bytes: printable ones stand for themselves, the others follow from U+0100.
_printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARS = dict(zip(sorted(set(range(256)) - _printable), range(0x100, 0x200), strict=False))

#: Marks the first part of a text, which no space precedes.
FIRST = "\ufdd0"

#: A space between other white space belongs to a longer run, which must stay whole.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_IN_RUN = re.compile(f"[{_SPACE}] (?:[{_SPACE}]|$)")
_BLANK_LINE = re.compile(f"(?:^|[{_SPACE}])\n|\n(?:[{_SPACE}]|\\Z)")
_PARTS = re.compile(f"(?<=[^{_SPACE}])(?= )|(?<=[{_SPACE}])(?= [^{_SPACE}])")


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name to load it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class Encoder(dict):
    """Encodes texts to ids, as little-endian unsigned 32-bit integers; holds the ids of the parts met so far."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # How the tokenizer sees plain words: what it makes of the space before one, and whether it folds case.
        self.model = self.tokenizer.model
        normalizer, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.space = split(" a")[0][0][:-1]
        self.fold = str.lower if normalizer and normalizer.normalize_str("A") == "a" else str
        self.marks: dict[str, bytes] = {"": b""}
        self.line_end = self._plain("\n")

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, key: str) -> bytes:
        """Encode a part not met yet: words by the model alone, lines one by one, anything else as it is."""
        space, text = ("", key[1:]) if key[:1] == FIRST else (" ", key)
        if match := _WORD.fullmatch(text):
            word, marks = match.groups()
            word = self.fold(word)
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_CHARS)
            if marks not in self.marks:
                self.marks[marks] = self._plain(marks)
            ids = array("I", [token.id for token in self.model.tokenize(self.space + word if space else word)]).tobytes() + self.marks[marks]
        elif "\n" in text and not _BLANK_LINE.search(text):
            first, *lines = key.split("\n")
            ids = self.line_end.join([self[first], *[self[FIRST + line] for line in lines]])
        else:
            ids = self._plain(space + text)
        self[key] = ids
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each whole text."""
        for text in texts:
            if len(self) > REMEMBERED_PARTS:
                self.clear()
            yield b"".join(map(self.__getitem__, _keys(text)))


def _keys(text: str) -> list[str]:
    """The parts of a text, without the space that each begins with; a part without one is marked."""
    if _IN_RUN.search(text):
        return [part[1:] if part[:1] == " " else FIRST + part for part in _PARTS.split(text)]
    keys = text.split(" ")
    keys[0] = FIRST + keys[0]
    return keys


@lru_cache(maxsize=2)
def worker_encoder(name: str) -> Encoder:
    """The encoder of a tokenizer file sent by :func:`share_tokenizer`; kept while the worker lives."""
    return Encoder(SparkFiles.get(name))


@contextmanager
def task_encoder(name: str) -> Iterator[Encoder]:
    """The worker's encoder for one task. It forgets the parts met when the task ends, as the worker's next task may be of another job."""
    encoder = worker_encoder(name)
    try:
        yield encoder
    finally:
        encoder.clear()
