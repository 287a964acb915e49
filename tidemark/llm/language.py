"""Language identification by compression.

A text compresses best after text of its own language. For each language,
excerpts of known documents form a zstandard dictionary; each block of a text
is compressed with every dictionary, and the smallest total wins. If the
runner-up is almost as small, the answer is marked as uncertain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.samples import sample_per_label

UNKNOWN = "und"
#: Excerpts per language and their length in characters: short ones, so that a wrongly labelled or copied text weighs little.
SAMPLE_DOCS, EXCERPT_CHARS = 256, 256
#: Blocks are compressed on their own, so that a long text can't serve as its own dictionary.
BLOCK_BYTES = 1024
LEVEL = 9
#: The least lead over the runner-up, as a share of its size, for a certain answer.
LEAST_MARGIN = 0.01

#: ASCII marks and digits say nothing about the language.
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def letters(text: str) -> bytes:
    """The text in lower case without marks and digits."""
    return text.lower().encode().translate(None, MARKS)


def learn_dictionaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary for each language of the labelled documents, from a bounded sample of excerpts."""
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("label"))
    excerpt = F.substr("text", (F.pmod(F.xxhash64("id"), F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(1))) + 1).cast("int"), F.lit(EXCERPT_CHARS))
    sample = sample_per_label(own.select("id", "text"), own.where(F.trim("text") != "").select("id", "label"), SAMPLE_DOCS)
    excerpts = sample.groupBy("label").agg(F.array_sort(F.collect_list(F.struct("id", excerpt.alias("text")))).alias("found"))
    return {row["label"]: b"\n".join(letters(x["text"]) for x in row["found"]) for row in excerpts.orderBy("label").collect()}


class Identifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for language in self.languages:
            known = zstandard.ZstdCompressionDict(dictionaries[language], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False))

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether the margin suffices."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = np.array([sum(len(c.compress(block)) for block in blocks) for c in self.compressors], float)
        best = int(sizes.argmin())
        if len(sizes) == 1:
            return self.languages[0], 1.0, True
        margin = 1 - sizes[best] / np.delete(sizes, best).min()
        shares = np.exp((sizes[best] - sizes) / (LEAST_MARGIN * sizes[best]))
        return self.languages[best], float(1 / shares.sum()), bool(margin >= LEAST_MARGIN)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of each whole text: doc_id, lang_pred, score (0 to 1) and certain.

    ``und`` with score 0 for null texts and texts without a letter, and for all
    if no language is known. Ties go to the first language by name. Repeated
    rows give repeated rows, an empty table none. Other columns are not read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(dictionaries)
        for batch in batches:
            found = [identifier.identify(text) for text in batch.column(1).to_pylist()]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score", "certain"])

    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col))
    return own.mapInArrow(find, T.StructType([own.schema[0], *T._parse_datatype_string("lang_pred string, score double, certain boolean").fields]))
