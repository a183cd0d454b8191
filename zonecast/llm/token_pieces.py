"""Token ids of whole documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 700_000
PIECES = "doc_id {kind}, piece int, start long, length long, ids binary"


#: After lower-casing: Latin letters, then ASCII punctuation.
PLAIN = re.compile("([a-z\u00df-\u00f6\u00f8-\u024f]+)([!-/:-@\\[-`{-~]*)")
#: Byte-level vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTABLE)))}


class WordTokenizer:
    """Encodes texts word by word, remembering the words met so far.

    This suits byte-level tokenizers that lower-case the text, never join it
    across white space and keep letters apart from punctuation. A text's ids are
    then those of its words in a row, and a plain word's those of its letters and
    its punctuation; any other word goes through the whole tokenizer. Most words
    of a corpus repeat, so most cost one look-up. The memory is bounded: once it
    is full, further words are encoded anew.
    """

    def __init__(self, file: str, remembered: int = CACHED_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as source:
            self.tokenizer = Tokenizer.from_str(source.read())
        self.model = self.tokenizer.model
        self.remembered = remembered
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {"": b""}

    def _part(self, part: str) -> bytes:
        """The ids of a run of letters or of punctuation."""
        ids = self.parts.get(part)
        if ids is None:
            letters = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LETTERS)
            tokens = self.model.tokenize(letters)
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            if len(self.parts) < self.remembered:
                self.parts[part] = ids
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if plain := PLAIN.fullmatch(text.lower()):
            return self._part(plain[1]) + self._part(plain[2])
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def words(self, text: str) -> tuple[list[bytes], list[bytes]]:
        """The words of a text and the ids of each as little-endian unsigned 32-bit numbers."""
        if "\u03a3" not in text and "<|" not in text:  # a capital sigma's lower case depends on its place
            text = text.lower()
        words = text.encode("utf-8", "replace").split()
        ids = list(map(self.known.get, words))
        if None in ids:
            fresh = {w: self._word(w) for w, i in zip(words, ids) if i is None}
            ids = [fresh[w] if i is None else i for w, i in zip(words, ids)]
            if len(self.known) < self.remembered:
                self.known.update(fresh)
        return words, ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, joined."""
        return [b"".join(self.words(text)[1]) for text in texts]


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's ids and a closing ``end_id``, cut every ``capacity`` ids.

    ``ids`` holds little-endian unsigned 32-bit numbers, ``start`` the ids of the
    document before the piece. The tokenizer must not join text across white
    space. A null or empty text is the end id alone; other columns are ignored.
    The tokenizer's file is sent to the executors by Spark.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(SparkFiles.get(name))
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                rows = [
                    (doc, number, number * capacity, len(ids[at : at + step]) // 4, ids[at : at + step])
                    for doc, ids in zip(part.column(0).to_pylist(), (x + end for x in tokenizer.encode(part.column(1).to_pylist())))
                    for number, at in enumerate(range(0, len(ids), step))
                ]
                kinds = (part.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.record_batch(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["doc_id", "piece", "start", "length", "ids"]
                )

    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    return texts.mapInArrow(encode, PIECES.format(kind=texts.schema["doc_id"].dataType.simpleString()))
