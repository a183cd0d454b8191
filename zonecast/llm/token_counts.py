"""Token counts of whole texts, without making the tokens.

Byte-pair encoding joins neighbouring symbols of a word, always the pair whose merge
has the lowest rank. The number of tokens is the number of symbols at the start less
the number of merges, so no token ids are needed. A heap holds the pairs that can be
merged and a linked list the symbols that are left, which keeps the work on a word of
n bytes at n log n steps.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table
from zonecast.llm.token_pieces import BYTE_LETTERS, PRINTABLE

#: Words whose counts a task remembers. Further words are counted anew each time.
REMEMBERED_WORDS = 400_000
#: What the tokenizer must do to a text before it splits it.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def merged_length(symbols: list[int], ranks: dict[tuple[int, int], int], merges: list[tuple[int, int, int]]) -> int:
    """How many of ``symbols`` are left once no two neighbours can be merged.

    ``ranks`` holds the rank of each pair, ``merges`` for each rank its pair and the
    symbol that it becomes. Of equal pairs the leftmost is merged first.
    """
    end = len(symbols)
    symbols = list(symbols)
    before, after = list(range(-1, end - 1)), list(range(1, end + 1))
    heap = [ranks[pair] * end + at for at, pair in enumerate(pairwise(symbols)) if pair in ranks]
    heapify(heap)
    count = end
    while heap:
        rank, at = divmod(heappop(heap), end)
        left, right, joined = merges[rank]
        other = after[at]
        if symbols[at] != left or other == end or symbols[other] != right:
            continue  # one of the two has been merged since
        count -= 1
        symbols[at], symbols[other] = joined, -1
        after[at] = following = after[other]
        if following < end:
            before[following] = at
            rank = ranks.get((joined, symbols[following]))
            if rank is not None:
                heappush(heap, rank * end + at)
        preceding = before[at]
        if preceding >= 0:
            rank = ranks.get((symbols[preceding], joined))
            if rank is not None:
                heappush(heap, rank * end + preceding)
    return count


class TokenCounter:
    """Counts tokens as the tokenizer described by ``settings``, the contents of its JSON file, makes them.

    It must be a byte-level BPE that composes and lower-cases its text and drops white
    space. Its special tokens count as one wherever a text holds them.
    """

    def __init__(self, settings: dict):
        model, steps = settings["model"], settings["pre_tokenizer"]["pretokenizers"]
        kinds = [step["type"] for step in settings["normalizer"]["normalizers"]]
        if kinds != NORMALIZERS or [step["type"] for step in steps] != ["Split", "ByteLevel"]:
            raise ValueError("this tokenizer prepares its texts in another way than the counter does")
        numbers: dict[str, int] = {}
        suffix = model.get("end_of_word_suffix") or ""
        self.merges = []
        for merge in model["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges.append(tuple(numbers.setdefault(x, len(numbers)) for x in (left, right, left + right)))
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(self.merges)}
        letters = [chr(b) if b in PRINTABLE else chr(BYTE_LETTERS[b]) for b in range(256)]
        self.inner = [numbers.setdefault(x, len(numbers)) for x in letters]
        self.last = [numbers.setdefault(x + suffix, len(numbers)) for x in letters]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        specials = [regex.escape(token["content"]) for token in settings["added_tokens"]]
        self.special = regex.compile("|".join(specials)) if specials else None
        self.known: dict[bytes, int] = {}

    def _part(self, part: str) -> int:
        """Tokens of a part that the tokenizer encodes by itself."""
        data = part.encode()
        symbols = [self.inner[byte] for byte in data]
        symbols[-1] = self.last[data[-1]]
        return merged_length(symbols, self.ranks, self.merges)

    def _word(self, word: bytes) -> int:
        text = word.decode()
        texts = self.special.split(text) if self.special else [text]
        count = len(texts) - 1
        for piece in texts:
            # Each letter is lowered by itself: a sigma does not depend on its place.
            lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            count += sum(map(self._part, self.pattern.findall(lowered)))
        return count

    def count(self, text: str) -> int:
        """Tokens of a text. No token reaches across ASCII white space, so its words are counted by themselves."""
        data = text.encode("utf-8", "replace")
        if b"<|" not in data:  # special tokens keep their case
            data = data.lower()
        words = data.split()
        counts = list(map(self.known.get, words))
        if None in counts:
            fresh = {word: self._word(word) for word, n in zip(words, counts) if n is None}
            counts = [fresh[word] if n is None else n for word, n in zip(words, counts)]
            if len(self.known) < REMEMBERED_WORDS:
                self.known.update(fresh)
        return sum(counts)


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text; 0 for null and empty texts."""
    with open(tokenizer_file, encoding="utf-8") as source:
        settings = source.read()

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(json.loads(settings))
        for texts in batches:
            yield pa.array([counter.count(x.as_py() or "") for x in texts], pa.int64())

    return counted(text)


def token_counts(
    docs: DataFrame, tokenizer_file: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes`` of UTF-8, ``n_tokens`` and whether they are ``over_limit``, for every row.

    Null and empty texts have neither bytes nor tokens. Repeated rows and ids stay as
    they are, and other columns are ignored. Nothing is shuffled.
    """
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents by the word vocabulary in the folder that TOKENIZER_DIR names."""
    return token_counts(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
