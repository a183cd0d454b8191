"""Byte-level BPE encoding and decoding with ranked merges in Spark functions.

A text is split by a fixed pattern and each match is encoded by itself: its bytes
are joined pairwise, always the pair whose joined bytes have the lowest rank. An
``aggregate`` over the byte array of each distinct match folds these merges, reading
the ranks from a literal table. A token's id is its rank, so the table gives for the
ids of two neighbours the id that they join to.

Matches that are common in some of the texts are folded once for all tasks. Each task
numbers the other matches that it meets and folds each of them once; texts travel as
numbers, which are replaced by ids behind the fold. Texts are never shuffled. Decoding
looks up the bytes of every id and concatenates them.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table, written

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Unicode white space, as the body of a character class.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space with the word after it: no match of PATTERN reaches across the border of two units.
UNITS = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
BUCKETS = 262_139
#: A task forgets its matches, and numbers anew, once it has met this many units.
TASK_UNITS = 500_000
LONG_BYTES = 400
#: About how many texts are searched for common matches, and how many of these are folded ahead. The ids don't depend on it.
SEARCHED_TEXTS = 20_000
COMMON_MATCHES = 250_000


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The ranks of a file with a base64 token and its rank on each line."""
    with open(ranks_file, "rb") as source:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, source))}


#: The pairs of ids that can be joined, in lists by the pair's key: a null, then each key followed by the joined id.
JOINED = "get(get(held, int({key} % {buckets})), int(array_position(get(held, int({key} % {buckets})), {key})))"

#: Joins the pair of the lowest rank, the place of which is ``at``. A border at each end gives every pair two neighbours.
STEP = """
get(transform(array(int(array_position(state.pairs, array_min(state.pairs)))), at -> if(at is null, state, struct(
  concat(slice(state.parts, 1, at - 1), array(get(state.pairs, at - 1)), slice(state.parts, at + 2, 1000000000)) as parts,
  concat(
    slice(state.pairs, 1, at - 2),
    array({before}, {after}),
    slice(state.pairs, at + 2, 1000000000)
  ) as pairs
))), 0)
"""

#: The ids of each word of the array column ``words``; a word is the array of the ids of its bytes, as bigint.
FOLD = """
get(transform(array(from_json('{table}', 'array<array<bigint>>')), held -> transform(words, word -> aggregate(
  slice(word, 1, {steps}),
  get(transform(array(concat(array({border}L), word, array({border}L))), parts ->
    struct(parts, transform(parts, (part, i) -> {pair}) as pairs)), 0),
  (state, byte) -> {step},
  state -> slice(state.parts, 2, size(state.parts) - 2)
))), 0)
"""


def folded(ranks: dict[bytes, int]) -> Column:
    """:data:`FOLD` for the given ranks."""
    border = max(ranks.values()) + 1
    lists: list[list[int | None] | None] = [None] * BUCKETS
    for token, joined in ranks.items():
        for at in range(1, len(token)):
            left, right = ranks.get(token[:at]), ranks.get(token[at:])
            if left is not None and right is not None:
                key = (left + 1) * (border + 1) + right
                lists[key % BUCKETS] = [*(lists[key % BUCKETS] or [None]), key, joined]

    def pair(left: str, right: str) -> str:
        return JOINED.format(key=f"(({left} + 1) * {border + 1}L + {right})", buckets=BUCKETS)

    least = "get(state.pairs, at - 1)"
    step = STEP.format(before=pair("get(state.parts, at - 2)", least), after=pair(least, "get(state.parts, at + 1)"))
    return F.expr(FOLD.format(table=json.dumps(lists), border=border, steps=LONG_BYTES, pair=pair("part", "get(parts, i + 1)"), step=step))


class _Splitter:
    """Numbers the different matches of a task's texts in the order in which they are met, after the ``common`` ones."""

    def __init__(self, ranks: dict[bytes, int], common: list[str] | None = None):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pattern = regex.compile(PATTERN)
        self.long = None
        self.common = {match: i.to_bytes(4, "little") for i, match in enumerate(common or [])}
        self.matches: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def parts(self, match: str) -> np.ndarray:
        """What the fold starts from: the ids of the bytes.

        The fold's steps grow with the square of the length, so a very long match is joined before it.
        """
        data = match.encode("utf-8", "replace")
        if len(data) <= LONG_BYTES:
            return self.bytes[np.frombuffer(data, np.uint8)]
        if self.long is None:
            import tiktoken

            self.long = tiktoken.Encoding("long", pat_str=r"(?s).+", mergeable_ranks=self.ranks, special_tokens={})
        return np.array(self.long.encode_ordinary(match), np.int64)

    def split(self, text: str) -> tuple[bool, bytes, list[np.ndarray]]:
        """Whether the numbers start anew, the numbers of the text's matches, and the matches not met before."""
        anew = len(self.units) > TASK_UNITS
        if anew:
            self.matches, self.units = {}, {}
        fresh: list[np.ndarray] = []
        units = UNITS.findall(text)
        codes = list(map(self.units.get, units))
        if None in codes:
            for i, code in enumerate(codes):
                if code is None and (code := self.units.get(units[i])) is None:
                    numbers = []
                    for match in self.pattern.findall(units[i]):
                        number = self.common.get(match) or self.matches.get(match)
                        if number is None:
                            number = self.matches[match] = (len(self.common) + len(self.matches)).to_bytes(4, "little")
                            fresh.append(self.parts(match))
                        numbers.append(number)
                    code = self.units[units[i]] = b"".join(numbers)
                codes[i] = code
        return anew, b"".join(codes), fresh


def _nested(rows: list[list[np.ndarray]]) -> pa.Array:
    """Lists of lists of ids as an Arrow array."""
    words = [word for row in rows for word in row]
    values = np.concatenate([np.zeros(0, np.int64), *words])
    inner = np.cumsum([0, *map(len, words)], dtype=np.int32)
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype=np.int32), pa.ListArray.from_arrays(inner, values))


class _Joiner:
    """Puts the ids of matches in the place of their numbers. The first numbers are those of common matches."""

    def __init__(self, sizes: np.ndarray, ids: np.ndarray):
        self.common = len(sizes), len(ids)
        self.count, self.used = 0, 0
        self.starts, self.sizes, self.ids = np.zeros(1 << 10, np.int64), np.zeros(1 << 10, np.int64), np.zeros(1 << 12, "<i4")
        self.learn(sizes, ids)

    def clear(self) -> None:
        """Forget all but the common matches."""
        self.count, self.used = self.common

    def learn(self, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Take the ids of the next matches."""
        count, used = self.count + len(sizes), self.used + len(ids)
        while count > len(self.sizes):
            self.starts, self.sizes = np.concatenate([self.starts, self.starts]), np.concatenate([self.sizes, self.sizes])
        while used > len(self.ids):
            self.ids = np.concatenate([self.ids, self.ids])
        self.starts[self.count : count] = self.used + np.cumsum(sizes) - sizes
        self.sizes[self.count : count] = sizes
        self.ids[self.used : used] = ids
        self.count, self.used = count, used

    def joined(self, code: bytes) -> bytes:
        numbers = np.frombuffer(code, "<i4")
        sizes = self.sizes[numbers]
        first = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.ids[np.repeat(first, sizes) + np.arange(sizes.sum())].tobytes()


def _common_matches(texts: DataFrame, ranks: dict[bytes, int], fold: Column) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Matches that come repeatedly in some of the texts, how many ids each has, and all these ids in a row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(PATTERN)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                found: Counter = Counter()
                for unit, n in Counter(chain.from_iterable(map(UNITS.findall, batch.column(0).slice(at, 1000).to_pylist()))).items():
                    for match in pattern.findall(unit):
                        found[match] += n
                yield pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["match", "n"])

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _Splitter(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                matches = batch.column(0).slice(at, 500).to_pylist()
                yield pa.record_batch([pa.array([matches]), _nested([list(map(splitter.parts, matches))])], names=["matches", "words"])

    share = min(1.0, SEARCHED_TEXTS / max(1, texts.count()))
    found = texts.select("body").sample(share, seed=7).mapInArrow(count, "match string, n long").groupBy("match").agg(F.sum("n").alias("n"))
    common = found.filter(f"n > 1 and octet_length(match) <= {LONG_BYTES}").orderBy(F.desc("n"), "match").limit(COMMON_MATCHES).select("match")
    words = common.repartition(texts.sparkSession.sparkContext.defaultParallelism).mapInArrow(start, "matches array<string>, words array<array<bigint>>")
    rows = words.select("matches", fold.alias("ids")).toArrow()
    ids = rows["ids"].combine_chunks().flatten()
    return rows["matches"].combine_chunks().flatten().to_pylist(), ids.value_lengths().to_numpy().astype(np.int64), ids.flatten().to_numpy().astype("<i4")


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row, the ids as little-endian 32-bit numbers.

    Null and empty texts have no ids; repeated rows stay; other columns are ignored.
    """
    ranks = read_ranks(ranks_file)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    fold = folded(ranks)
    common, *known = _common_matches(texts, ranks, fold)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, common))
    shared_ids = docs.sparkSession.sparkContext.broadcast(known)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _Splitter(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                anew, codes, words = zip(*map(splitter.split, part.column(1).to_pylist()))
                columns = [part.column(0), pa.array(anew), pa.array(codes, pa.binary()), _nested(words)]
                yield pa.record_batch(columns, names=["doc_id", "anew", "codes", "words"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The rows of a task come in the order in which ``split`` made them.
        joiner = _Joiner(*shared_ids.value)
        for batch in batches:
            ids, found = [], batch.column(3)
            rows, words, values = found.offsets.to_numpy(), found.values.offsets.to_numpy(), found.values.values.to_numpy(zero_copy_only=False)
            for i, (anew, code) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                if anew:
                    joiner.clear()
                ends = words[rows[i] : rows[i + 1] + 1]
                if len(ends) > 1:
                    joiner.learn(np.diff(ends), values[ends[0] : ends[-1]])
                ids.append(joiner.joined(code))
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    coded = texts.mapInArrow(split, f"doc_id {kind}, anew boolean, codes binary, words array<array<bigint>>")
    found = coded.select("doc_id", "anew", "codes", fold.alias("ids"))
    return found.mapInArrow(joined, f"doc_id {kind}, ids binary")


def decode(ids: Column, ranks_file: str) -> Column:
    """The bytes that a column of ids, as made by :func:`encode`, stands for."""
    pieces = {rank: token for token, rank in read_ranks(ranks_file).items()}

    @F.pandas_udf("binary")
    def concatenated(rows: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(pieces.__getitem__, np.frombuffer(x, "<i4").tolist())) for x in rows])

    return concatenated(ids)


def id_digest(ids: Column) -> Column:
    """``n_tokens`` and ``ids_sha256``, the SHA-256 of the decimal ids joined by spaces."""

    def text(row: bytes) -> bytes:
        return " ".join(map(str, np.frombuffer(row, "<i4").tolist())).encode()

    @F.pandas_udf("n_tokens long, ids_sha256 string")
    def digest(rows: pd.Series) -> pd.DataFrame:
        # One row at a time: as Python numbers, the ids of a whole batch would take ten times the room.
        hashes = [hashlib.sha256(text(x)).hexdigest() for x in rows]
        return pd.DataFrame({"n_tokens": [len(x) // 4 for x in rows], "ids_sha256": hashes})

    return digest(ids)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document by the ranks in the folder that TOKENIZER_DIR names."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Written first, so that the workers that encode and those that decode are not there at the same time.
    ids = written(encode(table(spark, data_dir, "documents"), ranks_file), "byte-pair-ids", batch_rows=500, compression="zstd")
    digests = ids.select("doc_id", id_digest(F.col("ids")).alias("d"), F.sha2(decode(F.col("ids"), ranks_file), 256).alias("decoded_sha256"))
    # Written in small batches too: ids and decoded bytes of ten thousand texts at once would fill the workers.
    return written(digests.select("doc_id", "d.n_tokens", "d.ids_sha256", "decoded_sha256"), "byte-pair-digests", batch_rows=500)
