"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, each the majority of that bit over the hashes of the
text's word shingles. To find all pairs within ``max_distance`` bits, every
fingerprint is cut into segments. Two close fingerprints can't differ much in all
segments, so it is enough to look up, for one segment at a time, all values in a
small Hamming ball around it, and to verify the whole distance of what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.components import smallest_reachable
from zonecast.llm.tables import table, written
from zonecast.session import run_id

HASH_SEED = 42
BLOCK = 100_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a text; zero if it has no word."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, min(n, start + BLOCK))),
            np.uint64,
        )
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` of every document; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x or "", shingle_words) for x in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.coalesce(F.col(text_col), F.lit(""))).alias("fp"))


def segment_plan(max_distance: int, segments: int) -> list[tuple[int, int, int]]:
    """Shift, width and ball radius of each segment.

    The radii plus one each add up to ``max_distance + 1``: if every segment
    differed by more than its radius, the whole distance would exceed the limit.
    """
    segments = min(segments, max_distance + 1)
    bounds = [64 * i // segments for i in range(segments + 1)]
    radii = [(max_distance + 1) // segments + (i < (max_distance + 1) % segments) - 1 for i in range(segments)]
    return [(low, high - low, radius) for low, high, radius in zip(bounds, bounds[1:], radii)]


def cheapest_segments(count: int, max_distance: int) -> int:
    """How many segments need the fewest looked-up and verified values, for ``count`` different fingerprints.

    Few segments are wide: their balls hold more values, and fewer other fingerprints share one by chance.
    """

    def work(segments: int) -> float:
        balls = [(width, sum(comb(width, r) for r in range(radius + 1))) for _, width, radius in segment_plan(max_distance, segments)]
        return sum(ball * (1 + count / 2**width) for width, ball in balls)

    return min(range(min(2, max_distance + 1), max_distance + 2), key=work)


def _segment(fp: Column, number: int, shift: int, width: int) -> Column:
    """The segment's bits with its number above them, as one join key."""
    return F.shiftrightunsigned(fp, shift).bitwiseAND(F.lit((1 << width) - 1)).bitwiseOR(F.lit(number << 56))


def _flipped(key: Column, flips: list[int]) -> Column:
    """An array of ``key`` with each of ``flips`` applied."""
    return F.transform(F.lit(flips), lambda flip: key.bitwiseXOR(flip.cast("long")))


def close_pairs(fps: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """All pairs ``a < b`` of the different values in ``fp`` that differ in at most ``max_distance`` bits."""
    plan = segment_plan(max_distance, segments)
    fp = F.col("fp")
    stored = fps.select(fp.alias("b"), F.explode(F.array(*[_segment(fp, i, s, w) for i, (s, w, _) in enumerate(plan)])).alias("key"))
    balls = []
    for i, (shift, width, radius) in enumerate(plan):
        flips = [sum(1 << k for k in chosen) for r in range(radius + 1) for chosen in combinations(range(width), r)]
        balls.append(_flipped(_segment(fp, i, shift, width), flips))
    probes = fps.select(fp.alias("a"), F.explode(F.concat(*balls)).alias("key"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return probes.alias("p").join(stored.alias("s"), (F.col("p.key") == F.col("s.key")) & near).select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` in hex and ``component_id``, the smallest id that links lead to.

    Equal fingerprints are joined first, so the search runs over different values
    only, however many copies there are. Without ``segments``, their number follows
    from that of the different values; every number finds every pair.

    Null and empty texts share the fingerprint zero and are linked like any other.
    A null id is never a group's id unless the group has no other. Repeated rows
    give repeated rows; an empty table an empty result.
    """
    own = written(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = written(own.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    pairs = close_pairs(groups.select("fp"), max_distance, segments or cheapest_segments(groups.count(), max_distance))
    links = pairs.join(groups.toDF("a", "first_a"), "a").join(groups.toDF("b", "first_b"), "b").select("first_a", "first_b")
    roots = smallest_reachable(links)
    named = groups.join(roots, F.col("first_id") == F.col("node"), "left").select("fp", F.coalesce("root", "first_id").alias("component_id"))
    return own.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document of ``documents``."""
    return near_duplicates(table(spark, data_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows are told apart by a key of their own, so that texts without an id, or with
    the id of another text, are only dropped as near duplicates.
    """
    key = f"row_{run_id()}"
    keyed = written(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = near_duplicates(keyed, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
    first = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(F.min_by(key, order).alias(key))
    return keyed.join(first, key, "left_semi").select(*docs.columns)
