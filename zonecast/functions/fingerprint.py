"""Order-independent content fingerprints of tables and partitions.

Each row is hashed twice with 64-bit xxHash over its columns, every column
preceded by a null flag so that a null differs from every value and a value
moved to another column changes the hash. The hashes are summed as exact
decimals, so the result depends only on the multiset of rows: any order, file
layout or partitioning gives the same value, and adding, removing or
duplicating a row changes it. The value detects change; it is not a
cryptographic digest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hashes(columns: Sequence[str]) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a row's values with explicit null markers."""
    parts: list[Column] = []
    for name in columns:
        parts.append(F.col(name).isNull())
        parts.append(F.col(name))
    return F.xxhash64(F.lit("zc-a"), *parts), F.xxhash64(F.lit("zc-b"), *parts)


def fingerprint_aggregates(columns: Sequence[str]) -> list[Column]:
    """Aggregates whose values together fingerprint a group's rows: count and two hash sums."""
    h1, h2 = row_hashes(columns)
    return [
        F.count(F.lit(1)).alias("_fp_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("_fp_sum_a"),
        F.sum(h2.cast("decimal(38,0)")).alias("_fp_sum_b"),
    ]


def fingerprint_text() -> Column:
    """Combine the aggregates of :func:`fingerprint_aggregates` into one hex digest."""
    joined = F.concat_ws(
        ":",
        F.col("_fp_rows").cast("string"),
        F.coalesce(F.col("_fp_sum_a").cast("string"), F.lit("0")),
        F.coalesce(F.col("_fp_sum_b").cast("string"), F.lit("0")),
    )
    return F.sha2(joined, 256)
