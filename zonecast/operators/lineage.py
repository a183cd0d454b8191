"""Change detection: per-day content fingerprints and multiset comparison of two sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.fingerprint import fingerprint_aggregates, fingerprint_text


def partition_fingerprints(df: DataFrame, date: F.Column, columns: list[str] | None = None) -> DataFrame:
    """Rows and an order-independent fingerprint of all ``columns`` per day (null dates form one group)."""
    cols = columns or df.columns
    return (
        df.groupBy(date.alias("date"))
        .agg(*fingerprint_aggregates(cols))
        .select("date", F.col("_fp_rows").alias("rows"), fingerprint_text().alias("fingerprint"))
    )


def compare_day_multisets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each day present on either side as added, removed, unchanged or changed.

    Both sides have ``pickup`` (naive timestamp) and ``zone`` (bigint) columns;
    repeats count. Each side is first reduced to counts per distinct pair, then
    the two are fully outer joined on the pair, so the comparison is exact and
    shuffles only distinct pairs.
    """
    def counted(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.to_date("pickup").alias("date"), "pickup", "zone").agg(F.count(F.lit(1)).alias(name))

    joined = counted(old, "o").join(counted(new, "n"), ["date", "pickup", "zone"], "full_outer")
    o = F.coalesce(F.col("o"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    per_day = joined.groupBy("date").agg(
        F.sum(o).alias("old_rows"), F.sum(n).alias("new_rows"), F.count_if(o != n).alias("_diff")
    )
    status = (
        F.when(F.col("old_rows") == 0, F.lit("added"))
        .when(F.col("new_rows") == 0, F.lit("removed"))
        .when(F.col("_diff") == 0, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per_day.select("date", status.alias("status"), F.col("old_rows").cast("bigint"),
                          F.col("new_rows").cast("bigint"))
