"""Profiles of the raw trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.operators.zones import zone_names


def column_profile(trips: DataFrame, pickup: str = "tpep_pickup_datetime", zone: str = "PULocationID") -> DataFrame:
    """One row per column: its SQL null count (NaN is not null), plus table-wide totals on every row.

    Everything is computed in one aggregate pass and unpivoted afterwards.
    """
    cols = trips.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)]
    aggs += [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col(zone)).alias("distinct_pu_zones"),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
    ]
    one = trips.agg(*aggs)
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return one.select(
        F.expr(f"stack({len(cols)}, {pairs}) as (column_name, null_count)"),
        "total_rows",
        "distinct_pu_zones",
        "first_pickup",
        "last_pickup",
    )


def top_zones(trips: DataFrame, zone_lookup: DataFrame, n: int = 10, zone: str = "PULocationID") -> DataFrame:
    """The ``n`` pickup zones with most trips that the lookup knows, ties by smaller id, with their names."""
    counts = trips.where(F.col(zone).isNotNull()).groupBy(F.col(zone).cast("int").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    named = counts.join(zone_names(zone_lookup), "zone_id", "inner")
    top = named.orderBy(F.desc("trips"), F.asc("zone_id")).limit(n)
    # Ranking over the n kept rows only: a window over a bounded result.
    rank = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("zone_id")))
    return top.select(rank.cast("int").alias("rank"), "zone_id", "trips", "zone", "borough")
