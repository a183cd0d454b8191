"""Hourly pickup counts and the dense zone x hour demand grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.timecols import hour_floor, ntz_lit

PICKUP = "tpep_pickup_datetime"
ZONE = "PULocationID"


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Sparse counts per (wall-clock hour, pickup zone) over every trip with both fields set.

    The aggregation is partial per task before the shuffle, so a zone holding a
    large share of the trips still ships at most one row per hour and task.
    Columns: ``timestamp timestamp_ntz, zone_id int, trip_count bigint``.
    """
    return (
        trips.where(F.col(PICKUP).isNotNull() & F.col(ZONE).isNotNull())
        .groupBy(hour_floor(PICKUP).alias("timestamp"), F.col(ZONE).cast("int").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def trips_in_range(trips: DataFrame, start: dt.date, end_exclusive: dt.date) -> DataFrame:
    """Trips with a pickup in ``[start, end_exclusive)`` and a pickup zone, pruned to the two used columns.

    The range is written on the raw column so that the Parquet scan can skip row
    groups outside it.
    """
    return trips.select(PICKUP, ZONE).where(
        (F.col(PICKUP) >= ntz_lit(start)) & (F.col(PICKUP) < ntz_lit(end_exclusive)) & F.col(ZONE).isNotNull()
    )


def hour_grid(zones: DataFrame, start: dt.date, end_inclusive: dt.date) -> DataFrame:
    """Every wall-clock hour of ``[start, end_inclusive]`` for every zone: 24 hours per day, clock changes ignored.

    Built per zone by expanding an hour sequence, so its size is exactly
    zones x hours and it needs no join.
    """
    first = dt.datetime.combine(start, dt.time(0))
    last = dt.datetime.combine(end_inclusive, dt.time(23))
    hours = F.sequence(ntz_lit(first), ntz_lit(last), F.expr("INTERVAL 1 HOUR"))
    return zones.select("zone_id", "zone", F.explode(hours).alias("timestamp"))


def dense_demand(trips: DataFrame, zones: DataFrame, start: dt.date, end_inclusive: dt.date) -> DataFrame:
    """Zero-filled hourly demand of ``zones`` over ``[start, end_inclusive]``.

    Pickups are counted per hour and zone after a semi join to the zone set
    (a dimension, broadcast by the planner when its measured size allows),
    then joined onto the zone x hour grid; an hour without trips gets 0.
    ``zones`` has ``zone_id`` and ``zone``. Columns:
    ``timestamp timestamp_ntz, zone_id int, zone string, trip_count int``.
    """
    end_exclusive = end_inclusive + dt.timedelta(days=1)
    kept = trips_in_range(trips, start, end_exclusive).join(
        zones.select(F.col("zone_id").alias(ZONE)), on=ZONE, how="left_semi"
    )
    counts = kept.groupBy(hour_floor(PICKUP).alias("timestamp"), F.col(ZONE).cast("int").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = hour_grid(zones, start, end_inclusive)
    return grid.join(counts, on=["timestamp", "zone_id"], how="left").select(
        "timestamp",
        F.col("zone_id").cast("int").alias("zone_id"),
        "zone",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("trip_count"),
    )
