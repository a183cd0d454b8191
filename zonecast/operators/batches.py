"""Checks and counts over daily trip drops delivered as text.

A drop is a set of lines (``batch_id``, ``line_no``) claiming to hold the
trips of ``batch_date``. A line delivered twice is an exact copy, so lines are
deduplicated by that key before anything is counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.parsing import parse_pickup_text, parse_zone_text
from zonecast.functions.timecols import hour_floor
from zonecast.operators.demand import hour_grid

STATUS_ORDER = ("empty", "invalid_time", "other_date", "null_zone", "valid")


def distinct_lines(batches: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): redelivered copies collapse."""
    return batches.dropDuplicates(["batch_id", "line_no"])


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines with the pickup parsed as a naive timestamp and the zone as a whole number (null when invalid)."""
    return lines.select(
        "batch_id",
        "line_no",
        "batch_date",
        *(["arrived_at"] if "arrived_at" in lines.columns else []),
        parse_pickup_text("tpep_pickup_datetime").alias("pickup"),
        parse_zone_text("PULocationID").alias("zone_value"),
    )


def validate_batches(batches: DataFrame) -> DataFrame:
    """One row per batch: distinct lines, distinct valid zones, invalid lines and the first failing rule.

    Rules, in order: no lines, an invalid pickup, a pickup on another date than
    ``batch_date`` (the next midnight included), a null zone.
    Columns: ``batch_id, batch_date, rows, zones, invalid_rows, status``.
    """
    p = parsed_lines(distinct_lines(batches))
    bad_time = F.col("pickup").isNull()
    other_date = F.col("pickup").isNotNull() & (F.to_date("pickup") != F.col("batch_date"))
    null_zone = F.col("zone_value").isNull()
    agg = p.groupBy("batch_id").agg(
        F.min("batch_date").alias("batch_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("zone_value").alias("zones"),
        F.count_if(bad_time | null_zone).alias("invalid_rows"),
        F.count_if(bad_time).alias("_bad_time"),
        F.count_if(other_date).alias("_other_date"),
        F.count_if(null_zone).alias("_null_zone"),
    )
    status = (
        F.when(F.col("rows") == 0, F.lit("empty"))
        .when(F.col("_bad_time") > 0, F.lit("invalid_time"))
        .when(F.col("_other_date") > 0, F.lit("other_date"))
        .when(F.col("_null_zone") > 0, F.lit("null_zone"))
        .otherwise(F.lit("valid"))
    )
    return agg.select("batch_id", "batch_date", "rows", "zones", "invalid_rows", status.alias("status"))


def day_status(validation: DataFrame) -> DataFrame:
    """Per batch date: 'published' when every batch is valid, else 'refused' with the first failing rule.

    The reported rule is the earliest in rule order among the day's batches.
    """
    rank = F.array_position(F.array(*[F.lit(s) for s in STATUS_ORDER]), F.col("status"))
    per_day = validation.groupBy(F.col("batch_date").alias("date")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status") != "valid").alias("invalid_batches"),
        F.min(F.struct(rank.alias("r"), F.col("status").alias("s"))).alias("worst"),
    )
    return per_day.select(
        "date",
        "batches",
        "invalid_batches",
        F.when(F.col("invalid_batches") == 0, F.lit("published")).otherwise(F.lit("refused")).alias("status"),
        F.when(F.col("invalid_batches") > 0, F.col("worst.s")).alias("reason"),
    )


def day_demand(lines: DataFrame, accepted_days: DataFrame, zones: DataFrame) -> DataFrame:
    """Zero-filled hourly counts per borough zone for each accepted day, from its distinct parsed lines.

    ``lines`` are parsed distinct lines, ``accepted_days`` has a ``date``
    column, ``zones`` has ``zone_id, zone``. Columns:
    ``date, timestamp, zone_id, zone, trip_count``.
    """
    kept = lines.join(accepted_days.select(F.col("date").alias("batch_date")), "batch_date", "left_semi").where(
        F.col("pickup").isNotNull() & F.col("zone_value").isNotNull()
    )
    kept = kept.where(F.to_date("pickup") == F.col("batch_date"))
    counts = (
        kept.join(zones.select(F.col("zone_id").cast("bigint").alias("zone_value")), "zone_value", "left_semi")
        .groupBy(hour_floor("pickup").alias("timestamp"), F.col("zone_value").cast("int").alias("zone_id"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bounds = accepted_days.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    if bounds["lo"] is None:
        grid = hour_grid(zones, dt.date(1970, 1, 1), dt.date(1970, 1, 1)).where(F.lit(False))
    else:
        grid = hour_grid(zones, bounds["lo"], bounds["hi"])
    grid = grid.withColumn("date", F.to_date("timestamp")).join(accepted_days.select("date"), "date", "left_semi")
    return grid.join(counts, ["timestamp", "zone_id"], "left").select(
        "date",
        "timestamp",
        F.col("zone_id").cast("int").alias("zone_id"),
        "zone",
        F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("trip_count"),
    )
