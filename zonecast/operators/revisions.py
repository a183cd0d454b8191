"""Hourly demand with the span of time in which each count was the known one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.timecols import hour_floor
from zonecast.operators.batches import distinct_lines, parsed_lines
from zonecast.operators.demand import hour_grid

VERSION_COLUMNS = ["timestamp", "zone_id", "version", "trip_count", "known_from", "known_to"]


def demand_versions(lines: DataFrame, valid_batches: DataFrame, zones: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every count that was ever known for a zone and hour of the delivered days in ``[first, last]``.

    A batch is known as a whole from the arrival of its last line. The first one gives
    all hours of its day a count, zero included. Later ones can only add to it, so a new
    version starts just where a batch has pickups: the work grows with the lines, not
    with deliveries times zones times hours. ``known_to`` is null for the current version.
    """
    arrivals = lines.join(valid_batches.select("batch_id"), "batch_id", "left_semi").groupBy("batch_id").agg(
        F.min("batch_date").alias("date"), F.max("arrived_at").alias("known_from")
    )
    added = (
        parsed_lines(distinct_lines(lines)).drop("arrived_at")
        .join(arrivals.select("batch_id", "known_from"), "batch_id")
        .join(zones.select(F.col("zone_id").cast("bigint").alias("zone_value")), "zone_value", "left_semi")
        .groupBy(hour_floor("pickup").alias("timestamp"), F.col("zone_value").cast("int").alias("zone_id"), "known_from")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    begun = arrivals.groupBy("date").agg(F.min("known_from").alias("known_from"))
    grid = hour_grid(zones, first, last).withColumn("date", F.to_date("timestamp")).join(begun, "date")
    states = grid.select("timestamp", F.col("zone_id").cast("int").alias("zone_id"), "known_from", F.lit(0).cast("bigint").alias("n"))
    states = states.unionByName(added).groupBy("timestamp", "zone_id", "known_from").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("timestamp", "zone_id").orderBy("known_from")
    return states.select(
        "timestamp", "zone_id", F.row_number().over(order).alias("version"), F.sum("n").over(order).cast("int").alias("trip_count"),
        "known_from", F.lead("known_from").over(order).alias("known_to"),
    )
