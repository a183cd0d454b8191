"""Point-in-time features by clock time, for keys that need not have a demand row.

History rows and the distinct request keys are unioned into one table per zone
and ordered by an integer hour clock. Range frames over that clock read exactly
the hours ``t - k`` or ``[t - k, t - 1]``, so a missing hour is seen as missing
(never as zero) and a duplicated request costs nothing extra. Requests are
reduced to distinct (zone, hour) keys before the window and joined back after
it, so a zone holding a large share of the requests does not grow its window
partition beyond the zone's number of hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import HISTORY_HOURS, LAG_HOURS, ROLLING_HOURS
from zonecast.functions.timecols import add_hours, calendar_columns, hour_index
from zonecast.operators.features import CALENDAR_COLUMNS, LAG_COLUMNS, ROLLING_COLUMNS

KEY_COLUMNS = ["zone_id", "target_datetime"]


def history_of(demand: DataFrame) -> DataFrame:
    """History rows ``(zone_id, timestamp, trip_count)``, one per zone and hour (the largest count wins on repeats)."""
    return demand.groupBy(F.col("zone_id").cast("bigint").alias("zone_id"), "timestamp").agg(
        F.max("trip_count").alias("trip_count")
    )


def clock_features(history: DataFrame, keys: DataFrame) -> DataFrame:
    """Features of each distinct ``(zone_id, target_datetime)`` key from history strictly before it.

    Returns one row per key with ``history_hours`` (rows among the previous
    168 hours), the lag and rolling columns (null when the hours are missing)
    and calendar columns of the target hour.
    """
    h = history.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        F.col("timestamp").alias("t"),
        F.col("trip_count").cast("double").alias("n"),
        F.lit(False).alias("is_key"),
    )
    k = keys.select(
        F.col("zone_id").cast("bigint").alias("zone_id"),
        F.col("target_datetime").alias("t"),
        F.lit(None).cast("double").alias("n"),
        F.lit(True).alias("is_key"),
    )
    clock = hour_index("t")
    w = Window.partitionBy("zone_id").orderBy(clock)
    cols = [F.count("n").over(w.rangeBetween(-HISTORY_HOURS, -1)).alias("history_hours")]
    for lag in LAG_HOURS:
        cols.append(F.max("n").over(w.rangeBetween(-lag, -lag)).alias(f"lag_{lag}h"))
    for span in ROLLING_HOURS:
        frame = w.rangeBetween(-span, -1)
        cols.append(F.when(F.count("n").over(frame) == span, F.avg("n").over(frame)).alias(f"rolling_mean_{span}h"))
    unioned = h.unionByName(k)
    windowed = unioned.select("zone_id", "t", "is_key", *cols).where("is_key")
    cal = calendar_columns("t")
    return windowed.select(
        F.col("zone_id"),
        F.col("t").alias("target_datetime"),
        "history_hours",
        *[cal[c].alias(c) for c in CALENDAR_COLUMNS],
        *LAG_COLUMNS,
        *ROLLING_COLUMNS,
    )


def request_keys(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("zone_id").cast("bigint").alias("zone_id"), "target_datetime").distinct()


def point_in_time_features(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Features of every request (``request_id, zone_id, target_datetime``) with a full week of history.

    Requests lacking any of the 168 previous hours are left out (see :func:`history_gaps`).
    """
    feats = clock_features(history, request_keys(requests)).where(F.col("history_hours") == HISTORY_HOURS)
    return requests.select("request_id", F.col("zone_id").cast("bigint").alias("zone_id"), "target_datetime").join(
        feats.drop("history_hours"), KEY_COLUMNS, "inner"
    )


def history_gaps(history: DataFrame, requests: DataFrame, first: int = 5) -> DataFrame:
    """Requests whose previous 168 hours are incomplete, with the count and the earliest missing hours.

    Only incomplete keys are expanded to their 168 expected hours (a bounded
    fan-out per key) and anti-joined with history.
    """
    keys = request_keys(requests)
    counts = clock_features(history, keys).select(*KEY_COLUMNS, "history_hours")
    short = counts.where(F.col("history_hours") < HISTORY_HOURS)
    expected = short.select(
        *KEY_COLUMNS,
        F.explode(F.sequence(F.lit(1), F.lit(HISTORY_HOURS))).alias("back"),
    ).withColumn("timestamp", add_hours("target_datetime", -F.col("back")))
    present = history.select(F.col("zone_id").cast("bigint").alias("zone_id"), "timestamp")
    missing = expected.join(present, ["zone_id", "timestamp"], "left_anti")
    per_key = missing.groupBy(*KEY_COLUMNS).agg(
        F.count(F.lit(1)).cast("int").alias("missing_hours"),
        F.slice(F.sort_array(F.collect_list("timestamp")), 1, first).alias("first_missing"),
    )
    reason = F.when(F.col("missing_hours") == HISTORY_HOURS, F.lit("no_history")).otherwise(F.lit("history_gap"))
    return requests.select("request_id", F.col("zone_id").cast("bigint").alias("zone_id"), "target_datetime").join(
        per_key, KEY_COLUMNS, "inner"
    ).select("request_id", "zone_id", "target_datetime", "missing_hours", "first_missing", reason.alias("reason"))
