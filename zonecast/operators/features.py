"""Leakage-free model features from dense hourly demand.

Lags and trailing means count rows of one zone ordered by time, which equals
hours on a dense grid. All of them share one window specification, so the
plan has a single shuffle by zone and a single sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import LAG_HOURS, ROLLING_HOURS
from zonecast.functions.timecols import calendar_columns

LAG_COLUMNS = [f"lag_{k}h" for k in LAG_HOURS]
ROLLING_COLUMNS = [f"rolling_mean_{k}h" for k in ROLLING_HOURS]
CALENDAR_COLUMNS = ["hour", "day_of_week", "is_weekend"]
# Model inputs in their fixed order.
MODEL_FEATURES = ["zone_id", *CALENDAR_COLUMNS, *LAG_COLUMNS, *ROLLING_COLUMNS]
TARGET = "target_trip_count"
FEATURE_COLUMNS = ["timestamp", "zone_id", "zone", *CALENDAR_COLUMNS, *LAG_COLUMNS, *ROLLING_COLUMNS, TARGET]


def lag_columns(count: str = "trip_count", zone: str = "zone_id", time: str = "timestamp") -> list[Column]:
    w = Window.partitionBy(zone).orderBy(time)
    return [F.lag(F.col(count), k).over(w).cast("double").alias(f"lag_{k}h") for k in LAG_HOURS]


def rolling_columns(count: str = "trip_count", zone: str = "zone_id", time: str = "timestamp") -> list[Column]:
    """Means of the previous k rows, current row excluded; null unless all k rows exist."""
    w = Window.partitionBy(zone).orderBy(time)
    out = []
    for k in ROLLING_HOURS:
        frame = w.rowsBetween(-k, -1)
        full = F.count(F.col(count)).over(frame) == F.lit(k)
        out.append(F.when(full, F.avg(F.col(count)).over(frame)).cast("double").alias(f"rolling_mean_{k}h"))
    return out


def model_features(demand: DataFrame, drop_incomplete: bool = True) -> DataFrame:
    """Calendar, lag and rolling features per zone and hour, with the hour's count as target.

    ``demand`` has ``timestamp, zone_id, trip_count`` and optionally ``zone``,
    which is carried. Rows lacking any of the 168 previous rows are dropped
    unless ``drop_incomplete`` is false.
    """
    cal = calendar_columns("timestamp")
    has_zone = "zone" in demand.columns
    selected = [
        F.col("timestamp"),
        F.col("zone_id"),
        *([F.col("zone")] if has_zone else []),
        cal["hour"].alias("hour"),
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        *lag_columns(),
        *rolling_columns(),
        F.col("trip_count").cast("int").alias(TARGET),
    ]
    out = demand.select(*selected)
    if drop_incomplete:
        out = out.dropna(subset=[*LAG_COLUMNS, *ROLLING_COLUMNS])
    return out
