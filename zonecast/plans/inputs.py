"""Shared derivations of the pipeline, as lazy DataFrames over the input tables.

These are the stages that several jobs build on: borough zones, dense hourly
demand over the replay calendar, model features, the training snapshot and its
chronological split. They are pure plans; the jobs that publish them to
storage live in the other modules of this package.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.timecols import ntz_lit
from zonecast.operators.demand import dense_demand
from zonecast.operators.features import model_features
from zonecast.operators.zones import borough_zones
from zonecast.sources.storage import table_fingerprint
from zonecast.sources.tables import Tables


def zones(spark: SparkSession, data_dir: str, borough: str = C.BOROUGH) -> DataFrame:
    return borough_zones(Tables(spark, data_dir).zone_lookup, borough)


def demand(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = C.HISTORY_START,
    end: dt.date = C.HISTORY_END,
    borough: str = C.BOROUGH,
) -> DataFrame:
    """Zero-filled hourly demand of every borough zone over the replay calendar."""
    t = Tables(spark, data_dir)
    return dense_demand(t.trips, borough_zones(t.zone_lookup, borough), start, end)


def source_trips(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """What demand is made from: pickup day, time and zone of the trips of ``[start, end]``."""
    pickup = F.col("tpep_pickup_datetime")
    rows = Tables(spark, data_dir).trips.where((pickup >= ntz_lit(start)) & (pickup < ntz_lit(end + dt.timedelta(days=1))))
    return rows.select(F.to_date(pickup).alias("date"), "tpep_pickup_datetime", "PULocationID")


def source_fingerprint(spark: SparkSession, data_dir: str, end: dt.date) -> str:
    """Changes whenever the trips up to ``end`` or the borough's zones do."""
    _, trips = table_fingerprint(source_trips(spark, data_dir, C.HISTORY_START, end))
    _, places = table_fingerprint(zones(spark, data_dir))
    return f"{trips} {places}"


def features(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return model_features(demand(spark, data_dir, **kw))


def snapshot_rows(features_df: DataFrame, cutoff: dt.date = C.TRAINING_CUTOFF) -> DataFrame:
    """Feature rows up to and including the whole cutoff day."""
    return features_df.where(F.col("timestamp") < ntz_lit(cutoff + dt.timedelta(days=1)))


def validation_start(cutoff: dt.date = C.TRAINING_CUTOFF, validation_days: int = C.VALIDATION_DAYS) -> dt.date:
    """First validation day when the snapshot ends on ``cutoff`` (the last hour of the cutoff day)."""
    return cutoff + dt.timedelta(days=1) - dt.timedelta(days=validation_days)


def snapshot(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF) -> DataFrame:
    """Feature rows up to the cutoff day.

    Features only look backwards, so demand after the cutoff cannot change
    them; the demand range ends at the cutoff, which keeps later trips out of
    the scan (the Parquet reader skips them by the pushed-down range).
    """
    return snapshot_rows(features(spark, data_dir, end=min(cutoff, C.HISTORY_END)), cutoff)


def features_between(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Feature rows of ``[start, end]``, computed from demand of the week before ``start`` onwards only."""
    first = max(C.HISTORY_START, start - dt.timedelta(days=C.HISTORY_HOURS // 24))
    feats = features(spark, data_dir, start=first, end=min(end, C.HISTORY_END))
    return feats.where((F.col("timestamp") >= ntz_lit(start)) & (F.col("timestamp") < ntz_lit(end + dt.timedelta(days=1))))


def validation_rows(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                    validation_days: int = C.VALIDATION_DAYS) -> DataFrame:
    start = validation_start(cutoff, validation_days)
    return snapshot(spark, data_dir, cutoff).where(F.col("timestamp") >= ntz_lit(start))
