"""Chronological splits, forecast errors and residual reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.timecols import ntz_lit


def validation_boundary(df: DataFrame, validation_days: int, time: str = "timestamp") -> dt.datetime:
    """Midnight ``validation_days`` days before the midnight after the latest timestamp (a one-row aggregate)."""
    latest = df.agg(F.max(F.to_date(F.col(time))).alias("d")).first()["d"]
    if latest is None:
        raise ValueError("cannot split an empty table")
    end = latest + dt.timedelta(days=1)
    return dt.datetime.combine(end - dt.timedelta(days=validation_days), dt.time(0))


def chronological_split(df: DataFrame, validation_days: int, time: str = "timestamp") -> DataFrame:
    """Label rows 'validation' from the boundary on and 'train' before it; refuse an empty side.

    Never random: the last ``validation_days`` calendar days validate.
    """
    boundary = validation_boundary(df, validation_days, time)
    labelled = df.withColumn(
        "split", F.when(F.col(time) >= ntz_lit(boundary), F.lit("validation")).otherwise(F.lit("train"))
    )
    counts = {r["split"]: r["n"] for r in labelled.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts.get("train"):
        raise ValueError("training split is empty")
    if not counts.get("validation"):
        raise ValueError("validation split is empty")
    return labelled


def split_at(df: DataFrame, boundary: dt.datetime, time: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """Train (before ``boundary``) and validation (from it on) parts of a table."""
    b = ntz_lit(boundary)
    return df.where(F.col(time) < b), df.where(F.col(time) >= b)


def error_columns(actual: Column, predicted: Column) -> tuple[Column, Column]:
    diff = actual - predicted
    return F.abs(diff), diff * diff


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str] | None = None) -> DataFrame:
    """Row count, mean absolute error and root mean squared error, optionally per group."""
    a, s = error_columns(F.col(actual).cast("double"), F.col(predicted).cast("double"))
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(a).alias("mae"), F.sqrt(F.avg(s)).alias("rmse")]
    return df.groupBy(*(by or [])).agg(*aggs)


def residuals(df: DataFrame, actual: str = "target_trip_count", predicted: str = "prediction") -> DataFrame:
    """Residual = actual - prediction (not clipped) and its absolute value."""
    r = F.col(actual).cast("double") - F.col(predicted).cast("double")
    return df.withColumn("residual", r).withColumn("absolute_error", F.abs(F.col("residual")))


def hourly_totals(df: DataFrame, actual: str, predicted: str, limit: int = 240, time: str = "timestamp") -> DataFrame:
    """Actual and predicted totals over zones for the earliest ``limit`` hours, with a chart peak of at least 1."""
    totals = df.groupBy(time).agg(
        F.sum(F.col(actual).cast("double")).alias("actual"), F.sum(F.col(predicted).cast("double")).alias("predicted")
    )
    first = totals.orderBy(time).limit(limit)
    peak = first.agg(F.greatest(F.max("actual"), F.max("predicted"), F.lit(1.0)).alias("peak")).first()["peak"]
    return first.withColumn("peak", F.lit(float(peak) if peak is not None else 1.0))


def equal_width_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins from its minimum to its maximum, empty bins included.

    A constant column uses the range [v - 0.5, v + 0.5]. Bin i covers
    [lo + (i-1)w, lo + iw); the last bin also holds the maximum.
    """
    bounds = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    spark = df.sparkSession
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((F.col(value) - F.lit(lo)) / F.lit(width)) + F.lit(1), F.lit(bins)).cast("int")
    counts = df.where(F.col(value).isNotNull()).groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spine = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        spine.join(counts, on="bin", how="left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lower"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def target_check(df: DataFrame, target: str = "target_trip_count") -> DataFrame:
    """Counts of targets unusable for a Poisson model; each bad target falls in one class."""
    v = F.col(target).cast("double")
    is_null = F.col(target).isNull()
    is_nan = ~is_null & F.isnan(v)
    is_inf = ~is_null & ~F.isnan(v) & (F.abs(v) == F.lit(float("inf")))
    is_neg = ~is_null & ~F.isnan(v) & ~(F.abs(v) == F.lit(float("inf"))) & (v < 0)
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_null).alias("null_targets"),
        F.count_if(is_nan).alias("nan_targets"),
        F.count_if(is_inf).alias("infinite_targets"),
        F.count_if(is_neg).alias("negative_targets"),
    )
    bad = F.col("null_targets") + F.col("nan_targets") + F.col("infinite_targets") + F.col("negative_targets")
    return out.withColumn("usable", bad == 0)
