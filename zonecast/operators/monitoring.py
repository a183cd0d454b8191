"""Prediction-log evaluation against actual demand and the retraining policy."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast import config as C

PREDICTION_KEY = ["zone_id", "target_datetime", "model_version"]
EVALUATION_COLUMNS = [
    "logged_at", "target_datetime", "zone_id", "model_name", "model_version", "run_id",
    "predicted_trip_count", "actual_trip_count", "absolute_error", "squared_error",
]


def latest_predictions(log: DataFrame) -> DataFrame:
    """The most recently logged prediction per (zone, target hour, model version).

    Ties on ``logged_at`` go to the larger prediction (NaN above numbers, null
    below), then the larger run id, then the larger alias (nulls lowest). This
    is a max over a struct with a partial (map-side) step, so a hot zone or
    version is reduced before the shuffle. The struct holds strings, so Spark
    plans a sort-based aggregate, which spills to disk instead of failing when
    a partition holds many keys.
    """
    order = F.struct(
        F.col("logged_at"),
        F.col("predicted_trip_count"),
        F.col("run_id"),
        F.col("model_alias"),
        F.col("model_name"),
    )
    best = log.groupBy(*PREDICTION_KEY).agg(F.max(order).alias("b"))
    return best.select(
        F.col("b.logged_at").alias("logged_at"),
        "zone_id",
        "target_datetime",
        F.col("b.predicted_trip_count").alias("predicted_trip_count"),
        F.col("b.model_name").alias("model_name"),
        "model_version",
        F.col("b.model_alias").alias("model_alias"),
        F.col("b.run_id").alias("run_id"),
    )


def evaluation_table(latest: DataFrame, demand: DataFrame) -> DataFrame:
    """Join predictions to actual demand on (target hour, zone); predictions without an actual are left out.

    Errors are prediction minus actual, not clipped; a NaN prediction gives NaN errors.
    """
    actuals = demand.select(
        F.col("timestamp").alias("target_datetime"), F.col("zone_id").cast("int").alias("zone_id"),
        F.col("trip_count").cast("int").alias("actual_trip_count"),
    )
    joined = latest.join(actuals, ["target_datetime", "zone_id"], "inner")
    err = F.col("predicted_trip_count") - F.col("actual_trip_count").cast("double")
    return joined.select(
        "logged_at", "target_datetime", "zone_id", "model_name", "model_version", "run_id",
        "predicted_trip_count", "actual_trip_count",
        F.abs(err).alias("absolute_error"), (err * err).alias("squared_error"),
    )


def recent_window(evaluations: DataFrame, limit: int = C.RECENT_LIMIT) -> DataFrame:
    """The latest ``limit`` rows per model version by target hour, then higher zone id; rank 1 is the latest.

    ``row_number() <= limit`` lets Spark insert a per-partition group limit
    before the shuffle, so a version holding most rows ships at most ``limit``
    rows per task.
    """
    if limit < 1:
        raise ValueError("recent_limit must be at least 1")
    w = Window.partitionBy("model_version").orderBy(F.desc("target_datetime"), F.desc("zone_id"))
    ranked = evaluations.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit).withColumn("rank", F.col("rank").cast("int"))


def performance_by_version(evaluations: DataFrame, recent: DataFrame) -> DataFrame:
    overall = evaluations.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("evaluations"), F.avg("absolute_error").alias("overall_mae")
    )
    rec = recent.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("recent_count"),
        F.avg("absolute_error").alias("recent_mae"),
        F.sqrt(F.avg("squared_error")).alias("recent_rmse"),
        F.max("target_datetime").alias("latest_target_datetime"),
    )
    return overall.join(rec, "model_version", "left").select(
        "model_version", "evaluations", "overall_mae",
        F.coalesce(F.col("recent_count"), F.lit(0)).cast("bigint").alias("recent_count"),
        "recent_mae", "recent_rmse", "latest_target_datetime",
    )


def check_policy(reference_mae: float, multiplier: float, min_samples: int, recent_limit: int) -> None:
    if recent_limit < 1 or min_samples < 1:
        raise ValueError("recent_limit and min_samples must be at least 1")
    if reference_mae is None or not math.isfinite(reference_mae) or reference_mae < 0:
        raise ValueError("reference MAE must be finite and non-negative")
    if multiplier is None or not math.isfinite(multiplier) or multiplier < 1:
        raise ValueError("degradation multiplier must be finite and at least 1")


def status_column(count: Column, mae: Column, threshold: Column, min_samples: int) -> Column:
    """First that holds: no rows, too few rows, MAE strictly above the threshold, else within it."""
    return (
        F.when(count == 0, F.lit("not_evaluated"))
        .when(count < min_samples, F.lit("insufficient_samples"))
        .when((mae > threshold) & ~F.isnan(mae), F.lit("retrain_recommended"))
        .otherwise(F.lit("within_threshold"))
    )


def _mean_of_numbers(column: str) -> Column:
    """The mean without nulls and NaN: null for no rows, NaN if no row has a number."""
    mean = F.avg(F.when(~F.isnan(column), F.col(column)))
    return F.when(F.count(F.lit(1)) > 0, F.coalesce(mean, F.lit(float("nan"))))


def summarize_recent(
    recent: DataFrame,
    reference_mae: float,
    multiplier: float = C.DEGRADATION_MULTIPLIER,
    min_samples: int = C.MIN_SAMPLES,
) -> DataFrame:
    """One summary row over the recent evaluation rows (one row even when there are none)."""
    agg = recent.agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        # One prediction that isn't a number must neither hide the others' error nor start a retrain.
        _mean_of_numbers("absolute_error").alias("recent_mae"),
        F.sqrt(_mean_of_numbers("squared_error")).alias("recent_rmse"),
        F.max("target_datetime").alias("latest_target_datetime"),
    )
    threshold = F.lit(float(reference_mae) * float(multiplier))
    status = status_column(F.col("evaluation_count"), F.col("recent_mae"), threshold, min_samples)
    return agg.select(
        F.col("evaluation_count").cast("bigint"),
        "recent_mae",
        "recent_rmse",
        F.lit(float(reference_mae)).alias("reference_mae"),
        threshold.alias("threshold_mae"),
        status.alias("evaluation_status"),
        (status == "retrain_recommended").alias("retrain_recommended"),
        "latest_target_datetime",
    )


def known_predictions(log: DataFrame, demand: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Evaluated predictions with the days, ``valid_from`` to ``valid_to``, on which they were the latest known.

    ``appeared`` is the first day on which any prediction for the same zone, hour and
    version could be evaluated. Repeats of a day collapse before they are ordered, so the
    predictions for one hour are at most as many as the days.
    """
    known = F.to_date(F.from_utc_timestamp("logged_at", C.LOCAL_TIME_ZONE))
    order = F.struct("logged_at", "predicted_trip_count", "run_id", "model_alias")
    daily = log.groupBy(*PREDICTION_KEY, known.alias("known")).agg(F.max(order).alias("latest"))
    actual = demand.select(
        F.col("timestamp").alias("target_datetime"), F.col("zone_id").cast("int"), F.col("trip_count").alias("actual")
    )
    by_day = Window.partitionBy(*PREDICTION_KEY).orderBy("known")
    first = F.greatest("known", F.to_date("target_datetime"), F.lit(str(start)).cast("date"))
    replaced = F.coalesce(F.date_sub(F.lead("known").over(by_day), 1), F.lit(str(end)).cast("date"))
    rows = daily.withColumns({"valid_from": first, "valid_to": replaced, "appeared": F.first(first).over(by_day)})
    return (
        rows.where("valid_from <= valid_to")
        .join(actual, ["target_datetime", "zone_id"])
        .withColumn("error", F.abs(F.col("latest.predicted_trip_count") - F.col("actual")))
        .drop("latest", "known", "actual")
    )


def monitoring_by_day(
    log: DataFrame, demand: DataFrame, versions: DataFrame, start: dt.date, end: dt.date,
    recent_limit: int = C.RECENT_LIMIT, min_samples: int = C.MIN_SAMPLES, multiplier: float = C.DEGRADATION_MULTIPLIER,
) -> DataFrame:
    """The monitoring summary of every version at the end of every day, from what was known then.

    ``versions`` has ``model_version`` and ``validation_mae``. All days come from one plan:
    hours evaluated per target day tell how many target days reach back to the recent
    rows of each day, and only predictions for those are looked at again.
    """
    check_policy(0.0, multiplier, min_samples, recent_limit)
    rows = known_predictions(log, demand, start, end).withColumn("target_day", F.to_date("target_datetime"))
    days = F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    hours = rows.groupBy("model_version", "target_day", "zone_id", "target_datetime").agg(F.min("appeared").alias("appeared"))
    counted = hours.groupBy("model_version", "target_day", "appeared").agg(F.count(F.lit(1)).alias("n"))
    until = F.sequence(F.col("appeared"), F.lit(str(end)).cast("date"))
    counted = counted.withColumn("date", F.explode(until)).groupBy("model_version", "date", "target_day").agg(F.sum("n").alias("n"))
    later = Window.partitionBy("model_version", "date").orderBy(F.desc("target_day")).rowsBetween(Window.unboundedPreceding, -1)
    looked_at = counted.withColumn("later", F.coalesce(F.sum("n").over(later), F.lit(0))).where(F.col("later") < recent_limit)
    seen = rows.join(looked_at.select("model_version", "date", "target_day"), ["model_version", "target_day"])
    seen = seen.where(F.col("date").between(F.col("valid_from"), F.col("valid_to")))
    latest_first = Window.partitionBy("model_version", "date").orderBy(F.desc("target_datetime"), F.desc("zone_id"))
    recent = seen.withColumn("rank", F.row_number().over(latest_first)).where(F.col("rank") <= recent_limit)
    figures = recent.withColumn("squared", F.col("error") * F.col("error")).groupBy("date", "model_version").agg(
        F.count(F.lit(1)).alias("evaluation_count"),
        _mean_of_numbers("error").alias("recent_mae"),
        F.sqrt(_mean_of_numbers("squared")).alias("recent_rmse"),
        F.max("target_datetime").alias("latest_target_datetime"),
    )
    judged = versions.withColumn("date", F.explode(days)).withColumn("threshold_mae", F.col("validation_mae") * multiplier)
    count = F.coalesce("evaluation_count", F.lit(0))
    return judged.join(figures, ["date", "model_version"], "left").select(
        "date", "model_version", count.cast("bigint").alias("evaluation_count"), "recent_mae", "recent_rmse", "threshold_mae",
        status_column(count, F.col("recent_mae"), F.col("threshold_mae"), min_samples).alias("evaluation_status"),
        "latest_target_datetime",
    )
