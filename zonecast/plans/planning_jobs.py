"""Jobs for planning ahead: whole-day forecasts, the worth of refitting, and where to send free cabs."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.timecols import add_hours, hour_floor, ntz_lit
from zonecast.operators import day_ahead, positioning
from zonecast.operators.boosting import PoissonBoosting, PoissonBoostingModel
from zonecast.operators.features import MODEL_FEATURES, TARGET
from zonecast.plans import inputs
from zonecast.plans.demand_jobs import feature_build
from zonecast.plans.training_jobs import champion_model, preset, served
from zonecast.session import run_id, work_path
from zonecast.sources.tables import Tables


def day_ahead_forecast(spark: SparkSession, data_dir: str, start: dt.date = C.SCORING_START,
                       end: dt.date = C.SCORING_END + dt.timedelta(days=1)) -> DataFrame:
    """Forecast all hours of each day of ``[start, end]`` at its first midnight, beside the demand that came.

    One version of the champion makes all forecasts. Hours without demand yet have no actual count.
    """
    _, model = champion_model(spark, data_dir)
    demand = inputs.demand(spark, data_dir)
    weeks = day_ahead.known_weeks(demand).where(F.col("date").between(F.lit(start), F.lit(end)))
    actual = demand.select(F.col("timestamp").alias("target_datetime"), "zone_id", F.col("trip_count").alias("actual_trip_count"))
    return day_ahead.forecast_days(model, weeks).join(actual, ["target_datetime", "zone_id"], "left")


def walk_forward_validation(spark: SparkSession, data_dir: str, starts: tuple[dt.date, ...] = C.REFIT_DATES,
                            end: dt.date = C.SCORING_END, preset_name: str = C.DEFAULT_PRESET) -> DataFrame:
    """Compare a model refitted at the start of each period with the first period's model and the naive forecast.

    A model learns from all rows before its period. All three are scored on the same later
    rows. The models serve this comparison alone and aren't registered.
    """
    rows = feature_build(spark, data_dir)

    def fit(start: dt.date) -> tuple[PoissonBoostingModel, int]:
        earlier = rows.where(F.col("timestamp") < ntz_lit(start))
        estimator = PoissonBoosting(MODEL_FEATURES, TARGET, "zone_id", preset(preset_name), key_columns=["zone_id", "timestamp"])
        return estimator.fit(earlier), earlier.count()

    # The fits don't depend on each other, and a small one keeps a single core busy.
    with ThreadPoolExecutor(len(starts)) as pool:
        fitted = list(pool.map(fit, starts))
    frozen, scored = fitted[0][0], []
    for start, stop, (refitted, _) in zip(starts, [*starts[1:], end + dt.timedelta(days=1)], fitted):
        period = rows.where((F.col("timestamp") >= ntz_lit(start)) & (F.col("timestamp") < ntz_lit(stop))).select(*MODEL_FEATURES, TARGET)
        scored.append(frozen.transform(refitted.transform(period, "refitted"), "frozen").withColumn("period_start", F.lit(start)))
    target = F.col(TARGET)
    errors = reduce(DataFrame.unionByName, scored).groupBy("period_start").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.avg(F.abs(target - served(F.col("refitted")))).alias("refitted_mae"),
        F.avg(F.abs(target - served(F.col("frozen")))).alias("frozen_mae"),
        F.avg(F.abs(target - F.col("lag_24h"))).alias("naive_mae"),
    )
    periods = spark.createDataFrame([(start, n) for start, (_, n) in zip(starts, fitted)], "period_start date, train_rows bigint")
    return periods.join(errors, "period_start", "left").select(
        "period_start", "train_rows", F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"), "refitted_mae", "frozen_mae", "naive_mae"
    )


def fleet_positioning(spark: SparkSession, data_dir: str, start: dt.date = C.SCORING_START, end: dt.date = C.SCORING_END) -> DataFrame:
    """For each hour, how many of the cabs freed in the hour before can meet pickups expected elsewhere, and the driving it takes.

    Expected are the pickups of a day earlier. A drive takes the mean time of all trips between
    the two zones. The moves themselves are written under the shared work folder (see :func:`planned_moves`).
    """
    trips = Tables(spark, data_dir).trips
    zones = inputs.zones(spark, data_dir).select("zone_id")
    hours = (F.col("timestamp") >= ntz_lit(start)) & (F.col("timestamp") < ntz_lit(end + dt.timedelta(days=1)))
    dropoff = F.col("tpep_dropoff_datetime")
    freed = trips.groupBy(add_hours(hour_floor(dropoff), 1).alias("timestamp"), F.col("DOLocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("freed")
    ).where(hours)
    expected = feature_build(spark, data_dir).where(hours).select("timestamp", "zone_id", F.col("lag_24h").cast("bigint").alias("expected"))
    surplus = F.coalesce("freed", F.lit(0)) - F.col("expected")
    path = work_path(spark, "positioning", run_id())
    expected.join(freed, ["timestamp", "zone_id"], "left").select("timestamp", "zone_id", surplus.alias("surplus")).write.parquet(path + "/balance")
    balance = spark.read.parquet(path + "/balance")

    took = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), dropoff)
    drives = trips.where(dropoff >= F.col("tpep_pickup_datetime")).groupBy(
        F.col("PULocationID").alias("from_zone"), F.col("DOLocationID").alias("to_zone")
    ).agg((F.avg(took) / 60e6).alias("minutes"))
    for side in ("from_zone", "to_zone"):
        drives = drives.join(zones.withColumnRenamed("zone_id", side), side, "left_semi")
    positioning.best_moves(balance, drives).write.parquet(path + "/moves")

    moves = planned_moves(spark, path).groupBy("timestamp").agg(
        F.sum("cabs").alias("moved_cabs"), F.sum(F.col("cabs") * F.col("minutes")).alias("total_minutes")
    )
    totals = balance.groupBy("timestamp").agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("surplus"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("shortage")
    )
    return totals.join(moves, "timestamp", "left").select(
        "timestamp", "surplus", "shortage", F.coalesce("moved_cabs", F.lit(0)).cast("bigint").alias("moved_cabs"),
        F.coalesce("total_minutes", F.lit(0.0)).alias("total_minutes"),
    )


def planned_moves(spark: SparkSession, path: str) -> DataFrame:
    """The moves that a positioning run wrote: hour, from zone, to zone, cabs and the minutes of each drive."""
    return spark.read.schema(positioning.MOVES).parquet(path + "/moves")
