"""Forecasts of a whole day from what is known at its first midnight."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import HISTORY_HOURS, LAG_HOURS, ROLLING_HOURS
from zonecast.functions.timecols import add_hours
from zonecast.operators.boosting import PoissonBoostingModel


def known_weeks(demand: DataFrame) -> DataFrame:
    """For each zone and day ``date`` whose seven days before have all their hours: their demand, hour by hour.

    The day after the last one of ``demand`` has a row too.
    """
    days = demand.groupBy("zone_id", F.to_date("timestamp").alias("day")).agg(
        F.sort_array(F.collect_list(F.struct("timestamp", F.col("trip_count").cast("double").alias("n")))).getField("n").alias("hours")
    )
    week = Window.partitionBy("zone_id").orderBy(F.unix_date("day")).rangeBetween(1 - HISTORY_HOURS // 24, 0)
    known = days.select("zone_id", F.date_add("day", 1).alias("date"), F.flatten(F.collect_list("hours").over(week)).alias("known"))
    return known.where(F.size("known") == HISTORY_HOURS)


def forecast_days(model: PoissonBoostingModel, weeks: DataFrame) -> DataFrame:
    """The 24 hours of each zone and day of ``weeks``, each one forecast from the known hours and the forecasts before it.

    Forecasts of one day depend on no other zone or day. All rows of a batch therefore go
    through the day together, an hour at a time.
    """
    predict = model.predictor()

    def forecast(batches):
        for rows in batches:
            demand = np.zeros((len(rows), HISTORY_HOURS + 24))
            if len(rows):
                demand[:, :HISTORY_HOURS] = np.stack(rows["known"])
            for hour in range(24):
                now = HISTORY_HOURS + hour
                features = rows[["zone_id", "date", "day_of_week", "is_weekend"]].assign(
                    hour=hour,
                    **{f"lag_{k}h": demand[:, now - k] for k in LAG_HOURS},
                    **{f"rolling_mean_{k}h": demand[:, now - k : now].mean(axis=1) for k in ROLLING_HOURS},
                )
                found = predict(features)
                # Below zero and NaN count as zero, as in serving.
                demand[:, now] = np.where(found > 0, found, 0.0)
                yield features.assign(predicted_trip_count=demand[:, now])[names]

    weekday = F.weekday("date")
    rows = weeks.select(F.col("zone_id").cast("int"), "date", weekday.alias("day_of_week"), weekday.isin(5, 6).cast("int").alias("is_weekend"), "known")
    schema = "zone_id int, date date, hour int, lag_1h double, lag_24h double, rolling_mean_3h double, predicted_trip_count double"
    names = [field.split()[0] for field in schema.split(", ")]
    return rows.mapInPandas(forecast, schema).select(
        add_hours(F.col("date").cast("timestamp_ntz"), F.col("hour")).alias("target_datetime"), "zone_id", *names[3:]
    )
