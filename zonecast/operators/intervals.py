"""Ranges around predictions, learned from the errors of earlier predictions.

A range is a split-conformal one: its half width is an order statistic of the past
absolute errors, chosen so that the wanted share of new errors stays within it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.config import LOCAL_TIME_ZONE

INTERVAL_COLUMNS = [
    "target_datetime", "zone_id", "model_version", "predicted_trip_count", "past_count", "radius", "lower", "upper", "covered",
]


def prediction_intervals(evaluations: DataFrame, percent: int = 90) -> DataFrame:
    """The range that should hold the actual demand ``percent`` times out of a hundred, for each evaluated prediction.

    A prediction learns from those of its own zone and model version whose day had
    ended both before its own day and before the local day on which it was logged.
    The radius is the k-th smallest of their n errors, k being the smallest whole
    number that is at least ``percent`` hundredths of n + 1. With too few of them there is no range.
    Rows without a finite error are left out.

    One group holds a zone's hours for one model version, so it grows with the
    calendar and not with the number of trips or of requests.
    """
    if not 0 < percent < 100:
        raise ValueError("percent must be between 0 and 100")
    error = F.col("absolute_error")
    target_day = F.unix_date(F.to_date("target_datetime"))
    logged_day = F.unix_date(F.to_date(F.from_utc_timestamp("logged_at", LOCAL_TIME_ZONE)))
    rows = evaluations.where(error.isNotNull() & ~F.isnan(error) & (error < float("inf"))).select(
        "target_datetime", "zone_id", "model_version", "predicted_trip_count", "absolute_error",
        target_day.alias("day"), F.least(target_day, logged_day).alias("learned_before"),
    )

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day", kind="stable")
        errors = group["absolute_error"].to_numpy()
        past = np.searchsorted(group["day"].to_numpy(), group["learned_before"].to_numpy())
        radius, seen = np.full(len(group), np.nan), np.empty(0)
        for n in np.unique(past):
            # The errors seen so far are in order, which makes sorting them with the new ones cheap.
            seen = np.sort(np.concatenate([seen, errors[len(seen) : n]]), kind="stable")
            k = -(-percent * (int(n) + 1) // 100)
            if k <= n:
                radius[past == n] = seen[k - 1]
        return group.drop(columns=["day", "learned_before"]).assign(past_count=past, radius=radius)

    kept = rows.drop("day", "learned_before").schema.add("past_count", "long").add("radius", "double")
    learned = rows.groupBy("zone_id", "model_version").applyInPandas(learn, kept)
    learned = learned.withColumn("radius", F.when(~F.isnan("radius"), F.col("radius")))
    predicted, radius = F.col("predicted_trip_count"), F.col("radius")

    def bound(value):
        return F.when(radius.isNotNull(), F.greatest(value, F.lit(0.0)))

    return learned.withColumns({
        "lower": bound(predicted - radius), "upper": bound(predicted + radius), "covered": error <= radius,
    }).select(*INTERVAL_COLUMNS)
