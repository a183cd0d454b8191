"""Properties of the distributed Poisson boosted-tree model on seeded seasonal counts built here."""

import datetime as dt

import numpy as np
import pytest

from zonecast.operators.boosting import BoostingParams, PoissonBoosting, PoissonBoostingModel
from zonecast.operators.evaluation import regression_metrics

FEATURES = ["zone_id", "hour", "day_of_week", "lag_24h"]


@pytest.fixture(scope="module")
def seasonal(spark):
    rng = np.random.default_rng(7)
    rows = []
    for zone in range(40):
        level = 2 + zone % 5
        for i in range(24 * 21):
            hour, dow = i % 24, (i // 24) % 7
            mean = level * (1.5 + np.sin(hour / 24 * 2 * np.pi)) * (1.3 if dow < 5 else 0.7)
            rows.append((dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), zone, hour, dow, float(rng.poisson(mean))))
    df = spark.createDataFrame(rows, "timestamp timestamp_ntz, zone_id int, hour int, day_of_week int, y double")
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    w = Window.partitionBy("zone_id").orderBy("timestamp")
    return df.withColumn("lag_24h", F.lag("y", 24).over(w)).dropna().cache()


def test_fit_is_finite_positive_reproducible_and_beats_naive(spark, seasonal, tmp_path):
    train = seasonal.where("timestamp < timestamp_ntz'2025-01-18 00:00:00'")
    val = seasonal.where("timestamp >= timestamp_ntz'2025-01-18 00:00:00'")
    params = BoostingParams(learning_rate=0.3, max_iter=30, max_leaf_nodes=15, l2_regularization=0.1)
    est = PoissonBoosting(FEATURES, "y", "zone_id", params, key_columns=["zone_id", "timestamp"])
    model = est.fit(train)
    pred = model.transform(val)
    values = [r.prediction for r in pred.select("prediction").collect()]
    assert all(np.isfinite(v) and v > 0 for v in values)
    again = est.fit(train).transform(val).select("prediction").collect()
    assert [r.prediction for r in again] == values
    path = str(tmp_path / "model")
    model.save(spark, path)
    reloaded = PoissonBoostingModel.load(spark, path)
    assert reloaded.features == FEATURES
    assert [r.prediction for r in reloaded.transform(val).select("prediction").collect()] == values
    mae = regression_metrics(pred, "y", "prediction").first().mae
    naive = regression_metrics(val, "y", "lag_24h").first().mae
    assert mae < naive


def test_refuses_bad_targets(spark):
    df = spark.createDataFrame([(1, 0, 0, 1.0, y) for y in (2.0, 3.0, -1.0, 5.0)],
                               "zone_id int, hour int, day_of_week int, lag_24h double, y double")
    with pytest.raises(ValueError):
        PoissonBoosting(FEATURES, "y", "zone_id").fit(df)
    zeros = spark.createDataFrame([(1, 0, 0, 1.0, 0.0)] * 5, "zone_id int, hour int, day_of_week int, lag_24h double, y double")
    with pytest.raises(ValueError):
        PoissonBoosting(FEATURES, "y", "zone_id").fit(zeros)


def test_several_tasks_fit_what_one_task_fits(seasonal):
    """Tasks exchange sums of gradients, so the trees may differ by rounding only."""
    params = BoostingParams(learning_rate=0.3, max_iter=2, max_leaf_nodes=4)
    found = [
        PoissonBoosting(FEATURES, "y", "zone_id", params, key_columns=["zone_id", "timestamp"], task_rows=rows).fit(seasonal)
        for rows in (100_000, 7_000)
    ]
    one, several = ([r.prediction for r in m.transform(seasonal.where("zone_id < 5")).select("prediction").collect()] for m in found)
    assert several == pytest.approx(one, rel=1e-6) and len(set(one)) > 3
