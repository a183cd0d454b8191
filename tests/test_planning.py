"""Whole-day forecasts, walk-forward validation and cab moves."""

import datetime as dt
import itertools

import numpy as np
import pytest

from oracle import duckdb_connection
from zonecast.operators.day_ahead import forecast_days, known_weeks
from zonecast.operators.positioning import plan_moves
from zonecast.plans import planning_jobs
from zonecast.plans.demand_jobs import FEATURE_BUILD_SQL


def best_plan(minutes, spare, wanted):
    """The most cabs and the fewest minutes, by trying every number of cabs on every link."""
    links = [(i, j) for i in range(len(spare)) for j in range(len(wanted)) if minutes[i, j] < np.inf]
    best = (0, 0.0)
    for cabs in itertools.product(*[range(min(spare[i], wanted[j]) + 1) for i, j in links]):
        plan = np.zeros(minutes.shape, int)
        for (i, j), n in zip(links, cabs):
            plan[i, j] = n
        if (plan.sum(1) <= spare).all() and (plan.sum(0) <= wanted).all():
            best = min(best, (-plan.sum(), sum(minutes[i, j] * n for (i, j), n in zip(links, cabs))))
    return -best[0], best[1]


def test_moves_equal_the_best_of_all_plans():
    random = np.random.default_rng(3)
    for _ in range(150):
        m, n = random.integers(1, 4, 2)
        minutes = random.integers(1, 6, (m, n)) * random.choice([1.0, 0.7])
        minutes[random.random((m, n)) < 0.3] = np.inf
        spare, wanted = random.integers(1, 4, m), random.integers(1, 4, n)
        plan = plan_moves(minutes, spare, wanted)
        assert (plan >= 0).all() and (plan.sum(1) <= spare).all() and (plan.sum(0) <= wanted).all()
        cabs, total = best_plan(minutes, spare, wanted)
        assert plan.sum() == cabs
        assert np.where(plan > 0, plan * np.where(plan > 0, minutes, 0), 0).sum() == pytest.approx(total)


def test_positioning_balances_every_hour(spark, small_dir):
    rows = {r["timestamp"]: r for r in planning_jobs.fleet_positioning(spark, small_dir).collect()}
    expected = duckdb_connection(small_dir).sql(f"""
        WITH f AS ({FEATURE_BUILD_SQL}),
        b AS (SELECT f.timestamp, (SELECT count(*) FROM trips t WHERE t.DOLocationID = f.zone_id
                AND t.tpep_dropoff_datetime >= f.timestamp - INTERVAL 1 HOUR AND t.tpep_dropoff_datetime < f.timestamp) - f.lag_24h AS s
              FROM f WHERE f.timestamp >= TIMESTAMP '2025-01-27')
        SELECT timestamp, sum(greatest(s, 0)), sum(greatest(-s, 0)) FROM b GROUP BY 1""").fetchall()
    assert len(rows) == len(expected) == 64 * 24
    for timestamp, surplus, shortage in expected:
        row = rows[timestamp]
        assert (row["surplus"], row["shortage"]) == (surplus, shortage)
        assert 0 <= row["moved_cabs"] <= min(surplus, shortage)
        assert (row["total_minutes"] > 0) == (row["moved_cabs"] > 0)


class Stub:
    """A model with a plain formula; it is below zero at first and not a number at 05:00."""

    def predictor(self):
        def predict(rows):
            found = 0.5 * rows["lag_1h"] + 0.25 * rows["rolling_mean_3h"] + 0.01 * rows["lag_168h"] + rows["day_of_week"] - 2.0
            return found.where(rows["hour"] != 5)

        return predict


def test_each_hour_of_a_day_builds_on_the_forecasts_before_it(spark):
    start = dt.datetime(2025, 2, 1)
    counts = np.random.default_rng(1).integers(0, 9, 9 * 24).tolist()
    demand = spark.createDataFrame([(4, start + dt.timedelta(hours=h), n) for h, n in enumerate(counts)], "zone_id int, timestamp timestamp_ntz, trip_count int")
    found = {r["target_datetime"]: r for r in forecast_days(Stub(), known_weeks(demand)).collect()}
    assert len(found) == 3 * 24  # the eighth and ninth day, and the one after them
    for day in (7, 8, 9):
        known = [float(n) for n in counts[: day * 24]]
        for hour in range(24):
            time = start + dt.timedelta(days=day, hours=hour)
            mean = sum(known[-3:]) / 3
            row = found[time]
            assert (row["lag_1h"], row["lag_24h"], row["rolling_mean_3h"]) == pytest.approx((known[-1], known[-24], mean))
            value = 0.0 if hour == 5 else max(0.0, 0.5 * known[-1] + 0.25 * mean + 0.01 * known[-168] + time.weekday() - 2.0)
            assert row["predicted_trip_count"] == pytest.approx(value)
            known.append(value)


def test_walk_forward_validation(spark, small_dir):
    starts, end = (dt.date(2025, 1, 27), dt.date(2025, 2, 10)), dt.date(2025, 2, 12)
    first, second = sorted(planning_jobs.walk_forward_validation(spark, small_dir, starts, end, "compact").collect())
    assert first["refitted_mae"] == first["frozen_mae"] and second["refitted_mae"] != second["frozen_mae"]
    expected = duckdb_connection(small_dir).sql(f"""
        WITH f AS ({FEATURE_BUILD_SQL}), p AS (SELECT * FROM (VALUES (DATE '2025-01-27', DATE '2025-02-10'), (DATE '2025-02-10', DATE '2025-02-13')) t(a, b))
        SELECT a, count(*) FILTER (WHERE timestamp < a), count(*) FILTER (WHERE timestamp >= a AND timestamp < b),
          avg(abs(target_trip_count - lag_24h)) FILTER (WHERE timestamp >= a AND timestamp < b) FROM f, p GROUP BY 1 ORDER BY 1""").fetchall()
    for row, (start, train, test, naive) in zip((first, second), expected):
        assert (row["period_start"], row["train_rows"], row["test_rows"]) == (start, train, test)
        assert row["naive_mae"] == pytest.approx(naive)
