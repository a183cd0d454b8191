"""Dashboard figures against counters that are really read every five seconds."""

import datetime as dt
import random

import pytest

from zonecast.config import LATENCY_BUCKETS
from zonecast.plans.service_jobs import scrape_compatible_rates
from zonecast.sources.tables import PREDICTION_LOG, REQUEST_LOG

START = dt.datetime(2025, 2, 1, 0, 0, 0)


def increase(events, instant, span, first):
    """``events`` are the seconds at which a counter grew, ``first`` when it began to exist."""
    readings = [r for r in range(instant - span + 5, instant + 1, 5) if r >= first]
    if len(readings) < 2:
        return None
    low, high = (sum(e <= r for e in events) for r in (readings[0], readings[-1]))
    edge = 5 if len(readings) == span // 5 else 2.5
    return high - low + min(low, (high - low) * edge / (readings[-1] - readings[0]))


def total(series, instant, span):
    found = [x for events, first in series if (x := increase(events, instant, span, first)) is not None]
    return sum(found) if found else None


def quantile(counts, q):
    if not counts[-1]:
        return None
    at = next(i for i, c in enumerate(counts) if c >= q * counts[-1])
    if at == len(LATENCY_BUCKETS):
        return LATENCY_BUCKETS[-1]
    before, lower = (counts[at - 1], LATENCY_BUCKETS[at - 1]) if at else (0, 0.0)
    return lower + (LATENCY_BUCKETS[at] - lower) * (q * counts[-1] - before) / (counts[at] - before)


def expected(requests, predictions, instant):
    seconds = lambda rows: ([r[0] for r in rows], min(r[0] for r in rows))
    groups = {k: [r for r in requests if (r[1], r[3]) == k] for k in {(r[1], r[3]) for r in requests} if k}
    asked = {k: [r for r in rows if r[2] == "/predict"] for k, rows in groups.items()}
    asked = {k: seconds(rows) for k, rows in asked.items() if rows}
    versions = [seconds([p for p in predictions if p[1] == v]) for v in {p[1] for p in predictions}]
    by_method = {m: [r for r in requests if r[1] == m and r[2] == "/predict"] for m in {k[0] for k in asked}}
    counts = [
        sum(increase([r[0] for r in rows if r[4] <= bound], instant, 300, min(r[0] for r in rows)) or 0 for rows in by_method.values())
        for bound in (*LATENCY_BUCKETS, float("inf"))
    ]
    rate, made, all_ = total(asked.values(), instant, 60), total(versions, instant, 300), total(asked.values(), instant, 300)
    shares = [(total([s for k, s in asked.items() if k[1] // 100 == c], instant, 300) or 0) / all_ if all_ else None for c in (5, 4)]
    return [None if rate is None else rate / 60, made, *shares, quantile(counts, 0.5), quantile(counts, 0.95)]


@pytest.mark.parametrize("seed", [1, 2])
def test_figures_equal_read_counters(spark, tmp_path, seed):
    generator = random.Random(seed)
    # Made up for the test: bursts with pauses between them, events exactly on a reading, counters that start late.
    at = lambda: generator.choice([70, 600, 1500]) + generator.choice([generator.uniform(0, 400), 5 * generator.randrange(60)])
    requests = [
        (round(at(), 3), generator.choice(["GET", "POST"]), generator.choice(["/predict", "/predict", "/health"]),
         generator.choice([200, 200, 404, 503]), generator.choice([0.001, 0.005, 0.3, 4.0, 30.0]))
        for _ in range(120)
    ]
    predictions = [(round(at() + 200, 3), generator.choice("12")) for _ in range(60)]
    moment = lambda s: START + dt.timedelta(seconds=s)
    spark.createDataFrame([(moment(r[0]), *r[1:]) for r in requests], REQUEST_LOG).write.parquet(f"{tmp_path}/request_log.parquet")
    rows = [(moment(s), 5, START, 1.0, "m", v, None, "r") for s, v in predictions]
    spark.createDataFrame(rows, PREDICTION_LOG).write.parquet(f"{tmp_path}/prediction_log.parquet")
    found = {int((r[0] - START).total_seconds()): list(r)[1:] for r in scrape_compatible_rates(spark, str(tmp_path)).collect()}
    times = [r[0] for r in requests]
    assert sorted(found) == [t for t in range(0, 3000, 60) if min(times) <= t <= max(times)]
    for instant, figures in found.items():
        assert figures == pytest.approx(expected(requests, predictions, instant)), instant
