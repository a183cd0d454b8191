"""Streaming jobs give their batch results whatever the split of arrivals into micro-batches."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from oracle import spark_rows
from zonecast.plans import replay_jobs
from zonecast.session import dataset_key, work_path
from zonecast.sources.tables import REQUEST_LOG, TRIP_BATCHES, Tables
from zonecast.streaming import jobs as streaming_jobs


@pytest.fixture(scope="module")
def split_dir(data_root):
    """A data folder whose trip drops arrive as four files in arrival order."""
    source = os.path.join(data_root, "odd")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(os.path.join(source, "zone_lookup.parquet"), target)
    table = pq.read_table(os.path.join(source, "trip_batches.parquet")).sort_by("arrived_at")
    step = (table.num_rows + 3) // 4
    for k in range(4):
        pq.write_table(table.slice(k * step, step), os.path.join(target, f"trip_batches-{k}.parquet"))
    return target


def test_stream_replay_equals_batch_replay_over_split_arrivals(spark, data_root, split_dir):
    streamed = streaming_jobs.stream_daily_replay(spark, split_dir, files_per_trigger=1)
    batch = replay_jobs.daily_replay(spark, os.path.join(data_root, "odd"))
    assert spark_rows(streamed) == spark_rows(batch)
    # A restart finds nothing new and leaves the result unchanged.
    again = streaming_jobs.stream_daily_replay(spark, split_dir, files_per_trigger=1)
    assert spark_rows(again) == spark_rows(batch)


def test_stream_hourly_counts_over_split_arrivals(spark, data_root, split_dir):
    streamed = streaming_jobs.stream_hourly_counts(spark, split_dir, files_per_trigger=1)
    whole = streaming_jobs.stream_hourly_counts(spark, os.path.join(data_root, "odd"))
    assert spark_rows(streamed) == spark_rows(whole)


def test_lines_count_in_any_order_of_files(spark, tmp_path):
    """Made-up drops, the latest first and months apart, with one line delivered twice."""
    day = dt.datetime(2025, 1, 1)
    for i, month in enumerate([5, 0, 3, 5]):
        time = day + dt.timedelta(days=30 * month)
        spark.createDataFrame([(month, 1, time.date(), time, f"{time:%Y-%m-%d} 08:00:00", "5")], TRIP_BATCHES).coalesce(1).write.parquet(
            f"{tmp_path}/trip_batches-{i}.parquet")
    found = streaming_jobs.stream_hourly_counts(spark, str(tmp_path), files_per_trigger=1)
    assert sorted((r["timestamp"].date() - day.date()).days for r in found.collect()) == [0, 90, 150]
    assert {r["trip_count"] for r in found.collect()} == {1}


def test_closed_windows_are_not_rewritten(spark, tmp_path):
    """Made-up requests over six hours in twelve files: all windows come out, and few stay open."""
    start = dt.datetime(2025, 2, 1)
    times = [start + dt.timedelta(minutes=m, seconds=m % 7) for m in range(0, 360, 2)]
    for i in range(12):
        rows = [(t, "POST", "/predict", 503 if t.minute % 4 else 200, 0.1) for t in times[15 * i : 15 * i + 15]]
        spark.createDataFrame(rows, REQUEST_LOG).coalesce(1).write.parquet(f"{tmp_path}/request_log-{i:02}.parquet")
    found = streaming_jobs.stream_request_rate(spark, str(tmp_path), files_per_trigger=1)
    expected = Counter((t - dt.timedelta(seconds=t.second, minutes=k)) for t in times for k in range(5))
    assert {r["window_start"]: r["requests"] for r in found.collect()} == expected
    root = work_path(spark, "stream_request_rate", dataset_key(Tables(spark, str(tmp_path)).path("request_log")))
    still_open = [spark.read.parquet(f"{root}/open-{i}").count() for i in (0, 1)]
    assert max(still_open) < 70 and spark.read.parquet(f"{root}/closed").count() > len(expected) - 70
