"""Text parsing at its edges, exact CSV round trips, NaN predictions and streams over folders, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from zonecast.functions.parsing import parse_pickup_text, parse_zone_text
from zonecast.operators.monitoring import summarize_recent
from zonecast.operators.requests import validate_requests
from zonecast.plans.ingest_jobs import convert_to_csv, read_csv_table
from zonecast.streaming.jobs import stream_hourly_counts


def test_text_edges(spark):
    zones = ["161", " 161.0 ", "161\n", "161.0000000001", "-7", "+8.000", None]
    df = spark.createDataFrame([(i, z) for i, z in enumerate(zones)], "i int, z string").orderBy("i")
    assert [r[0] for r in df.select(parse_zone_text("z")).collect()] == [161, 161, None, None, -7, 8, None]
    times = spark.createDataFrame([("2025-01-27 08:05:00",), ("2025-01-27 08:05:00\n",)], "t string")
    assert [r[0] is None for r in times.select(parse_pickup_text("t")).collect()] == [False, True]


def test_request_times_with_tiny_fractions(spark):
    texts = ["2025-02-10T08:00:00", "2025-02-10T08:00:00.000", "2025-02-10T08:00:00.0000001", "2025-02-10T08:00:00\n"]
    df = spark.createDataFrame([(i, 5, t) for i, t in enumerate(texts)], "request_id long, zone_id long, target_datetime string")
    found = [r["status"] for r in validate_requests(df).orderBy("request_id").collect()]
    assert found == ["accepted", "accepted", "not_on_hour", "invalid_time"]


def test_csv_returns_every_value(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, " N "), (4, 'a "b"\nc, d\\'), (5, "plain")]
    df = spark.createDataFrame(rows, "id int, flag string")
    assert convert_to_csv(df, str(tmp_path / "csv")) == 5
    assert sorted(map(tuple, read_csv_table(spark, str(tmp_path / "csv"), df.schema).collect())) == rows


def test_one_nan_does_not_start_a_retrain(spark):
    hour = dt.datetime(2025, 2, 1)
    rows = [(1.0, 1.0, hour)] * 150 + [(float("nan"), float("nan"), hour)]
    schema = "absolute_error double, squared_error double, target_datetime timestamp_ntz"
    summary = summarize_recent(spark.createDataFrame(rows, schema), 2.0).first()
    assert (summary["evaluation_count"], summary["recent_mae"], summary["evaluation_status"]) == (151, 1.0, "within_threshold")
    only = summarize_recent(spark.createDataFrame(rows[-1:] * 120, schema), 2.0).first()
    assert only["evaluation_status"] == "within_threshold"


def test_stream_reads_part_files_and_keeps_lines_after_a_future_pickup(spark, tmp_path):
    arrived = dt.datetime(2025, 2, 2)
    schema = "batch_id long, line_no int, batch_date date, arrived_at timestamp, tpep_pickup_datetime string, PULocationID string"
    times = ["2035-01-01 00:00:00"] + ["2025-02-01 08:10:00"] * 9
    rows = [(1, i, arrived.date(), arrived, t, "5") for i, t in enumerate(times)]
    for part in (rows[:1], rows[1:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "trip_batches.parquet"))
    found = stream_hourly_counts(spark, str(tmp_path), files_per_trigger=1)
    assert found.agg(F.sum("trip_count")).first()[0] == 10
