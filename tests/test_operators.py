"""Operators on small tables built here, including odd rows, with hand-computed answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from zonecast.functions.fingerprint import fingerprint_aggregates, fingerprint_text
from zonecast.functions.parsing import parse_pickup_text, parse_zone_text
from zonecast.functions.timecols import hour_floor, local_epoch_seconds
from zonecast.operators import evaluation as ev
from zonecast.operators import monitoring as M
from zonecast.operators import point_in_time as pit
from zonecast.operators import telemetry as tel
from zonecast.operators.demand import dense_demand
from zonecast.operators.features import model_features
from zonecast.operators.requests import validate_requests
from zonecast.operators.zones import borough_zones
from zonecast.sources.storage import read_current, replace_table
from zonecast.sources.tables import PREDICTION_LOG


def ramp(spark, zone, hours, offset=0, start=dt.datetime(2025, 1, 1)):
    rows = [(start + dt.timedelta(hours=i), zone, offset + i) for i in range(hours)]
    return spark.createDataFrame(rows, "timestamp timestamp_ntz, zone_id int, trip_count int")


def test_dense_demand_fills_zero_and_filters_borough(spark):
    """A made-up harbour district with one quiet zone, and pickups just outside the day."""
    day = dt.datetime(2025, 5, 6)
    pickups = [(0, 31), (59, 31), (60, 31), (23 * 60 + 59, 48), (24 * 60, 48), (-1, 48), (300, 77), (300, None)]
    rows = [(day + dt.timedelta(minutes=m), zone) for m, zone in pickups] + [(None, 31)]
    trips = spark.createDataFrame(rows, "tpep_pickup_datetime timestamp_ntz, PULocationID int")
    places = [(31, "HARBOUR", "Pier"), (48, "harbour", "Docks"), (52, "Harbour", "Lighthouse"), (48, "Hills", "Docks again"),
              (77, "Hills", "Summit"), (80, "Harbour ", "Padded"), (81, None, "Nowhere")]
    lookup = spark.createDataFrame(places, "LocationID int, Borough string, Zone string")
    zones = borough_zones(lookup, "harbour")
    assert sorted(r.zone_id for r in zones.collect()) == [31, 48, 52]
    found = dense_demand(trips, zones, day.date(), day.date()).collect()
    assert len(found) == 3 * 24
    assert {(r.zone_id, r.timestamp.hour): r.trip_count for r in found if r.trip_count} == {(31, 0): 2, (31, 1): 1, (48, 23): 1}


def test_hour_floor_keeps_spring_forward_hour(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),)], "t timestamp_ntz")
        assert df.select(hour_floor("t")).first()[0] == dt.datetime(2025, 3, 9, 2, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_features_ramp_and_zone_separation(spark):
    demand = ramp(spark, 161, 200).unionByName(ramp(spark, 162, 170, offset=1000))
    f = model_features(demand)
    first = f.where("zone_id = 161").orderBy("timestamp").first()
    assert first.timestamp == dt.datetime(2025, 1, 8, 0, 0)
    assert (first.target_trip_count, first.lag_1h, first.lag_24h, first.lag_168h, first.rolling_mean_3h) == (
        168, 167.0, 144.0, 0.0, 166.0)
    first162 = f.where("zone_id = 162").orderBy("timestamp").first()
    assert (first162.lag_1h, first162.lag_168h) == (1167.0, 1000.0)
    assert f.count() == (200 - 168) + (170 - 168)


def test_point_in_time_features_and_gaps(spark):
    history = pit.history_of(ramp(spark, 161, 8 * 24))
    requests = spark.createDataFrame(
        [(1, 161, dt.datetime(2025, 1, 8, 18)), (2, 161, dt.datetime(2025, 1, 8, 18)),  # repeated request
         (3, 999, dt.datetime(2025, 1, 8, 18)), (4, 161, dt.datetime(2025, 1, 3, 0))],
        "request_id long, zone_id long, target_datetime timestamp_ntz",
    )
    feats = {r.request_id: r for r in pit.point_in_time_features(history, requests).collect()}
    assert set(feats) == {1, 2}
    r = feats[1]
    assert (r.lag_1h, r.lag_2h, r.lag_3h, r.lag_24h, r.lag_168h) == (185.0, 184.0, 183.0, 162.0, 18.0)
    assert (r.rolling_mean_3h, r.rolling_mean_6h, r.rolling_mean_24h) == (184.0, 182.5, 173.5)
    gaps = {g.request_id: g for g in pit.history_gaps(history, requests).collect()}
    assert gaps[3].reason == "no_history" and gaps[3].missing_hours == 168
    assert gaps[4].reason == "history_gap" and gaps[4].missing_hours == 168 - 48
    assert gaps[4].first_missing[0] == dt.datetime(2024, 12, 27, 0)


def test_point_in_time_refuses_a_gap_no_feature_reads(spark):
    history = pit.history_of(ramp(spark, 161, 8 * 24).where(F.col("timestamp") != dt.datetime(2025, 1, 4, 14)))
    requests = spark.createDataFrame([(1, 161, dt.datetime(2025, 1, 8, 18))],
                                     "request_id long, zone_id long, target_datetime timestamp_ntz")
    assert pit.point_in_time_features(history, requests).count() == 0
    assert pit.history_gaps(history, requests).first().missing_hours == 1


def test_clock_features_equal_row_features_on_dense_grid(spark):
    demand = ramp(spark, 161, 200)
    rows = model_features(demand).select("zone_id", "timestamp", "lag_24h", "rolling_mean_24h")
    keys = demand.select("zone_id", F.col("timestamp").alias("target_datetime"))
    clock = pit.clock_features(pit.history_of(demand), keys).where("history_hours = 168")
    joined = rows.join(clock.withColumnRenamed("target_datetime", "timestamp"), ["zone_id", "timestamp"])
    assert joined.count() == rows.count()
    bad = joined.where((rows.lag_24h != clock.lag_24h) | (rows.rolling_mean_24h != clock.rolling_mean_24h))
    assert bad.count() == 0


def test_text_parsing(spark):
    # Made-up delivery text covering the accepted and rejected layouts.
    df = spark.createDataFrame(
        [(" 2025-01-27 08:05:00 ", "161"), ("2025-01-27T08:05:00", "161.0"), ("01/27/2025 08:05", "161.5"),
         ("2025-01-27 08:05:00+07:00", " 42 "), ("", "-7"), ("2025-02-30 08:00:00", "1e2"), (None, "NaN"),
         ("junk", "abc")],
        "t string, z string",
    )
    rows = df.select(parse_pickup_text("t").alias("p"), parse_zone_text("z").alias("z")).collect()
    assert [r.p for r in rows] == [dt.datetime(2025, 1, 27, 8, 5)] * 2 + [None] * 6
    assert [r.z for r in rows] == [161, 161, None, 42, -7, None, None, None]


def test_request_validation_reasons(spark):
    # Made-up requests, one per rejection rule.
    df = spark.createDataFrame(
        [(1, 161, "2025-02-10T08:00:00"), (2, 0, "2025-02-10T08:00:00"), (3, 161, "2025-02-10T08:00:00Z"),
         (4, 161, "2025-02-10 08:00:00+07:00"), (5, 161, "2025-02-10 08:30:00"), (6, 161, "2025-02-10T08:00:17"),
         (7, 161, ""), (8, None, None), (9, 161, "2025-02-30T08:00:00"), (10, 161, "2025-02-10 08:00:00.000")],
        "request_id long, zone_id long, target_datetime string",
    )
    got = {r.request_id: r.status for r in validate_requests(df).collect()}
    assert got == {1: "accepted", 2: "invalid_zone", 3: "has_timezone", 4: "has_timezone", 5: "not_on_hour",
                   6: "not_on_hour", 7: "invalid_time", 8: "invalid_zone", 9: "invalid_time", 10: "accepted"}


def test_fingerprint_is_order_free_and_sensitive(spark):
    base = [(1, None), (None, 1), (2, 3), (2, 3)]

    def fp(rows):
        df = spark.createDataFrame(rows, "a int, b int")
        return df.agg(*fingerprint_aggregates(["a", "b"])).select(fingerprint_text()).first()[0]

    assert fp(base) == fp(list(reversed(base)))
    assert fp(base) != fp(base[:-1])
    assert fp([(1, None)]) != fp([(None, 1)])
    assert fp(base) != fp(base + [(2, 3)])


@pytest.mark.parametrize("rows,error,status", [
    (0, None, "not_evaluated"), (50, 15.0, "insufficient_samples"), (100, 0.0, "within_threshold"),
    (100, 12.5, "within_threshold"), (101, 12.6, "retrain_recommended"),
])
def test_monitoring_status_policy(spark, rows, error, status):
    data = [(dt.datetime(2025, 1, 28) + dt.timedelta(hours=i), error, error * error) for i in range(rows)]
    ev_df = spark.createDataFrame(data, "target_datetime timestamp_ntz, absolute_error double, squared_error double")
    out = M.summarize_recent(ev_df, 10.0).first()
    assert out.evaluation_status == status
    assert out.threshold_mae == 12.5
    assert (out.recent_mae is None) == (rows == 0)


def test_latest_prediction_tie_breaks(spark):
    """Made-up predictions for one hour: the latest wins, then not-a-number over numbers, then the larger run."""
    hour = dt.datetime(2025, 6, 1, 4)
    logged = [(5, 900.0, "z"), (9, 3.5, "k"), (9, float("nan"), "b"), (9, float("nan"), "c"), (9, None, "y")]
    rows = [(hour - dt.timedelta(minutes=60 - m), 48, hour, value, "boats", "7", None, run) for m, value, run in logged]
    out = M.latest_predictions(spark.createDataFrame(rows, PREDICTION_LOG)).collect()
    assert len(out) == 1 and math.isnan(out[0].predicted_trip_count) and out[0].run_id == "c"


def test_bucket_quantile_matches_brute_force(spark):
    bounds = (0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0)
    durations = [0.003, 0.005, 0.02, 0.02, 0.3, 0.3, 0.3, 0.9, 12.0, 0.06]

    def brute(q):
        counts = [0] * (len(bounds) + 1)
        for d in durations:
            counts[next((i for i, b in enumerate(bounds) if d <= b), len(bounds))] += 1
        rank, cum = q * len(durations), 0
        for i, c in enumerate(counts):
            if cum + c >= rank:
                if i == len(bounds):
                    return bounds[-1]
                lower = 0.0 if i == 0 else bounds[i - 1]
                return lower + (bounds[i] - lower) * (rank - cum) / c
            cum += c

    log = spark.createDataFrame([(dt.datetime(2025, 2, 1, 10, 1), "POST", "/predict", 200, d) for d in durations],
                                "logged_at timestamp, method string, path string, status int, duration_seconds double")
    row = tel.latency_quantiles(log).first()
    assert row.p50_seconds == pytest.approx(brute(0.5)) and row.p95_seconds == pytest.approx(brute(0.95))


def test_approximate_percentiles_within_rank_error(spark, small_dir):
    from zonecast.sources.tables import read_table

    log = read_table(spark, small_dir, "request_log")
    approx = tel.latency_percentiles_approx(log).collect()
    groups = {}
    for r in tel.with_normalized_path(log).select("path", F.window("logged_at", "1 hour").start.alias("h"),
                                                    "duration_seconds").collect():
        groups.setdefault((r.path, r.h), []).append(r.duration_seconds)
    for r in approx:
        values = sorted(groups[(r.path, r.hour)])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= (q - 0.01) * n
            assert sum(x < v for x in values) <= (q + 0.01) * n


def test_histogram_bins_cover_every_row(spark):
    df = spark.createDataFrame([(float(x),) for x in [-3, -1, 0, 0, 2, 7]], "r double")
    h = ev.equal_width_histogram(df, "r", 30).orderBy("bin").collect()
    assert len(h) == 30 and sum(b["count"] for b in h) == 6 and h[-1]["count"] == 1
    const = ev.equal_width_histogram(spark.createDataFrame([(4.0,), (4.0,)], "r double"), "r", 30).collect()
    assert sum(b["count"] for b in const) == 2 and min(b.lower for b in const) == 3.5


def test_local_epoch_reads_new_york_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 28, 18),)], "t timestamp_ntz")
    assert df.select(local_epoch_seconds("t")).first()[0] == 1738105200.0


def test_status_report_reads_permissively(spark):
    # Made-up stored summaries: valid, truncated, empty, NaN token.
    reports = spark.createDataFrame([
        (1, dt.datetime(2025, 2, 1), '{"evaluated_at": "2025-02-01T00:00:00+00:00", "evaluation_status": '
                                     '"retrain_recommended", "recent_mae": 3.5, "model_version": 2}'),
        (2, dt.datetime(2025, 2, 1), '{"evaluated_at": "2025-02-01T00:00'),
        (3, dt.datetime(2025, 2, 1), ""),
        (4, dt.datetime(2025, 2, 1), '{"evaluation_status": "within_threshold", "recent_mae": NaN}'),
    ], "report_id long, written_at timestamp, summary_json string")
    got = {r.report_id: r for r in tel.status_report(reports).collect()}
    assert (got[1].status_code, got[1].recent_mae, got[1].model_version) == (3, 3.5, "2")
    assert got[1].evaluated_epoch == 1738368000.0
    assert got[2].status_code == 0 and got[2].recent_mae is None
    assert got[3].status_code == 0
    assert got[4].status_code == 2 and got[4].recent_mae is None


def test_service_dashboard_agrees_with_its_parts(spark, small_dir):
    from zonecast.plans import service_jobs

    dash = {r.window_start: r for r in service_jobs.service_dashboard(spark, small_dir).collect()}
    shares = {r.window_start: r for r in service_jobs.error_rates(spark, small_dir).collect()}
    lat = {r.window_start: r for r in service_jobs.latency_quantiles(spark, small_dir).collect()}
    preds = {}
    for r in service_jobs.prediction_counts(spark, small_dir).collect():
        preds[r.window_start] = preds.get(r.window_start, 0) + r.predictions
    assert set(dash) == set(shares) | set(preds)
    for w, row in dash.items():
        assert row.predictions == preds.get(w, 0)
        assert row.share_5xx == (shares[w].share_5xx if w in shares else None)
        assert row.predict_requests == (lat[w].requests if w in lat else 0)
        assert row.p95_seconds == (lat[w].p95_seconds if w in lat else None)


def test_summary_with_a_number_missing_is_refused(spark, tmp_path):
    from zonecast.plans.monitoring_jobs import publish_monitoring
    from zonecast.sources.storage import read_manifest

    summary = {"recent_mae": None, "recent_rmse": None, "reference_mae": 1.0, "threshold_mae": 1.25}
    assert publish_monitoring(spark, summary, {"alias": "champion"}, f"{tmp_path}/a", {})["summary_written"]
    assert read_manifest(spark, f"{tmp_path}/a/summary")["threshold_mae"] == 1.25
    refused = publish_monitoring(spark, {**summary, "recent_mae": math.nan}, {}, f"{tmp_path}/b", {})
    assert refused["refused_fields"] == ["recent_mae"] and read_manifest(spark, f"{tmp_path}/b/summary") is None


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    root = f"{tmp_path}/table"
    assert read_current(spark, root) is None
    replace_table(spark.range(3), root)
    broken = spark.range(5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken.select(F.col("id").cast("long")), root)
    assert read_current(spark, root).count() == 3
    replace_table(spark.range(2), root)
    assert read_current(spark, root).count() == 2
