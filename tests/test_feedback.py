"""Jobs over inputs that change, arrive late or come back as predictions, on small made-up tables."""

import datetime as dt
from collections import Counter

import pytest

from zonecast.plans.demand_jobs import feature_build
from zonecast.plans.ingest_jobs import bootstrap_months, daily_release
from zonecast.plans.monitoring_jobs import evaluation_table, prediction_log_load
from zonecast.plans.replay_jobs import ReplayStore, daily_batch_summary
from zonecast.plans.training_jobs import batch_scoring, prediction_feedback
from zonecast.operators.zones import borough_zones
from zonecast.sources.csv_files import read_csv_by_name
from zonecast.sources.prediction_lines import LOG_SETTING, append_prediction_lines, read_prediction_lines
from zonecast.sources.tables import PREDICTION_LOG, TRIP_BATCHES, TRIPS, ZONE_LOOKUP, Tables
from zonecast.streaming.jobs import late_ground_truth

DAY = dt.datetime(2025, 1, 1)


def save(spark, folder, name, rows, schema):
    """``rows`` hold the named columns only; the others are null."""
    full = [tuple(row.get(c) for c in schema.fieldNames()) for row in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def trips(days, each=1):
    return [{"tpep_pickup_datetime": DAY + dt.timedelta(days=d, hours=7), "PULocationID": 5} for d in days for _ in range(each)]


@pytest.fixture
def folder(spark, tmp_path):
    save(spark, tmp_path, "zone_lookup", [{"LocationID": 5, "Borough": "Manhattan", "Zone": "Harbour"}], ZONE_LOOKUP)
    return str(tmp_path)


def test_features_follow_changed_trips(spark, folder):
    end = DAY.date() + dt.timedelta(days=8)
    for each in (1, 3):
        save(spark, folder, "trips", trips(range(9), each), TRIPS)
        found = feature_build(spark, folder, end=end).where("hour = 7").collect()
        assert [(r["lag_24h"], r["target_trip_count"]) for r in found] == [(each, each)] * 2


def test_features_of_withdrawn_days_are_not_read(spark, folder, tmp_path):
    zones = borough_zones(Tables(spark, folder).zone_lookup)
    store = ReplayStore(spark, str(tmp_path / "store"))

    def deliver(batch, day, pickup):
        time = DAY + dt.timedelta(days=day)
        row = (batch, 1, time.date(), time, pickup or f"{time.date()} 08:00:00", "5")
        return spark.createDataFrame([row], TRIP_BATCHES)

    lines = deliver(0, 0, None)
    for day in range(1, 10):
        lines = lines.union(deliver(day, day, None))
    store.process(lines, zones)
    assert sorted({r["date"].day for r in store.current_features().collect()}) == [8, 9, 10]
    store.process(deliver(99, 8, "2025-03-01 08:00:00"), zones)  # a pickup of another day: 9 January is withdrawn
    assert sorted({r["date"].day for r in store.current_features().collect()}) == [8]


def test_daily_summary_replays_only_days_with_new_lines(spark, folder, monkeypatch):
    replayed, process = [], ReplayStore.process

    def watched(store, lines, zones):
        replayed.append(sorted(r[0].day for r in lines.select("batch_date").distinct().collect()))
        process(store, lines, zones)

    def deliver(*lines):
        rows = [
            {"batch_id": day, "line_no": no, "batch_date": dt.date(2025, 1, day), "tpep_pickup_datetime": f"2025-01-0{day} 08:00:00", "PULocationID": zone}
            for day, no, zone in lines
        ]
        save(spark, folder, "trip_batches", rows, TRIP_BATCHES)
        return sorted((r.date.day, r.lines, r.zones, r.pickups) for r in daily_batch_summary(spark, folder).collect())

    monkeypatch.setattr(ReplayStore, "process", watched)
    assert deliver() == []
    first = [(1, 1, "5"), (1, 2, "6"), (2, 1, "5"), (2, 1, "5")]
    assert deliver(*first) == deliver(*first) == [(1, 2, 2, 1), (2, 1, 1, 1)]
    assert deliver(*first, (2, 2, "5")) == [(1, 2, 2, 1), (2, 2, 1, 2)]
    assert replayed == [[1, 2], [2]]


def test_late_evaluations_cover_days_without_trips(spark, folder):
    save(spark, folder, "trips", trips([30]), TRIPS)
    log = [
        {"logged_at": DAY, "zone_id": 5, "target_datetime": DAY + dt.timedelta(days=d, hours=7), "predicted_trip_count": 2.0, "model_version": "1"}
        for d in (30, 31)
    ]
    save(spark, folder, "prediction_log", log, PREDICTION_LOG)
    found = late_ground_truth(spark, folder)
    assert sorted(r["actual_trip_count"] for r in found.collect()) == [0, 1]
    assert found.exceptAll(evaluation_table(spark, folder)).count() == 0


def test_prediction_lines_keep_every_value(spark, small_dir, tmp_path):
    log = Tables(spark, small_dir).prediction_log
    found = prediction_log_load(spark, small_dir)
    assert found.count() == log.count() and found.exceptAll(log).count() == 0
    path = str(tmp_path / "log")
    assert read_prediction_lines(spark, path).columns == log.columns
    time = dt.datetime(2025, 3, 9, 2, 30, 0, 123456)
    row = (time, 5, time, float("nan"), ' A\n"é ', "1", None, "")
    append_prediction_lines(spark.createDataFrame([row], PREDICTION_LOG), path)
    append_prediction_lines(spark.createDataFrame([row], PREDICTION_LOG), path)
    (tmp_path / "log" / "more.json").write_text("\n\n")
    read = read_prediction_lines(spark, path).collect()
    assert len(read) == 2 and all(str(tuple(r)) == str(row) for r in read)
    (tmp_path / "log" / "worse.json").write_text('{"zone_id": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_prediction_lines(spark, path).collect()


@pytest.mark.parametrize("line", ['{"zone_id": 1} {"zone_id": 2}', '{"zone_id": 1}, {"zone_id": 2}', '{"zone_id": 1} more', "[]", "7", '{"zone_id": "x"}'])
def test_a_line_holds_exactly_one_object(spark, tmp_path, line):
    (tmp_path / "lines.json").write_text(line)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_prediction_lines(spark, str(tmp_path)).collect()


def test_csv_files_are_read_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,text\n1,"a, ""b"""\n')
    (tmp_path / "b.csv").write_text('more,text,id\nx,"",2\ny,,3\nz,\\N,4\n')
    rows = read_csv_by_name(spark, str(tmp_path), ["id", "text"]).collect()
    assert {r.id: r.text for r in rows} == {"1": 'a, "b"', "2": "", "3": None, "4": "\\N"}
    (tmp_path / "c.csv").write_text("id,logged_at\n5,2025-01-02T03:04:05+07:00\n6,soon\n")
    with pytest.raises(ValueError, match="no column text"):
        read_csv_by_name(spark, str(tmp_path), ["id", "text"])
    with pytest.raises(Exception, match="unreadable logged_at: soon"):
        read_csv_by_name(spark, str(tmp_path / "c.csv"), ["id"]).collect()


def test_scored_requests_reach_monitoring_through_the_shared_log(spark, small_dir, tmp_path):
    before = evaluation_table(spark, small_dir).count()
    spark.conf.set(LOG_SETTING, str(tmp_path / "log"))
    try:
        scored = batch_scoring(spark, small_dir)
        hours = ["zone_id", "target_datetime", "model_version"]
        found = evaluation_table(spark, small_dir)
        assert found.count() >= before
        new = found.join(scored.select(hours), hours, "left_semi").count()
        assert 0 < new == found.join(scored.select(*hours, "predicted_trip_count"), [*hours, "predicted_trip_count"], "left_semi").count()
    finally:
        spark.conf.unset(LOG_SETTING)
    assert evaluation_table(spark, small_dir).count() == before


def test_scored_requests_are_evaluated_with_served_ones(spark, small_dir):
    rows = prediction_feedback(spark, small_dir)
    found = {(r["zone_id"], r["target_datetime"]): r for r in rows.collect()}
    assert len(found) == rows.count() and {r["source"] for r in found.values()} == {"scored", "served"}
    champion = Tables(spark, small_dir).model_versions.where("alias = 'champion'").first()["model_version"]
    for r in evaluation_table(spark, small_dir).where(f"model_version = '{champion}'").collect():
        row = found[r["zone_id"], r["target_datetime"]]
        assert row["source"] == "scored" or str(row["absolute_error"]) == str(r["absolute_error"])


def test_a_day_without_trips_is_not_released(spark, folder):
    save(spark, folder, "trips", trips([0, 1, 1, 2]) + [{"tpep_pickup_datetime": DAY, "PULocationID": 99}], TRIPS)
    days = [DAY.date() + dt.timedelta(days=d) for d in range(4)]
    released = daily_release(spark, folder, start=days[0], end=days[2]).collect()
    assert Counter(r["date"] for r in released) == {days[0]: 1, days[1]: 2, days[2]: 1}
    with pytest.raises(ValueError, match="no trips to release for days: 2025-01-04"):
        daily_release(spark, folder, start=days[0], end=days[3])


def test_no_month_has_a_trip(spark, folder):
    save(spark, folder, "trips", [{"tpep_pickup_datetime": DAY, "PULocationID": 99}], TRIPS)
    for _ in range(2):
        assert bootstrap_months(spark, folder).collect() == []
