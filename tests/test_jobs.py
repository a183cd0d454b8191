"""End-to-end checks of the jobs that have no reference SQL: exact partitions, round trips and policies."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from zonecast.plans import ingest_jobs, lineage_jobs, monitoring_jobs, scoring_jobs, training_jobs


@pytest.fixture(scope="module")
def copied_dir(spark, small_dir, tmp_path_factory):
    """A private copy of the tables that the refresh reads, so a test may change them."""
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("trips", "trip_batches", "zone_lookup"):
        spark.read.parquet(os.path.join(small_dir, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_feature_cache_refresh_detects_exactly_the_changed_day(spark, copied_dir):
    first = {r["date"]: r for r in lineage_jobs.feature_cache_refresh(spark, copied_dir).collect()}
    assert first and all(r["status"] == "added" and r["rebuild_demand"] for r in first.values())

    again = lineage_jobs.feature_cache_refresh(spark, copied_dir).collect()
    assert {r["status"] for r in again} == {"unchanged"}
    assert not any(r["rebuild_demand"] or r["rebuild_features"] for r in again)
    assert {r["date"]: r["fingerprint"] for r in again} == {d: r["fingerprint"] for d, r in first.items()}

    # Move one trip of the busiest day by one second: only that day's fingerprint may change.
    trips_path = os.path.join(copied_dir, "trips.parquet")
    trips = spark.read.parquet(trips_path)
    day = (trips.where(F.col("tpep_pickup_datetime").isNotNull())
           .groupBy(F.to_date("tpep_pickup_datetime").alias("d")).count().orderBy(F.desc("count"), "d").first()["d"])
    victim = (trips.where(F.to_date("tpep_pickup_datetime") == F.lit(day))
              .orderBy("tpep_pickup_datetime", "PULocationID").first()["tpep_pickup_datetime"])
    moved = trips.withColumn(
        "tpep_pickup_datetime",
        F.when(F.col("tpep_pickup_datetime") == F.lit(victim),
               F.col("tpep_pickup_datetime") + F.expr("INTERVAL 1 SECOND")).otherwise(F.col("tpep_pickup_datetime")),
    )
    changed_path = trips_path + "_changed"
    moved.write.parquet(changed_path)
    spark.read.parquet(changed_path).write.mode("overwrite").parquet(trips_path)

    after = {r["date"]: r for r in lineage_jobs.feature_cache_refresh(spark, copied_dir).collect()}
    assert {d for d, r in after.items() if r["status"] != "unchanged"} == {day}
    assert after[day]["status"] == "changed" and after[day]["rebuild_demand"]
    rebuilt = {d for d, r in after.items() if r["rebuild_features"]}
    assert rebuilt == {d for d in after if 0 <= (d - day).days <= 7}


def test_refreshed_features_equal_a_fresh_build_and_a_broken_run_is_repeated(spark, copied_dir, monkeypatch):
    from zonecast.plans import inputs
    from zonecast.session import dataset_key, work_path
    from zonecast.sources.tables import Tables

    path = os.path.join(copied_dir, "trips.parquet")
    trips = spark.read.parquet(path).cache()
    day = F.to_date("tpep_pickup_datetime") == "2025-02-10"
    trips.unionAll(trips.where(day)).coalesce(4).write.parquet(path + "_more")
    lineage_jobs.feature_cache_refresh(spark, copied_dir)
    spark.read.parquet(path + "_more").write.mode("overwrite").parquet(path)

    def broken(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(lineage_jobs, "replace_table", broken)
        with pytest.raises(OSError, match="made up"):
            lineage_jobs.feature_cache_refresh(spark, copied_dir)
    again = lineage_jobs.feature_cache_refresh(spark, copied_dir)
    assert again.where("rebuild_features").count() == 8
    t = Tables(spark, copied_dir)
    root = work_path(spark, "cache_state", dataset_key(t.path("trips"), t.path("trip_batches")))
    found = spark.read.parquet(lineage_jobs.refreshed_tables(root)[1]).drop("date")
    fresh = inputs.features(spark, copied_dir).select(found.columns)
    assert found.count() == fresh.count() and found.exceptAll(fresh).isEmpty()


def test_partition_fingerprints_count_every_row(spark, small_dir):
    got = {r["date"]: r["rows"] for r in ingest_jobs.partition_fingerprints(spark, small_dir).collect()}
    trips = spark.read.parquet(os.path.join(small_dir, "trips.parquet"))
    expected = {r["d"]: r["count"] for r in trips.groupBy(F.to_date("tpep_pickup_datetime").alias("d")).count().collect()}
    assert got == expected


def test_batch_scoring_partitions_requests_into_scored_and_rejected(spark, small_dir):
    scored = training_jobs.batch_scoring(spark, small_dir).collect()
    assert scored
    assert all(math.isfinite(r["predicted_trip_count"]) and r["predicted_trip_count"] >= 0 for r in scored)
    scored_ids = {r["request_id"] for r in scored}
    assert len(scored_ids) == len(scored)

    validation = scoring_jobs.request_validation(spark, small_dir).collect()
    accepted = {r["request_id"] for r in validation if r["status"] == "accepted"}
    gaps = {r["request_id"] for r in scoring_jobs.history_gaps(spark, small_dir).collect()}
    assert scored_ids == accepted - gaps
    with_features = {r["request_id"] for r in scoring_jobs.point_in_time_features(spark, small_dir).collect()}
    assert scored_ids == with_features


def test_replay_backtest_is_repeatable_and_in_range(spark, small_dir):
    from zonecast import config as C

    first = training_jobs.replay_backtest(spark, small_dir)
    rows = first.collect()
    assert rows
    keys = [(r["zone_id"], r["target_datetime"]) for r in rows]
    assert len(set(keys)) == len(keys)
    assert all(C.SCORING_START <= r["target_datetime"].date() <= C.SCORING_END for r in rows)
    assert all(r["predicted_trip_count"] >= 0 for r in rows)
    again = {(r["zone_id"], r["target_datetime"]): r["predicted_trip_count"]
             for r in training_jobs.replay_backtest(spark, small_dir).collect()}
    assert again == {(r["zone_id"], r["target_datetime"]): r["predicted_trip_count"] for r in rows}


def test_initial_training_gate_is_strict(spark, small_dir):
    rows = {r["config_name"]: r for r in training_jobs.initial_training(spark, small_dir).collect()}
    assert len(rows) == 2
    base = next(r for r in rows.values() if r["gate_status"] is None)
    cand = next(r for r in rows.values() if r["gate_status"] is not None)
    assert cand["gate_status"] == ("registered" if cand["mae"] < base["mae"] else "not_registered")
    assert cand["train_rows"] > 0 and cand["validation_rows"] > 0


def test_hyperparameter_search_marks_the_best_candidate(spark, small_dir):
    rows = training_jobs.hyperparameter_search(spark, small_dir).collect()
    baseline = [r for r in rows if r["learning_rate"] is None]
    candidates = [r for r in rows if r["learning_rate"] is not None]
    assert len(baseline) == 1 and not baseline[0]["is_best"] and len(candidates) == 3
    best = [r for r in candidates if r["is_best"]]
    assert len(best) == 1
    assert (best[0]["mae"], best[0]["rmse"]) == min((r["mae"], r["rmse"]) for r in candidates)
    base_mae = baseline[0]["mae"]
    for r in candidates:
        assert r["improvement_pct"] == pytest.approx((base_mae - r["mae"]) / base_mae * 100.0)


def test_retrain_outcome_follows_the_monitoring_decision(spark, small_dir):
    status = monitoring_jobs.model_monitoring(spark, small_dir).first()["evaluation_status"]
    out = training_jobs.retrain_outcome(spark, small_dir).first()
    assert out["evaluation_status"] == status
    if status == "retrain_recommended":
        assert out["decision"] == "retrain"
        assert out["gate_status"] == ("registered" if out["candidate_mae"] < out["baseline_mae"] else "not_registered")
        assert out["snapshot_rows"] == out["train_rows"] + out["validation_rows"]
    else:
        assert out["decision"] == "not_needed" and out["gate_status"] is None


def test_a_strict_reference_leads_to_a_retrain(spark, small_dir, tmp_path):
    """The champion's recorded error is made up, so low that recent errors exceed it."""
    for name in ("trips", "zone_lookup", "prediction_log"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    versions = spark.read.parquet(f"{small_dir}/model_versions.parquet")
    versions.withColumn("validation_mae", F.lit(0.001)).write.parquet(f"{tmp_path}/model_versions.parquet")
    out = training_jobs.retrain_outcome(spark, str(tmp_path), min_samples=1, preset_name="compact").first()
    assert (out["evaluation_status"], out["decision"]) == ("retrain_recommended", "retrain")
    assert out["snapshot_rows"] == out["train_rows"] + out["validation_rows"] > 0
    assert out["gate_status"] == ("registered" if out["candidate_mae"] < out["baseline_mae"] else "not_registered")


def test_promotion_review_weighs_zones_by_hours(spark, small_dir):
    rows = training_jobs.promotion_review(spark, small_dir).collect()
    (total,), zones = [r for r in rows if r["zone_id"] is None], [r for r in rows if r["zone_id"] is not None]
    assert total["hours"] == sum(r["hours"] for r in zones) and len({r["zone_id"] for r in zones}) == len(zones) > 1
    for name in ("champion_mae", "challenger_mae", "naive_mae"):
        assert total[name] == pytest.approx(sum(r[name] * r["hours"] for r in zones) / total["hours"])
    assert all(r["challenger_better"] == (r["challenger_mae"] < r["champion_mae"]) for r in rows)
    with pytest.raises(LookupError, match="no model version"):
        training_jobs.promotion_review(spark, small_dir, challenger="nobody")


def test_monitoring_timeline_ages_and_figures(spark):
    import datetime as dt

    from zonecast.operators import telemetry as tel
    from zonecast.sources.tables import MONITOR_REPORTS

    written = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up monitoring summaries, including a malformed one and non-finite figures.
    reports = spark.createDataFrame([
        (1, written, '{"evaluated_at": "2025-03-01T11:59:50+00:00", "recent_mae": 2.5, "reference_mae": 2.0, '
                     '"threshold_mae": 2.5}'),
        (2, written, '{"evaluated_at": "2025-03-01T14:00:30+02:00", "recent_mae": NaN, "reference_mae": 2.0, '
                     '"threshold_mae": Infinity}'),
        (3, written, '{"evaluated_at": "2025-03-01T12:05:00+00:00", "recent_mae": 1.0}'),
        (4, written, "not a document"),
        (5, written, '{"recent_mae": 1.0}'),
    ], MONITOR_REPORTS)
    rows = {r["report_id"]: r for r in tel.monitoring_timeline(reports, dt.datetime(2025, 3, 1, 12, 0, 0)).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["age_seconds"] == 10.0 and rows[1]["recent_mae"] == 2.5 and rows[1]["threshold_mae"] == 2.5
    assert rows[2]["age_seconds"] == 0.0  # 12:00:30 UTC is after the reference instant
    assert rows[2]["recent_mae"] is None and rows[2]["threshold_mae"] is None and rows[2]["reference_mae"] == 2.0
    assert rows[3]["age_seconds"] == 0.0 and rows[3]["reference_mae"] is None


def test_backfill_extends_published_days_like_a_fresh_build(spark, small_dir, tmp_path):
    import datetime as dt

    from zonecast.plans.demand_jobs import historical_backfill

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    root = str(tmp_path / "demand")
    first = rows(historical_backfill(spark, small_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 10), output_root=root))
    extended = rows(historical_backfill(spark, small_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 20), output_root=root))
    rerun = rows(historical_backfill(spark, small_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 20), output_root=root))
    fresh = rows(historical_backfill(spark, small_dir, dt.date(2025, 1, 1), dt.date(2025, 1, 20),
                                     output_root=str(tmp_path / "fresh")))
    assert extended == fresh == rerun
    assert len(first) * 2 == len(fresh)
