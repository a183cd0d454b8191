"""Each deterministic job against its reference SQL evaluated by DuckDB over the same tables."""

import pytest

from oracle import assert_same, duckdb_connection
from zonecast.plans import (
    demand_jobs,
    ingest_jobs,
    monitoring_jobs,
    replay_jobs,
    revision_jobs,
    scoring_jobs,
    service_jobs,
    snapshot_jobs,
)
from zonecast.streaming import jobs as streaming_jobs

CASES = [
    (demand_jobs, ["borough_zones", "hourly_counts", "historical_backfill", "feature_build"]),
    (snapshot_jobs, ["training_snapshot", "chronological_split", "split_profile", "label_check", "naive_baseline",
                     "validation_residuals", "error_by_zone", "hourly_actual_vs_predicted", "residual_histogram",
                     "naive_backtest", "feature_drift"]),
    (ingest_jobs, ["trips_to_csv", "bootstrap_months", "batch_summary", "trip_profile", "top_zones",
                   "changed_days", "batch_validation", "missing_days"]),
    (scoring_jobs, ["request_validation", "point_in_time_features", "history_gaps"]),
    (monitoring_jobs, ["prediction_log_load", "latest_predictions", "evaluation_table", "recent_window", "performance_by_version",
                       "champion_reference", "model_monitoring", "monitoring_backfill", "prediction_intervals"]),
    (service_jobs, ["request_counts", "request_rate", "error_rates", "prediction_counts", "prediction_histogram",
                    "active_model"]),
    (replay_jobs, ["daily_replay", "daily_batch_summary"]),
    (revision_jobs, ["demand_versions"]),
    (streaming_jobs, ["stream_daily_replay", "stream_hourly_counts", "stream_request_rate",
                      "stream_prediction_counts", "late_ground_truth", "stream_model_monitoring"]),
]
PARAMS = [(module, name) for module, names in CASES for name in names]


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_job_matches_reference_sql(spark, data_root, module, name):
    data_dir = f"{data_root}/sf0.01"
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, duckdb_connection(data_dir), getattr(module, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("module,name", PARAMS, ids=[n for _, n in PARAMS])
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, module, name):
    """The same comparison over the small copy of the tables with nulls, repeats and repeated keys."""
    data_dir = f"{data_root}/odd"
    df = getattr(module, name)(spark, data_dir)
    assert_same(df, duckdb_connection(data_dir), getattr(module, f"{name.upper()}_SQL"))
