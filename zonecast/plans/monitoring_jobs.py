"""Monitoring jobs: latest predictions, evaluations against actuals, recent error and the retrain decision."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.operators import intervals
from zonecast.operators import monitoring as M
from zonecast.plans import inputs
from zonecast.plans.demand_jobs import HISTORICAL_BACKFILL_SQL
from zonecast.session import dataset_key, run_id, work_path
from zonecast.sources.prediction_lines import append_prediction_lines, read_prediction_lines, shared_log
from zonecast.sources.storage import write_manifest
from zonecast.sources.tables import Tables


def prediction_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the prediction log as JSON lines, as the scoring service does, and load it from them."""
    path = work_path(spark, "prediction_lines", run_id())
    append_prediction_lines(Tables(spark, data_dir).prediction_log, path)
    return read_prediction_lines(spark, path)


PREDICTION_LOG_LOAD_SQL = "SELECT * FROM prediction_log"


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """All logged predictions: the served ones of the table, and those appended to the session's shared log."""
    served = Tables(spark, data_dir).prediction_log
    path = shared_log(spark)
    return served.unionByName(read_prediction_lines(spark, path)) if path else served


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recently logged prediction per zone, target hour and model version."""
    return M.latest_predictions(prediction_log(spark, data_dir))


LATEST_PREDICTIONS_SQL = """
SELECT logged_at, zone_id, target_datetime, predicted_trip_count, model_name, model_version, model_alias, run_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY zone_id, target_datetime, model_version
    ORDER BY logged_at DESC, predicted_trip_count DESC NULLS LAST, run_id DESC NULLS LAST,
             model_alias DESC NULLS LAST, model_name DESC NULLS LAST) AS rn
  FROM prediction_log
) WHERE rn = 1
"""


def evaluations(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.evaluation_table(latest_predictions(spark, data_dir), inputs.demand(spark, data_dir))


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predictions joined to actual hourly demand, with absolute and squared error."""
    return evaluations(spark, data_dir)


EVALUATION_TABLE_SQL = f"""
WITH d AS ({HISTORICAL_BACKFILL_SQL}), p AS ({LATEST_PREDICTIONS_SQL})
SELECT p.logged_at, p.target_datetime, p.zone_id, p.model_name, p.model_version, p.run_id, p.predicted_trip_count,
  d.trip_count AS actual_trip_count,
  abs(p.predicted_trip_count - d.trip_count) AS absolute_error,
  (p.predicted_trip_count - d.trip_count) * (p.predicted_trip_count - d.trip_count) AS squared_error
FROM p JOIN d ON d.timestamp = p.target_datetime AND d.zone_id = p.zone_id
"""


def recent_window(spark: SparkSession, data_dir: str, recent_limit: int = C.RECENT_LIMIT) -> DataFrame:
    """The latest ``recent_limit`` evaluated rows of each model version."""
    rec = M.recent_window(evaluations(spark, data_dir), recent_limit)
    return rec.select("model_version", "rank", "target_datetime", "zone_id", "absolute_error", "squared_error")


RECENT_WINDOW_SQL = f"""
SELECT model_version, CAST(rank AS INTEGER) AS rank, target_datetime, zone_id, absolute_error, squared_error FROM (
  SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY target_datetime DESC, zone_id DESC) AS rank
  FROM ({EVALUATION_TABLE_SQL})
) WHERE rank <= 500
"""


def performance_by_version(spark: SparkSession, data_dir: str, recent_limit: int = C.RECENT_LIMIT) -> DataFrame:
    """Overall and recent error of every model version with evaluated predictions."""
    ev = evaluations(spark, data_dir)
    return M.performance_by_version(ev, M.recent_window(ev, recent_limit))


PERFORMANCE_BY_VERSION_SQL = f"""
WITH e AS ({EVALUATION_TABLE_SQL}), r AS ({RECENT_WINDOW_SQL}),
o AS (SELECT model_version, count(*) AS evaluations, avg(absolute_error) AS overall_mae FROM e GROUP BY 1),
x AS (SELECT model_version, count(*) AS recent_count, avg(absolute_error) AS recent_mae, sqrt(avg(squared_error)) AS recent_rmse,
             max(target_datetime) AS latest_target_datetime FROM r GROUP BY 1)
SELECT o.model_version, CAST(evaluations AS BIGINT) AS evaluations, overall_mae,
       CAST(coalesce(recent_count, 0) AS BIGINT) AS recent_count, recent_mae, recent_rmse, latest_target_datetime
FROM o LEFT JOIN x USING (model_version)
"""


def alias_row(model_versions: DataFrame, alias: str) -> dict:
    """The registry row whose alias equals ``alias`` exactly; refuses none or several."""
    rows = model_versions.where(F.col("alias") == F.lit(alias)).limit(2).collect()
    if not rows:
        raise LookupError(f"no model version has alias {alias!r}")
    if len(rows) > 1:
        raise LookupError(f"several model versions have alias {alias!r}")
    return rows[0].asDict()


def champion_row(model_versions: DataFrame, alias: str = C.CHAMPION_ALIAS) -> dict:
    """The registry row of ``alias``, which must have a validation error."""
    row = alias_row(model_versions, alias)
    mae = row.get("validation_mae")
    if mae is None or (isinstance(mae, float) and math.isnan(mae)):
        raise ValueError(f"model version {row['model_version']} has no validation MAE")
    return row


def champion_reference(spark: SparkSession, data_dir: str, alias: str = C.CHAMPION_ALIAS) -> DataFrame:
    """The serving model's validation error, used as the monitoring reference."""
    versions = Tables(spark, data_dir).model_versions
    champion_row(versions, alias)
    return versions.where(F.col("alias") == F.lit(alias)).select(
        "model_name", "model_version", "run_id",
        F.col("validation_mae").alias("reference_mae"),
        F.coalesce(F.col("validation_rmse"), F.lit(0.0)).alias("reference_rmse"),
    )


CHAMPION_REFERENCE_SQL = """
SELECT model_name, model_version, run_id, validation_mae AS reference_mae, coalesce(validation_rmse, 0.0) AS reference_rmse
FROM model_versions WHERE alias = 'champion'
"""

SUMMARY_COLUMNS = [
    "model_version", "evaluation_count", "recent_mae", "recent_rmse", "reference_mae", "threshold_mae",
    "evaluation_status", "retrain_recommended", "latest_target_datetime", "decision",
]


def monitoring_summary(
    evaluations_df: DataFrame,
    champion: dict,
    recent_limit: int = C.RECENT_LIMIT,
    min_samples: int = C.MIN_SAMPLES,
    multiplier: float = C.DEGRADATION_MULTIPLIER,
) -> DataFrame:
    """The one-row performance summary of the champion version with the retrain decision."""
    reference = float(champion["validation_mae"])
    M.check_policy(reference, multiplier, min_samples, recent_limit)
    mine = evaluations_df.where(F.col("model_version") == F.lit(str(champion["model_version"])))
    recent = M.recent_window(mine, recent_limit)
    summary = M.summarize_recent(recent, reference, multiplier, min_samples)
    return summary.select(
        F.lit(str(champion["model_version"])).alias("model_version"),
        "*",
        F.when(F.col("retrain_recommended"), F.lit("retrain")).otherwise(F.lit("not_needed")).alias("decision"),
    ).select(*SUMMARY_COLUMNS)


def publish_monitoring(spark: SparkSession, summary_row: dict, champion: dict, path: str, params: dict) -> dict:
    """Write the summary (JSON) beside the evaluation rows.

    A summary holding a non-finite number is refused: it is not written, and a
    refusal note naming the fields is written in its place. Returns what was written.
    """
    not_finite = [
        key for key in ("recent_mae", "recent_rmse", "reference_mae", "threshold_mae")
        if isinstance(summary_row.get(key), float) and not math.isfinite(summary_row[key])
    ]
    document = {
        **summary_row,
        **params,
        "evaluated_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "model_name": champion.get("model_name"),
        "model_alias": champion.get("alias"),
        "run_id": champion.get("run_id"),
    }
    if not_finite:
        write_manifest(spark, path + "/summary_refused", {"reason": "not finite", "fields": not_finite})
        return {"path": path, "summary_written": False, "refused_fields": not_finite}
    write_manifest(spark, path + "/summary", document)
    return {"path": path, "summary_written": True}


def model_monitoring(
    spark: SparkSession,
    data_dir: str,
    recent_limit: int = C.RECENT_LIMIT,
    min_samples: int = C.MIN_SAMPLES,
    multiplier: float = C.DEGRADATION_MULTIPLIER,
    alias: str = C.CHAMPION_ALIAS,
) -> DataFrame:
    """Evaluate the champion's logged predictions against actual demand and decide whether to retrain.

    The evaluation rows are written under the shared work folder and the summary is made from them.
    When it recommends a retrain, the run goes on to it: snapshot, training and quality gate.
    The retraining itself is :func:`zonecast.plans.training_jobs.retrain_outcome`.
    """
    t = Tables(spark, data_dir)
    champion = champion_row(t.model_versions, alias)
    M.check_policy(float(champion["validation_mae"]), multiplier, min_samples, recent_limit)
    path = work_path(spark, "monitoring", dataset_key(t.path("prediction_log"), t.path("trips")), f"run={run_id()}")
    # Detail rows grow with the prediction log: every task writes its own part file.
    mine = evaluations(spark, data_dir).where(F.col("model_version") == F.lit(str(champion["model_version"])))
    mine.select(*M.EVALUATION_COLUMNS).write.parquet(path + "/evaluations")
    evaluated = spark.read.schema(mine.select(*M.EVALUATION_COLUMNS).schema).parquet(path + "/evaluations")
    summary = monitoring_summary(evaluated, champion, recent_limit, min_samples, multiplier)
    found = summary.first().asDict()
    retrained = {"reason": "performance_within_threshold"}
    if found["retrain_recommended"]:
        from zonecast.plans.training_jobs import retrain  # training reads this module's registry rows

        retrained = retrain(spark, data_dir, found["latest_target_datetime"].date())
    publish_monitoring(spark, found, champion, path, {
        "recent_limit": recent_limit, "min_samples": min_samples, "degradation_multiplier": multiplier, "retrain": retrained,
    })
    return summary


MODEL_MONITORING_SQL = f"""
WITH c AS (SELECT model_version, validation_mae AS ref FROM model_versions WHERE alias = 'champion'),
r AS (SELECT * FROM ({RECENT_WINDOW_SQL}) WHERE model_version = (SELECT model_version FROM c)),
b AS (SELECT count(*) AS n, avg(absolute_error) FILTER (WHERE NOT isnan(absolute_error)) AS mae,
  sqrt(avg(squared_error) FILTER (WHERE NOT isnan(squared_error))) AS rmse, max(target_datetime) AS latest FROM r),
a AS (SELECT n, latest, CASE WHEN n > 0 THEN coalesce(mae, 'NaN'::DOUBLE) END AS mae,
  CASE WHEN n > 0 THEN coalesce(rmse, 'NaN'::DOUBLE) END AS rmse FROM b)
SELECT (SELECT model_version FROM c) AS model_version, CAST(n AS BIGINT) AS evaluation_count, mae AS recent_mae,
  rmse AS recent_rmse, (SELECT ref FROM c) AS reference_mae, (SELECT ref FROM c) * 1.25 AS threshold_mae,
  CASE WHEN n = 0 THEN 'not_evaluated' WHEN n < 100 THEN 'insufficient_samples'
       WHEN (mae > (SELECT ref FROM c) * 1.25 AND NOT isnan(mae)) THEN 'retrain_recommended' ELSE 'within_threshold' END AS evaluation_status,
  coalesce(n >= 100 AND (mae > (SELECT ref FROM c) * 1.25 AND NOT isnan(mae)), false) AS retrain_recommended,
  latest AS latest_target_datetime,
  CASE WHEN n >= 100 AND (mae > (SELECT ref FROM c) * 1.25 AND NOT isnan(mae)) THEN 'retrain' ELSE 'not_needed' END AS decision
FROM a
"""


def monitoring_backfill(
    spark: SparkSession, data_dir: str, start: dt.date = C.SCORING_START, end: dt.date = C.SCORING_END,
    recent_limit: int = C.RECENT_LIMIT, min_samples: int = C.MIN_SAMPLES, multiplier: float = C.DEGRADATION_MULTIPLIER,
) -> DataFrame:
    """What monitoring would have said at the end of every past day, for every version that has a validation error.

    A day sees the predictions logged before the midnight that ends it, local time, and the
    demand up to then, so what came later never changes its row.
    """
    versions = Tables(spark, data_dir).model_versions.where("validation_mae is not null").select("model_version", "validation_mae")
    demand = inputs.demand(spark, data_dir, end=end)
    return M.monitoring_by_day(prediction_log(spark, data_dir), demand, versions, start, end, recent_limit, min_samples, multiplier)


MONITORING_BACKFILL_SQL = f"""
WITH d AS ({HISTORICAL_BACKFILL_SQL}),
v AS (SELECT model_version, validation_mae * 1.25 AS threshold_mae FROM model_versions WHERE validation_mae IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2025-01-27', DATE '2025-03-31', INTERVAL 1 DAY)) AS DATE) AS date),
e AS (
  SELECT p.*, abs(p.predicted_trip_count - d.trip_count) AS error,
    CAST(timezone('America/New_York', p.logged_at) AS DATE) AS known
  FROM prediction_log p JOIN d ON d.timestamp = p.target_datetime AND d.zone_id = p.zone_id
), l AS (
  SELECT days.date, e.model_version, e.zone_id, e.target_datetime, e.error,
    row_number() OVER (PARTITION BY days.date, e.zone_id, e.target_datetime, e.model_version
      ORDER BY logged_at DESC, predicted_trip_count DESC NULLS LAST, run_id DESC NULLS LAST, model_alias DESC NULLS LAST) AS n
  FROM days JOIN e ON e.known <= days.date AND e.target_datetime < days.date + INTERVAL 1 DAY
), r AS (
  SELECT *, row_number() OVER (PARTITION BY date, model_version ORDER BY target_datetime DESC, zone_id DESC) AS rank FROM l WHERE n = 1
), a AS (
  SELECT date, model_version, count(*) AS n, coalesce(avg(error) FILTER (WHERE NOT isnan(error)), 'NaN'::DOUBLE) AS mae,
    coalesce(sqrt(avg(error * error) FILTER (WHERE NOT isnan(error))), 'NaN'::DOUBLE) AS rmse, max(target_datetime) AS latest
  FROM r WHERE rank <= 500 GROUP BY 1, 2
)
SELECT date, model_version, CAST(coalesce(n, 0) AS BIGINT) AS evaluation_count, mae AS recent_mae, rmse AS recent_rmse, threshold_mae,
  CASE WHEN n IS NULL THEN 'not_evaluated' WHEN n < 100 THEN 'insufficient_samples'
    WHEN mae > threshold_mae AND NOT isnan(mae) THEN 'retrain_recommended' ELSE 'within_threshold' END AS evaluation_status,
  latest AS latest_target_datetime
FROM days CROSS JOIN v LEFT JOIN a USING (date, model_version)
"""


def prediction_intervals(spark: SparkSession, data_dir: str, percent: int = 90) -> DataFrame:
    """A range for each evaluated prediction, learned from earlier errors, and whether it held the actual demand."""
    return intervals.prediction_intervals(evaluations(spark, data_dir), percent)


PREDICTION_INTERVALS_SQL = f"""
WITH e AS (
  SELECT *, CAST(target_datetime AS DATE) AS day,
    least(CAST(target_datetime AS DATE), CAST(timezone('America/New_York', logged_at) AS DATE)) AS learned_before
  FROM ({EVALUATION_TABLE_SQL}) WHERE isfinite(absolute_error)
), s AS (SELECT DISTINCT zone_id, model_version, learned_before FROM e),
h AS (
  SELECT s.zone_id, s.model_version, s.learned_before, count(e.day) AS n,
    list_sort(coalesce(list(e.absolute_error) FILTER (WHERE e.day IS NOT NULL), [])) AS errors
  FROM s LEFT JOIN e ON e.zone_id = s.zone_id AND e.model_version = s.model_version AND e.day < s.learned_before GROUP BY 1, 2, 3
), r AS (SELECT *, errors[CAST(ceil(9 * (n + 1) / 10) AS BIGINT)] AS radius FROM h)
SELECT target_datetime, e.zone_id, e.model_version, predicted_trip_count, CAST(n AS BIGINT) AS past_count, radius,
  CASE WHEN radius IS NOT NULL THEN greatest(predicted_trip_count - radius, 0.0) END AS lower,
  CASE WHEN radius IS NOT NULL THEN greatest(predicted_trip_count + radius, 0.0) END AS upper, absolute_error <= radius AS covered
FROM e JOIN r USING (zone_id, model_version, learned_before)
"""
