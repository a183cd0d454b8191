"""Training snapshots and the validation reports built on them.

The snapshot freezes the feature rows up to a cutoff under a name carrying the
cutoff date, together with a description holding its content fingerprint.
Training re-checks that fingerprint before it reads the snapshot. The reports
score a forecast on the snapshot's validation days; the stand-in forecast is
the seasonal naive one (the count of 24 hours earlier).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.timecols import ntz_lit
from zonecast.operators import evaluation as ev
from zonecast.operators.drift import population_stability
from zonecast.operators.features import FEATURE_COLUMNS, MODEL_FEATURES
from zonecast.plans import inputs
from zonecast.plans.demand_jobs import FEATURE_BUILD_SQL, feature_build
from zonecast.session import dataset_key, run_id, work_path
from zonecast.sources.storage import read_current, read_manifest, replace_table, table_fingerprint, write_manifest
from zonecast.sources.tables import Tables


#: The lags and rolling means.
DRIFT_FEATURES = [name for name in MODEL_FEATURES if name.startswith(("lag_", "rolling_"))]


class SnapshotChanged(RuntimeError):
    """The stored snapshot no longer matches the fingerprint recorded when it was written."""


def snapshot_location(spark: SparkSession, data_dir: str, cutoff: dt.date) -> str:
    t = Tables(spark, data_dir)
    key = dataset_key(t.path("trips"), t.path("zone_lookup"))
    return work_path(spark, "snapshots", key, f"features_{cutoff.isoformat()}")


def describe_snapshot(df: DataFrame) -> dict:
    """Rows, distinct zones and first and last timestamp of a snapshot (one aggregate)."""
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("zone_id").alias("zones"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    ).first()
    return {"rows": int(row["rows"]), "zones": int(row["zones"]), "first_timestamp": row["first"],
            "last_timestamp": row["last"]}


def write_training_snapshot(spark: SparkSession, features: DataFrame, path: str, cutoff: dt.date, source: str | None = None) -> dict:
    """Write the rows up to the cutoff day and a description with their fingerprint; refuse an empty snapshot.

    ``source`` is the fingerprint of the inputs behind the features, by which later jobs see whether they changed.
    """
    rows = inputs.snapshot_rows(features, cutoff).select(*FEATURE_COLUMNS)
    replace_table(rows.repartition("zone_id").sortWithinPartitions("zone_id", "timestamp"), path)
    written = read_current(spark, path)
    description = describe_snapshot(written)
    if description["rows"] == 0:
        raise ValueError(f"snapshot up to {cutoff} is empty")
    count, fingerprint = table_fingerprint(written, FEATURE_COLUMNS)
    description.update({"name": path.rsplit("/", 1)[-1], "cutoff": cutoff.isoformat(), "fingerprint": fingerprint, "source": source})
    write_manifest(spark, path + "_description", description)
    return description


def load_verified_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot after checking its content against the recorded fingerprint."""
    description = read_manifest(spark, path + "_description")
    if description is None:
        raise SnapshotChanged(f"no description recorded for snapshot {path}")
    snapshot = read_current(spark, path).select(*FEATURE_COLUMNS)
    _, fingerprint = table_fingerprint(snapshot, FEATURE_COLUMNS)
    if fingerprint != description.get("fingerprint"):
        raise SnapshotChanged(f"snapshot {path} changed since it was written")
    return snapshot


def training_snapshot(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF) -> DataFrame:
    """Freeze features up to ``cutoff`` (whole day included) as a named, fingerprinted snapshot."""
    path = snapshot_location(spark, data_dir, cutoff)
    end = min(cutoff, C.HISTORY_END)
    write_training_snapshot(spark, inputs.features(spark, data_dir, end=end), path, cutoff, inputs.source_fingerprint(spark, data_dir, end))
    return load_verified_snapshot(spark, path)


SNAPSHOT_SQL = f"SELECT * FROM ({FEATURE_BUILD_SQL}) WHERE timestamp < TIMESTAMP '2025-01-27 00:00:00'"
TRAINING_SNAPSHOT_SQL = SNAPSHOT_SQL


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF, features: list[str] = DRIFT_FEATURES
) -> DataFrame:
    """How far each zone's features of every week after the training cutoff lie from those before it."""
    rows = feature_build(spark, data_dir)
    seen = F.col("timestamp") < ntz_lit(cutoff + dt.timedelta(days=1))
    return population_stability(rows.where(seen), rows.where(~seen), features)


FEATURE_DRIFT_SQL = f"""
WITH f AS (
  UNPIVOT (SELECT timestamp, zone_id, {', '.join(DRIFT_FEATURES)} FROM ({FEATURE_BUILD_SQL}))
  ON {', '.join(DRIFT_FEATURES)} INTO NAME feature VALUE value
), r AS (
  SELECT zone_id, feature, list(value) AS reference, avg(value) AS reference_mean FROM f WHERE timestamp < TIMESTAMP '2025-01-27' GROUP BY 1, 2
), c AS (
  SELECT CAST(date_trunc('week', timestamp) AS DATE) AS week_start, zone_id, feature, list(value) AS current, avg(value) AS current_mean
  FROM f WHERE timestamp >= TIMESTAMP '2025-01-27' GROUP BY 1, 2, 3
), e AS (
  SELECT *, list_sort(list_distinct(list_transform(range(1, 10), lambda k: list_sort(reference)[(k * len(reference) + 9) // 10]))) AS edges
  FROM r JOIN c USING (zone_id, feature)
), b AS (
  SELECT *, list_transform(range(0, len(edges) + 1), lambda i: [
    greatest(len(list_filter(reference, lambda v: len(list_filter(edges, lambda x: x < v)) = i)) / len(reference), 0.0001),
    greatest(len(list_filter(current, lambda v: len(list_filter(edges, lambda x: x < v)) = i)) / len(current), 0.0001)]) AS shares
  FROM e
)
SELECT week_start, zone_id, feature, CAST(len(current) AS BIGINT) AS rows, reference_mean, current_mean,
  list_sum(list_transform(shares, lambda s: (s[2] - s[1]) * ln(s[2] / s[1]))) AS psi
FROM b
"""


def _snapshot(spark: SparkSession, data_dir: str, cutoff: dt.date) -> DataFrame:
    """The snapshot's rows, written once for a report, so that its steps do not count the trips again."""
    path = work_path(spark, "reports", run_id())
    inputs.snapshot(spark, data_dir, cutoff).write.parquet(path)
    return spark.read.parquet(path)


def chronological_split(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                        validation_days: int = C.VALIDATION_DAYS) -> DataFrame:
    """Each snapshot row's key with 'train' or 'validation' by time."""
    return ev.chronological_split(_snapshot(spark, data_dir, cutoff), validation_days).select(
        "timestamp", "zone_id", "split"
    )


CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT timestamp, zone_id,
  CASE WHEN timestamp >= (SELECT CAST(max(timestamp)::DATE + INTERVAL 1 DAY - INTERVAL 5 DAY AS TIMESTAMP) FROM ({SNAPSHOT_SQL}))
       THEN 'validation' ELSE 'train' END AS split
FROM ({SNAPSHOT_SQL})
"""


def split_profile(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                  validation_days: int = C.VALIDATION_DAYS) -> DataFrame:
    """Rows, zones and time bounds of the train and validation splits."""
    labelled = ev.chronological_split(_snapshot(spark, data_dir, cutoff), validation_days)
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("zone_id").alias("zones"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


SPLIT_PROFILE_SQL = f"""
SELECT split, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT zone_id) AS BIGINT) AS zones,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM (SELECT *, CASE WHEN timestamp >= TIMESTAMP '2025-01-22 00:00:00' THEN 'validation' ELSE 'train' END AS split
      FROM ({SNAPSHOT_SQL}))
GROUP BY split
"""


def label_check(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF) -> DataFrame:
    """Counts of snapshot targets that a Poisson model cannot use."""
    return ev.target_check(_snapshot(spark, data_dir, cutoff))


LABEL_CHECK_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE target_trip_count IS NULL) AS BIGINT) AS null_targets,
  CAST(count(*) FILTER (WHERE isnan(target_trip_count::DOUBLE)) AS BIGINT) AS nan_targets,
  CAST(count(*) FILTER (WHERE isinf(target_trip_count::DOUBLE)) AS BIGINT) AS infinite_targets,
  CAST(count(*) FILTER (WHERE target_trip_count < 0) AS BIGINT) AS negative_targets,
  count(*) FILTER (WHERE target_trip_count IS NULL OR target_trip_count < 0) = 0 AS usable
FROM ({SNAPSHOT_SQL})
"""


def _validation_with_naive(spark: SparkSession, data_dir: str, cutoff: dt.date, validation_days: int) -> DataFrame:
    snap = _snapshot(spark, data_dir, cutoff)
    boundary = ev.validation_boundary(snap, validation_days)
    return snap.where(F.col("timestamp") >= ntz_lit(boundary)).withColumn("prediction", F.col("lag_24h"))


def naive_baseline(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                   validation_days: int = C.VALIDATION_DAYS) -> DataFrame:
    """Error of the seasonal naive forecast (count 24 hours earlier) on the validation days."""
    val = _validation_with_naive(spark, data_dir, cutoff, validation_days)
    return ev.regression_metrics(val, "target_trip_count", "prediction")


VALIDATION_SQL = f"SELECT *, lag_24h AS prediction FROM ({SNAPSHOT_SQL}) WHERE timestamp >= TIMESTAMP '2025-01-22 00:00:00'"

NAIVE_BASELINE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows, avg(abs(target_trip_count - prediction)) AS mae,
       sqrt(avg((target_trip_count - prediction) * (target_trip_count - prediction))) AS rmse
FROM ({VALIDATION_SQL})
"""


def validation_residuals(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                         validation_days: int = C.VALIDATION_DAYS) -> DataFrame:
    """Per-row residuals (actual minus prediction) of the stand-in forecast on validation rows."""
    val = _validation_with_naive(spark, data_dir, cutoff, validation_days)
    return ev.residuals(val).select(
        "timestamp", "zone_id", "target_trip_count", F.col("prediction").cast("double"), "residual", "absolute_error"
    )


VALIDATION_RESIDUALS_SQL = f"""
SELECT timestamp, zone_id, target_trip_count, prediction, target_trip_count - prediction AS residual,
       abs(target_trip_count - prediction) AS absolute_error
FROM ({VALIDATION_SQL})
"""


def error_by_zone(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                  validation_days: int = C.VALIDATION_DAYS) -> DataFrame:
    """Mean absolute error and rows of the stand-in forecast per zone on validation rows."""
    val = ev.residuals(_validation_with_naive(spark, data_dir, cutoff, validation_days))
    return val.groupBy("zone_id").agg(
        F.avg("absolute_error").alias("mean_absolute_error"), F.count(F.lit(1)).alias("rows")
    )


ERROR_BY_ZONE_SQL = f"""
SELECT zone_id, avg(abs(target_trip_count - prediction)) AS mean_absolute_error, CAST(count(*) AS BIGINT) AS rows
FROM ({VALIDATION_SQL}) GROUP BY zone_id
"""


def hourly_actual_vs_predicted(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                               validation_days: int = C.VALIDATION_DAYS, limit: int = 240) -> DataFrame:
    """Actual and predicted totals over zones per validation hour, earliest ``limit`` hours."""
    val = _validation_with_naive(spark, data_dir, cutoff, validation_days)
    return ev.hourly_totals(val, "target_trip_count", "prediction", limit)


HOURLY_ACTUAL_VS_PREDICTED_SQL = f"""
WITH h AS (
  SELECT timestamp, CAST(sum(target_trip_count) AS DOUBLE) AS actual, CAST(sum(prediction) AS DOUBLE) AS predicted
  FROM ({VALIDATION_SQL}) GROUP BY timestamp ORDER BY timestamp LIMIT 240
)
SELECT timestamp, actual, predicted, greatest((SELECT max(actual) FROM h), (SELECT max(predicted) FROM h), 1.0) AS peak FROM h
"""


def residual_histogram(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                       validation_days: int = C.VALIDATION_DAYS, bins: int = 30) -> DataFrame:
    """Equal-width histogram of validation residuals, empty bins included."""
    val = ev.residuals(_validation_with_naive(spark, data_dir, cutoff, validation_days))
    return ev.equal_width_histogram(val, "residual", bins)


RESIDUAL_HISTOGRAM_SQL = f"""
WITH r AS (SELECT CAST(target_trip_count - prediction AS DOUBLE) AS residual FROM ({VALIDATION_SQL})),
b AS (SELECT CASE WHEN min(residual) = max(residual) THEN min(residual) - 0.5 ELSE min(residual) END AS lo,
             CASE WHEN min(residual) = max(residual) THEN max(residual) + 0.5 ELSE max(residual) END AS hi FROM r),
c AS (SELECT CAST(least(floor((residual - lo) / ((hi - lo) / 30)) + 1, 30) AS INTEGER) AS bin, count(*) AS n FROM r, b GROUP BY 1),
s AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT s.bin, lo + (s.bin - 1) * ((hi - lo) / 30) AS lower, lo + s.bin * ((hi - lo) / 30) AS upper,
       CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM s CROSS JOIN b LEFT JOIN c ON c.bin = s.bin
"""


def naive_backtest(spark: SparkSession, data_dir: str, start: dt.date = C.SCORING_START,
                   end: dt.date = C.SCORING_END) -> DataFrame:
    """Daily error of the seasonal naive forecast per zone over the scoring period."""
    feats = inputs.features_between(spark, data_dir, start, end)
    diff = F.col("target_trip_count") - F.col("lag_24h")
    return feats.groupBy(F.to_date("timestamp").alias("date"), "zone_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("target_trip_count").cast("bigint").alias("actual_total"),
        F.sum("lag_24h").alias("predicted_total"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
    )


NAIVE_BACKTEST_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date, zone_id, CAST(count(*) AS BIGINT) AS hours,
  CAST(sum(target_trip_count) AS BIGINT) AS actual_total, sum(lag_24h) AS predicted_total,
  avg(abs(target_trip_count - lag_24h)) AS mae,
  sqrt(avg((target_trip_count - lag_24h) * (target_trip_count - lag_24h))) AS rmse
FROM ({FEATURE_BUILD_SQL})
WHERE timestamp >= TIMESTAMP '2025-01-27 00:00:00' AND timestamp < TIMESTAMP '2025-04-01 00:00:00'
GROUP BY 1, 2
"""
