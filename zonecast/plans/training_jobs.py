"""Model training, selection, gating, batch scoring and backtests.

Models are stored under the shared work folder keyed by the snapshot's content
fingerprint and the hyperparameters, so a model trained once on a snapshot is
reused by later jobs (selection, scoring, backtests) instead of refitted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.timecols import hour_index, ntz_lit
from zonecast.operators import evaluation as ev
from zonecast.operators import point_in_time as pit
from zonecast.operators.boosting import BoostingParams, PoissonBoosting, PoissonBoostingModel
from zonecast.operators.demand import hour_grid
from zonecast.operators.features import MODEL_FEATURES, TARGET
from zonecast.plans import inputs
from zonecast.plans.demand_jobs import feature_build
from zonecast.plans.monitoring_jobs import alias_row, champion_row, evaluations, monitoring_summary, prediction_log
from zonecast.plans.scoring_jobs import accepted_requests, demand_history, request_validation
from zonecast.plans.snapshot_jobs import load_verified_snapshot, snapshot_location, write_training_snapshot
from zonecast.session import run_id, work_path
from zonecast.sources.prediction_lines import LOG_SETTING, append_prediction_lines, shared_log
from zonecast.sources.storage import read_manifest, write_manifest
from zonecast.sources.tables import Tables

MODEL_CODE_VERSION = "poisson-boosting-v1"


def preset(name: str) -> BoostingParams:
    rate, rounds, leaves, l2 = C.BOOSTING_PRESETS[name]
    return BoostingParams(learning_rate=rate, max_iter=rounds, max_leaf_nodes=leaves, l2_regularization=l2, seed=C.SEED)


def params_from_registry(row: dict) -> BoostingParams:
    """The hyperparameters of a registered version; where it has none, those of the default preset."""
    names = ("learning_rate", "max_iter", "max_leaf_nodes", "l2_regularization")
    known = {name: row[name] for name in names if row[name] is not None}
    return replace(preset(C.DEFAULT_PRESET), **known)


class TrainingContext:
    """A verified snapshot, its fingerprint and its persisted chronological split."""

    def __init__(self, spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                 validation_days: int = C.VALIDATION_DAYS, features: DataFrame | None = None):
        self.spark = spark
        self.cutoff = cutoff
        self.path = snapshot_location(spark, data_dir, cutoff)
        description = read_manifest(spark, self.path + "_description")
        end = min(cutoff, C.HISTORY_END)
        source = inputs.source_fingerprint(spark, data_dir, end)
        if description is None or description.get("source") != source or features is not None:
            if features is None:
                features = inputs.features(spark, data_dir, end=end)
            write_training_snapshot(spark, features, self.path, cutoff, source)
        snapshot = load_verified_snapshot(spark, self.path)
        self.fingerprint = read_manifest(spark, self.path + "_description")["fingerprint"]
        checks = ev.target_check(snapshot).first()
        if not checks["usable"]:
            raise ValueError("snapshot targets must be finite and non-negative: "
                             f"{checks['null_targets']} null, {checks['nan_targets']} NaN, "
                             f"{checks['infinite_targets']} infinite, {checks['negative_targets']} negative")
        self.boundary = ev.validation_boundary(snapshot, validation_days)
        # Both sides are re-read from the written, verified snapshot (zones x hours, small). They are
        # not cached in the session: a later run that rewrites the snapshot at this path must not be
        # served the rows cached from this one.
        self.train, self.validation = ev.split_at(snapshot, self.boundary)
        self._edges: dict[int, dict[str, list[float]]] = {}
        self.train_rows = self.train.count()
        self.validation_rows = self.validation.count()
        if not self.train_rows or not self.validation_rows:
            raise ValueError("chronological split left an empty side")

    def model(self, params: BoostingParams) -> PoissonBoostingModel:
        """Fit on the train split only, or load the model fitted earlier on this snapshot with these parameters."""
        key = hashlib.sha1(json.dumps([self.fingerprint, MODEL_CODE_VERSION, params.__dict__], sort_keys=True)
                           .encode()).hexdigest()[:20]
        path = work_path(self.spark, "models", key)
        if read_manifest(self.spark, path + "_info") is not None:
            return PoissonBoostingModel.load(self.spark, path)
        estimator = PoissonBoosting(MODEL_FEATURES, TARGET, "zone_id", params, key_columns=["zone_id", "timestamp"])
        # Candidates trained on this split with the same bin count share one set of bin edges.
        if params.max_bins not in self._edges:
            self._edges[params.max_bins] = estimator.bin_edges(self.train)
        estimator.edges = self._edges[params.max_bins]
        model = estimator.fit(self.train)
        model.save(self.spark, path)
        write_manifest(self.spark, path + "_info", {
            "snapshot_fingerprint": self.fingerprint, "features": MODEL_FEATURES, "params": params.__dict__,
            "trees": len(model.trees),
        })
        return model


def _metrics(df: DataFrame, predicted: str) -> tuple[float, float]:
    row = ev.regression_metrics(df, TARGET, predicted).first()
    return float(row["mae"]), float(row["rmse"])


def poisson_boosting_fit(spark: SparkSession, data_dir: str, preset_name: str = C.DEFAULT_PRESET) -> DataFrame:
    """Fit the Poisson boosted-tree model on the train split and predict the validation split.

    The model is saved with its ordered feature list, reloaded, and the reloaded
    model makes the predictions.
    """
    ctx = TrainingContext(spark, data_dir)
    model = ctx.model(preset(preset_name))
    path = work_path(spark, "fits", run_id())
    model.save(spark, path)
    reloaded = PoissonBoostingModel.load(spark, path)
    return reloaded.transform(ctx.validation.select("timestamp", "zone_id", *MODEL_FEATURES[1:])).select(
        "timestamp", "zone_id", "prediction"
    )


def evaluate_candidates(ctx: TrainingContext, names: list[str]) -> list[dict]:
    """Validation MAE and RMSE of the naive baseline and of each named preset."""
    rows = []
    base_mae, base_rmse = _metrics(ctx.validation, "lag_24h")
    rows.append({"config_name": C.BASELINE_NAME, "mae": base_mae, "rmse": base_rmse, "params": None})
    for name in names:
        p = preset(name)
        model = ctx.model(p)
        mae, rmse = _metrics(model.transform(ctx.validation), "prediction")
        rows.append({"config_name": name, "mae": mae, "rmse": rmse, "params": p})
    return rows


def initial_training(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF,
                     preset_name: str = C.DEFAULT_PRESET) -> DataFrame:
    """Train the candidate on the snapshot's train split, score it and the naive baseline, and gate it.

    The candidate is registered (recorded under the work folder) only when its
    validation MAE is strictly below the baseline's.
    """
    ctx = TrainingContext(spark, data_dir, cutoff)
    results = evaluate_candidates(ctx, [preset_name])
    base, cand = results[0], results[1]
    passed = cand["mae"] < base["mae"]
    if passed:
        write_manifest(spark, work_path(spark, "registry", ctx.fingerprint[:20], "candidate"), {
            "snapshot": ctx.path, "snapshot_fingerprint": ctx.fingerprint, "mae": cand["mae"], "rmse": cand["rmse"],
            "baseline_mae": base["mae"], "params": cand["params"].__dict__, "features": MODEL_FEATURES,
        })
    out = [
        (C.BASELINE_NAME, base["mae"], base["rmse"], ctx.train_rows, ctx.validation_rows, None),
        (C.CANDIDATE_NAME, cand["mae"], cand["rmse"], ctx.train_rows, ctx.validation_rows,
         "registered" if passed else "not_registered"),
    ]
    return spark.createDataFrame(
        out, "config_name string, mae double, rmse double, train_rows bigint, validation_rows bigint, gate_status string"
    )


def hyperparameter_search(spark: SparkSession, data_dir: str, cutoff: dt.date = C.TRAINING_CUTOFF) -> DataFrame:
    """Compare the three presets with the naive baseline on one chronological split and mark the best."""
    ctx = TrainingContext(spark, data_dir, cutoff)
    results = evaluate_candidates(ctx, list(C.BOOSTING_PRESETS))
    base_mae = results[0]["mae"]
    ranked = sorted((r for r in results[1:]), key=lambda r: (r["mae"], r["rmse"], r["config_name"]))
    best = ranked[0]["config_name"]
    rows = []
    for r in results:
        p = r["params"]
        improvement = None
        if p is not None and base_mae != 0:
            improvement = (base_mae - r["mae"]) / base_mae * 100.0
        rows.append((
            r["config_name"], p.learning_rate if p else None, p.max_iter if p else None,
            p.max_leaf_nodes if p else None, p.l2_regularization if p else None,
            r["mae"], r["rmse"], improvement, r["config_name"] == best and p is not None,
        ))
    table = spark.createDataFrame(rows, (
        "config_name string, learning_rate double, max_iter int, max_leaf_nodes int, l2_regularization double, "
        "mae double, rmse double, improvement_pct double, is_best boolean"
    ))
    table.withColumn("snapshot_fingerprint", F.lit(ctx.fingerprint)).coalesce(1).write.mode("overwrite").parquet(
        work_path(spark, "comparisons", ctx.fingerprint[:20])
    )
    return table


def champion_model(spark: SparkSession, data_dir: str, ctx: TrainingContext | None = None):
    """The champion's registry row and a model with its hyperparameters on the training snapshot."""
    row = champion_row(Tables(spark, data_dir).model_versions)
    ctx = ctx or TrainingContext(spark, data_dir)
    return row, ctx.model(params_from_registry(row))


def served(prediction: F.Column) -> F.Column:
    """Clip at zero as the service does; NaN becomes 0."""
    return F.when(F.isnan(prediction) | prediction.isNull() | (prediction < 0), F.lit(0.0)).otherwise(prediction)


def append_prediction_log(spark: SparkSession, scored: DataFrame, data_dir: str) -> str:
    """Append scored rows to the session's shared log, or to a log of this run if it names none; returns its folder.

    The rows are logged later than everything that is in the log, also if clocks differ.
    """
    path = shared_log(spark) or work_path(spark, "prediction_log", run_id())
    last = prediction_log(spark, data_dir).agg(F.max("logged_at")).first()[0]
    later = F.greatest(F.current_timestamp(), F.lit(last) + F.expr("interval 1 microsecond"))
    append_prediction_lines(scored.withColumn("logged_at", later), path)
    return path


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table with the champion model from point-in-time history.

    Rejected requests (invalid or lacking a full week of history) are written
    with their reason; scored rows are appended to the prediction log.
    """
    row, model = champion_model(spark, data_dir)
    history = demand_history(spark, data_dir)
    accepted = accepted_requests(spark, data_dir)
    feats = pit.point_in_time_features(history, accepted)
    scored = model.transform(feats.withColumn("zone_id", F.col("zone_id").cast("int"))).select(
        "request_id", F.col("zone_id").cast("int").alias("zone_id"), "target_datetime",
        served(F.col("prediction")).alias("predicted_trip_count"),
        F.lit(row["model_name"]).alias("model_name"), F.lit(str(row["model_version"])).alias("model_version"),
        F.lit(C.CHAMPION_ALIAS).alias("model_alias"), F.lit(row["run_id"]).alias("run_id"),
    )
    out_root = work_path(spark, "scoring", run_id())
    rejected = request_validation(spark, data_dir).where(F.col("status") != "accepted").select(
        "request_id", "zone_id", F.col("status").alias("reason")
    ).unionByName(pit.history_gaps(history, accepted).select("request_id", "zone_id", "reason"))
    rejected.write.mode("overwrite").parquet(out_root + "/rejected")
    scored.write.mode("overwrite").parquet(out_root + "/scored")
    result = spark.read.parquet(out_root + "/scored")
    append_prediction_log(spark, result, data_dir)
    return result


def prediction_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the waiting requests, append them to the shared log, and evaluate the champion on that log.

    A new score is later than the served prediction for the same zone and hour, so it takes
    its place. Hours without actual demand yet are left out.
    """
    champion = str(champion_row(Tables(spark, data_dir).model_versions)["model_version"])
    earlier = prediction_log(spark, data_dir).agg(F.max("logged_at")).first()[0]
    own = shared_log(spark) is None
    if own:
        spark.conf.set(LOG_SETTING, work_path(spark, "prediction_log", run_id()))
    try:
        batch_scoring(spark, data_dir)
        found = evaluations(spark, data_dir).where(F.col("model_version") == champion)
    finally:
        if own:
            spark.conf.unset(LOG_SETTING)
    served_before = F.lit(False) if earlier is None else F.col("logged_at") <= F.lit(earlier)
    return found.select(
        "zone_id", "target_datetime", F.when(served_before, "served").otherwise("scored").alias("source"),
        "predicted_trip_count", "actual_trip_count", "absolute_error",
    )


def replay_backtest(spark: SparkSession, data_dir: str, start: dt.date = C.SCORING_START,
                    end: dt.date = C.SCORING_END) -> DataFrame:
    """Score every borough zone for every hour of the scoring period from earlier actual hours."""
    row, model = champion_model(spark, data_dir)
    demand = inputs.demand(spark, data_dir)
    requests = hour_grid(inputs.zones(spark, data_dir), start, end).select(
        # (zone, hour) is unique in the grid, so the id is derived from it and survives recomputation.
        (hour_index("timestamp") * 1_000_000 + F.col("zone_id")).alias("request_id"), "zone_id",
        F.col("timestamp").alias("target_datetime"),
    )
    feats = pit.point_in_time_features(pit.history_of(demand), requests)
    scored = model.transform(feats.withColumn("zone_id", F.col("zone_id").cast("int")))
    actual = demand.select(F.col("timestamp").alias("target_datetime"), "zone_id",
                           F.col("trip_count").alias("actual_trip_count"))
    out = scored.join(actual, ["target_datetime", "zone_id"], "inner").select(
        "target_datetime", F.col("zone_id").cast("int"), served(F.col("prediction")).alias("predicted_trip_count"),
        F.col("actual_trip_count").cast("int"), F.lit(str(row["model_version"])).alias("model_version"),
    )
    path = work_path(spark, "backtests", run_id())
    out.write.mode("overwrite").parquet(path)
    result = spark.read.parquet(path)
    append_prediction_log(spark, result.select(
        "zone_id", "target_datetime", "predicted_trip_count", F.lit(row["model_name"]).alias("model_name"),
        "model_version", F.lit(C.CHAMPION_ALIAS).alias("model_alias"), F.lit(row["run_id"]).alias("run_id")),
        data_dir)
    return result


def retrain(spark: SparkSession, data_dir: str, cutoff: dt.date, preset_name: str = C.DEFAULT_PRESET) -> dict:
    """Snapshot up to the whole ``cutoff`` day, train, and register the model if it beats the naive baseline."""
    ctx = TrainingContext(spark, data_dir, cutoff, features=inputs.features(spark, data_dir, end=min(cutoff, C.HISTORY_END)))
    base, cand = evaluate_candidates(ctx, [preset_name])
    passed = cand["mae"] < base["mae"]
    if passed:
        write_manifest(spark, work_path(spark, "registry", ctx.fingerprint[:20], "retrained"), {
            "snapshot": ctx.path, "mae": cand["mae"], "baseline_mae": base["mae"], "params": cand["params"].__dict__,
        })
    return {
        "reason": "retrain_recommended", "snapshot_cutoff": cutoff, "snapshot_rows": ctx.train_rows + ctx.validation_rows,
        "train_rows": ctx.train_rows, "validation_rows": ctx.validation_rows, "candidate_mae": cand["mae"],
        "baseline_mae": base["mae"], "gate_status": "registered" if passed else "not_registered",
    }


RETRAIN_OUTCOME = (
    "evaluation_status string, decision string, reason string, snapshot_cutoff date, snapshot_rows bigint, "
    "train_rows bigint, validation_rows bigint, candidate_mae double, baseline_mae double, gate_status string"
)


def retrain_outcome(spark: SparkSession, data_dir: str, recent_limit: int = C.RECENT_LIMIT,
                    min_samples: int = C.MIN_SAMPLES, multiplier: float = C.DEGRADATION_MULTIPLIER,
                    preset_name: str = C.DEFAULT_PRESET) -> DataFrame:
    """Retrain when monitoring recommends it, on a snapshot up to the latest evaluated day.

    Returns one row with the monitoring status, the decision and, when a
    retrain ran, the new snapshot's cutoff and rows, the validation errors and
    the gate outcome.
    """
    champion = champion_row(Tables(spark, data_dir).model_versions)
    summary = monitoring_summary(evaluations(spark, data_dir), champion, recent_limit, min_samples, multiplier).first()
    outcome = {"decision": "not_needed", "reason": "performance_within_threshold"}
    if summary["retrain_recommended"]:
        outcome = {"decision": "retrain", **retrain(spark, data_dir, summary["latest_target_datetime"].date(), preset_name)}
    outcome["evaluation_status"] = summary["evaluation_status"]
    names = [field.split()[0] for field in RETRAIN_OUTCOME.split(", ")]
    return spark.createDataFrame([tuple(map(outcome.get, names))], RETRAIN_OUTCOME)


def promotion_review(spark: SparkSession, data_dir: str, champion: str = C.CHAMPION_ALIAS, challenger: str = C.CHALLENGER_ALIAS) -> DataFrame:
    """Compare the challenger with the champion, zone by zone and in total, on hours that neither has seen.

    Each is fitted anew with its own hyperparameters on the features before the UTC day of
    its registration; the later of the two days starts the holdout. The row without a zone
    is the total. Nothing is promoted: that is left to a person.
    """
    versions = Tables(spark, data_dir).model_versions
    rows = feature_build(spark, data_dir)
    # The session's clock is UTC, so naive values of instants are UTC too.
    found = [alias_row(versions.withColumn("day", F.to_date("registered_at")), alias) for alias in (champion, challenger)]
    holdout = rows.where(F.col("timestamp") >= ntz_lit(max(row["day"] for row in found)))
    errors = {"naive_mae": F.abs(F.col(TARGET) - F.col("lag_24h"))}
    for name, row in zip(("champion_mae", "challenger_mae"), found):
        train = rows.where(F.col("timestamp") < ntz_lit(row["day"]))
        if train.isEmpty() or holdout.isEmpty():
            raise ValueError(f"no hours to {'train on before' if train.isEmpty() else 'compare on after'} {row['day']}")
        estimator = PoissonBoosting(MODEL_FEATURES, TARGET, "zone_id", params_from_registry(row), key_columns=["zone_id", "timestamp"])
        holdout = estimator.fit(train).transform(holdout).withColumnRenamed("prediction", f"{name}_prediction")
        errors[name] = F.abs(F.col(TARGET) - served(F.col(f"{name}_prediction")))
    compared = holdout.select("zone_id", *[error.alias(name) for name, error in errors.items()])
    means = [F.avg(name).alias(name) for name in ("champion_mae", "challenger_mae", "naive_mae")]
    reviewed = compared.rollup("zone_id").agg(F.count(F.lit(1)).alias("hours"), *means)
    return reviewed.withColumn("challenger_better", F.col("challenger_mae") < F.col("champion_mae"))
