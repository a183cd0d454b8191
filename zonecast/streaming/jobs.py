"""Streaming jobs over trip drops, the request log and the prediction log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.timecols import hour_floor
from zonecast.operators import batches as B
from zonecast.operators import monitoring as M
from zonecast.operators.demand import dense_demand
from zonecast.operators.zones import borough_zones
from zonecast.plans.ingest_jobs import PARSED_LINES_SQL
from zonecast.plans.monitoring_jobs import EVALUATION_TABLE_SQL, MODEL_MONITORING_SQL, champion_row, monitoring_summary
from zonecast.plans.replay_jobs import DAILY_REPLAY_SQL, DEMAND_COLUMNS, replay_store
from zonecast.session import apply_job_settings, dataset_key, work_path
from zonecast.sources.storage import try_read_parquet
from zonecast.sources.tables import SCHEMAS, Tables
from zonecast.streaming.windows import WindowTable


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table as a file stream: the file or folder ``<name>.parquet`` in ``data_dir``, and later ``<name>*.parquet``."""
    apply_job_settings(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def run_available(query_writer, checkpoint: str) -> None:
    """Process everything available, then stop; resumable from ``checkpoint``."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --- trip drops -------------------------------------------------------------------------------


def stream_daily_replay(spark: SparkSession, data_dir: str, borough: str = C.BOROUGH,
                        files_per_trigger: int | None = None) -> DataFrame:
    """Replay trip drops as they land: each micro-batch lands its lines once and recomputes its days."""
    t = Tables(spark, data_dir)
    zones = borough_zones(t.zone_lookup, borough).persist()
    store = replay_store(spark, data_dir, kind="stream_replay")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store.process(batch, zones)

    try:
        run_available(read_stream(spark, data_dir, "trip_batches", files_per_trigger).writeStream.foreachBatch(on_batch),
                      store.root + "/_checkpoint")
    finally:
        zones.unpersist()
    if try_read_parquet(spark, store.demand) is None:
        return spark.createDataFrame([], "date date, timestamp timestamp_ntz, zone_id int, zone string, trip_count int")
    return store.published().select(*DEMAND_COLUMNS)


def stream_hourly_counts(spark: SparkSession, data_dir: str, lateness: str = "30 days",
                         files_per_trigger: int | None = None) -> DataFrame:
    """Live sparse hourly counts per zone value from arriving trip text, late lines included.

    The keys of lines are remembered for ``lateness`` after they were read, so that a line
    delivered again counts once. That time runs by the clock of the stream, so no line is
    too late, in whatever order the files come. Counts are added to those of earlier
    micro-batches; hours older than ``lateness`` are no longer rewritten.
    """
    root = work_path(spark, "stream_hourly_counts", dataset_key(Tables(spark, data_dir).path("trip_batches")))
    lines = B.parsed_lines(read_stream(spark, data_dir, "trip_batches", files_per_trigger))
    valid = lines.where(F.col("pickup").isNotNull() & F.col("zone_value").isNotNull())
    fresh = valid.withColumn("read_at", F.current_timestamp()).withWatermark("read_at", lateness)
    fresh = fresh.dropDuplicatesWithinWatermark(["batch_id", "line_no"])
    found = WindowTable(spark, root, ["timestamp", "zone_id"], "timestamp", lateness, adds=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy(hour_floor("pickup").alias("timestamp"), F.col("zone_value").alias("zone_id"))
        found.update(hours.agg(F.count(F.lit(1)).alias("trip_count")), batch_id)

    run_available(fresh.writeStream.foreachBatch(on_batch), root + "/_checkpoint")
    counts = found.read()
    if counts is None:
        return spark.createDataFrame([], "timestamp timestamp_ntz, zone_id bigint, trip_count bigint")
    return counts.select("timestamp", F.col("zone_id").cast("bigint"), F.col("trip_count").cast("bigint"))


# --- request and prediction logs --------------------------------------------------------------


def stream_request_rate(spark: SparkSession, data_dir: str, lateness: str = "15 minutes",
                        files_per_trigger: int | None = None) -> DataFrame:
    """Sliding 5-minute windows every minute of /predict requests: count, rate and 5xx share."""
    root = work_path(spark, "stream_request_rate", dataset_key(Tables(spark, data_dir).path("request_log")))
    log = read_stream(spark, data_dir, "request_log", files_per_trigger).where(F.col("path") == C.PREDICT_PATH)
    agg = (
        log.withWatermark("logged_at", lateness)
        .groupBy(F.window("logged_at", "5 minutes", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("n5"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "requests", "n5")
    )
    # The latest request may lie a window's length before the end of the latest window.
    found = WindowTable(spark, root, ["window_start"], "window_end", f"{lateness} 5 minutes")
    run_available(agg.writeStream.outputMode("update").foreachBatch(found.update), root + "/_checkpoint")
    windows = found.read()
    if windows is None:
        windows = spark.createDataFrame([], "window_start timestamp, window_end timestamp, requests bigint, n5 bigint")
    return windows.select(
        "window_start", "window_end", F.col("requests").cast("bigint"),
        (F.col("requests") / F.lit(300.0)).alias("requests_per_second"),
        (F.col("n5") / F.col("requests")).alias("share_5xx"),
    )


def stream_prediction_counts(spark: SparkSession, data_dir: str, lateness: str = "15 minutes",
                             files_per_trigger: int | None = None) -> DataFrame:
    """Predictions per model version per 5-minute window from the prediction log read as a stream."""
    root = work_path(spark, "stream_prediction_counts", dataset_key(Tables(spark, data_dir).path("prediction_log")))
    log = read_stream(spark, data_dir, "prediction_log", files_per_trigger)
    agg = (
        log.withWatermark("logged_at", lateness)
        .groupBy(F.window("logged_at", "5 minutes").start.alias("window_start"), "model_version")
        .agg(F.count(F.lit(1)).alias("predictions"))
    )
    # Windows are told apart by their starts here, two lengths before the end of the window behind the latest row.
    found = WindowTable(spark, root, ["window_start", "model_version"], "window_start", f"{lateness} 10 minutes")
    run_available(agg.writeStream.outputMode("update").foreachBatch(found.update), root + "/_checkpoint")
    windows = found.read()
    if windows is None:
        windows = spark.createDataFrame([], "window_start timestamp, model_version string, predictions bigint")
    return windows.select("window_start", "model_version", F.col("predictions").cast("bigint"))


# --- late ground truth ------------------------------------------------------------------------


class EvaluationStore:
    """Landed trips and predictions plus evaluations per target day, refreshed as either side arrives.

    Once trips have landed, every day of ``[start, end]`` has actual demand, zero where no trip has come. The
    evaluations therefore don't depend on the order in which trips and predictions arrive.
    """

    def __init__(self, spark: SparkSession, data_dir: str, kind: str, start: dt.date = C.HISTORY_START, end: dt.date = C.HISTORY_END):
        self.spark, self.start, self.end = spark, start, end
        t = Tables(spark, data_dir)
        key = dataset_key(t.path("prediction_log"), t.path("trips"), t.path("zone_lookup"))
        # Landed rows are partitioned by day, so a refresh reads only the days it recomputes.
        self.root = work_path(spark, kind, "by-day", key)
        self.zones = borough_zones(t.zone_lookup).persist()
        self.trips = self.root + "/trips"
        self.log = self.root + "/log"
        self.evaluations = self.root + "/evaluations"

    def land(self, batch: DataFrame, batch_id: int, path: str, day: Column) -> None:
        """Write one micro-batch idempotently: a replayed batch id replaces its own (day, batch) partitions."""
        (batch.withColumn("day", day).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path))

    def refresh(self, days: list) -> None:
        """Recompute demand and evaluations of the given target days from everything landed so far."""
        if not days:
            return
        trips = try_read_parquet(self.spark, self.trips)
        log = try_read_parquet(self.spark, self.log)
        if trips is None or log is None:
            return
        lo, hi = min(days), max(days)
        lo, hi = max(lo, self.start), min(hi, self.end)
        if lo > hi:
            return
        lo_day, hi_day = F.lit(str(lo)).cast("date"), F.lit(str(hi)).cast("date")
        trips = trips.where(F.col("day").between(lo_day, hi_day)).drop("batch_id", "day")
        demand = dense_demand(trips, self.zones, lo, hi).withColumn("date", F.to_date("timestamp"))
        demand = demand.join(self.spark.createDataFrame([(d,) for d in days], "date date"), "date", "left_semi")
        latest = M.latest_predictions(log.where(F.col("day").between(lo_day, hi_day)).drop("batch_id", "day"))
        ev = M.evaluation_table(latest, demand).withColumn("date", F.to_date("target_datetime"))
        (ev.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(self.evaluations))

    def waiting_days(self) -> list:
        """Days with landed predictions and no evaluations yet."""
        log, done = try_read_parquet(self.spark, self.log), try_read_parquet(self.spark, self.evaluations)
        if log is None:
            return []
        days = log.select(F.col("day").alias("date")).distinct()
        days = days if done is None else days.join(done.select("date").distinct(), "date", "left_anti")
        return [r[0] for r in days.collect() if r[0]]

    def current(self) -> DataFrame:
        ev = try_read_parquet(self.spark, self.evaluations)
        if ev is None:
            return self.spark.createDataFrame([], (
                "logged_at timestamp, target_datetime timestamp_ntz, zone_id int, model_name string, "
                "model_version string, run_id string, predicted_trip_count double, actual_trip_count int, "
                "absolute_error double, squared_error double"))
        return ev.select(*M.EVALUATION_COLUMNS)

    def run(self, data_dir: str, after_batch=None) -> None:
        def on_trips(batch: DataFrame, batch_id: int) -> None:
            batch = batch.select("tpep_pickup_datetime", "PULocationID").persist()
            try:
                self.land(batch, batch_id, self.trips, F.to_date("tpep_pickup_datetime"))
                days = [r[0] for r in batch.select(F.to_date("tpep_pickup_datetime")).distinct().collect() if r[0]]
                self.refresh(sorted({*days, *self.waiting_days()}))
            finally:
                batch.unpersist()
            if after_batch:
                after_batch()

        def on_log(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                self.land(batch, batch_id, self.log, F.to_date("target_datetime"))
                days = [r[0] for r in batch.select(F.to_date("target_datetime")).distinct().collect() if r[0]]
                self.refresh(days)
            finally:
                batch.unpersist()
            if after_batch:
                after_batch()

        try:
            run_available(read_stream(self.spark, data_dir, "prediction_log").writeStream.foreachBatch(on_log),
                          self.root + "/_checkpoint_log")
            run_available(read_stream(self.spark, data_dir, "trips").writeStream.foreachBatch(on_trips),
                          self.root + "/_checkpoint_trips")
        finally:
            self.zones.unpersist()


def late_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate logged predictions as actual demand arrives; unmatched predictions wait for later batches."""
    store = EvaluationStore(spark, data_dir, "late_ground_truth")
    store.run(data_dir)
    return store.current()


def stream_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the champion's performance summary after every micro-batch of predictions or actuals."""
    store = EvaluationStore(spark, data_dir, "stream_model_monitoring")
    champion = champion_row(Tables(spark, data_dir).model_versions)
    summaries = store.root + "/summaries"
    counter = {"n": 0}

    def refresh_summary() -> None:
        counter["n"] += 1
        summary = monitoring_summary(store.current(), champion)
        summary.withColumn("refresh", F.lit(counter["n"])).withColumn("refreshed_at", F.current_timestamp()) \
            .write.mode("append").parquet(summaries)

    store.run(data_dir, after_batch=refresh_summary)
    if try_read_parquet(spark, summaries) is None:
        refresh_summary()
    rows = spark.read.parquet(summaries)
    last = rows.orderBy(F.desc("refreshed_at"), F.desc("refresh")).limit(1)
    return last.select(*[c for c in rows.columns if c not in ("refresh", "refreshed_at")])


# Reference SQL: each stream, once its sources are read completely, equals its batch form.

STREAM_DAILY_REPLAY_SQL = DAILY_REPLAY_SQL
LATE_GROUND_TRUTH_SQL = EVALUATION_TABLE_SQL
STREAM_MODEL_MONITORING_SQL = MODEL_MONITORING_SQL

STREAM_HOURLY_COUNTS_SQL = f"""
SELECT date_trunc('hour', pickup) AS timestamp, zone_value AS zone_id, CAST(count(*) AS BIGINT) AS trip_count
FROM ({PARSED_LINES_SQL}) WHERE pickup IS NOT NULL AND zone_value IS NOT NULL GROUP BY 1, 2
"""

STREAM_PREDICTION_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(logged_at) / 300) * 300) AS window_start, model_version, CAST(count(*) AS BIGINT) AS predictions
FROM prediction_log GROUP BY 1, 2
"""

STREAM_REQUEST_RATE_SQL = """
WITH r AS (SELECT logged_at, status FROM request_log WHERE path = '/predict'),
s AS (SELECT DISTINCT to_timestamp(floor(epoch(logged_at) / 60) * 60 - k * 60) AS window_start FROM r, range(0, 5) t(k))
SELECT s.window_start, s.window_start + INTERVAL 5 MINUTE AS window_end, CAST(count(*) AS BIGINT) AS requests,
       count(*) / 300.0 AS requests_per_second, count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS share_5xx
FROM s JOIN r ON r.logged_at >= s.window_start AND r.logged_at < s.window_start + INTERVAL 5 MINUTE
GROUP BY 1, 2
"""
