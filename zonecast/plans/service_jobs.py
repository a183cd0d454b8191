"""Service analytics jobs over the request log, the prediction log and stored monitoring summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.paths import normalize_path
from zonecast.operators import counters
from zonecast.operators import telemetry as tel
from zonecast.sources.tables import Tables

MONITORING_AS_OF = dt.datetime(2025, 3, 15, 0, 0, 0)

_NORMALIZED_LOG_SQL = """
SELECT *, CASE WHEN path IN ('/health', '/model-info', '/predict', '/metrics', '/docs', '/openapi.json') THEN path ELSE 'other' END AS npath
FROM request_log
"""


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service requests by method, normalized path and status."""
    return tel.request_counts(Tables(spark, data_dir).request_log)


REQUEST_COUNTS_SQL = f"""
SELECT method, npath AS path, status, CAST(count(*) AS BIGINT) AS requests FROM ({_NORMALIZED_LOG_SQL}) GROUP BY 1, 2, 3
"""


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per second to the prediction endpoint per minute, failures included."""
    return tel.request_rate(Tables(spark, data_dir).request_log, 60)


REQUEST_RATE_SQL = f"""
SELECT to_timestamp(floor(epoch(logged_at) / 60) * 60) AS window_start, CAST(count(*) AS BIGINT) AS requests,
       count(*) / 60.0 AS requests_per_second
FROM ({_NORMALIZED_LOG_SQL}) WHERE npath = '/predict' GROUP BY 1
"""


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile latency of the prediction endpoint per 5-minute window, from bucket counts."""
    return tel.latency_quantiles(Tables(spark, data_dir).request_log)


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of 5xx and 4xx responses among all requests per 5-minute window."""
    return tel.status_shares(Tables(spark, data_dir).request_log)


ERROR_RATES_SQL = """
SELECT to_timestamp(floor(epoch(logged_at) / 300) * 300) AS window_start, CAST(count(*) AS BIGINT) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS share_5xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(*) AS share_4xx
FROM request_log GROUP BY 1
"""


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions per model version per 5-minute window, with the running total."""
    return tel.prediction_counts(Tables(spark, data_dir).prediction_log)


PREDICTION_COUNTS_SQL = """
SELECT window_start, model_version, CAST(predictions AS BIGINT) AS predictions,
  CAST(sum(predictions) OVER (PARTITION BY model_version ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_predictions
FROM (SELECT to_timestamp(floor(epoch(logged_at) / 300) * 300) AS window_start, model_version, count(*) AS predictions
      FROM prediction_log GROUP BY 1, 2)
"""


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative distribution of served prediction values at fixed bounds, with sum and count."""
    return tel.prediction_histogram(Tables(spark, data_dir).prediction_log)


PREDICTION_HISTOGRAM_SQL = """
WITH v AS (SELECT CASE WHEN predicted_trip_count IS NULL THEN NULL
                       WHEN lower(CAST(predicted_trip_count AS VARCHAR)) IN ('nan', '-nan') OR predicted_trip_count < 0 THEN 0.0
                       ELSE predicted_trip_count END AS x FROM prediction_log),
b AS (SELECT * FROM (VALUES ('0', 0.0, 1), ('10', 10.0, 2), ('25', 25.0, 3), ('50', 50.0, 4), ('100', 100.0, 5),
        ('200', 200.0, 6), ('400', 400.0, 7), ('800', 800.0, 8), ('1600', 1600.0, 9), ('+Inf', 'inf'::DOUBLE, 10)) t(le, bound, i))
SELECT le, CAST((SELECT count(*) FROM v WHERE x <= bound) AS BIGINT) AS cumulative_count,
       (SELECT coalesce(sum(x), 0.0) FROM v) AS total_sum, CAST((SELECT count(x) FROM v) AS BIGINT) AS total_count
FROM b
"""


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the model identity that made the latest prediction as active."""
    return tel.active_model(Tables(spark, data_dir).prediction_log)


ACTIVE_MODEL_SQL = """
SELECT model_name, model_version, model_alias, last_logged_at,
  CASE WHEN row_number() OVER (ORDER BY last_logged_at DESC, model_version DESC NULLS LAST, model_alias DESC NULLS LAST,
                                        model_name DESC NULLS LAST) = 1 THEN 1 ELSE 0 END AS active
FROM (SELECT model_name, model_version, model_alias, max(logged_at) AS last_logged_at FROM prediction_log GROUP BY 1, 2, 3)
"""


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored monitoring summaries read permissively as status codes, error figures and epoch clocks."""
    return tel.status_report(Tables(spark, data_dir).monitor_reports)


def monitoring_timeline(spark: SparkSession, data_dir: str, as_of: dt.datetime = MONITORING_AS_OF) -> DataFrame:
    """Age of each monitoring evaluation at ``as_of`` (UTC) with the error figures over time."""
    return tel.monitoring_timeline(Tables(spark, data_dir).monitor_reports, as_of)


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per 5-minute window: request rate, error shares, p95 latency and prediction volume."""
    t = Tables(spark, data_dir)
    return tel.service_dashboard(t.request_log, t.prediction_log.select("logged_at"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 latency per normalized path and hour."""
    return tel.latency_percentiles_approx(Tables(spark, data_dir).request_log)


def scrape_compatible_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures at every minute, as its metrics store computes them from counters.

    Request rate over one minute; predictions, error shares and latency quantiles over five.
    A figure is 0 while its counters stand still and null before they have been read twice;
    shares and quantiles are null without requests.
    """
    t = Tables(spark, data_dir)
    log = t.request_log
    predict = log.where(normalize_path("path") == C.PREDICT_PATH)
    second = F.unix_micros("logged_at") / 1_000_000
    read = F.ceil(second / counters.READ_SECONDS) * counters.READ_SECONDS
    asked = F.when(normalize_path("path") == C.PREDICT_PATH, read)
    clocks = log.select(second.alias("s"), asked.alias("asked"), F.lit(None).cast("bigint").alias("predicted")).unionAll(
        t.prediction_log.select(F.lit(None).cast("double"), F.lit(None).cast("bigint"), read)
    )
    ends = clocks.agg(F.ceil(F.min("s") / 60).alias("a"), F.floor(F.max("s") / 60).alias("b"), F.min("asked").alias("asked"), F.min("predicted").alias("predicted"))
    minutes = ends.where("a <= b").select(F.explode(F.sequence("a", "b")).alias("m"), "asked", "predicted").withColumn("instant", F.col("m") * 60)

    requests = counters.events_by_reading(predict, ["method", "status"])
    increase = F.col("increase")
    short = counters.increases(requests, ["method", "status"], 60).groupBy("instant").agg(F.sum(increase).alias("minute_requests"))
    longer = counters.increases(requests, ["method", "status"], 300).groupBy("instant").agg(
        F.sum(increase).alias("requests"),
        *[F.sum(F.when(F.col("status").between(c * 100, c * 100 + 99), increase).otherwise(0.0)).alias(f"errors_{c}") for c in (5, 4)],
    )
    made = counters.increases(counters.events_by_reading(t.prediction_log, ["model_version"]), ["model_version"], 300)
    made = made.groupBy("instant").agg(F.sum(increase).alias("made"))
    timed = counters.increases(
        counters.buckets_by_reading(predict, ["method"], "duration_seconds", C.LATENCY_BUCKETS), ["method", "bucket"], 300
    )
    sums = [F.sum(F.when(F.col("bucket") == i, increase).otherwise(0.0)) for i in range(len(C.LATENCY_BUCKETS) + 1)]
    timed = timed.groupBy("instant").agg(F.array(*sums).alias("durations"))

    found = minutes.join(short, "instant", "left").join(longer, "instant", "left").join(made, "instant", "left").join(timed, "instant", "left")

    def known(start: str, value: str):
        return F.when(F.col(start) + counters.READ_SECONDS <= F.col("instant"), F.coalesce(value, F.lit(0.0)))

    total = F.element_at("durations", -1)
    return found.select(
        F.timestamp_seconds("instant").alias("instant"),
        (known("asked", "minute_requests") / 60).alias("requests_per_second"),
        known("predicted", "made").alias("predictions"),
        F.when(F.col("requests") > 0, F.col("errors_5") / F.col("requests")).alias("share_5xx"),
        F.when(F.col("requests") > 0, F.col("errors_4") / F.col("requests")).alias("share_4xx"),
        tel.cumulative_quantile(F.col("durations"), total, 0.5, C.LATENCY_BUCKETS).alias("p50_seconds"),
        tel.cumulative_quantile(F.col("durations"), total, 0.95, C.LATENCY_BUCKETS).alias("p95_seconds"),
    )
