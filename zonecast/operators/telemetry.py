"""Service analytics over the request log and the prediction log.

Counts are exact aggregates over the logs; windows are tumbling or sliding
intervals of the UTC ``logged_at`` instant, aligned to the epoch (so 5-minute
windows align to the hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.paths import normalize_path


def with_normalized_path(log: DataFrame) -> DataFrame:
    return log.withColumn("path", normalize_path("path"))


def request_counts(log: DataFrame) -> DataFrame:
    return with_normalized_path(log).groupBy("method", "path", "status").agg(F.count(F.lit(1)).alias("requests"))


def window_start(ts: str, size: str, slide: str | None = None) -> Column:
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return w


def request_rate(log: DataFrame, size_seconds: int = 60) -> DataFrame:
    """Requests per second to the prediction endpoint per tumbling window, failures included."""
    predict = with_normalized_path(log).where(F.col("path") == C.PREDICT_PATH)
    return predict.groupBy(F.window("logged_at", f"{size_seconds} seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests")
    ).withColumn("requests_per_second", F.col("requests") / F.lit(float(size_seconds)))


def bucket_index(value: Column, bounds: tuple[float, ...]) -> Column:
    """Index of the first bucket whose upper bound is at least ``value`` (len(bounds) is the +Inf bucket)."""
    expr = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        expr = F.when(value <= F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return expr


def bucket_counts(df: DataFrame, value: str, by: list[Column], bounds: tuple[float, ...]) -> DataFrame:
    """Per group: total count and an array of per-bucket counts (one aggregate pass)."""
    idx = bucket_index(F.col(value), bounds)
    counts = [F.count_if(idx == F.lit(i)).alias(f"b{i}") for i in range(len(bounds) + 1)]
    out = df.groupBy(*by).agg(F.count(F.lit(1)).alias("requests"), *counts)
    return out.select(*[c for c in out.columns if not c.startswith("b")],
                      F.array(*[F.col(f"b{i}") for i in range(len(bounds) + 1)]).alias("buckets"))


def bucket_quantile(buckets: Column, total: Column, q: float, bounds: tuple[float, ...]) -> Column:
    """Quantile from bucket counts; see :func:`cumulative_quantile`."""
    cumulative = F.transform(
        buckets, lambda x, i: F.aggregate(F.slice(buckets, 1, i + 1), F.lit(0).cast("bigint"), lambda a, y: a + y)
    )
    return cumulative_quantile(F.transform(cumulative, lambda c: c.cast("double")), total, q, bounds)


def cumulative_quantile(cumulative: Column, total: Column, q: float, bounds: tuple[float, ...]) -> Column:
    """Quantile from cumulative counts by linear interpolation inside the bucket holding rank q x n.

    The first bucket's lower bound is 0; a rank in the +Inf bucket returns the
    largest finite bound. Null without any count.
    """
    uppers = F.array(*[F.lit(float(b)) for b in bounds])
    lowers = F.array(F.lit(0.0), *[F.lit(float(b)) for b in bounds[:-1]])
    rank = total.cast("double") * F.lit(q)
    pos = F.array_position(F.transform(cumulative, lambda c: c >= rank), True).cast("int")
    before = F.when(pos > 1, F.get(cumulative, pos - 2)).otherwise(F.lit(0.0))
    lower, upper = F.get(lowers, pos - 1), F.get(uppers, pos - 1)
    interpolated = lower + (upper - lower) * (rank - before) / (F.get(cumulative, pos - 1) - before)
    return F.when(total <= 0, F.lit(None).cast("double")).when(
        pos > F.lit(len(bounds)), F.lit(float(bounds[-1]))
    ).otherwise(interpolated)


def latency_quantiles(log: DataFrame, bounds: tuple[float, ...] = C.LATENCY_BUCKETS) -> DataFrame:
    predict = with_normalized_path(log).where(F.col("path") == C.PREDICT_PATH)
    counted = bucket_counts(predict, "duration_seconds", [F.window("logged_at", "5 minutes").start.alias("window_start")],
                            bounds)
    return counted.select(
        "window_start",
        "requests",
        bucket_quantile(F.col("buckets"), F.col("requests"), 0.5, bounds).alias("p50_seconds"),
        bucket_quantile(F.col("buckets"), F.col("requests"), 0.95, bounds).alias("p95_seconds"),
    )


def status_shares(log: DataFrame, size: str = "5 minutes") -> DataFrame:
    return log.groupBy(F.window("logged_at", size).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        (F.count_if(F.col("status").between(500, 599)) / F.count(F.lit(1))).alias("share_5xx"),
        (F.count_if(F.col("status").between(400, 499)) / F.count(F.lit(1))).alias("share_4xx"),
    )


def prediction_counts(log: DataFrame) -> DataFrame:
    """Predictions per version and 5-minute window, with the version's running total.

    The running total is a window per model version over its time windows,
    whose size is bounded by the time range, not by the number of predictions.
    """
    per = log.groupBy(F.window("logged_at", "5 minutes").start.alias("window_start"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions")
    )
    w = Window.partitionBy("model_version").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("cumulative_predictions", F.sum("predictions").over(w).cast("bigint"))


def served_value(pred: Column) -> Column:
    """A prediction as served: NaN and negatives are 0, null stays null."""
    return F.when(pred.isNull(), F.lit(None).cast("double")).when(F.isnan(pred) | (pred < 0), F.lit(0.0)).otherwise(pred)


def prediction_histogram(log: DataFrame, bounds: tuple[float, ...] = C.PREDICTION_BUCKETS) -> DataFrame:
    v = served_value(F.col("predicted_trip_count"))
    aggs = [F.count_if(v <= F.lit(b)).alias(f"c{i}") for i, b in enumerate(bounds)]
    one = log.agg(*aggs, F.count(v).alias("total_count"), F.sum(v).alias("total_sum"))
    labels = [_bound_label(b) for b in bounds] + ["+Inf"]
    pairs = ", ".join(f"'{lab}', c{i}" for i, lab in enumerate(labels[:-1])) + ", '+Inf', total_count"
    return one.select(
        F.expr(f"stack({len(labels)}, {pairs}) as (le, cumulative_count)"),
        F.coalesce(F.col("total_sum"), F.lit(0.0)).alias("total_sum"),
        "total_count",
    ).select("le", F.col("cumulative_count").cast("bigint"), "total_sum", F.col("total_count").cast("bigint"))


def _bound_label(b: float) -> str:
    return str(int(b)) if float(b).is_integer() else repr(b)


def active_model(log: DataFrame) -> DataFrame:
    """Flag the identity with the most recent prediction as active (1), all others 0.

    Identities are few (bounded by the model registry), so the final ranking
    runs over the per-identity aggregate only.
    """
    ident = ["model_name", "model_version", "model_alias"]
    last = log.groupBy(*ident).agg(F.max("logged_at").alias("last_logged_at"))
    w = Window.orderBy(F.desc("last_logged_at"), F.desc_nulls_last("model_version"),
                       F.desc_nulls_last("model_alias"), F.desc_nulls_last("model_name"))
    return last.withColumn("active", F.when(F.row_number().over(w) == 1, 1).otherwise(0))


def share_or_null(part: Column, total: Column) -> Column:
    return F.when(total > 0, part / total)


def monitor_document_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("evaluated_at", T.StringType()),
            T.StructField("evaluation_status", T.StringType()),
            T.StructField("evaluation_count", T.LongType()),
            T.StructField("recent_mae", T.DoubleType()),
            T.StructField("reference_mae", T.DoubleType()),
            T.StructField("threshold_mae", T.DoubleType()),
            T.StructField("latest_target_datetime", T.StringType()),
            T.StructField("model_version", T.StringType()),
        ]
    )


STATUS_CODES = {"not_evaluated": 0, "insufficient_samples": 1, "within_threshold": 2, "retrain_recommended": 3}


def finite_or_null(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_reports(reports: DataFrame) -> DataFrame:
    """Monitoring summaries read permissively: malformed text gives a null document."""
    text = F.trim(F.col("summary_json"))
    is_object = text.startswith("{") & text.endswith("}")
    doc = F.from_json(F.col("summary_json"), monitor_document_schema(),
                      {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true"})
    return reports.select("report_id", F.when(is_object, doc).alias("doc"))


def status_report(reports: DataFrame) -> DataFrame:
    parsed = parse_reports(reports)
    status = F.col("doc.evaluation_status")
    code = F.lit(0)
    for name, value in STATUS_CODES.items():
        code = F.when(status == F.lit(name), F.lit(value)).otherwise(code)
    evaluated = F.col("doc.evaluated_at").try_cast("timestamp")
    target = F.col("doc.latest_target_datetime").try_cast("timestamp_ntz")
    from zonecast.functions.timecols import instant_epoch_seconds, local_epoch_seconds

    return parsed.select(
        "report_id",
        F.coalesce(F.when(F.col("doc").isNotNull(), code), F.lit(0)).cast("int").alias("status_code"),
        F.col("doc.evaluation_count").alias("evaluation_count"),
        finite_or_null(F.col("doc.recent_mae")).alias("recent_mae"),
        finite_or_null(F.col("doc.reference_mae")).alias("reference_mae"),
        finite_or_null(F.col("doc.threshold_mae")).alias("threshold_mae"),
        instant_epoch_seconds(evaluated).alias("evaluated_epoch"),
        local_epoch_seconds(target).alias("latest_target_epoch"),
        F.col("doc.model_version").alias("model_version"),
    )


def monitoring_timeline(reports: DataFrame, as_of: dt.datetime) -> DataFrame:
    parsed = parse_reports(reports)
    evaluated = F.col("doc.evaluated_at").try_cast("timestamp")
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    age = (F.unix_micros(as_of_col) - F.unix_micros(evaluated)) / F.lit(1_000_000.0)
    return parsed.where(evaluated.isNotNull()).select(
        "report_id",
        evaluated.alias("evaluated_at"),
        F.greatest(age, F.lit(0.0)).alias("age_seconds"),
        finite_or_null(F.col("doc.recent_mae")).alias("recent_mae"),
        finite_or_null(F.col("doc.reference_mae")).alias("reference_mae"),
        finite_or_null(F.col("doc.threshold_mae")).alias("threshold_mae"),
    )


def service_dashboard(requests: DataFrame, predictions: DataFrame, bounds: tuple[float, ...] = C.LATENCY_BUCKETS) -> DataFrame:
    """One row per 5-minute window with request rate, error shares, p95 latency and prediction volume.

    Both logs are aggregated per window first and the small per-window results
    are joined, so the join never sees raw rows.
    """
    req = with_normalized_path(requests).withColumn("window_start", F.window("logged_at", "5 minutes").start)
    is_predict = F.col("path") == C.PREDICT_PATH
    idx = bucket_index(F.col("duration_seconds"), bounds)
    bucket_aggs = [F.count_if(is_predict & (idx == F.lit(i))).alias(f"b{i}") for i in range(len(bounds) + 1)]
    r = req.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("all_requests"),
        F.count_if(is_predict).alias("predict_requests"),
        F.count_if(F.col("status").between(500, 599)).alias("n5"),
        F.count_if(F.col("status").between(400, 499)).alias("n4"),
        *bucket_aggs,
    ).select(
        "window_start", "all_requests", "predict_requests", "n5", "n4",
        F.array(*[F.col(f"b{i}") for i in range(len(bounds) + 1)]).alias("buckets"),
    )
    p = predictions.groupBy(F.window("logged_at", "5 minutes").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("predictions")
    )
    j = r.join(p, "window_start", "full_outer")
    predict_n = F.coalesce(F.col("predict_requests"), F.lit(0)).cast("bigint")
    p95 = F.when(predict_n > 0, bucket_quantile(F.col("buckets"), predict_n, 0.95, bounds))
    return j.select(
        "window_start",
        predict_n.alias("predict_requests"),
        (predict_n / F.lit(300.0)).alias("predict_rps"),
        share_or_null(F.col("n5"), F.col("all_requests")).alias("share_5xx"),
        share_or_null(F.col("n4"), F.col("all_requests")).alias("share_4xx"),
        p95.alias("p95_seconds"),
        F.coalesce(F.col("predictions"), F.lit(0)).cast("bigint").alias("predictions"),
    )


def latency_percentiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per normalized path and UTC hour (relative rank error 1/accuracy)."""
    per = with_normalized_path(log).groupBy("path", F.window("logged_at", "1 hour").start.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_seconds", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return per.select("path", "hour", "requests", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                      F.col("q")[2].alias("p99"))
