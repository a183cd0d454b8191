"""Fixed schemas of the input tables and typed readers.

Every table is read with an explicit ``StructType`` so that no job depends on
schema inference, and callers select only the columns they need so that the
Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonecast.session import apply_job_settings

TRIPS = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
    ]
)

TRIP_BATCHES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("PULocationID", T.StringType()),
    ]
)

ZONE_LOOKUP = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_version", T.StringType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("validation_mae", T.DoubleType()),
        T.StructField("validation_rmse", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("max_leaf_nodes", T.IntegerType()),
        T.StructField("l2_regularization", T.DoubleType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("target_datetime", T.TimestampNTZType()),
        T.StructField("predicted_trip_count", T.DoubleType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("model_alias", T.StringType()),
        T.StructField("run_id", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("target_datetime", T.StringType()),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("method", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("duration_seconds", T.DoubleType()),
    ]
)

MONITOR_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("summary_json", T.StringType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS,
    "trip_batches": TRIP_BATCHES,
    "zone_lookup": ZONE_LOOKUP,
    "model_versions": MODEL_VERSIONS,
    "prediction_log": PREDICTION_LOG,
    "score_requests": SCORE_REQUESTS,
    "request_log": REQUEST_LOG,
    "monitor_reports": MONITOR_REPORTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema, under the settings that every job relies on."""
    apply_job_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Typed access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
