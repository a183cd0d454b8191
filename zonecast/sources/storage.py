"""Publishing tables: day partitions, skip-or-force semantics and manifests.

Outputs are written with Spark's file committers. Day partitions are replaced
with dynamic partition overwrite, so a run touches only the days it writes.
Whole tables and manifests are replaced by writing a new version beside the old one and then
naming it as current. A reader sees the old version until the new one is complete, and
still sees it if the write fails.
A manifest is a JSON document stored beside the data it describes.
"""

from __future__ import annotations

import datetime as dt
import json
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.session import run_id


def try_read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Read a published Parquet table, or return None when nothing has been published there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def write_day_partitions(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    partition_col: str = "date",
    force: bool = False,
    sort_within: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as one folder per value of ``partition_col``.

    Without ``force``, values already published under ``root`` are skipped
    (an anti join against the published values, no driver-side list). With
    ``force``, the run's own values are overwritten and other values stay.
    Returns the rows that were written, as a lazy DataFrame over ``df``.
    """
    to_write = df
    if not force:
        existing = try_read_parquet(spark, root)
        if existing is not None and partition_col in existing.columns:
            published = existing.select(partition_col).distinct()
            to_write = df.join(published, on=partition_col, how="left_anti")
    if sort_within:
        # Range partitioning on (partition, sort keys) spreads a large day over many tasks and leaves
        # each day's files in sorted order; a hash on the day alone would put a whole day in one task.
        out = to_write.repartitionByRange(partition_col, *sort_within).sortWithinPartitions(partition_col, *sort_within)
    else:
        out = to_write
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(root)
    )
    return to_write


def _latest_line(spark: SparkSession, path: str) -> str | None:
    """The greatest line of a small text table that is only ever appended to; None if it is absent."""
    try:
        return spark.read.text(path).agg(F.max("value")).first()[0]
    except AnalysisException:
        return None


def _append_line(spark: SparkSession, path: str, line: str) -> None:
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(path)


def replace_table(df: DataFrame, root: str) -> None:
    """Make ``df`` the current version of the Parquet table at ``root``. Earlier versions stay on disk."""
    version = f"version-{time.time_ns():020d}-{run_id()}"
    df.write.parquet(f"{root}/{version}")
    _append_line(df.sparkSession, root + "_current", version)


def current_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the current version of a table written by :func:`replace_table`, or None."""
    version = _latest_line(spark, root + "_current")
    return version and f"{root}/{version}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The current version of a table written by :func:`replace_table`, or None if there is none yet."""
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else None


def write_manifest(spark: SparkSession, path: str, document: dict) -> None:
    """Write a manifest as a line of JSON that takes the place of earlier ones."""
    # The moment of writing comes first and has a fixed width, so the greatest line is the latest.
    dated = {"_written": f"{time.time_ns():020d}", **dict(sorted(document.items()))}
    _append_line(spark, path, json.dumps(dated, default=_json_default))


def read_manifest(spark: SparkSession, path: str) -> dict | None:
    """The manifest at ``path``, or None when absent or unreadable."""
    try:
        document = json.loads(_latest_line(spark, path) or "")
    except ValueError:
        return None
    document.pop("_written", None)
    return document


def _json_default(value):
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def day_fingerprints(df: DataFrame, date_col: str, columns: list[str]) -> DataFrame:
    """Per-day row count and content fingerprint of ``columns`` (see :mod:`zonecast.functions.fingerprint`)."""
    from zonecast.functions.fingerprint import fingerprint_aggregates, fingerprint_text

    return (
        df.groupBy(F.col(date_col).alias("date"))
        .agg(*fingerprint_aggregates(columns))
        .select("date", F.col("_fp_rows").alias("rows"), fingerprint_text().alias("fingerprint"))
    )


def table_fingerprint(df: DataFrame, columns: list[str] | None = None) -> tuple[int, str]:
    """Row count and content fingerprint of a whole table (a one-row aggregate)."""
    from zonecast.functions.fingerprint import fingerprint_aggregates, fingerprint_text

    cols = columns or df.columns
    row = df.agg(*fingerprint_aggregates(cols)).select(F.col("_fp_rows"), fingerprint_text().alias("fp")).first()
    return int(row[0]), str(row[1])
