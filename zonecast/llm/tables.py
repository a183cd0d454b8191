"""Reading the corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.session import run_id, work_path

#: ASCII white space, as the body of a character class; everything else belongs to a word.
WHITE_SPACE = r"\x20\x09-\x0D"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str, batch_rows: int | None = None, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs a reread of the files, never a
    recomputation of what led to them. With ``batch_rows``, Spark hands at most so many
    rows at once to Python workers, which bounds the memory of steps that enlarge rows.
    ``compression`` is a codec of Parquet files, by default the session's.
    """
    spark, setting = df.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch"
    path = work_path(spark, "llm", f"{name}-{run_id()}")
    before = spark.conf.get(setting)
    if batch_rows:
        spark.conf.set(setting, batch_rows)
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(df.schema).parquet(path)
