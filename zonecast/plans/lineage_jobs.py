"""Rebuilding what changed inputs affect."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.operators import batches as B
from zonecast.operators import lineage
from zonecast.operators.features import model_features
from zonecast.plans import inputs
from zonecast.plans.demand_jobs import FEATURE_CODE_VERSION
from zonecast.session import dataset_key, run_id, work_path
from zonecast.sources.storage import read_current, replace_table, write_day_partitions
from zonecast.sources.tables import Tables


def feature_cache_refresh(
    spark: SparkSession, data_dir: str, start: dt.date = C.HISTORY_START, end: dt.date = C.HISTORY_END,
    code_version: str = FEATURE_CODE_VERSION,
) -> DataFrame:
    """Rebuild the days of demand and features whose inputs changed since the last run, and return what was decided.

    Each day's input fingerprint combines the trips of that pickup day, the
    distinct delivered lines of that batch day, the code version and the
    range. It is compared with the fingerprints saved by the last run:
    a changed or added day rebuilds its demand, and features of that day and
    the following seven days (their lags reach a week back) are rebuilt. A day
    that has lost its trips has no demand. Only when both tables are written are
    the current fingerprints saved, so a run that breaks off is repeated in full.
    """
    t = Tables(spark, data_dir)
    root = work_path(spark, "cache_state", dataset_key(t.path("trips"), t.path("trip_batches")))
    lo, hi = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    trips_fp = lineage.partition_fingerprints(
        t.trips.select("tpep_pickup_datetime", "PULocationID"), F.to_date("tpep_pickup_datetime")
    ).select("date", F.col("fingerprint").alias("trips_fp"))
    lines = B.distinct_lines(t.trip_batches).select("batch_id", "line_no", "batch_date", "tpep_pickup_datetime",
                                                   "PULocationID")
    batches_fp = lineage.partition_fingerprints(lines, F.col("batch_date")).select(
        "date", F.col("fingerprint").alias("batches_fp")
    )
    fingerprints = (
        trips_fp.join(batches_fp, "date", "full_outer")
        .where(F.col("date").between(lo, hi))
        .select("date", F.sha2(F.concat_ws("|", F.coalesce("trips_fp", F.lit("-")), F.coalesce("batches_fp", F.lit("-")),
                                           F.lit(code_version), F.lit(f"{start}:{end}")), 256).alias("fingerprint"))
    )
    # Each run writes its fingerprints and its plan to a folder of its own and reads them back: the
    # input tables are scanned once, and a later run over changed tables never sees cached rows.
    run_root = f"{root}_runs/{run_id()}"
    fingerprints.write.parquet(run_root + "/fingerprints")
    current = spark.read.parquet(run_root + "/fingerprints")
    previous = read_current(spark, root)
    if previous is None:
        previous = spark.createDataFrame([], "date date, fingerprint string")
    joined = current.alias("c").join(previous.alias("p"), "date", "full_outer").select(
        "date", F.col("c.fingerprint").alias("fingerprint"), F.col("p.fingerprint").alias("previous_fingerprint")
    )
    status = (
        F.when(F.col("previous_fingerprint").isNull(), F.lit("added"))
        .when(F.col("fingerprint").isNull(), F.lit("removed"))
        .when(F.col("fingerprint") == F.col("previous_fingerprint"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    plan = joined.withColumn("status", status)
    dirty = plan.where(F.col("status") != "unchanged").select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), 7))).alias("date")
    ).distinct()
    result = plan.join(dirty.withColumn("rebuild_features", F.lit(True)), "date", "left").select(
        "date", "status", "fingerprint", "previous_fingerprint",
        (F.col("status") != "unchanged").alias("rebuild_demand"),
        F.coalesce(F.col("rebuild_features"), F.lit(False)).alias("rebuild_features"),
    )
    # The plan is written first, since it reads the fingerprints that the end of the run replaces.
    result.write.parquet(run_root + "/plan")
    decided = spark.read.parquet(run_root + "/plan")
    rebuild_days(spark, data_dir, decided, root)
    replace_table(current, root)
    return decided


def rebuild_days(spark: SparkSession, data_dir: str, plan: DataFrame, root: str) -> None:
    """Write demand and features of the days that ``plan`` marks, each as one partition of ``root``'s tables."""
    demand_root, feature_root = refreshed_tables(root)

    def days(flag: str) -> list[dt.date]:
        return sorted(r["date"] for r in plan.where(flag).select("date").collect())  # at most the days of the calendar

    changed, affected = days("rebuild_demand"), days("rebuild_features")
    if not changed:
        return
    rows = inputs.demand(spark, data_dir, changed[0], changed[-1]).withColumn("date", F.to_date("timestamp"))
    write_day_partitions(spark, rows.where(F.col("date").isin(changed)), demand_root, force=True, sort_within=["timestamp", "zone_id"])
    first = affected[0] - dt.timedelta(days=C.HISTORY_HOURS // 24)
    history = spark.read.parquet(demand_root).where(F.col("date").between(F.lit(str(first)).cast("date"), F.lit(str(affected[-1])).cast("date")))
    features = model_features(history.drop("date")).withColumn("date", F.to_date("timestamp")).where(F.col("date").isin(affected))
    write_day_partitions(spark, features, feature_root, force=True, sort_within=["timestamp", "zone_id"])


def refreshed_tables(root: str) -> tuple[str, str]:
    """Where the refreshed demand and features are kept, a folder for each day."""
    return f"{root}_demand", f"{root}_features"
