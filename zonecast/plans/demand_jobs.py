"""Jobs that build the zone dimension, hourly demand and the feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.operators import demand as demand_ops
from zonecast.operators.features import FEATURE_COLUMNS, model_features
from zonecast.plans import inputs
from zonecast.session import dataset_key, work_path
from zonecast.sources.storage import (
    day_fingerprints,
    read_current,
    read_manifest,
    replace_table,
    table_fingerprint,
    try_read_parquet,
    write_day_partitions,
    write_manifest,
)
from zonecast.sources.tables import Tables

FEATURE_CODE_VERSION = "features-v1"


def borough_zones(spark: SparkSession, data_dir: str, borough: str = C.BOROUGH) -> DataFrame:
    """The borough's zone dimension: each zone id once with its name."""
    return inputs.zones(spark, data_dir, borough)


BOROUGH_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS zone_id,
       min({'zone': Zone, 'borough': Borough}).zone AS zone,
       min({'zone': Zone, 'borough': Borough}).borough AS borough
FROM zone_lookup
WHERE lower(Borough) = 'manhattan'
GROUP BY LocationID
"""


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse hourly pickup counts per zone over the whole raw trip table."""
    trips = Tables(spark, data_dir).trips
    return demand_ops.hourly_counts(trips.select("tpep_pickup_datetime", "PULocationID"))


HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', tpep_pickup_datetime) AS timestamp,
       CAST(PULocationID AS INTEGER) AS zone_id,
       CAST(count(*) AS BIGINT) AS trip_count
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
GROUP BY 1, 2
"""


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = C.HISTORY_START,
    end: dt.date = C.HISTORY_END,
    borough: str = C.BOROUGH,
    force: bool = False,
    output_root: str | None = None,
) -> DataFrame:
    """Publish dense hourly demand of every borough zone as one partition per day.

    Days already published are skipped unless ``force``; a forced run replaces
    only its own days. Returns the published rows of the requested range.
    """
    t = Tables(spark, data_dir)
    root = output_root or work_path(spark, "demand", dataset_key(t.path("trips"), t.path("zone_lookup")), borough.strip().lower())
    first, last = start, end
    published = try_read_parquet(spark, root)
    if not force and published is not None and "date" in published.columns:
        # Narrow the trip scan to the span of days still missing; a rerun with nothing missing reads no trips.
        span = missing_demand_days(published, start, end).agg(F.min("date"), F.max("date")).first()
        if span[0] is None:
            return read_published_demand(spark, root, start, end)
        first, last = span[0], span[1]
    rows = inputs.demand(spark, data_dir, first, last, borough).withColumn("date", F.to_date("timestamp"))
    write_day_partitions(spark, rows, root, "date", force=force, sort_within=["timestamp", "zone_id"])
    return read_published_demand(spark, root, start, end)


def read_published_demand(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    published = spark.read.parquet(root)
    return published.where(F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).select(
        "timestamp", F.col("zone_id").cast("int").alias("zone_id"), "zone", F.col("trip_count").cast("int")
    )


HISTORICAL_BACKFILL_SQL = """
WITH z AS (
  SELECT CAST(LocationID AS INTEGER) AS zone_id, min({'zone': Zone, 'borough': Borough}).zone AS zone
  FROM zone_lookup WHERE lower(Borough) = 'manhattan' GROUP BY LocationID
), h AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-03-31 23:00:00', INTERVAL 1 HOUR)) AS timestamp
), c AS (
  SELECT date_trunc('hour', tpep_pickup_datetime) AS timestamp, CAST(PULocationID AS INTEGER) AS zone_id, count(*) AS n
  FROM trips
  WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00'
  GROUP BY 1, 2
)
SELECT h.timestamp, z.zone_id, z.zone, CAST(coalesce(c.n, 0) AS INTEGER) AS trip_count
FROM h CROSS JOIN z LEFT JOIN c ON c.timestamp = h.timestamp AND c.zone_id = z.zone_id
"""


def missing_demand_days(published: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Days of ``[start, end]`` with no published demand partition (a date spine anti-joined to the data)."""
    spark = published.sparkSession
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )
    return spine.join(published.select("date").distinct(), on="date", how="left_anti")


def source_fingerprints(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date, borough: str) -> dict[str, str]:
    """For every day of ``[start, end]``, a text that changes with the day's trips or with the borough's zones."""
    trips = day_fingerprints(inputs.source_trips(spark, data_dir, start, end), "date", ["tpep_pickup_datetime", "PULocationID"])
    found = {str(r["date"]): r["fingerprint"] for r in trips.collect()}
    _, places = table_fingerprint(inputs.zones(spark, data_dir, borough))
    days = [str(start + dt.timedelta(days=i)) for i in range((end - start).days + 1)]
    return {day: f"{found.get(day)} {places}" for day in days}


def feature_build(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = C.HISTORY_START,
    end: dt.date = C.HISTORY_END,
    borough: str = C.BOROUGH,
    force: bool = False,
) -> DataFrame:
    """Build the feature table from published demand and write it with a manifest.

    Publishes demand first, anew for days whose trips changed since the last
    build, refuses a range with a missing day, fingerprints the demand
    partitions, and rebuilds the feature table only when those fingerprints,
    the range, the code version or the output changed.
    """
    t = Tables(spark, data_dir)
    key = dataset_key(t.path("trips"), t.path("zone_lookup"))
    demand_root = work_path(spark, "demand", key, borough.strip().lower())
    feature_root = work_path(spark, "features", key, borough.strip().lower())
    manifest_path = feature_root + "_manifest"
    manifest = read_manifest(spark, manifest_path)
    sources = source_fingerprints(spark, data_dir, start, end, borough)
    known = (manifest or {}).get("sources", {})
    changed = [day for day in sources if sources[day] != known.get(day)]
    if changed and not force:
        first, last = map(dt.date.fromisoformat, (min(changed), max(changed)))
        historical_backfill(spark, data_dir, first, last, borough, force=True, output_root=demand_root)
    historical_backfill(spark, data_dir, start, end, borough, force=force, output_root=demand_root)
    published = spark.read.parquet(demand_root).where(
        F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    )
    missing = [str(r[0]) for r in missing_demand_days(published, start, end).orderBy("date").limit(10).collect()]
    if missing:
        raise ValueError(f"demand partitions missing for days: {', '.join(missing)}")

    inputs_fp = day_fingerprints(published, "date", ["timestamp", "zone_id", "zone", "trip_count"])
    fp_rows = sorted((str(r["date"]), r["fingerprint"]) for r in inputs_fp.collect())
    wanted = {
        "code_version": FEATURE_CODE_VERSION,
        "start": str(start),
        "end": str(end),
        "input_fingerprints": [list(x) for x in fp_rows],
    }
    current = read_current(spark, feature_root)
    unchanged = (
        not force
        and manifest is not None
        and current is not None
        and all(manifest.get(k) == v for k, v in wanted.items())
    )
    if unchanged:
        rows, fp = table_fingerprint(current.select(*FEATURE_COLUMNS))
        unchanged = rows == manifest.get("rows") and fp == manifest.get("output_fingerprint")
    if not unchanged:
        demand_rows = published.select("timestamp", F.col("zone_id").cast("int"), "zone", "trip_count")
        table = model_features(demand_rows).select(*FEATURE_COLUMNS)
        replace_table(table.repartition("zone_id").sortWithinPartitions("zone_id", "timestamp"), feature_root)
        written = read_current(spark, feature_root)
        rows, fp = table_fingerprint(written)
        manifest = {**wanted, "rows": rows, "output_fingerprint": fp}
    if not unchanged or changed:
        write_manifest(spark, manifest_path, {**manifest, "sources": {**known, **sources}})
    return read_current(spark, feature_root).select(*FEATURE_COLUMNS)


FEATURE_BUILD_SQL = f"""
WITH d AS ({HISTORICAL_BACKFILL_SQL}),
f AS (
  SELECT timestamp, zone_id, zone,
    CAST(hour(timestamp) AS TINYINT) AS hour,
    CAST(isodow(timestamp) - 1 AS TINYINT) AS day_of_week,
    CAST(CASE WHEN isodow(timestamp) IN (6, 7) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
    CAST(lag(trip_count, 1) OVER w AS DOUBLE) AS lag_1h,
    CAST(lag(trip_count, 2) OVER w AS DOUBLE) AS lag_2h,
    CAST(lag(trip_count, 3) OVER w AS DOUBLE) AS lag_3h,
    CAST(lag(trip_count, 24) OVER w AS DOUBLE) AS lag_24h,
    CAST(lag(trip_count, 168) OVER w AS DOUBLE) AS lag_168h,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
         THEN avg(trip_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS rolling_mean_3h,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) = 6
         THEN avg(trip_count) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) END AS rolling_mean_6h,
    CASE WHEN count(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
         THEN avg(trip_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS rolling_mean_24h,
    trip_count AS target_trip_count
  FROM d
  WINDOW w AS (PARTITION BY zone_id ORDER BY timestamp)
)
SELECT * FROM f WHERE lag_168h IS NOT NULL AND rolling_mean_24h IS NOT NULL
"""
