"""Ingestion jobs over the monthly trip source: CSV export, month preparation,
daily release, profiles and change detection."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.functions.fingerprint import fingerprint_aggregates, fingerprint_text
from zonecast.functions.parsing import parse_pickup_text, parse_zone_text
from zonecast.functions.timecols import ntz_lit
from zonecast.operators import batches as B
from zonecast.operators import lineage, profiling
from zonecast.operators.zones import borough_zones
from zonecast.plans.demand_jobs import BOROUGH_ZONES_SQL
from zonecast.session import dataset_key, work_path
from zonecast.sources.csv_files import WRITE_OPTIONS, read_csv_by_name, read_options
from zonecast.sources.storage import read_manifest, write_day_partitions, write_manifest
from zonecast.sources.tables import TRIPS, Tables

MONTH_PATTERN = re.compile(r"^[0-9]{4}-(0[1-9]|1[0-2])$")


# --- CSV export -------------------------------------------------------------------------------


def convert_to_csv(df: DataFrame, output_path: str, force: bool = False) -> int:
    """Write every column of ``df`` as CSV with a header and return the number of rows written.

    An existing export (recorded by its manifest) is kept unless ``force``.
    The count is observed while writing, so the data is scanned once.
    """
    spark = df.sparkSession
    manifest = read_manifest(spark, output_path + "_manifest")
    if manifest is not None and not force:
        return int(manifest["rows"])
    observation = Observation("csv_export")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**WRITE_OPTIONS).csv(output_path)
    rows = int(observation.get.get("rows", 0))
    write_manifest(spark, output_path + "_manifest", {"rows": rows, "columns": df.columns})
    return rows


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**read_options()).csv(path)


def trips_to_csv(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Export the raw trip table to CSV with a header and every column; returns the exported rows."""
    t = Tables(spark, data_dir)
    out = work_path(spark, "csv", dataset_key(t.path("trips")), "trips")
    convert_to_csv(t.trips, out, force=force)
    return read_csv_table(spark, out, TRIPS)


TRIPS_TO_CSV_SQL = "SELECT * FROM trips"


def load_batch_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of daily trip drops kept as CSV files, with their pickup and zone as text and as typed values.

    The files may list their columns in any order. A pickup or zone that is invalid or too
    large is null beside its text; no line is dropped.
    """
    columns = ["batch_id", "line_no", "batch_date", "tpep_pickup_datetime", "PULocationID"]
    lines = read_csv_by_name(spark, path, columns)
    return lines.select(
        F.col("batch_id").cast("bigint"),
        F.col("line_no").cast("int"),
        F.col("batch_date").cast("date"),
        F.col("tpep_pickup_datetime").alias("pickup_text"),
        F.col("PULocationID").alias("zone_text"),
        parse_pickup_text("tpep_pickup_datetime").alias("pickup"),
        parse_zone_text("PULocationID").alias("zone_id"),
    )


# --- Month preparation ------------------------------------------------------------------------


def check_month(month: str) -> dt.date:
    """First day of a month written ``YYYY-MM``; other forms are refused."""
    if not isinstance(month, str) or not MONTH_PATTERN.match(month):
        raise ValueError(f"month must be written YYYY-MM, got {month!r}")
    return dt.date(int(month[:4]), int(month[5:7]), 1)


def _next_month(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month // 12), day.month % 12 + 1, 1)


def month_rows(trips: DataFrame, zones: DataFrame, months: tuple[str, ...]) -> DataFrame:
    """Pickup time and zone of borough trips inside the given months, tagged with their month."""
    starts = sorted(check_month(m) for m in months)
    lo, hi = starts[0], _next_month(starts[-1])
    kept = (
        trips.select("tpep_pickup_datetime", "PULocationID")
        .where(
            (F.col("tpep_pickup_datetime") >= ntz_lit(lo))
            & (F.col("tpep_pickup_datetime") < ntz_lit(hi))
            & F.col("PULocationID").isNotNull()
        )
        .join(zones.select(F.col("zone_id").alias("PULocationID")), "PULocationID", "left_semi")
    )
    month = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM")
    return kept.select(month.alias("month"), "tpep_pickup_datetime", F.col("PULocationID").cast("int")).where(
        F.col("month").isin(*months)
    )


def bootstrap_months(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = C.SOURCE_MONTHS, borough: str = C.BOROUGH,
    force: bool = False,
) -> DataFrame:
    """Prepare each source month as a CSV folder with a manifest of fingerprints, rows and zones.

    A month whose input fingerprint matches the manifest and whose output exists
    is skipped unless ``force``.
    """
    for m in months:
        check_month(m)
    t = Tables(spark, data_dir)
    root = work_path(spark, "months", dataset_key(t.path("trips"), t.path("zone_lookup")))
    rows = month_rows(t.trips, borough_zones(t.zone_lookup, borough), months)
    fps = {
        r["month"]: r
        for r in rows.groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("PULocationID").alias("zones"),
            *fingerprint_aggregates(["tpep_pickup_datetime", "PULocationID"]),
        )
        .select("month", "rows", "zones",
                fingerprint_text().alias("fp"))
        .collect()
    }
    manifest = read_manifest(spark, root + "_manifest") or {}
    previous = manifest.get("months", {})
    schema = "tpep_pickup_datetime timestamp_ntz, PULocationID int, month string"
    written_months: set[str] = set()
    if any(month["rows"] for month in previous.values()):
        # Months present in the output (partition values only; bounded by the calendar).
        written_months = {r[0] for r in spark.read.schema(schema).options(**read_options()).csv(root)
                          .select("month").distinct().collect()}
    stale = [
        m for m in months
        if force
        or (m in fps and m not in written_months)
        or previous.get(m, {}).get("fingerprint") != (fps[m]["fp"] if m in fps else None)
    ]
    if stale:
        (
            rows.where(F.col("month").isin(*stale))
            .repartitionByRange("month", "tpep_pickup_datetime")
            .sortWithinPartitions("month", "tpep_pickup_datetime")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**WRITE_OPTIONS)
            .partitionBy("month")
            .csv(root)
        )
    document = {
        "months": {
            m: {
                "fingerprint": fps[m]["fp"] if m in fps else None,
                "rows": int(fps[m]["rows"]) if m in fps else 0,
                "zones": int(fps[m]["zones"]) if m in fps else 0,
            }
            for m in months
        }
    }
    write_manifest(spark, root + "_manifest", document)
    if not fps:
        return spark.createDataFrame([], schema).select("month", "tpep_pickup_datetime", "PULocationID")
    written = spark.read.schema(schema).options(**read_options()).csv(root)
    # A month that has lost all its trips may still have an older folder.
    written = written.where(F.col("month").isin(*[m for m in months if m in fps]))
    return written.select("month", "tpep_pickup_datetime", "PULocationID")


_BOROUGH_IDS_SQL = f"SELECT zone_id FROM ({BOROUGH_ZONES_SQL})"

BOOTSTRAP_MONTHS_SQL = f"""
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS month, tpep_pickup_datetime, CAST(PULocationID AS INTEGER) AS PULocationID
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00'
  AND PULocationID IN ({_BOROUGH_IDS_SQL})
"""


def batch_summary(spark: SparkSession, data_dir: str, months: tuple[str, ...] = C.SOURCE_MONTHS,
                  borough: str = C.BOROUGH) -> DataFrame:
    """Per prepared month: qualifying trip rows and exact distinct pickup zones."""
    t = Tables(spark, data_dir)
    rows = month_rows(t.trips, borough_zones(t.zone_lookup, borough), months)
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("PULocationID").alias("zones"),
        F.count(F.lit(1)).alias("pickups_total"),
    )


BATCH_SUMMARY_SQL = f"""
SELECT month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT PULocationID) AS BIGINT) AS zones,
       CAST(count(*) AS BIGINT) AS pickups_total
FROM ({BOOTSTRAP_MONTHS_SQL}) GROUP BY month
"""


# --- Daily release ----------------------------------------------------------------------------


def daily_release(
    spark: SparkSession, data_dir: str, start: dt.date = C.HISTORY_START, end: dt.date = C.HISTORY_END,
    borough: str = C.BOROUGH, force: bool = True,
) -> DataFrame:
    """Split the prepared borough trips into one partition per pickup day, sorted by pickup time.

    A day of the range without trips is refused before anything is written.
    """
    t = Tables(spark, data_dir)
    zones = borough_zones(t.zone_lookup, borough)
    rows = (
        t.trips.select("tpep_pickup_datetime", "PULocationID")
        .where(
            (F.col("tpep_pickup_datetime") >= ntz_lit(start))
            & (F.col("tpep_pickup_datetime") < ntz_lit(end + dt.timedelta(days=1)))
            & F.col("PULocationID").isNotNull()
        )
        .join(zones.select(F.col("zone_id").alias("PULocationID")), "PULocationID", "left_semi")
        .select(F.to_date("tpep_pickup_datetime").alias("date"), "tpep_pickup_datetime",
                F.col("PULocationID").cast("int"))
    )
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )
    empty_days = [str(r[0]) for r in spine.join(rows.select("date").distinct(), "date", "left_anti").limit(5).collect()]
    if empty_days:
        raise ValueError(f"no trips to release for days: {', '.join(sorted(empty_days))}")
    root = work_path(spark, "daily_trips", dataset_key(t.path("trips"), t.path("zone_lookup")))
    write_day_partitions(spark, rows, root, "date", force=force, sort_within=["tpep_pickup_datetime"])
    published = spark.read.parquet(root)
    return published.where(
        F.col("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    ).select("date", "tpep_pickup_datetime", F.col("PULocationID").cast("int"))


DAILY_RELEASE_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS date, tpep_pickup_datetime, CAST(PULocationID AS INTEGER) AS PULocationID
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2025-01-01 00:00:00' AND tpep_pickup_datetime < TIMESTAMP '2025-04-01 00:00:00'
  AND PULocationID IN ({_BOROUGH_IDS_SQL})
"""


# --- Profiles ---------------------------------------------------------------------------------


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count per trip column with total rows, distinct pickup zones and pickup range."""
    return profiling.column_profile(Tables(spark, data_dir).trips)


TRIP_PROFILE_SQL = """
WITH a AS (
  SELECT count(*) AS total_rows, count(DISTINCT PULocationID) AS distinct_pu_zones,
    min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup,
    count(*) FILTER (WHERE VendorID IS NULL) AS c1, count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS c2,
    count(*) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS c3, count(*) FILTER (WHERE passenger_count IS NULL) AS c4,
    count(*) FILTER (WHERE trip_distance IS NULL) AS c5, count(*) FILTER (WHERE RatecodeID IS NULL) AS c6,
    count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS c7, count(*) FILTER (WHERE PULocationID IS NULL) AS c8,
    count(*) FILTER (WHERE DOLocationID IS NULL) AS c9, count(*) FILTER (WHERE payment_type IS NULL) AS c10,
    count(*) FILTER (WHERE fare_amount IS NULL) AS c11, count(*) FILTER (WHERE tip_amount IS NULL) AS c12,
    count(*) FILTER (WHERE congestion_surcharge IS NULL) AS c13, count(*) FILTER (WHERE total_amount IS NULL) AS c14
  FROM trips
)
SELECT u.column_name, CAST(u.null_count AS BIGINT) AS null_count, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(distinct_pu_zones AS BIGINT) AS distinct_pu_zones, first_pickup, last_pickup
FROM a, LATERAL (VALUES ('VendorID', c1), ('tpep_pickup_datetime', c2), ('tpep_dropoff_datetime', c3),
  ('passenger_count', c4), ('trip_distance', c5), ('RatecodeID', c6), ('store_and_fwd_flag', c7),
  ('PULocationID', c8), ('DOLocationID', c9), ('payment_type', c10), ('fare_amount', c11),
  ('tip_amount', c12), ('congestion_surcharge', c13), ('total_amount', c14)) AS u(column_name, null_count)
"""


def top_zones(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ten busiest pickup zones known to the lookup, with names."""
    t = Tables(spark, data_dir)
    return profiling.top_zones(t.trips.select("PULocationID"), t.zone_lookup, n)


TOP_ZONES_SQL = """
WITH c AS (SELECT CAST(PULocationID AS INTEGER) AS zone_id, count(*) AS trips FROM trips WHERE PULocationID IS NOT NULL GROUP BY 1),
z AS (SELECT CAST(LocationID AS INTEGER) AS zone_id, min({'zone': Zone, 'borough': Borough}) AS r FROM zone_lookup WHERE LocationID IS NOT NULL GROUP BY 1),
j AS (SELECT c.zone_id, c.trips, z.r.zone AS zone, z.r.borough AS borough FROM c JOIN z USING (zone_id) ORDER BY trips DESC, zone_id LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, zone_id) AS INTEGER) AS rank, zone_id, CAST(trips AS BIGINT) AS trips, zone, borough FROM j
"""


# --- Change detection -------------------------------------------------------------------------


def partition_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an order-independent content fingerprint of each pickup day of the trip table."""
    trips = Tables(spark, data_dir).trips
    return lineage.partition_fingerprints(trips, F.to_date("tpep_pickup_datetime"))


def changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup day, compare the monthly source with the daily text drops: added, removed, changed, unchanged."""
    t = Tables(spark, data_dir)
    old = t.trips.where(F.col("tpep_pickup_datetime").isNotNull() & F.col("PULocationID").isNotNull()).select(
        F.col("tpep_pickup_datetime").alias("pickup"), F.col("PULocationID").cast("bigint").alias("zone")
    )
    lines = B.parsed_lines(B.distinct_lines(t.trip_batches))
    new = lines.where(F.col("pickup").isNotNull() & F.col("zone_value").isNotNull()).select(
        "pickup", F.col("zone_value").alias("zone")
    )
    return lineage.compare_day_multisets(old, new)


# Parsing of daily-drop text, shared by the reference SQL of the replay queries.
PARSED_LINES_SQL = r"""
SELECT batch_id, line_no, batch_date, arrived_at,
  CASE WHEN regexp_full_match(trim(tpep_pickup_datetime), '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS pickup,
  CASE WHEN regexp_full_match(trim(PULocationID), '[+-]?[0-9]+(\.[0-9]+)?')
        AND TRY_CAST(trim(PULocationID) AS DECIMAL(38, 9)) = floor(TRY_CAST(trim(PULocationID) AS DECIMAL(38, 9)))
       THEN TRY_CAST(TRY_CAST(trim(PULocationID) AS DECIMAL(38, 9)) AS BIGINT) END AS zone_value
FROM (SELECT DISTINCT ON (batch_id, line_no) * FROM trip_batches)
"""

CHANGED_DAYS_SQL = f"""
WITH o AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS date, tpep_pickup_datetime AS pickup, CAST(PULocationID AS BIGINT) AS zone, count(*) AS o
           FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT CAST(pickup AS DATE) AS date, pickup, zone_value AS zone, count(*) AS n
      FROM ({PARSED_LINES_SQL}) WHERE pickup IS NOT NULL AND zone_value IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT coalesce(o.date, n.date) AS date, coalesce(o.o, 0) AS o, coalesce(n.n, 0) AS n
      FROM o FULL OUTER JOIN n ON o.date = n.date AND o.pickup = n.pickup AND o.zone = n.zone),
d AS (SELECT date, sum(o) AS old_rows, sum(n) AS new_rows, count(*) FILTER (WHERE o <> n) AS diff FROM j GROUP BY date)
SELECT date, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' WHEN diff = 0 THEN 'unchanged' ELSE 'changed' END AS status,
       CAST(old_rows AS BIGINT) AS old_rows, CAST(new_rows AS BIGINT) AS new_rows
FROM d
"""


# --- Daily drop checks ------------------------------------------------------------------------


def batch_validation(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check each delivered batch against its date: rows, zones, invalid lines and the first failing rule.

    With ``strict``, raise when any batch is not valid.
    """
    report = B.validate_batches(Tables(spark, data_dir).trip_batches)
    if strict:
        bad = report.where(F.col("status") != "valid").orderBy("batch_id").limit(5).collect()
        if bad:
            raise ValueError("invalid batches: " + ", ".join(f"{r['batch_id']} ({r['status']})" for r in bad))
    return report


BATCH_VALIDATION_SQL = f"""
WITH p AS ({PARSED_LINES_SQL})
SELECT batch_id, min(batch_date) AS batch_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT zone_value) AS BIGINT) AS zones,
  CAST(count(*) FILTER (WHERE pickup IS NULL OR zone_value IS NULL) AS BIGINT) AS invalid_rows,
  CASE WHEN count(*) = 0 THEN 'empty'
       WHEN count(*) FILTER (WHERE pickup IS NULL) > 0 THEN 'invalid_time'
       WHEN count(*) FILTER (WHERE CAST(pickup AS DATE) <> batch_date) > 0 THEN 'other_date'
       WHEN count(*) FILTER (WHERE zone_value IS NULL) > 0 THEN 'null_zone'
       ELSE 'valid' END AS status
FROM p GROUP BY batch_id
"""


def missing_days(spark: SparkSession, data_dir: str, start: dt.date = C.HISTORY_START,
                 end: dt.date = C.HISTORY_END) -> DataFrame:
    """Days of the replay range for which no batch was ever delivered."""
    delivered = Tables(spark, data_dir).trip_batches.select(F.col("batch_date").alias("date")).distinct()
    spine = spark.range(1).select(
        F.explode(F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))).alias("date")
    )
    return spine.join(delivered, "date", "left_anti")


MISSING_DAYS_SQL = """
SELECT CAST(d AS DATE) AS date FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT batch_date FROM trip_batches WHERE batch_date IS NOT NULL)
"""
