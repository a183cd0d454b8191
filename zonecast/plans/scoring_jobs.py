"""Request validation and point-in-time feature jobs for batch scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import point_in_time as pit
from zonecast.operators.requests import validate_requests
from zonecast.plans import inputs
from zonecast.plans.demand_jobs import HISTORICAL_BACKFILL_SQL
from zonecast.sources.tables import Tables


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept each scoring request with a parsed target hour, or reject it with one reason."""
    return validate_requests(Tables(spark, data_dir).score_requests)


REQUEST_VALIDATION_SQL = r"""
SELECT request_id, zone_id,
  CASE WHEN status = 'accepted' THEN parsed END AS target_datetime, status
FROM (
  SELECT request_id, zone_id, parsed,
    CASE WHEN zone_id IS NULL OR zone_id <= 0 THEN 'invalid_zone'
         WHEN coalesce(regexp_matches(target_datetime, '(Z|[+-][0-9]{2}:[0-9]{2})$'), false) THEN 'has_timezone'
         WHEN parsed IS NULL THEN 'invalid_time'
         WHEN parsed <> date_trunc('hour', parsed) THEN 'not_on_hour'
         ELSE 'accepted' END AS status
  FROM (
    SELECT *, CASE WHEN regexp_full_match(target_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
                   THEN TRY_CAST(replace(target_datetime, 'T', ' ') AS TIMESTAMP) END AS parsed
    FROM score_requests
  )
)
"""


def accepted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_validation(spark, data_dir).where(F.col("status") == "accepted").drop("status")


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return pit.history_of(inputs.demand(spark, data_dir))


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features of each accepted request by clock time, from demand strictly before its target hour."""
    feats = pit.point_in_time_features(demand_history(spark, data_dir), accepted_requests(spark, data_dir))
    return feats.select(
        "request_id", F.col("zone_id").cast("int").alias("zone_id"), "target_datetime",
        "hour", "day_of_week", "is_weekend", *pit.LAG_COLUMNS, *pit.ROLLING_COLUMNS,
    )


_PIT_JOIN_SQL = f"""
WITH d AS ({HISTORICAL_BACKFILL_SQL}),
r AS (SELECT request_id, zone_id, target_datetime FROM ({REQUEST_VALIDATION_SQL}) WHERE status = 'accepted'),
g AS (
  SELECT r.request_id, r.zone_id, r.target_datetime, count(d.trip_count) AS n,
    max(CASE WHEN d.timestamp = r.target_datetime - INTERVAL 1 HOUR THEN d.trip_count END) AS l1,
    max(CASE WHEN d.timestamp = r.target_datetime - INTERVAL 2 HOUR THEN d.trip_count END) AS l2,
    max(CASE WHEN d.timestamp = r.target_datetime - INTERVAL 3 HOUR THEN d.trip_count END) AS l3,
    max(CASE WHEN d.timestamp = r.target_datetime - INTERVAL 24 HOUR THEN d.trip_count END) AS l24,
    max(CASE WHEN d.timestamp = r.target_datetime - INTERVAL 168 HOUR THEN d.trip_count END) AS l168,
    avg(CASE WHEN d.timestamp >= r.target_datetime - INTERVAL 3 HOUR THEN d.trip_count END) AS m3,
    avg(CASE WHEN d.timestamp >= r.target_datetime - INTERVAL 6 HOUR THEN d.trip_count END) AS m6,
    avg(CASE WHEN d.timestamp >= r.target_datetime - INTERVAL 24 HOUR THEN d.trip_count END) AS m24
  FROM r LEFT JOIN d ON d.zone_id = r.zone_id AND d.timestamp >= r.target_datetime - INTERVAL 168 HOUR
                    AND d.timestamp < r.target_datetime
  GROUP BY r.request_id, r.zone_id, r.target_datetime
)
"""

POINT_IN_TIME_FEATURES_SQL = _PIT_JOIN_SQL + """
SELECT request_id, CAST(zone_id AS INTEGER) AS zone_id, target_datetime,
  CAST(hour(target_datetime) AS TINYINT) AS hour, CAST(isodow(target_datetime) - 1 AS TINYINT) AS day_of_week,
  CAST(CASE WHEN isodow(target_datetime) IN (6, 7) THEN 1 ELSE 0 END AS TINYINT) AS is_weekend,
  CAST(l1 AS DOUBLE) AS lag_1h, CAST(l2 AS DOUBLE) AS lag_2h, CAST(l3 AS DOUBLE) AS lag_3h,
  CAST(l24 AS DOUBLE) AS lag_24h, CAST(l168 AS DOUBLE) AS lag_168h,
  m3 AS rolling_mean_3h, m6 AS rolling_mean_6h, m24 AS rolling_mean_24h
FROM g WHERE n = 168
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests whose previous 168 hours of demand are incomplete, with the first missing hours."""
    return pit.history_gaps(demand_history(spark, data_dir), accepted_requests(spark, data_dir))


HISTORY_GAPS_SQL = f"""
WITH d AS ({HISTORICAL_BACKFILL_SQL}),
r AS (SELECT request_id, zone_id, target_datetime FROM ({REQUEST_VALIDATION_SQL}) WHERE status = 'accepted'),
e AS (SELECT r.*, r.target_datetime - INTERVAL (b) HOUR AS ts FROM r, range(1, 169) t(b)),
m AS (SELECT e.* FROM e WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.zone_id = e.zone_id AND d.timestamp = e.ts))
SELECT request_id, zone_id, target_datetime, CAST(count(*) AS INTEGER) AS missing_hours,
  list_sort(list(ts))[1:5] AS first_missing,
  CASE WHEN count(*) = 168 THEN 'no_history' ELSE 'history_gap' END AS reason
FROM m GROUP BY request_id, zone_id, target_datetime
"""
