"""Daily replay of delivered trip text: land, validate, publish each day and refresh features.

State lives in tables under the shared work folder, so the batch job and its
streaming form share one implementation:

* ``landing``: distinct raw lines, appended once per (batch_id, line_no);
* ``status``: one row per delivered day, 'published' or 'refused' with the first failing rule, and
  how many lines and different zones it had;
* ``demand``: one partition per published day (24 hours x borough zones);
* ``features``: clock-based features per day, refreshed from seven days
  before the earliest touched day through the newest published day.

A day is always recomputed from all of its landed lines, so the result does not
depend on how deliveries were split into runs or micro-batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.operators import batches as B
from zonecast.operators import point_in_time as pit
from zonecast.operators.features import LAG_COLUMNS, ROLLING_COLUMNS
from zonecast.operators.zones import borough_zones
from zonecast.plans.ingest_jobs import BATCH_VALIDATION_SQL, PARSED_LINES_SQL
from zonecast.plans.demand_jobs import BOROUGH_ZONES_SQL
from zonecast.session import dataset_key, work_path
from zonecast.sources.storage import try_read_parquet
from zonecast.sources.tables import TRIP_BATCHES, Tables

DEMAND_COLUMNS = ["date", "timestamp", "zone_id", "zone", "trip_count"]


class ReplayStore:
    """Locations of the replay tables for one input."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = root + "/landing"
        self.status = root + "/status"
        self.demand = root + "/demand"
        self.features = root + "/features"

    def land(self, lines: DataFrame, days: list) -> None:
        """Append lines not landed before (by batch_id, line_no).

        ``days`` are the delivery's batch dates. A redelivered line is an exact
        copy, so only the landed keys of those days are read.
        """
        fresh = B.distinct_lines(lines.select(*TRIP_BATCHES.fieldNames()))
        landed = try_read_parquet(self.spark, self.landing)
        if landed is not None:
            known = landed.where(F.col("batch_date").isin(*days) | F.col("batch_date").isNull())
            fresh = fresh.join(known.select("batch_id", "line_no"), ["batch_id", "line_no"], "left_anti")
        # Contiguous ranges of (day, batch, line) per task: few files per day, and a large day still spreads.
        fresh.repartitionByRange("batch_date", "batch_id", "line_no").write.mode("append").partitionBy(
            "batch_date").parquet(self.landing)

    def recompute_days(self, days: list, zones: DataFrame) -> None:
        """Validate, publish or withdraw, and re-count every touched day from all its landed lines."""
        # A literal list of the touched days prunes the landing table to their partitions (a semi join
        # with a local table would scan every landed day).
        lines = self.spark.read.parquet(self.landing).where(F.col("batch_date").isin(*days))
        held = B.parsed_lines(lines).groupBy(F.col("batch_date").alias("date")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("zone_value").alias("zones")
        )
        status = B.day_status(B.validate_batches(lines)).join(held, "date").persist()
        try:
            # One small row per day.
            status.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "date").parquet(self.status)
            accepted = status.where(F.col("status") == "published").select("date")
            counts = B.day_demand(B.parsed_lines(lines), accepted, zones)
            (counts.repartition("date").sortWithinPartitions("timestamp", "zone_id").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.demand))
        finally:
            status.unpersist()

    def published(self) -> DataFrame:
        """Demand of the days whose current status is 'published' (a withdrawn day's old rows are excluded).

        Empty as long as no day was delivered.
        """
        demand = try_read_parquet(self.spark, self.demand)
        if demand is None:
            return self.spark.createDataFrame([], "date date, timestamp timestamp_ntz, zone_id int, zone string, trip_count int")
        current = self.spark.read.parquet(self.status).where(F.col("status") == "published").select("date")
        return demand.join(current, "date", "left_semi").select(
            "date", "timestamp", F.col("zone_id").cast("int"), "zone", F.col("trip_count").cast("int")
        )

    def refresh_features(self, first_day: dt.date) -> None:
        """Recompute features from ``first_day`` through the newest published day, reading seven days before it."""
        published = self.published()
        newest = published.agg(F.max("date")).first()[0]
        if newest is None or newest < first_day:
            return
        history = published.where(F.col("date") >= F.lit(str(first_day - dt.timedelta(days=7))).cast("date"))
        keys = history.where(F.col("date") >= F.lit(str(first_day)).cast("date")).select(
            "zone_id", F.col("timestamp").alias("target_datetime"), "trip_count", "zone"
        )
        feats = pit.clock_features(pit.history_of(history), keys.select("zone_id", "target_datetime")).where(
            F.col("history_hours") == C.HISTORY_HOURS
        )
        out = keys.withColumn("zone_id", F.col("zone_id").cast("bigint")).join(feats, ["zone_id", "target_datetime"]).select(
            F.to_date("target_datetime").alias("date"), F.col("target_datetime").alias("timestamp"),
            F.col("zone_id").cast("int"), "zone", "hour", "day_of_week", "is_weekend", *LAG_COLUMNS,
            *ROLLING_COLUMNS, F.col("trip_count").alias("target_trip_count"),
        )
        (out.repartition("date").sortWithinPartitions("timestamp", "zone_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.features))

    def current_features(self) -> DataFrame:
        """Features of the days that are published together with the seven days before them.

        The rows of other days, written before one of these was withdrawn, stay in the folder unread.
        """
        published = self.spark.read.parquet(self.status).where(F.col("status") == "published").select("date").distinct()
        week = C.HISTORY_HOURS // 24
        reached = published.select(F.explode(F.sequence("date", F.date_add("date", week))).alias("date"))
        whole = reached.groupBy("date").count().where(F.col("count") == week + 1).select("date")
        return self.spark.read.parquet(self.features).join(whole, "date", "left_semi")

    def outdated_days(self, lines: DataFrame) -> list[dt.date]:
        """Days for which ``lines`` holds another number of distinct lines than the day was last computed from.

        Only the lines' keys are read. A run that ended between landing a day's lines and computing it is noticed too.
        """
        delivered = B.distinct_lines(lines.select("batch_id", "line_no", "batch_date")).groupBy(F.col("batch_date").alias("date")).count()
        status = try_read_parquet(self.spark, self.status)
        if status is not None:
            delivered = delivered.join(status.select("date", F.col("lines").alias("count")), ["date", "count"], "left_anti")
        return sorted(r["date"] for r in delivered.where(F.col("date").isNotNull()).collect())

    def process(self, lines: DataFrame, zones: DataFrame) -> None:
        """Land a delivery and recompute the days it touches.

        The touched days are taken from the delivery itself before landing (a
        bounded list of dates), so a redelivered day is recomputed too and the
        outcome never depends on cached intermediate results.
        """
        days = sorted(r[0] for r in lines.select("batch_date").distinct().collect() if r[0] is not None)
        self.land(lines, days)
        if days:
            self.recompute_days(days, zones)
            self.refresh_features(days[0])


def replay_store(spark: SparkSession, data_dir: str, kind: str = "replay") -> ReplayStore:
    t = Tables(spark, data_dir)
    return ReplayStore(spark, work_path(spark, kind, dataset_key(t.path("trip_batches"), t.path("zone_lookup"))))


def daily_replay(spark: SparkSession, data_dir: str, borough: str = C.BOROUGH) -> DataFrame:
    """Replay every delivered day: validate its batches, publish zero-filled hourly demand, refresh features."""
    t = Tables(spark, data_dir)
    store = replay_store(spark, data_dir)
    store.process(t.trip_batches, borough_zones(t.zone_lookup, borough))
    return store.published().select(*DEMAND_COLUMNS)


def refused_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days the replay refused, with the first failing rule."""
    store = replay_store(spark, data_dir)
    return spark.read.parquet(store.status).where(F.col("status") == "refused")


DAILY_REPLAY_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
v AS ({BATCH_VALIDATION_SQL}),
ok AS (SELECT batch_date AS date FROM v GROUP BY batch_date HAVING count(*) FILTER (WHERE status <> 'valid') = 0),
z AS ({BOROUGH_ZONES_SQL}),
h AS (SELECT ok.date, ok.date + INTERVAL (i) HOUR AS timestamp FROM ok, range(0, 24) t(i)),
c AS (SELECT date_trunc('hour', pickup) AS timestamp, zone_value AS zone_id, count(*) AS n
      FROM p WHERE batch_date IN (SELECT date FROM ok) AND zone_value IN (SELECT zone_id FROM z) GROUP BY 1, 2)
SELECT h.date, CAST(h.timestamp AS TIMESTAMP) AS timestamp, z.zone_id, z.zone, CAST(coalesce(c.n, 0) AS INTEGER) AS trip_count
FROM h CROSS JOIN z LEFT JOIN c ON c.timestamp = h.timestamp AND c.zone_id = z.zone_id
"""


def daily_batch_summary(spark: SparkSession, data_dir: str, borough: str = C.BOROUGH) -> DataFrame:
    """Per published replay day: distinct lines read, distinct valid zones and pickups counted into demand.

    The figures come from the published tables. Only days that were delivered, or
    delivered again with more lines, since the last replay are replayed first.
    """
    t = Tables(spark, data_dir)
    store = replay_store(spark, data_dir)
    days = store.outdated_days(t.trip_batches)
    if days:
        store.process(t.trip_batches.where(F.col("batch_date").isin(*days)), borough_zones(t.zone_lookup, borough))
    status = try_read_parquet(spark, store.status)
    if status is None:
        return spark.createDataFrame([], "date date, lines bigint, zones bigint, pickups bigint")
    pickups = store.published().groupBy("date").agg(F.sum("trip_count").cast("bigint").alias("pickups"))
    return pickups.join(status.select("date", "lines", "zones"), "date").select("date", "lines", "zones", "pickups")


DAILY_BATCH_SUMMARY_SQL = f"""
WITH d AS ({DAILY_REPLAY_SQL}), p AS ({PARSED_LINES_SQL}),
l AS (SELECT batch_date AS date, count(*) AS lines, count(DISTINCT zone_value) AS zones FROM p GROUP BY 1),
s AS (SELECT date, sum(trip_count) AS pickups FROM d GROUP BY 1)
SELECT s.date, CAST(l.lines AS BIGINT) AS lines, CAST(l.zones AS BIGINT) AS zones, CAST(s.pickups AS BIGINT) AS pickups
FROM s JOIN l USING (date)
"""
