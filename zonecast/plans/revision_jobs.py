"""Demand as it was known at any past moment, kept up to date as deliveries arrive.

Each run writes the days whose lines have changed to a folder of its own. A manifest
names the run that holds each day and is replaced last, so a reader sees either all of
a run's days or none of them.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import config as C
from zonecast.operators import batches as B
from zonecast.operators import revisions
from zonecast.operators.zones import borough_zones
from zonecast.plans.demand_jobs import BOROUGH_ZONES_SQL
from zonecast.plans.ingest_jobs import BATCH_VALIDATION_SQL, PARSED_LINES_SQL
from zonecast.session import dataset_key, run_id, work_path
from zonecast.sources.storage import day_fingerprints, read_manifest, table_fingerprint, write_manifest
from zonecast.sources.tables import TRIP_BATCHES, Tables

VERSIONS = "timestamp timestamp_ntz, zone_id int, version int, trip_count int, known_from timestamp, known_to timestamp"
IGNORED = "batch_id bigint, rows bigint, zones bigint, invalid_rows bigint, status string"


class RevisionStore:
    """The published versions of demand, and the batches that were left out of them, under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def days(self) -> dict[str, dict[str, str]]:
        """For each published day, the run that holds it and a mark of the lines and zones it was made from."""
        return (read_manifest(self.spark, self.root + "/published") or {"days": {}})["days"]

    def publish(self, lines: DataFrame, zones: DataFrame) -> list[dt.date]:
        """Bring the store up to date with all delivered ``lines``; returns the days that had to be computed.

        A redelivered copy of a line changes nothing.
        """
        held, run = self.days(), run_id()
        _, places = table_fingerprint(zones)
        marks = day_fingerprints(B.distinct_lines(lines), "batch_date", TRIP_BATCHES.fieldNames()).collect()
        made = {str(r["date"]): f"{r['fingerprint']} {places}" for r in marks}
        days = [dt.date.fromisoformat(day) for day in sorted(made) if held.get(day, {}).get("made_from") != made[day]]
        if days:
            # A batch has lines of one day only, so the touched days can be checked by themselves.
            touched = lines.where(F.col("batch_date").isin(days))
            checked = B.validate_batches(touched)
            valid = F.col("status") == "valid"
            versions = revisions.demand_versions(touched, checked.where(valid), zones, days[0], days[-1])
            for name, rows in (
                ("versions", versions.withColumn("date", F.to_date("timestamp"))),
                ("ignored", checked.where(~valid).withColumnRenamed("batch_date", "date")),
            ):
                rows.repartition("date").write.partitionBy("date").parquet(f"{self.root}/{name}/run={run}")
        fresh = {str(day): {"run": run, "made_from": made[str(day)]} for day in days}
        current = {day: fresh.get(day) or held[day] for day in made}
        if current != held:
            write_manifest(self.spark, self.root + "/published", {"days": current})
        return days

    def _read(self, name: str, columns: str) -> DataFrame:
        days = defaultdict(list)
        for day, found in self.days().items():
            days[found["run"]].append(dt.date.fromisoformat(day))
        schema = f"{columns}, run string, date date"
        if not days:
            return self.spark.createDataFrame([], schema)
        # Only the current runs are listed, and literal days let the scan skip those that a later run has replaced.
        folder = f"{self.root}/{name}"
        rows = self.spark.read.schema(schema).option("basePath", folder).parquet(*[f"{folder}/run={run}" for run in days])
        return rows.where(reduce(or_, [(F.col("run") == run) & F.col("date").isin(held) for run, held in days.items()]))

    def versions(self) -> DataFrame:
        """All versions of every published day."""
        return self._read("versions", VERSIONS).select(*revisions.VERSION_COLUMNS)

    def known_at(self, moment: dt.datetime) -> DataFrame:
        """Demand as it was known at ``moment``: at most one count for each zone and hour."""
        at = F.lit(moment)
        return self.versions().where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).select(
            "timestamp", "zone_id", "trip_count"
        )

    def ignored_batches(self) -> DataFrame:
        """Batches that count nowhere, each with the first rule it fails."""
        return self._read("ignored", IGNORED).select("batch_id", F.col("date").alias("batch_date"), "rows", "zones", "invalid_rows", "status")


def demand_versions(spark: SparkSession, data_dir: str, borough: str = C.BOROUGH) -> DataFrame:
    """Every published state of the borough's hourly demand, with the span in which it was the known one.

    Only valid batches count; an invalid one is kept aside with its failing rule and doesn't hold up its day.
    """
    t = Tables(spark, data_dir)
    root = work_path(spark, "revisions", dataset_key(t.path("trip_batches"), t.path("zone_lookup")), borough.strip().lower())
    store = RevisionStore(spark, root)
    store.publish(t.trip_batches, borough_zones(t.zone_lookup, borough))
    return store.versions()


DEMAND_VERSIONS_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}), v AS ({BATCH_VALIDATION_SQL}), z AS ({BOROUGH_ZONES_SQL}),
b AS (SELECT batch_id, min(batch_date) AS date, max(arrived_at) AS known FROM trip_batches
      WHERE batch_id IN (SELECT batch_id FROM v WHERE status = 'valid') GROUP BY 1),
s AS (SELECT DISTINCT date, known FROM b),
g AS (SELECT s.known, CAST(s.date + INTERVAL (i) HOUR AS TIMESTAMP) AS timestamp, z.zone_id FROM s CROSS JOIN range(0, 24) t(i) CROSS JOIN z),
q AS (SELECT date_trunc('hour', p.pickup) AS timestamp, p.zone_value AS zone_id, b.known FROM p JOIN b USING (batch_id)),
c AS (SELECT g.timestamp, g.zone_id, g.known, count(q.known) AS n
      FROM g LEFT JOIN q ON q.timestamp = g.timestamp AND q.zone_id = g.zone_id AND q.known <= g.known GROUP BY 1, 2, 3),
r AS (SELECT *, lag(n) OVER (PARTITION BY timestamp, zone_id ORDER BY known) AS before FROM c)
SELECT timestamp, zone_id, CAST(row_number() OVER w AS INTEGER) AS version, CAST(n AS INTEGER) AS trip_count,
  known AS known_from, lead(known) OVER w AS known_to
FROM r WHERE before IS DISTINCT FROM n WINDOW w AS (PARTITION BY timestamp, zone_id ORDER BY known)
"""
