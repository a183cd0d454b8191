"""The zone dimension of one borough."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.config import BOROUGH


def borough_zones(zone_lookup: DataFrame, borough: str = BOROUGH) -> DataFrame:
    """Zones of ``borough`` from a lookup that may be dirty.

    The borough matches ignoring case but without trimming, so ``' Manhattan'``
    and null are out. An id listed several times yields one row; a row of the
    same id naming another borough does not remove it. When several matching
    rows disagree on the name, the smallest (zone, borough) pair is kept.

    Columns: ``zone_id int, zone string, borough string``.
    """
    matching = zone_lookup.where(F.lower(F.col("Borough")) == F.lit(borough.lower()))
    picked = matching.groupBy(F.col("LocationID").alias("zone_id")).agg(
        F.min(F.struct(F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))).alias("row")
    )
    return picked.select(
        F.col("zone_id").cast("int").alias("zone_id"),
        F.col("row.zone").alias("zone"),
        F.col("row.borough").alias("borough"),
    )


def zone_names(zone_lookup: DataFrame) -> DataFrame:
    """One (zone_id, zone, borough) row per lookup id, whatever its borough."""
    picked = zone_lookup.where(F.col("LocationID").isNotNull()).groupBy(F.col("LocationID").alias("zone_id")).agg(
        F.min(F.struct(F.col("Zone").alias("zone"), F.col("Borough").alias("borough"))).alias("row")
    )
    return picked.select("zone_id", F.col("row.zone").alias("zone"), F.col("row.borough").alias("borough"))
