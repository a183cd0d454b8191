"""Validation of scoring requests received as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.parsing import has_fraction, has_offset_suffix, parse_target_text
from zonecast.functions.timecols import hour_floor


def validate_requests(requests: DataFrame) -> DataFrame:
    """Accept each request with its parsed target hour, or reject it with one reason.

    Reasons, first that holds: ``invalid_zone`` (null or not positive),
    ``has_timezone`` (a trailing ``Z`` or ``+HH:MM``), ``invalid_time`` (null,
    empty, another layout or no such date), ``not_on_hour``. Unknown zones are
    accepted here; they surface later as missing history.
    Columns: ``request_id, zone_id, target_datetime, status``.
    """
    text = F.col("target_datetime")
    parsed = parse_target_text(text)
    status = (
        F.when(F.col("zone_id").isNull() | (F.col("zone_id") <= 0), F.lit("invalid_zone"))
        .when(has_offset_suffix(text), F.lit("has_timezone"))
        .when(parsed.isNull(), F.lit("invalid_time"))
        .when((parsed != hour_floor(parsed)) | has_fraction(text), F.lit("not_on_hour"))
        .otherwise(F.lit("accepted"))
    )
    checked = requests.select("request_id", F.col("zone_id").cast("bigint").alias("zone_id"),
                              parsed.alias("_parsed"), status.alias("status"))
    return checked.select(
        "request_id",
        "zone_id",
        F.when(F.col("status") == "accepted", F.col("_parsed")).alias("target_datetime"),
        "status",
    )
