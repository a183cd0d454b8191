"""Wall-clock time arithmetic on ``TIMESTAMP_NTZ`` columns.

Pickup and target times are naive New York wall-clock values. Truncation with
``date_trunc`` would convert them to a zoned timestamp and move hours near a
clock change, so hour floors are rebuilt from their calendar fields instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.config import LOCAL_TIME_ZONE


def ntz_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def hour_floor(col: Column | str) -> Column:
    """The wall-clock hour containing a naive timestamp (02:30 on a spring-forward day stays 02:00)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_start(col: Column | str) -> Column:
    """Midnight of the wall-clock day of a naive timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c).cast("timestamp_ntz")


def add_hours(col: Column | str, hours: int | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, c)


def hour_index(col: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a naive timestamp: an integer clock for range frames."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("HOUR", ntz_lit("1970-01-01 00:00:00"), c)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Hour of day, day of week with Monday = 0, and a weekend flag, as tinyints."""
    c = F.col(ts) if isinstance(ts, str) else ts
    dow = F.weekday(c)
    return {
        "hour": F.hour(c).cast("tinyint"),
        "day_of_week": dow.cast("tinyint"),
        "is_weekend": dow.isin(5, 6).cast("tinyint"),
    }


def local_epoch_seconds(col: Column | str, zone: str = LOCAL_TIME_ZONE) -> Column:
    """Unix seconds of a naive wall-clock time read in ``zone`` (EST/EDT by default)."""
    c = F.col(col) if isinstance(col, str) else col
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    return F.timestamp_diff("SECOND", ntz_lit("1970-01-01 00:00:00"), utc_wall).cast("double")


def instant_epoch_seconds(col: Column | str) -> Column:
    """Unix seconds (with fraction) of a ``TIMESTAMP`` instant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c) / F.lit(1_000_000.0)
