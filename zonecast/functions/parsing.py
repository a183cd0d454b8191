"""Strict and lenient parsing of text fields delivered by upstream systems.

All parsing is expressed with built-in functions (regular expressions and
``try_cast``) so that it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup text layouts accepted from daily drops: date, a space or 'T', time to the second.
PICKUP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Zone text: digits with an optional sign; a decimal fraction may hold zeros only.
ZONE_TEXT_PATTERN = r"^([+-]?[0-9]+)(\.0+)?\z"
# Request target layouts: date, 'T' or a space, time, optional fraction of a second.
TARGET_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# A trailing UTC designator or numeric offset.
OFFSET_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str, pattern: str, trim: bool) -> Column:
    """Parse a naive timestamp if the text matches ``pattern`` and names a real time, else null."""
    t = _col(text)
    if trim:
        t = F.trim(t)
    normalized = F.regexp_replace(t, "T", " ")
    return F.when(t.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_pickup_text(text: Column | str) -> Column:
    """Pickup text of a daily drop, trimmed: ``YYYY-MM-DD HH:MM:SS`` or with ``T``; anything else is null."""
    return parse_wall_clock(text, PICKUP_TEXT_PATTERN, trim=True)


def parse_zone_text(text: Column | str) -> Column:
    """Zone text as a whole number: ``'161.0'`` is 161; ``'161.5'``, ``'1e2'``, ``'NaN'`` and junk are null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ZONE_TEXT_PATTERN), F.regexp_extract(t, ZONE_TEXT_PATTERN, 1).try_cast("bigint"))


def parse_target_text(text: Column | str) -> Column:
    """Request target text, untrimmed, with an optional fraction of a second; null if not a real time."""
    return parse_wall_clock(text, TARGET_TEXT_PATTERN, trim=False)


def has_offset_suffix(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(OFFSET_SUFFIX_PATTERN), F.lit(False))


def has_fraction(text: Column | str) -> Column:
    """Whether the text ends in a fraction of a second other than zero, however small."""
    return F.coalesce(_col(text).rlike(r"\.[0-9]*[1-9][0-9]*\z"), F.lit(False))
