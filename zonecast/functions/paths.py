"""Request path normalisation for service analytics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonecast.config import KNOWN_PATHS


def normalize_path(path: Column | str, known: tuple[str, ...] = KNOWN_PATHS) -> Column:
    """Keep a path that equals a known service path exactly (case and spaces count); else ``'other'``."""
    p = F.col(path) if isinstance(path, str) else path
    return F.when(p.isin(*known), p).otherwise(F.lit("other"))
