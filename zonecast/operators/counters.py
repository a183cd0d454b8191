"""Rates and increases as a metrics store computes them from counters that it reads now and then.

The store reads each running counter every few seconds. Over a range it sees the
difference between its first and last reading there, which misses what happened before
the first, so it extends the difference to the whole range. Here the readings are never
made: what the counter showed at the two that matter follows from the events per minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds between two readings, and between two instants for which figures are wanted.
READ_SECONDS, STEP_SECONDS = 5, 60


def events_by_reading(events: DataFrame, series: list[str], at: str = "logged_at") -> DataFrame:
    """``series``, ``reading`` (epoch seconds of the first reading that counts them) and ``n`` events."""
    reading = F.ceil(F.unix_micros(at) / (READ_SECONDS * 1_000_000)) * READ_SECONDS
    return events.groupBy(*series, reading.cast("bigint").alias("reading")).agg(F.count(F.lit(1)).alias("n"))


def buckets_by_reading(events: DataFrame, series: list[str], value: str, bounds: tuple[float, ...], at: str = "logged_at") -> DataFrame:
    """Events by reading, for a counter of each bucket: the events up to its bound, and all of them in the last.

    All buckets of a series start with its first event, those that it is too large for with none.
    """
    reading = F.ceil(F.unix_micros(at) / (READ_SECONDS * 1_000_000)) * READ_SECONDS
    counts = [F.count_if(F.col(value) <= bound) for bound in bounds]
    counted = events.groupBy(*series, reading.cast("bigint").alias("reading")).agg(F.array(*counts, F.count(F.lit(1))).alias("counts"))
    return counted.select(*series, "reading", F.posexplode("counts").alias("bucket", "n"))


def increases(counted: DataFrame, series: list[str], range_seconds: int) -> DataFrame:
    """``series``, ``instant`` and the ``increase`` over the range that ends there, where the counter moved.

    ``counted`` holds events by reading, as :func:`events_by_reading` gives them; rows with no
    events may mark the start of a counter. A counter exists from its first reading on, is
    never reset, and gives an increase once two readings lie in the range. ``instant`` is in
    epoch seconds, a multiple of :data:`STEP_SECONDS` like the range. With ``first`` and
    ``last`` reading S seconds apart and D the difference, the increase is
    D + min(first, D * b / S), where b is the time between readings, or half of it for a
    counter that started inside the range.
    """
    minute = F.floor((F.col("reading") - 1) / STEP_SECONDS) * STEP_SECONDS
    early = F.col("reading") == F.col("minute") + READ_SECONDS
    starts = counted.groupBy(*series).agg(F.min("reading").alias("start"), F.min_by("n", "reading").alias("start_value"))
    minutes = (
        counted.withColumn("minute", minute)
        .groupBy(*series, "minute")
        .agg(F.sum("n").alias("n"), F.sum(F.when(early, F.col("n")).otherwise(0)).alias("early"))
        .where("n > 0")
    )
    so_far = Window.partitionBy(*series).orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    instants = F.sequence(F.col("minute") + STEP_SECONDS, F.col("minute") + range_seconds, F.lit(STEP_SECONDS))
    # The events of a minute count in every range that holds it, but the range's first reading has the earliest already.
    oldest = F.col("minute") + range_seconds == F.col("instant")
    seen = (
        minutes.withColumn("value", F.sum("n").over(so_far))
        .withColumn("instant", F.explode(instants))
        .groupBy(*series, "instant")
        .agg(F.max("value").alias("last"), F.sum(F.col("n") - F.when(oldest, F.col("early")).otherwise(0)).alias("moved"))
        .join(starts, series)
    )
    whole = F.col("start") <= F.col("instant") - range_seconds + READ_SECONDS
    first = F.when(whole, F.col("last") - F.col("moved")).otherwise(F.col("start_value"))
    span = F.when(whole, F.lit(range_seconds - READ_SECONDS)).otherwise(F.col("instant") - F.col("start"))
    edge = F.when(whole, F.lit(float(READ_SECONDS))).otherwise(F.lit(READ_SECONDS / 2))
    figures = seen.withColumn("span", span).where("span > 0").withColumn("first", first)
    difference = F.col("last") - F.col("first")
    return figures.select(
        *series, "instant", (difference + F.least(F.col("first").cast("double"), difference * edge / F.col("span"))).alias("increase")
    )
