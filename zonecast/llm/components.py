"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.tables import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang a node's larger (or its smaller) neighbours on the smallest node beside it."""
    both = links.select("a", "b")
    if larger:
        both = both.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if larger:
        hung = joined.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = joined.select("b", "m").union(least.select("a", "m")).toDF("a", "b")
    return hung.filter("a != b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links lead to, for each node that isn't its own root.

    ``links`` has two integer columns, in any order and with repeats or loops.
    Each turn shortens all paths and is written to the shared folder; the turns
    needed grow with the logarithm of the longest path. A node with very many
    links is never gathered: its smallest neighbour is an aggregate, joined back.
    """
    a, b = links.columns
    now = written(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna().filter("a != b").distinct(), "links")
    state = None
    while True:
        summary = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state or summary[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = summary
        now = written(_star(_star(now, larger=True), larger=False), "links")
