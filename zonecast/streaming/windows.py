"""Results of windowed streams, kept in a part that is finished and a part that still changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.storage import try_read_parquet


class WindowTable:
    """Figures by window, updated by every micro-batch of a stream.

    ``end`` names the column with a window's end. A window that ends more than ``keep`` (an
    interval, such as ``20 minutes``) before the latest one is closed: its row moves to a
    table that is only appended to and never read by the stream again. The others are
    rewritten by each micro-batch, in two folders by turns, so a micro-batch that is
    repeated after a failure finds what it started from.

    Rows of a micro-batch replace earlier ones with equal ``keys``. With ``adds`` they are
    added to them instead, also to those of closed windows.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], end: str, keep: str, adds: bool = False):
        self.spark, self.root, self.keys, self.end, self.keep, self.adds = spark, root, keys, end, keep, adds

    def _open(self, batch_id: int) -> DataFrame | None:
        return try_read_parquet(self.spark, f"{self.root}/open-{batch_id % 2}")

    def _summed(self, rows: DataFrame) -> DataFrame:
        figures = [c for c in rows.columns if c not in (*self.keys, "batch_id")]
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in figures]).select([c for c in rows.columns if c != "batch_id"])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Take in the rows of a micro-batch; for use in ``foreachBatch``."""
        before = self._open(batch_id - 1) if batch_id else None
        rows = batch
        if before is not None:
            before = before.drop("batch_id")
            rows = self._summed(before.unionByName(batch)) if self.adds else before.join(batch, self.keys, "left_anti").unionByName(batch)
        rows = rows.withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            latest = rows.agg(F.max(self.end)).first()[0]
            if latest is None:
                return
            closed = F.col(self.end) + F.expr(f"interval {self.keep}") < F.lit(latest)
            done = rows.where(closed)
            if not done.isEmpty():
                # A repeated micro-batch replaces its own rows.
                done.write.mode("overwrite").parquet(f"{self.root}/closed/batch={batch_id}")
            rows.where(~closed).write.mode("overwrite").parquet(f"{self.root}/open-{batch_id % 2}")
        finally:
            rows.unpersist()

    def read(self) -> DataFrame | None:
        """All windows, closed or not; None before the first."""
        parts = [p for p in map(self._open, (0, 1)) if p is not None]
        if not parts:
            return None
        current = max(parts, key=lambda part: part.agg(F.max("batch_id")).first()[0])
        newest = current.agg(F.max("batch_id")).first()[0]
        closed = try_read_parquet(self.spark, f"{self.root}/closed")
        if closed is not None:
            # Windows closed by a micro-batch that is not finished are still among the open ones.
            current = current.unionByName(closed.drop("batch").where(F.col("batch_id") <= newest))
        return self._summed(current) if self.adds else current.drop("batch_id")
