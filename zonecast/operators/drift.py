"""Distance between the distribution of features now and in the data that a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the reference is divided into, and the least share that a part counts with.
PARTS, LEAST_SHARE = 10, 0.0001


def _long(rows: DataFrame, features: list[str], *keys: str) -> DataFrame:
    """A row for each feature and different value, with the number of rows that have it."""
    values = rows.select("timestamp", "zone_id", *[F.col(name).cast("double") for name in features])
    values = values.withColumn("week_start", F.date_sub(F.to_date("timestamp"), F.weekday("timestamp"))).drop("timestamp")
    return values.unpivot(["week_start", "zone_id"], features, "feature", "value").groupBy(*keys, "feature", "value").agg(
        F.count(F.lit(1)).alias("n")
    )


def _shares(place: Column) -> Column:
    """The share of a group's rows in each part, by the number of edges below the value."""
    return F.array(*[F.greatest(F.sum(F.when(place == i, F.col("n")).otherwise(0)) / F.sum("n"), F.lit(LEAST_SHARE)) for i in range(PARTS)])


def population_stability(reference: DataFrame, current: DataFrame, features: list[str]) -> DataFrame:
    """``psi`` of every zone, week and feature, with the means of both sides and the week's rows.

    The edges are the smallest reference values that a tenth, two tenths and so on of the
    zone's reference rows do not exceed; equal edges count once. Values up to an edge lie
    below it. With p and q the shares of a part, the index is the sum of (q - p) * ln(q / p).
    Zones without reference rows are left out.
    """
    key = ["zone_id", "feature"]
    known = _long(reference, features, "zone_id")
    below = Window.partitionBy(*key).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(*key)
    reached = known.withColumn("up_to", F.sum("n").over(below)).withColumn("total", F.sum("n").over(everything))

    def tenths(rows: Column) -> Column:
        return F.least(F.floor(rows * PARTS / F.col("total")), F.lit(PARTS - 1))

    is_edge = tenths(F.col("up_to")) > tenths(F.col("up_to") - F.col("n"))
    edges = reached.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.when(is_edge, F.col("value")))).alias("edges"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("reference_mean"),
    )
    place = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    expected = known.join(edges, key).groupBy(*key).agg(_shares(place).alias("p"), F.first("edges").alias("edges"), F.first("reference_mean").alias("reference_mean"))
    now = _long(current, features, "week_start", "zone_id").join(expected, key)
    weekly = now.groupBy("week_start", *key).agg(
        F.sum("n").alias("rows"), F.first("reference_mean").alias("reference_mean"),
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("current_mean"),
        F.first("p").alias("p"), _shares(place).alias("q"),
    )
    distances = F.zip_with("p", "q", lambda p, q: (q - p) * F.ln(q / p))
    psi = F.aggregate(distances, F.lit(0.0), lambda total, x: total + x)
    return weekly.select("week_start", "zone_id", "feature", "rows", "reference_mean", "current_mean", psi.alias("psi"))
