"""Approximate nearest neighbours by learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours. The graph is
cut into parts of nearly equal size so that few neighbours are parted, and a small
classifier learns which parts a vector's neighbours lie in. The classifier then
puts every vector into its most probable part and routes a query to the parts that
together hold most of its probability, where exact distances rank the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table, written

SAMPLE = 5_000
GRAPH_NEIGHBOURS = 10
ROW_BLOCK, QUERY_BLOCK = 20_000, 2_000


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other rows of each row."""
    norms, near = (vectors**2).sum(1), []
    for start in range(0, len(vectors), 250):
        block = vectors[start : start + 250]
        distance = norms[None, :] - 2 * block @ vectors.T
        distance[np.arange(len(block)), start + np.arange(len(block))] = np.inf
        near.append(np.argpartition(distance, k - 1, axis=1)[:, :k])
    return np.concatenate(near)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, turns: int = 20, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of at most ``slack`` times the mean size.

    Halving along the widest direction gives a balanced start. Then vertices move,
    the most pulled first, to the part that holds most of their neighbours while
    it has room.
    """
    part, groups = np.zeros(len(vectors), np.int64), [np.arange(len(vectors))]
    while len(groups) < parts:
        groups.sort(key=len)
        rows = groups.pop()
        centred = vectors[rows] - vectors[rows].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(along, kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(slack * len(vectors) / parts) + 1
    every = np.arange(len(vectors))
    for _ in range(turns):
        pull = np.zeros((len(vectors), parts), np.int32)
        np.add.at(pull, (np.repeat(every, graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(pull, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gain = pull.max(1) - pull[every, part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            to = int(pull[row].argmax())
            if size[to] < room:
                size[part[row]] -= 1
                size[to] += 1
                part[row] = to
                moved += 1
        if not moved:
            break
    return part


class Router:
    """A softmax classifier from a vector to the parts of its neighbours."""

    def __init__(self, vectors: np.ndarray, parts: int, steps: int = 300, rate: float = 0.05):
        self.mean, self.scale = vectors.mean(0), vectors.std() + 1e-12
        self.weights = np.zeros((vectors.shape[1] + 1, parts))
        if parts == 1:
            return
        graph = neighbour_graph(vectors, min(GRAPH_NEIGHBOURS, len(vectors) - 1))
        part = balanced_parts(vectors, graph, parts)
        target = np.zeros((len(vectors), parts))
        np.add.at(target, (np.repeat(np.arange(len(vectors)), graph.shape[1]), part[graph].ravel()), 1 / graph.shape[1])
        x = self._inputs(vectors)
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, steps + 1):  # Adam on the whole sample
            slope = x.T @ (self.odds(vectors) - target) / len(x) + 1e-5 * self.weights
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            self.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([(vectors - self.mean) / self.scale, np.ones((len(vectors), 1))])

    def odds(self, vectors: np.ndarray) -> np.ndarray:
        """The probability of each part, for each vector."""
        z = self._inputs(vectors) @ self.weights
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def routes(self, vectors: np.ndarray, mass: float, sizes: np.ndarray, k: int) -> list[list[int]]:
        """The most probable parts of each vector until they hold ``mass`` and more than ``k`` rows."""
        odds = self.odds(vectors)
        order = np.argsort(-odds, axis=1, kind="stable")
        held, rows = np.cumsum(np.take_along_axis(odds, order, 1), 1), np.cumsum(sizes[order], 1)
        enough = (held >= mass) & (rows > k)
        count = np.where(enough.any(1), enough.argmax(1) + 1, len(sizes))
        return [parts[:n].tolist() for parts, n in zip(order, count)]


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array(column.to_pylist() if isinstance(column, pa.Array) else column.tolist(), np.float64)


def nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest ``rows`` of each query by exact distance, ties to the smaller id."""
    q, r = _matrix(queries["vector"]), _matrix(rows["vector"])
    row_ids, norms, found = rows["vec_id"].to_numpy(), (r**2).sum(1), []
    for start in range(0, len(q), 200):
        block = q[start : start + 200]
        rough = norms[None, :] - 2 * block @ r.T
        kth = np.partition(rough, min(k, len(r) - 1), axis=1)[:, min(k, len(r) - 1)]
        slack = 1e-9 * (np.abs(kth) + norms.max() + (block**2).sum(1))
        for i, query_id in enumerate(queries["query_id"].to_numpy()[start : start + 200]):
            near = np.flatnonzero((rough[i] <= kth[i] + slack[i]) & (row_ids != query_id))
            exact = np.sqrt(((r[near] - block[i]) ** 2).sum(1))
            best = np.lexsort((row_ids[near], exact))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": row_ids[near][best], "score": exact[best]}))
    return pd.concat(found, ignore_index=True)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, rows_per_part: int = 1_000, max_parts: int = 128, mass: float = 0.98,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance, of the ``k`` nearest found.

    Every valid vector is indexed; a query never finds its own id. Null and zero
    vectors, and those with null or non-finite components or another length than
    most, take no part. A part, and the queries sent to it, are dealt into blocks
    of bounded size, so a group of equal vectors may be as large as it likes.
    ``mass`` is the share of probability that the visited parts must hold.
    """
    spark = vectors.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        v = F.col("vector")
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).dropna().filter(good)

    rows, wanted = valid(vectors), valid(queries)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, wanted = (df.filter(F.size("vector") == length["n"]) for df in (rows, wanted))
    total = length["count"]
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, 1.2 * SAMPLE / total)) + 1
    sample = _matrix(rows.filter(share).limit(SAMPLE).toPandas()["vector"])
    parts = max(1, min(max_parts, total // rows_per_part, len(sample) // 50))
    router = spark.sparkContext.broadcast(Router(sample, parts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = router.value.odds(_matrix(batch.column(1))).argmax(1)
                yield pa.record_batch([*batch.columns, pa.array(part, pa.int32())], names=["vec_id", "vector", "part"])

    index = written(rows.mapInArrow(place, "vec_id long, vector array<double>, part int"), "vector-parts")
    held = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    sizes = np.array([held.get(p, 0) for p in range(parts)])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                routes = router.value.routes(_matrix(batch.column(1)), mass, sizes, k)
                yield pa.record_batch([*batch.columns, pa.array(routes, pa.list_(pa.int32()))], names=["query_id", "vector", "parts"])

    routed = wanted.mapInArrow(route, "query_id long, vector array<double>, parts array<int>")
    sent = written(routed.select("query_id", "vector", F.explode("parts").alias("part")), "routed-queries")
    asked = {r["part"]: r["count"] for r in sent.groupBy("part").count().collect()}
    blocks = F.create_map(*[F.lit(int(x)) for p in range(parts) for x in (p, -(-held.get(p, 0) // ROW_BLOCK))])
    turns = F.create_map(*[F.lit(int(x)) for p in range(parts) for x in (p, -(-asked.get(p, 0) // QUERY_BLOCK))])
    block, turn = blocks[F.col("part")], turns[F.col("part")]

    def every(count: Column) -> Column:
        return F.explode(F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")))

    dealt_rows = index.withColumn("block", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), block).cast("int")).withColumn("turn", every(turn))
    dealt_queries = sent.withColumn("turn", F.pmod(F.xxhash64("query_id"), turn).cast("int")).withColumn("block", every(block))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(left, right, k)

    keys = ["part", "block", "turn"]
    found = dealt_queries.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "hit")).select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector of ``embeddings``."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
