"""Distributed Poisson gradient boosting over binned features.

Second-order boosting (Friedman 2001; Chen and Guestrin 2016) with a log link:
each round fits a regression tree to the gradient ``exp(F) - y`` and hessian
``exp(F)`` and adds ``-rate * G / (H + l2)`` per leaf to the raw score ``F``.

Training is data-parallel in the way distributed histogram boosting usually
is: the binned rows stay partitioned across the tasks of one barrier stage
(``mapInPandas(..., barrier=True)``); for every tree level each task builds
gradient histograms of its own rows and the tasks exchange only those
histograms (``allGather``), whose size is bounded by leaves x features x bins
and does not grow with the rows. Every task sums them in partition order and
takes the same split decisions, so all tasks hold the same tree. Binning is a
Spark job (approximate quantiles and ``Bucketizer``); scoring goes through the
trees in vectorised batches inside the tasks.

Trees grow best-first in batches: each level evaluates every open leaf, then
splits the best candidates in gain order while the leaf budget allows.
Numeric splits send ``x < threshold`` left; the categorical feature splits on
a set of categories ordered by gradient ratio, and categories not seen in
training follow the heavier child. On request, a tenth of the rows (chosen by a
seeded hash) is held out and training stops when their Poisson deviance has not
improved for 10 rounds.
"""

from __future__ import annotations

import base64
import json
import math
import zlib
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPS_HESSIAN = 1e-3
CATEGORY_SMOOTHING = 10.0


@dataclass
class BoostingParams:
    learning_rate: float = 0.05
    max_iter: int = 200
    max_leaf_nodes: int = 31
    l2_regularization: float = 0.1
    seed: int = 42
    max_bins: int = 255
    min_samples_leaf: int = 20
    early_stopping: bool = False
    validation_fraction: float = 0.1
    n_iter_no_change: int = 10
    tol: float = 1e-7
    checkpoint_interval: int = 20


@dataclass
class Tree:
    """A binary tree in flat arrays; node 0 is the root."""

    feature: list[int] = field(default_factory=list)  # -1 for leaves
    threshold_bin: list[int] = field(default_factory=list)  # numeric: bin <= b goes left
    left_categories: list[list[int]] = field(default_factory=list)  # categorical: these go left
    default_left: list[bool] = field(default_factory=list)  # unseen categories
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def add_leaf(self, value: float = 0.0) -> int:
        self.feature.append(-1)
        self.threshold_bin.append(-1)
        self.left_categories.append([])
        self.default_left.append(True)
        self.left.append(-1)
        self.right.append(-1)
        self.value.append(value)
        return len(self.feature) - 1


class PoissonBoostingModel:
    """A fitted model: ordered features, bin edges, base score and trees."""

    def __init__(self, features: list[str], categorical: str | None, edges: dict[str, list[float]],
                 base_score: float, learning_rate: float, trees: list[Tree], params: dict, n_iter: int):
        self.features = features
        self.categorical = categorical
        self.edges = edges
        self.base_score = base_score
        self.learning_rate = learning_rate
        self.trees = trees
        self.params = params
        self.n_iter = n_iter

    # -- prediction -------------------------------------------------------------------------
    def _node_condition(self, tree: Tree, node: int, raw: bool) -> Column:
        name = self.features[tree.feature[node]]
        if name == self.categorical:
            col = F.col(name).cast("bigint") if raw else F.col(_bin_col(name))
            cats = tree.left_categories[node]
            goes_left = col.isin(*cats) if cats else F.lit(False)
            if raw:
                known = col.isin(*self.params["categories"]) if self.params.get("categories") else F.lit(False)
                return F.when(known, goes_left).otherwise(F.lit(tree.default_left[node]))
            return goes_left
        b = tree.threshold_bin[node]
        if raw:
            threshold = self.edges[name][b + 1]
            return F.coalesce(F.col(name).cast("double") < F.lit(float(threshold)), F.lit(False))
        return F.col(_bin_col(name)) <= F.lit(b)

    def tree_column(self, tree: Tree, raw: bool = True, node: int = 0) -> Column:
        if tree.feature[node] < 0:
            return F.lit(float(tree.value[node]))
        return F.when(self._node_condition(tree, node, raw), self.tree_column(tree, raw, tree.left[node])).otherwise(
            self.tree_column(tree, raw, tree.right[node])
        )

    def raw_score(self) -> Column:
        total = F.lit(float(self.base_score))
        for tree in self.trees:
            total = total + self.tree_column(tree, raw=True)
        return total

    def prediction_column(self) -> Column:
        """The model's mean ``exp(F)`` as a JVM-side expression over the raw feature columns."""
        return F.exp(self.raw_score())

    def transform(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Append the predicted mean, evaluating all trees on Arrow batches of each partition.

        A few hundred trees as one nested ``CASE`` exceed the JVM method size that
        code generation allows, so scoring runs vectorised with NumPy per batch
        (see :meth:`prediction_column` for the expression form).
        """
        from pyspark.sql import types as T

        _ship_by_value()
        schema = T.StructType([*df.schema.fields, T.StructField(output, T.DoubleType())])
        document = self.to_json()

        def score(batches):
            model = PoissonBoostingModel.from_json(document)
            for pdf in batches:
                pdf[output] = model.predict_frame(pdf)
                yield pdf

        return df.mapInPandas(score, schema)

    def predictor(self):
        """:meth:`predict_frame` in a form that functions running in tasks can use."""
        _ship_by_value()
        return self.predict_frame

    def predict_frame(self, pdf) -> np.ndarray:
        """Predicted means for a pandas frame holding the feature columns."""
        n = len(pdf)
        cols = []
        for name in self.features:
            values = pdf[name].to_numpy(dtype=np.float64, na_value=np.nan)
            cols.append(values)
        X = np.stack(cols, axis=1) if cols else np.zeros((n, 0))
        cat_index = self.features.index(self.categorical) if self.categorical else -1
        known = set(self.params.get("categories") or [])
        raw = np.full(n, float(self.base_score))
        rows = np.arange(n)
        for tree in self.trees:
            feature = np.array(tree.feature)
            thresholds = np.array([
                self.edges[self.features[f]][b + 1] if f >= 0 and f != cat_index else np.nan
                for f, b in zip(tree.feature, tree.threshold_bin)
            ])
            node = np.zeros(n, dtype=np.int64)
            while True:
                f = feature[node]
                active = f >= 0
                if not active.any():
                    break
                go_left = np.zeros(n, dtype=bool)
                num = active & (f != cat_index)
                if num.any():
                    with np.errstate(invalid="ignore"):
                        go_left[num] = X[rows[num], f[num]] < thresholds[node[num]]
                cat = active & (f == cat_index)
                if cat.any():
                    for nd in np.unique(node[cat]):
                        at = cat & (node == nd)
                        values = X[at, cat_index]
                        left_set = np.array(tree.left_categories[nd], dtype=np.float64)
                        is_known = np.isin(values, np.array(sorted(known), dtype=np.float64))
                        go_left[at] = np.where(is_known, np.isin(values, left_set), tree.default_left[nd])
                left = np.array(tree.left)[node]
                right = np.array(tree.right)[node]
                node = np.where(active, np.where(go_left, left, right), node)
            raw = raw + np.array(tree.value)[node]
        return np.exp(raw)

    # -- persistence ------------------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "features": self.features,
                "categorical": self.categorical,
                "edges": self.edges,
                "base_score": self.base_score,
                "learning_rate": self.learning_rate,
                "trees": [asdict(t) for t in self.trees],
                "params": self.params,
                "n_iter": self.n_iter,
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "PoissonBoostingModel":
        d = json.loads(text)
        trees = [Tree(**t) for t in d["trees"]]
        return cls(d["features"], d["categorical"], d["edges"], d["base_score"], d["learning_rate"], trees,
                   d["params"], d["n_iter"])

    def save(self, spark, path: str) -> None:
        """Store the model (with its ordered feature list) as one JSON text file."""
        spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, spark, path: str) -> "PoissonBoostingModel":
        rows = spark.read.text(path).collect()
        return cls.from_json("".join(r[0] for r in rows))


def _bin_col(name: str) -> str:
    return f"__bin_{name}"


def _quantile_edges(df: DataFrame, numeric: list[str], max_bins: int) -> dict[str, list[float]]:
    """Bucket edges per numeric feature from approximate quantiles (one aggregate job)."""
    probs = [i / max_bins for i in range(1, max_bins)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, 10_000).alias(c) for c in numeric]).first()
    edges = {}
    for c in numeric:
        qs = sorted({float(v) for v in (row[c] or []) if v is not None and not math.isnan(v)})
        # Split between distinct quantile values: x < edge goes to the lower bin.
        inner = [(a + b) / 2.0 for a, b in zip(qs[:-1], qs[1:])]
        edges[c] = [-math.inf, *inner, math.inf]
    return edges


def _poisson_deviance_term(y: Column, raw: Column) -> Column:
    """Half Poisson deviance per row: y * log(y / mu) - (y - mu), with 0 * log 0 = 0."""
    mu = F.exp(raw)
    ylogy = F.when(y > 0, y * F.log(y / mu)).otherwise(F.lit(0.0))
    return ylogy - (y - mu)


def _ship_by_value() -> None:
    """Let executors run the training body without the package installed: pickle this module by value."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _encode(arrays: list[np.ndarray]) -> str:
    return base64.b64encode(zlib.compress(b"".join(np.ascontiguousarray(x, dtype=np.float64).tobytes() for x in arrays), 1)).decode()


def _decode(text: str, shape: tuple[int, ...], count: int) -> list[np.ndarray]:
    raw = np.frombuffer(zlib.decompress(base64.b64decode(text)), dtype=np.float64)
    size = int(np.prod(shape))
    return [raw[i * size:(i + 1) * size].reshape(shape) for i in range(count)]


def best_splits(G: np.ndarray, H: np.ndarray, N: np.ndarray, cat_feature: int, p: dict):
    """Best split per leaf from summed histograms of shape (leaves, features, bins).

    Returns a list of (gain, feature, bin, categories, default_left, (GL, HL), (GR, HR), (NL, NR)) per leaf.
    Numeric features are scanned together with cumulative sums along the bin axis.
    """
    lam = p["l2_regularization"]
    msl = p["min_samples_leaf"]
    out = []
    numeric = [f for f in range(G.shape[1]) if f != cat_feature]
    for leaf in range(G.shape[0]):
        best = (0.0, -1, -1, [], True, (0.0, 0.0), (0.0, 0.0), (0.0, 0.0))
        g0, h0, n0 = G[leaf, 0].sum(), H[leaf, 0].sum(), N[leaf, 0].sum()
        if n0 < 2 * msl:
            out.append(best)
            continue
        parent = g0 * g0 / (h0 + lam)
        if numeric:
            gl = np.cumsum(G[leaf, numeric], axis=1)
            hl = np.cumsum(H[leaf, numeric], axis=1)
            nl = np.cumsum(N[leaf, numeric], axis=1)
            gr, hr, nr = g0 - gl, h0 - hl, n0 - nl
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = gl * gl / (hl + lam) + gr * gr / (hr + lam) - parent
            ok = (nl >= msl) & (nr >= msl) & (hl >= EPS_HESSIAN) & (hr >= EPS_HESSIAN) & (N[leaf, numeric] > 0)
            gain = np.where(ok, gain, -np.inf)
            fi, bi = np.unravel_index(int(np.argmax(gain)), gain.shape)
            if gain[fi, bi] > best[0]:
                best = (float(gain[fi, bi]), numeric[fi], int(bi), [], True,
                        (float(gl[fi, bi]), float(hl[fi, bi])), (float(gr[fi, bi]), float(hr[fi, bi])),
                        (float(nl[fi, bi]), float(nr[fi, bi])))
        if cat_feature >= 0:
            g, h, n = G[leaf, cat_feature], H[leaf, cat_feature], N[leaf, cat_feature]
            present = np.nonzero(n > 0)[0]
            if len(present) >= 2:
                present = present[np.argsort(g[present] / (h[present] + CATEGORY_SMOOTHING), kind="stable")]
                gl, hl, nl = np.cumsum(g[present])[:-1], np.cumsum(h[present])[:-1], np.cumsum(n[present])[:-1]
                gr, hr, nr = g0 - gl, h0 - hl, n0 - nl
                gain = gl * gl / (hl + lam) + gr * gr / (hr + lam) - parent
                ok = (nl >= msl) & (nr >= msl) & (hl >= EPS_HESSIAN) & (hr >= EPS_HESSIAN)
                gain = np.where(ok, gain, -np.inf)
                i = int(np.argmax(gain))
                if gain[i] > best[0]:
                    best = (float(gain[i]), cat_feature, -1, sorted(int(x) for x in present[: i + 1]),
                            bool(hl[i] >= hr[i]), (float(gl[i]), float(hl[i])), (float(gr[i]), float(hr[i])),
                            (float(nl[i]), float(nr[i])))
        out.append(best)
    return out


def _train_tasks(p: dict, n_features: int, n_bins: int, cat_feature: int, base: float, use_holdout: bool):
    """The per-task body of the barrier stage: local histograms, exchanged per tree level."""

    def run(batches):
        from pyspark import BarrierTaskContext

        ctx = BarrierTaskContext.get()
        # Tasks exchange histograms only when the stage has several; the exchange has a fixed latency.
        n_tasks = len(ctx.getTaskInfos())
        frames = [b for b in batches]
        import pandas as pd

        pdf = pd.concat(frames) if frames else pd.DataFrame()
        if len(pdf):
            bins = np.stack([pdf[f"b{j}"].to_numpy(dtype=np.int64) for j in range(n_features)], axis=1)
            y = pdf["y"].to_numpy(dtype=np.float64)
            val = pdf["val"].to_numpy(dtype=bool)
        else:
            bins = np.zeros((0, n_features), dtype=np.int64)
            y = np.zeros(0)
            val = np.zeros(0, dtype=bool)
        raw = np.full(len(y), base)
        # Per-feature bin offsets, so one bincount per statistic covers every feature of every leaf.
        bins_off = bins + np.arange(n_features, dtype=np.int64)[None, :] * n_bins
        width = n_features * n_bins
        all_train = np.flatnonzero(~val)
        all_val = np.flatnonzero(val)
        trees: list[dict] = []
        scores: list[float] = []
        rate, lam, max_leaves = p["learning_rate"], p["l2_regularization"], p["max_leaf_nodes"]
        for _ in range(p["max_iter"]):
            mu = np.exp(raw)
            grad = mu - y
            # held-out Poisson deviance, exchanged with the root histograms
            yv, mv = y[all_val], mu[all_val]
            with np.errstate(divide="ignore", invalid="ignore"):
                ylogy = np.where(yv > 0, yv * np.log(np.where(yv > 0, yv, 1.0) / mv), 0.0)
            local_val = float((ylogy - (yv - mv)).sum())
            tree = Tree()
            tree.add_leaf()
            # Row indices of each open leaf, split into training and held-out rows.
            train_rows = {0: all_train}
            val_rows = {0: all_val}
            open_leaves = [0]
            n_leaves = 1
            candidates: dict[int, tuple] = {}
            first = True
            # Histograms are built only for the smaller child of each split; the sibling's is the
            # parent's minus it (the subtraction trick), which halves the per-level work.
            hist: dict[int, tuple] = {}
            compute = [0]
            derive: list[tuple[int, int, int]] = []
            while open_leaves:
                k = len(compute)
                members = [train_rows[leaf] for leaf in compute]
                r = np.concatenate(members)
                s = np.repeat(np.arange(k, dtype=np.int64) * width, [len(m) for m in members])
                flat = (bins_off[r] + s[:, None]).ravel()
                size = k * width
                Gl = np.bincount(flat, weights=np.repeat(grad[r], n_features), minlength=size)
                Hl = np.bincount(flat, weights=np.repeat(mu[r], n_features), minlength=size)
                Nl = np.bincount(flat, minlength=size).astype(np.float64)
                Gl, Hl, Nl = (a.reshape(k, n_features, n_bins) for a in (Gl, Hl, Nl))
                if n_tasks == 1:
                    G, H, N, total_val = Gl, Hl, Nl, local_val
                else:
                    extra = np.array([local_val if first else 0.0])
                    messages = ctx.allGather(_encode([Gl, Hl, Nl]) + "|" + _encode([extra]))
                    G = np.zeros_like(Gl)
                    H = np.zeros_like(Hl)
                    N = np.zeros_like(Nl)
                    total_val = 0.0
                    for m in messages:
                        body, tail = m.split("|")
                        a, b_, c = _decode(body, Gl.shape, 3)
                        G += a
                        H += b_
                        N += c
                        total_val += float(_decode(tail, (1,), 1)[0][0])
                for pos, leaf in enumerate(compute):
                    hist[leaf] = (G[pos], H[pos], N[pos])
                for leaf, parent, sibling in derive:
                    hist[leaf] = tuple(a - b_ for a, b_ in zip(hist[parent], hist[sibling]))
                G = np.stack([hist[leaf][0] for leaf in open_leaves])
                H = np.stack([hist[leaf][1] for leaf in open_leaves])
                N = np.stack([hist[leaf][2] for leaf in open_leaves])
                compute, derive = [], []
                if first:
                    scores.append(-total_val)
                    first = False
                for leaf, cand in zip(open_leaves, best_splits(G, H, N, cat_feature, p)):
                    candidates[leaf] = cand
                open_leaves = []
                for leaf, cand in sorted(((l, c) for l, c in candidates.items() if c[0] > 0), key=lambda kv: (-kv[1][0], kv[0])):
                    if n_leaves >= max_leaves:
                        break
                    gain, f, b, cats, default_left, (gl, hl), (gr, hr), (nl, nr) = cand
                    li = tree.add_leaf(-rate * gl / (hl + lam))
                    ri = tree.add_leaf(-rate * gr / (hr + lam))
                    small, big = (li, ri) if nl <= nr else (ri, li)
                    compute.append(small)
                    derive.append((big, leaf, small))
                    tree.feature[leaf], tree.threshold_bin[leaf] = f, b
                    tree.left_categories[leaf], tree.default_left[leaf] = cats, default_left
                    tree.left[leaf], tree.right[leaf] = li, ri
                    del candidates[leaf]
                    n_leaves += 1
                    open_leaves += [li, ri]
                    for rows_of in (train_rows, val_rows):
                        rows = rows_of.pop(leaf)
                        if f == cat_feature:
                            go_left = np.isin(bins[rows, f], np.array(cats, dtype=np.int64))
                        else:
                            go_left = bins[rows, f] <= b
                        rows_of[li], rows_of[ri] = rows[go_left], rows[~go_left]
                candidates = {l: c for l, c in candidates.items() if c[0] > 0}
                if n_leaves >= max_leaves:
                    break
            if use_holdout and len(scores) > p["n_iter_no_change"]:
                reference = scores[-p["n_iter_no_change"] - 1]
                if all(sc <= reference + p["tol"] for sc in scores[-p["n_iter_no_change"]:]):
                    break
            if tree.feature[0] < 0:
                break
            for rows_of in (train_rows, val_rows):
                for leaf, rows in rows_of.items():
                    raw[rows] += tree.value[leaf]
            trees.append(asdict(tree))
        if ctx.partitionId() == 0:
            yield pd.DataFrame({"trees": [json.dumps(trees)]})

    return run


class PoissonBoosting:
    """Estimator: ``fit(df)`` returns a :class:`PoissonBoostingModel`."""

    def __init__(self, features: list[str], target: str, categorical: str | None = None,
                 params: BoostingParams | None = None, key_columns: list[str] | None = None,
                 edges: dict[str, list[float]] | None = None, task_rows: int = 1_000_000):
        #: Rows that one task trains on; more rows are spread over more tasks, up to the cores there are.
        #: Tasks wait about a second for each other at every tree level, so fewer rows are faster in one.
        self.task_rows = task_rows
        self.features = list(features)
        self.target = target
        self.categorical = categorical
        self.params = params or BoostingParams()
        self.key_columns = key_columns or []
        self.edges = edges

    def bin_edges(self, df: DataFrame) -> dict[str, list[float]]:
        """Bucket edges of the numeric features; estimators fitted on the same table may share them."""
        numeric = [c for c in self.features if c != self.categorical]
        return _quantile_edges(df, numeric, self.params.max_bins)

    def fit(self, df: DataFrame) -> PoissonBoostingModel:
        p = self.params
        numeric = [c for c in self.features if c != self.categorical]
        y = F.col(self.target).cast("double")
        keys = [c for c in self.key_columns if c not in self.features]
        data = df.select(*self.features, y.alias("__y"), *keys)

        # Numeric features are hashed as doubles here and after bucketing alike, so both see one holdout.
        hold_keys = [F.col(c).cast("double") if c in numeric else F.col(c) for c in (self.key_columns or self.features)]
        hold = (F.abs(F.xxhash64(F.lit(p.seed), *hold_keys)) % 10_000) < int(p.validation_fraction * 10_000)
        # One pass for the checks, the row count, the distinct categories and the mean target of the
        # rows kept for training, with and without a holdout.
        category = F.col(self.categorical).cast("bigint") if self.categorical else F.lit(None).cast("bigint")
        stats = data.agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("__y").alias("s"),
            F.count_if(F.col("__y").isNull() | F.isnan("__y") | (F.abs("__y") == math.inf) | (F.col("__y") < 0)).alias("bad"),
            # The categorical feature is a dimension key (zone ids), so its distinct values are bounded.
            F.collect_set(category).alias("categories"),
            F.avg(F.when(~hold, F.col("__y"))).alias("mean_kept"),
        ).first()
        if stats["n"] == 0:
            raise ValueError("cannot fit on an empty table")
        if stats["bad"]:
            raise ValueError("targets must be finite and non-negative")
        if not stats["s"]:
            raise ValueError("all targets are zero; a Poisson model needs some positive target")
        n_rows = int(stats["n"])

        edges = self.edges if self.edges is not None else _quantile_edges(data, numeric, p.max_bins)
        categories: list[int] = sorted(int(c) for c in stats["categories"]) if self.categorical else []
        binned = Bucketizer(
            splitsArray=[edges[c] for c in numeric], inputCols=numeric,
            outputCols=[_bin_col(c) for c in numeric], handleInvalid="keep",
        ).transform(data.select(*[F.col(c).cast("double").alias(c) if c in numeric else F.col(c) for c in data.columns]))
        cat_feature = -1
        if self.categorical:
            cat_feature = self.features.index(self.categorical)
            position = F.array_position(F.array(*[F.lit(c) for c in categories]), F.col(self.categorical).cast("bigint"))
            binned = binned.withColumn(_bin_col(self.categorical), (position - 1).cast("bigint"))
        use_holdout = p.early_stopping
        binned = binned.withColumn("__val", hold if use_holdout else F.lit(False))
        mean_y = stats["mean_kept"] if use_holdout else stats["s"] / n_rows
        base = math.log(float(mean_y))

        n_bins = max(p.max_bins + 2, len(categories) + 1)
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = max(1, min(parallelism, math.ceil(n_rows / self.task_rows)))
        order = [c for c in (self.key_columns or self.features)]
        prepared = (
            binned.select(*[F.col(_bin_col(c)).cast("bigint").alias(f"b{j}") for j, c in enumerate(self.features)],
                          F.col("__y").alias("y"), F.col("__val").alias("val"), *order)
            .repartition(partitions, *order)
            .sortWithinPartitions(*order)
            .drop(*order)
        )
        pdict = asdict(p)
        _ship_by_value()
        body = _train_tasks(pdict, len(self.features), n_bins, cat_feature, base, use_holdout)
        result = prepared.mapInPandas(body, "trees string", barrier=True).collect()
        trees = [Tree(**t) for t in json.loads(result[0]["trees"])]
        # Categorical splits were learned on category positions; store the category values.
        for t in trees:
            t.left_categories = [[categories[i] for i in cats] for cats in t.left_categories]
        return PoissonBoostingModel(self.features, self.categorical, edges, base, p.learning_rate, trees,
                                    {**pdict, "categories": categories}, len(trees))
