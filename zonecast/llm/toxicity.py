"""Toxicity scores by a factorization machine over hashed terms.

Besides a weight, every term has a short vector; the product of two terms'
vectors is the weight of their pair. So an insult beside the mention of a group
can count for more than both do alone, which a sum of term weights can't express.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table

SLOTS = 1 << 20
CACHED_WORDS = 400_000
EDGES = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
#: Largest number of labelled rows that the model is fitted on, a sample by hash of the id.
FIT_ROWS = 30_000


class Terms:
    """The distinct hashed terms of texts: words in lower case without the punctuation around them."""

    def __init__(self):
        self.slots: dict[bytes, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = set((text or "").lower().encode("utf-8", "replace").split())
        found = [self.slots.get(w) for w in words]
        if None in found:
            new = {w: zlib.crc32(w.strip(EDGES)) % SLOTS for w, slot in zip(words, found) if slot is None}
            found = [new[w] if slot is None else slot for w, slot in zip(words, found)]
            if len(self.slots) < CACHED_WORDS:
                self.slots.update(new)
        return np.unique(np.array(found, np.int32))


class FactorizationMachine:
    """Logistic factorization machine over sets of terms."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 12, batch: int = 256,
                 rate: float = 0.02, decay: float = 2e-5, min_rows: int | None = None, seed: int = 7):
        seen = np.bincount(np.concatenate([*rows, np.zeros(0, np.int32)]), minlength=SLOTS)
        min_rows = min_rows or int(np.clip(len(rows) // 1000, 3, 8))
        kept = np.flatnonzero((seen >= min_rows) & (seen <= 0.5 * len(rows)))
        # Slot 0 of the model stands for all terms that are too rare to learn from, or too common to tell texts apart.
        self.place = np.zeros(SLOTS, np.int32)
        self.place[kept] = np.arange(1, len(kept) + 1)
        random = np.random.default_rng(seed)
        share = np.clip(labels.mean() if len(labels) else 0.0, 1e-4, 1 - 1e-4)
        self.bias = float(np.log(share / (1 - share)))
        self.table = np.zeros((len(kept) + 1, 1 + factors))
        self.table[1:, 1:] = random.normal(0, 0.02, (len(kept), factors))
        slopes, rows = np.full_like(self.table, 1e-6), [self._known(r) for r in rows]
        for epoch in range(epochs if len(kept) else 0):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                terms, owner = np.concatenate([rows[i] for i in chosen]), np.repeat(np.arange(len(chosen)), [len(rows[i]) for i in chosen])
                score, sums = self._sums(terms, owner, len(chosen))
                wrong = 1 / (1 + np.exp(-score)) - labels[chosen]
                self.bias -= rate * 0.1 * wrong.mean()
                slope = np.empty((len(terms), 1 + factors))
                slope[:, 0] = wrong[owner]
                slope[:, 1:] = wrong[owner, None] * (sums[owner] - self.table[terms, 1:])
                touched, inverse = np.unique(terms, return_inverse=True)
                total = np.stack([np.bincount(inverse, slope[:, c], len(touched)) for c in range(1 + factors)], 1)
                total += decay * len(rows) * self.table[touched]
                slopes[touched] += total**2
                self.table[touched] -= 5 * rate * total / np.sqrt(slopes[touched])
                self.table[0] = 0

    def _known(self, slots: np.ndarray) -> np.ndarray:
        places = self.place[slots]
        return places[places > 0]

    def _sums(self, terms: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        values = self.table[terms]
        sums = np.stack([np.bincount(owner, values[:, c], n) for c in range(values.shape[1])], 1)
        squares = np.bincount(owner, (values[:, 1:] ** 2).sum(1), n)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(1) - squares), sums[:, 1:]

    def predict(self, rows: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for each set of terms."""
        known = [self._known(r) for r in rows]
        owner = np.repeat(np.arange(len(known)), [len(r) for r in known])
        score, _ = self._sums(np.concatenate([*known, np.zeros(0, np.int32)]), owner, len(known))
        return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_rows: int = FIT_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled rows; rows without a label are left out."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"), F.col(label_col).cast("int").alias("label")).filter("label is not null")
    total = rows.count()
    chosen = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_rows / max(total, 1))) + 1).limit(max_rows)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            slots = pa.array([terms(x).tobytes() for x in batch.column(1).to_pylist()], pa.binary())
            yield pa.record_batch([slots, batch.column(2)], names=["slots", "label"])

    found = chosen.mapInArrow(read, "slots binary, label int").toPandas()
    return FactorizationMachine([np.frombuffer(x, np.int32) for x in found["slots"]], found["label"].to_numpy(float))


def toxicity(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> Column:
    """The probability that a text is toxic; null and empty texts get that of a text without known terms."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = Terms()
        for texts in batches:
            yield pd.Series(shared.value.predict([terms(x) for x in texts]))

    return score(F.coalesce(F.col(text_col), F.lit("")))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").filter(~_held_out())
    model = fit_toxicity(docs.join(labels, "doc_id"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
