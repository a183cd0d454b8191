"""Document quality by co-training two classifiers that see different things.

One reads the content: which words a text has, what shape they are and how often
they repeat. The other sees only the page's metadata: source, language, length and
layout. Each labels the documents it is surest of for the other to learn from, over
some rounds, so a few labels reach further than either could take them alone. At the
end both are calibrated on labels kept apart and combined.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table

SLOTS = 1 << 18
CACHED_WORDS = 300_000
#: Default bounds of the labelled and of the unlabelled documents that the classifiers are fitted on.
LABELLED_ROWS, POOL_ROWS = 10_000, 10_000
VIEW = "content binary, metadata binary"
FEATURES = ("body", "lang", "source")


class Views:
    """The two views of a document, as distinct hashed features."""

    def __init__(self):
        self.words: dict[str, tuple[int, int]] = {}

    def _word(self, word: str) -> tuple[int, int]:
        found = self.words.get(word)
        if found is None:
            shape = re.sub(r"(.)\1+", r"\1", re.sub(r"\d", "0", re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", word[:200])))
            found = tuple(zlib.crc32(x.encode("utf-8", "replace")) % SLOTS for x in (f"w {word.lower()}", f"s {shape}"))
            if len(self.words) < CACHED_WORDS:
                self.words[word] = found
        return found

    def __call__(self, text: str, lang: str | None, source: str | None) -> tuple[bytes, bytes]:
        words = text.split()
        kinds = set(words)
        variety = f"variety {10 * len(kinds) // max(1, len(words))} {len(words).bit_length()}"
        content = {slot for word in kinds for slot in self._word(word)} | {zlib.crc32(variety.encode()) % SLOTS}
        lines = text.count("\n") + 1
        facts = [f"source {source}", f"lang {lang}", f"length {len(text).bit_length()}", f"lines {lines.bit_length()}", f"line length {(len(text) // lines).bit_length()}"]
        facts.append(f"source {source} {lang}")
        metadata = {zlib.crc32(x.encode("utf-8", "replace")) % SLOTS for x in facts}
        return tuple(np.array(sorted(x), np.int32).tobytes() for x in (content, metadata))


class Classifier:
    """Logistic regression over sets of hashed features, each set scaled to length one."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 128, rate: float = 0.3, seed: int = 3):
        self.weights, self.bias = np.zeros(SLOTS), 0.0
        slopes, random = np.full(SLOTS, 1e-4), np.random.default_rng(seed)
        for _ in range(epochs):
            order = random.permutation(len(rows))
            for start in range(0, len(order), batch):
                chosen = order[start : start + batch]
                part = [rows[i] for i in chosen]
                wrong = 1 / (1 + np.exp(-self.logits(part))) - labels[chosen]
                sizes = np.array([len(r) for r in part])
                touched, inverse = np.unique(np.concatenate(part), return_inverse=True)
                slope = np.bincount(inverse, np.repeat(wrong / np.sqrt(np.maximum(sizes, 1)), sizes), len(touched)) + 1e-3 * self.weights[touched]
                slopes[touched] += slope**2
                self.weights[touched] -= rate * slope / np.sqrt(slopes[touched])
                self.bias -= 0.05 * rate * wrong.sum() / np.sqrt(len(chosen))

    def logits(self, rows: list[np.ndarray]) -> np.ndarray:
        sizes = np.array([len(r) for r in rows], int)
        owner = np.repeat(np.arange(len(rows)), sizes)
        sums = np.bincount(owner, self.weights[np.concatenate([*rows, np.zeros(0, np.int32)])], len(rows))
        return np.clip(self.bias + sums / np.sqrt(np.maximum(sizes, 1)), -30, 30)


class CoTrained:
    """Both classifiers and the calibrated weights that combine them."""

    def __init__(self, labelled: list[list[np.ndarray]], labels: np.ndarray, pool: list[list[np.ndarray]], rounds: int = 4, share: float = 0.05):
        apart = np.arange(len(labels)) % 5 == 0  # for calibration
        known = [[(r, y) for r, y, a in zip(view, labels, apart) if not a] for view in labelled]
        free = np.ones(len(pool[0]), bool)
        for turn in range(rounds + 1):
            self.views = [Classifier([r for r, _ in k], np.array([y for _, y in k], float)) for k in known]
            if turn == rounds:
                break
            for view in (0, 1):
                left = np.flatnonzero(free)
                logits = self.views[view].logits([pool[view][i] for i in left])
                order = np.argsort(logits, kind="stable")
                good = float(np.mean([y for _, y in known[view]] or [0.5]))
                n = int(share * len(pool[0]))
                for label, chosen in ((0.0, order[: round(n * (1 - good))]), (1.0, order[len(order) - round(n * good) :])):
                    sure = left[chosen[np.abs(logits[chosen]) > 2]]
                    known[1 - view] += [(pool[1 - view][i], label) for i in sure]
                    free[sure] = False
        x = self._inputs([[r for r, a in zip(view, apart) if a] for view in labelled])
        self.mix = np.array([0.0, 0.5, 0.5])
        for _ in range(30):  # Newton's method, held near equal weights where labels are few
            p = 1 / (1 + np.exp(-x @ self.mix))
            slope = x.T @ (p - labels[apart]) + 0.1 * (self.mix - [0.0, 0.5, 0.5])
            self.mix -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)

    def _inputs(self, rows: list[list[np.ndarray]]) -> np.ndarray:
        return np.stack([np.ones(len(rows[0])), *(c.logits(r) for c, r in zip(self.views, rows))], 1)

    def predict(self, rows: list[list[np.ndarray]]) -> np.ndarray:
        """Columns: the content's, the metadata's and the combined probability of good quality."""
        x = self._inputs(rows)
        return 1 / (1 + np.exp(-np.stack([x[:, 1], x[:, 2], np.clip(x @ self.mix, -30, 30)], 1)))


def _prepared(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(*more, F.coalesce("text", F.lit("")).alias("body"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"))


def _sample(docs: DataFrame, limit: int) -> pd.DataFrame:
    """The views of at most ``limit`` rows, chosen by hash of the id."""
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, limit / max(docs.count(), 1))) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = Views()
        for batch in batches:
            both = [views(*row) for row in zip(*(batch.column(n).to_pylist() for n in FEATURES))]
            yield pa.record_batch([pa.array([b[i] for b in both], pa.binary()) for i in (0, 1)] + [batch.column("label")], names=["content", "metadata", "label"])

    return _prepared(docs.filter(share).limit(limit), "label").mapInArrow(read, f"{VIEW}, label int").toPandas()


def fit_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, pool_rows: int = POOL_ROWS) -> CoTrained:
    """Fit on at most ``labelled_rows`` labelled documents and ``pool_rows`` of all others.

    Without labelled documents every score is one half; without others the two classifiers
    have nothing to exchange and learn from the labels alone.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` needs
    ``doc_id`` and ``quality``, where a null counts as no label.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).dropna()
    labelled = _sample(docs.join(known, "doc_id"), labelled_rows)
    pool = _sample(docs.join(known, "doc_id", "left_anti").withColumn("label", F.lit(None).cast("int")), pool_rows)

    def rows(frame: pd.DataFrame) -> list[list[np.ndarray]]:
        return [[np.frombuffer(x, np.int32) for x in frame[view]] for view in ("content", "metadata")]

    return CoTrained(rows(labelled), labelled["label"].to_numpy(float), rows(pool))


def quality_scores(docs: DataFrame, model: CoTrained) -> DataFrame:
    """``doc_id``, ``content_score``, ``metadata_score`` and ``score`` of every row.

    Null texts count as empty, null metadata as a value of its own; repeated rows
    stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        views = Views()
        for batch in batches:
            both = [views(*row) for row in zip(*(batch.column(n).to_pylist() for n in FEATURES))]
            if both:
                found = shared.value.predict([[np.frombuffer(b[i], np.int32) for b in both] for i in (0, 1)])
                yield pa.record_batch([batch.column(0), *map(pa.array, found.T)], names=["doc_id", "content_score", "metadata_score", "score"])

    return _prepared(docs, "doc_id").mapInArrow(score, f"doc_id {kind}, content_score double, metadata_score double, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 1


def document_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    model = fit_quality(docs, table(spark, data_dir, "labels").filter(~_held_out()))
    scores = quality_scores(docs, model)
    return scores.withColumns({"held_out": _held_out(), "kept": F.col("score") >= threshold})
