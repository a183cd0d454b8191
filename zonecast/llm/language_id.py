"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts up to three bytes long. A byte is
coded by the longest context that has been seen; a byte new to that context
costs an escape and is coded by the next shorter one, down to a uniform code.
The statistics are frozen after training, so a context's code lengths form a
fixed table and a text's exact code length under a language is a sum of table
entries. The language that codes the text shortest is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table

ORDER = 3
GAP = b" " * ORDER
CHUNK_BYTES = 4_000_000
UNKNOWN = "und"


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[bytes]]]:
    """Folded texts as bytes, in runs of about ``CHUNK_BYTES``, each with the index of its first text."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = text.lower().encode("utf-8", "replace")
        if run and size + len(data) > CHUNK_BYTES:
            yield start, run
            start, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield start, run


def _grams(data: bytes) -> np.ndarray:
    """The four-byte windows of ``data`` as unsigned 32-bit numbers."""
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    return (b[:-3] << 24) | (b[1:-2] << 16) | (b[2:-1] << 8) | b[3:]


def count_grams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Occurrences of each four-byte window per language, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["body"]:
                for _, run in _chunks(texts.tolist()):
                    found = pa.array(_grams(GAP + GAP.join(run) + GAP)).value_counts()
                    grams = found.field("values").cast(pa.int64())
                    yield pa.record_batch(
                        [pa.array([lang] * len(grams), pa.string()), grams, found.field("counts").cast(pa.int64())],
                        names=["lang", "gram", "n"],
                    )

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("body")).dropna()
    return rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class LanguageModels:
    """Code lengths in bits of every byte after every kept context, for each language.

    ``symbols`` maps a byte to its column; all bytes that training never met share
    one column. ``nodes[l]`` maps a three-byte context to its row in ``bits[l]``.
    """

    def __init__(self, counts: pd.DataFrame, max_contexts: int):
        grams = counts["gram"].to_numpy(np.int64)
        parts = np.stack([(grams >> shift) & 255 for shift in (24, 16, 8, 0)], axis=1)
        seen = np.unique(parts)
        self.width = len(seen) + 1
        self.symbols = np.full(256, len(seen), np.uint8)
        self.symbols[seen] = np.arange(len(seen))
        self.langs = sorted(counts["lang"].unique())
        self.nodes, self.bits = [], []
        for lang in self.langs:
            own = (counts["lang"] == lang).to_numpy()
            nodes, bits = self._tree(self.symbols[parts[own]].astype(np.int64), counts["n"].to_numpy(float)[own], max_contexts)
            self.nodes.append(nodes)
            self.bits.append(bits)

    def _tree(self, parts: np.ndarray, n: np.ndarray, max_contexts: int) -> tuple[np.ndarray, np.ndarray]:
        width, unseen = self.width, 257 - self.width
        probs = np.full((1, width), 1 / 256)
        probs[0, -1] = unseen / 256  # the last column stands for all bytes never met
        row_of = np.zeros(1, np.int32)  # of each context of the order reached so far
        tables = [probs]
        first_row = 0
        for order in range(ORDER + 1):
            context = np.zeros(len(n), np.int64)
            for k in range(ORDER - order, ORDER):
                context = context * width + parts[:, k]
            total = np.bincount(context, n, width**order)
            kept = np.flatnonzero(total)
            if len(kept) > max_contexts:
                kept = np.sort(np.argsort(-total, kind="stable")[:max_contexts])
            place = np.full(width**order, -1, np.int64)
            place[kept] = np.arange(len(kept))
            inside = place[context] >= 0
            counts = np.bincount(place[context[inside]] * width + parts[inside, ORDER], n[inside], len(kept) * width)
            counts = counts.reshape(len(kept), width)
            # A context's parent drops the earliest byte; order 0 follows the uniform code.
            parent_row = row_of[kept % max(1, width ** (order - 1))] if order else np.zeros(len(kept), np.int64)
            parent = np.concatenate(tables)[parent_row]
            met = counts > 0
            kinds = met.sum(1, keepdims=True)
            weight = counts.sum(1, keepdims=True) + kinds
            left = np.where(met, 0, parent).sum(1, keepdims=True)
            # Bytes met here can't follow an escape, so the shorter context is scaled to the others.
            escaped = parent * (kinds / weight) / np.maximum(left, 1e-12)
            probs = np.where(met, counts / weight, escaped)
            probs /= probs.sum(1, keepdims=True)
            first_row += len(tables[-1])
            tables.append(probs)
            inherited = np.tile(row_of, width) if order else np.zeros(1, np.int32)
            row_of = inherited.astype(np.int32)
            row_of[kept] = first_row + np.arange(len(kept))
        bits = -np.log2(np.maximum(np.concatenate(tables), 1e-12))
        bits[:, -1] += np.log2(max(unseen, 1))
        return row_of, bits.astype(np.float32).ravel()

    def code_lengths(self, texts: list[str]) -> np.ndarray:
        """Bits that each text takes under each language, as rows of a matrix."""
        out = np.zeros((len(texts), len(self.langs)))
        for start, run in _chunks(texts):
            sizes = np.array([len(x) for x in run], np.int64)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            s = self.symbols[np.frombuffer(GAP + GAP.join(run), np.uint8)].astype(np.int32)
            context = (s[:-3] * self.width + s[1:-2]) * self.width + s[2:-1]
            s = s[3:]
            begins = np.concatenate([[0], np.cumsum(sizes + ORDER)[:-1]])
            # Sums run over [begin, end) of each text; the odd entries, the gaps, are dropped.
            edges = np.stack([begins[full], begins[full] + sizes[full]], axis=1).ravel()
            edges = edges[:-1] if edges[-1] >= len(s) else edges
            for k in range(len(self.langs)):
                cost = self.bits[k][self.nodes[k][context] * self.width + s]
                out[start + full, k] = np.add.reduceat(cost, edges, dtype=np.float64)[::2]
        return out


def fit_language_models(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_share: float = 2e-6, max_contexts: int = 10_000
) -> LanguageModels | None:
    """Build the context trees from all labelled rows; None if there is no labelled text.

    Windows that make up less than ``min_share`` of a language's windows are left
    out, so at most ``1 / min_share`` per language come to the driver, whatever the
    size of the corpus. ``max_contexts`` bounds the contexts kept of each length.
    """
    grams = count_grams(docs, text_col, lang_col)
    totals = grams.groupBy("lang").agg(F.sum("n").alias("all_grams"))
    counts = grams.join(totals, "lang").filter(F.col("n") >= min_share * F.col("all_grams")).select("lang", "gram", "n").toPandas()
    return LanguageModels(counts, max_contexts) if len(counts) else None


def with_language(docs: DataFrame, models: LanguageModels | None, text_col: str = "text", into: str = "language") -> DataFrame:
    """Add the struct column ``into``: ``lang_pred`` and ``score``, the share of the posterior that the language holds.

    Null texts and texts without a letter get ``und`` and score 0, and so does
    every text if there are no models. Equal code lengths go to the language whose
    name sorts first. All other columns pass through untouched.
    """
    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if models is None:
        return docs.withColumn(into, none)
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shared.value
        for texts in batches:
            bits = m.code_lengths(texts.fillna("").tolist())
            odds = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            yield pd.DataFrame({"lang_pred": np.array(m.langs, object)[bits.argmin(1)], "score": 1 / odds.sum(1)})

    text = F.col(text_col)
    guess = docs.withColumn(into, predict(text))
    return guess.withColumn(into, F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.col(into)).otherwise(none))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    models = fit_language_models(docs.filter(~_held_out()))
    return with_language(docs.select("doc_id", "text"), models).select(
        "doc_id", _held_out().alias("held_out"), "language.lang_pred", "language.score"
    )


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str, min_score: float = 0.5) -> DataFrame:
    """The rows whose language is recognised with at least ``min_score``, with all their columns.

    Each row is judged by its own text, whatever its id. If no row names its language there
    is nothing to recognise, and only texts without a letter go.
    """
    models = fit_language_models(docs)
    if models is None:
        return docs.filter(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    into = "language" + "_" * max(map(len, docs.columns))
    guess = with_language(docs, models, into=into)
    return guess.filter((F.col(f"{into}.lang_pred") != UNKNOWN) & (F.col(f"{into}.score") >= min_score)).select(*docs.columns)
