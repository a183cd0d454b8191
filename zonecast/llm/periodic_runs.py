"""Periodic stretches of words, such as a sentence that a page repeats over and over.

A run is a stretch of consecutive words in which every word equals the one ``period``
words later, that holds at least four periods and cannot be extended to either side.

The search looks at distances from B up to 2B at a time, for B = 1, 2, 4 and so on.
A run with such a period holds a whole block of B words near its start, and the same
words again one period later. Whether a block occurs at a distance is read from the sum
of the squared differences between its words and those after it, which is zero just
where no word differs. These sums are a convolution, computed for all distances at once
by number-theoretic transforms, that is by whole numbers modulo a prime, without rounding.
What they find are seeds; comparing words to both sides gives the exact run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often, and has at least so many words.
REPEATS, LEAST_WORDS = 4, 6
#: A prime that has roots of unity of every order up to 2**20, and one of that order.
PRIME, ORDER = 7 * 2**20 + 1, 2**20
ROOT = pow(3, 7, PRIME)
#: Transforms up to this size are one product of matrices. Its sums stay below 2**53, so they are exact.
DIRECT = 128
LARGEST_BLOCK = ORDER // 2
#: Numbers transformed at once, and words searched together.
AT_ONCE, TOGETHER = 2**20, 300_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _reduced(x: np.ndarray) -> np.ndarray:
    """The remainders of smallest absolute value."""
    return x - np.rint(x * (1 / PRIME)) * PRIME


@lru_cache(64)
def _powers(rows: int, columns: int, order: int, inverse: bool) -> np.ndarray:
    """A matrix of root ** (row * column), for a root of unity of the given order."""
    root = pow(ROOT, (ORDER - ORDER // order) if inverse else ORDER // order, PRIME)
    powers = np.ones(order)
    for i in range(1, order):
        powers[i] = int(powers[i - 1]) * root % PRIME
    return _reduced(powers)[np.outer(np.arange(rows), np.arange(columns)) % order]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; the inverse is not divided by the size."""
    rows, size = x.shape
    if size <= DIRECT:
        return _reduced(x @ _powers(size, size, size, inverse))
    outer = DIRECT
    inner = size // outer
    x = transform(x.reshape(rows, outer, inner).transpose(0, 2, 1).reshape(-1, outer), inverse)
    x = _reduced(x.reshape(rows, inner, outer) * _powers(inner, outer, size, inverse))
    x = transform(x.transpose(0, 2, 1).reshape(-1, inner), inverse)
    return x.reshape(rows, outer, inner).transpose(0, 2, 1).reshape(rows, size)


def occurrences(words: np.ndarray, block: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of blocks that occur again, and how much later, from ``distance`` to ``distance + block - 1``.

    ``words`` are numbers below the prime. A sum that is a multiple of the prime without
    being zero gives a wrong place, about once in as many sums as the prime says.
    """
    blocks = len(words) // block
    padded = _reduced(np.concatenate([words.astype(float), np.zeros(distance + 3 * block)]))
    squares = np.concatenate([[0.0], np.cumsum(_reduced(padded * padded))])
    back = -np.arange(2 * block) % (2 * block)
    scale = float(pow(block, -1, PRIME))  # twice the product, divided by the size of the transform
    places, distances = [], []
    rows = max(1, AT_ONCE // (2 * block))
    for first in range(0, blocks, rows):
        at = np.arange(first, min(first + rows, blocks)) * block
        this = np.zeros((len(at), 2 * block))
        this[:, :block] = padded[at[0] : at[-1] + block].reshape(-1, block)
        later = np.lib.stride_tricks.sliding_window_view(padded, 2 * block)[at + distance]
        product = _reduced(transform(this)[:, back] * transform(later))
        products = transform(product, inverse=True)[:, :block]
        starts = at[:, None] + distance + np.arange(block)
        sums = (squares[at + block] - squares[at])[:, None] + squares[starts + block] - squares[starts]
        row, offset = np.nonzero(_reduced(sums - _reduced(products * _reduced(np.array(scale)))) == 0)
        places.append(at[row])
        distances.append(distance + offset)
    return np.concatenate(places or [np.zeros(0, int)]), np.concatenate(distances or [np.zeros(0, int)])


def _equal_words(words: np.ndarray, at: int, period: int, low: int, high: int) -> tuple[int, int]:
    """The longest stretch from ``low`` to ``high`` around ``at`` that keeps the period."""
    start, end, step = at, at, 64
    while end < high - period:
        stop = min(end + step, high - period)
        differ = words[end:stop] != words[end + period : stop + period]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = stop, 2 * step
    step = 64
    while start > low:
        stop = max(start - step, low)
        differ = (words[stop:start] != words[stop + period : start + period])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = stop, 2 * step
    return start, end + period


def find_runs(texts: list[np.ndarray]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, as start, length and smallest period, sorted.

    Equal words have equal numbers, from 0 on. The texts are searched as one sequence,
    the longest first, with a number of its own behind each.
    """
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    sizes = np.array([len(texts[i]) + 1 for i in order])
    ends = np.cumsum(sizes)
    most = max((int(t.max(initial=-1)) for t in texts), default=-1) + 1
    words = np.concatenate([np.append(texts[i], most + n) for n, i in enumerate(order)] or [np.zeros(0, int)])
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    known = np.zeros((0, 2), int)  # start and furthest end of the runs so far, by start
    distance = 1
    while True:
        searched = int(sizes[sizes > REPEATS * distance].sum())
        if not searched:
            return [sorted(runs) for runs in found]
        block = min(distance, LARGEST_BLOCK)
        fresh = []
        for first in range(distance, 2 * distance, block):
            at, period = occurrences(words[:searched], block, first)
            # Inside a run of a smaller period, a longer one can only be its multiple.
            reach = np.concatenate([[0], known[:, 1]])[np.searchsorted(known[:, 0], at, "right")]
            keep = (at + period + block > reach) & (at + 3 * period < searched)
            at, period = at[keep], period[keep]
            for part in range(9):  # a run goes on for two more periods at least
                place = at + part * 2 * period // 8
                keep = words[place] == words[place + period]
                at, period = at[keep], period[keep]
            last = (0, 0, 0)
            for i in np.lexsort((at, period)):
                place, length = int(at[i]), int(period[i])
                if last[2] == length and last[0] <= place and place + length < last[1]:
                    continue
                text = int(np.searchsorted(ends, place, "right"))
                low = int(ends[text] - sizes[text])
                start, end = _equal_words(words, place, length, low, int(ends[text]) - 1)
                last = (start, end, length)
                if end - start < max(LEAST_WORDS, REPEATS * length):
                    continue
                before = np.searchsorted(known[:, 0], start, "right")
                if before and known[before - 1, 1] >= end:
                    continue
                found[order[text]].append((start - low, end - start, length))
                fresh.append((start, end))
        if fresh:
            known = np.concatenate([known, fresh])
            known = known[np.argsort(known[:, 0], kind="stable")]
            known[:, 1] = np.maximum.accumulate(known[:, 1])
        distance *= 2


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` for every row.

    Words are what ASCII white space separates. ``runs`` lists start, length and smallest
    period in words, by start and period. ``collapsed`` is the text without the words that
    repeat an earlier period of a run, its words joined by one space. Null and empty texts
    have no words and collapse to an empty text; repeated rows and ids stay as they are,
    and other columns are ignored. Nothing is shuffled.
    """

    def searched(ids: list, texts: list[list[bytes]], kind: pa.DataType) -> pa.RecordBatch:
        numbers: defaultdict = defaultdict(count().__next__)
        found = find_runs([np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts])
        collapsed = []
        for words, runs in zip(texts, found):
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            collapsed.append(b" ".join(words).decode())
        run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        rows = [[dict(zip(("start", "length", "period"), x)) for x in runs] for runs in found]
        columns = [pa.array(ids, kind), pa.array(map(len, texts), pa.int64()), pa.array(rows, pa.list_(run)), pa.array(collapsed, pa.string())]
        return pa.record_batch(columns, names=["doc_id", "n_words", "runs", "collapsed"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, words = [], [], 0
        for batch in batches:
            kind = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1)):
                ids.append(name.as_py())
                texts.append((text.as_py() or "").encode().split())
                words += len(texts[-1])
                if words > TOGETHER or len(ids) > TOGETHER // 10:
                    yield searched(ids, texts, kind)
                    ids, texts, words = [], [], 0
        if ids:
            yield searched(ids, texts, kind)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("body"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string")
