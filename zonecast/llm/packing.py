"""Packing documents into training sequences by bin completion.

Sequences are filled one at a time, each around the largest piece left. The
fillings of the space beside it are enumerated without the dominated ones, those
that a single piece or a better pair could replace at no loss. The search goes
depth first to the filling that wastes least and turns back when the waste so
far rules out beating the best packing known, which at first is best-fit's.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.tables import table, written
from zonecast.llm.token_pieces import token_pieces

BLOCK_PIECES = 20_000
CAPACITY = 2048


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Largest first, each piece into the fullest bin that can take it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []  # free space and bin, sorted
    for size in np.sort(sizes)[::-1].tolist():
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
            bins[number].append(size)
        else:
            free, number = capacity, len(bins)
            bins.append([size])
        if free > size:
            insort(room, (free - size, number))
    return bins


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound: pieces over half a bin can't share one, and smaller ones fill at best the space beside them."""
    count = np.bincount(sizes, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    half = capacity // 2
    k = np.arange(half + 1)  # sizes below k are left out, those above capacity - k stand alone
    alone = number[-1] - number[capacity - k]
    large = number[capacity - k] - number[half]
    space = large * capacity - (total[capacity - k] - total[half])
    below = np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    over = np.maximum(0, total[half] - below - space)
    return int((alone + large + -(-over // capacity)).max())


class _Search:
    """The pieces not packed yet, as a count for each size."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.capacity = capacity
        self.count = np.bincount(sizes, minlength=capacity + 1)
        self.index = np.arange(capacity + 1)

    def take(self, filling: tuple[int, ...], sign: int = -1) -> None:
        for size in filling:
            self.count[size] += sign

    def _pairs(self, room: int, fit: np.ndarray, top: int) -> list[tuple[int, ...]]:
        """The best two-piece fillings of ``room`` that no single piece dominates; ``fit[x]`` is the largest piece up to x."""
        first = np.flatnonzero(self.count[: room + 1])
        first = first[2 * first >= room // 2] if len(first) > 64 else first
        second = fit[np.minimum(first, room - first)]
        second = np.where((second == first) & (self.count[first] < 2), fit[np.maximum(second - 1, 0)], second)
        total = first + second
        good = np.flatnonzero((second > 0) & (total > fit[room]))
        best = good[np.argsort(-total[good], kind="stable")[:top]] if top > 1 else good[[total[good].argmax()]] if len(good) else good
        return [(int(first[i]), int(second[i])) for i in best]

    def fillings(self, room: int, top: int) -> list[tuple[int, ...]]:
        """Up to ``top`` undominated ways to fill ``room``, least waste first."""
        if room <= 0:
            return [()]
        fit = np.maximum.accumulate(np.where(self.count[: room + 1] > 0, self.index[: room + 1], 0))
        single = int(fit[room])
        if single in (0, room):
            return [(single,) if single else ()]
        found: list[tuple[int, ...]] = [(single,), *self._pairs(room, fit, top)]
        if max(map(sum, found)) < room:
            sizes = np.flatnonzero(self.count[: room + 1])
            for size in sizes[:: max(1, len(sizes) // 8)].tolist():
                self.count[size] -= 1
                inner = np.maximum.accumulate(np.where(self.count[: room - size + 1] > 0, self.index[: room - size + 1], 0))
                found += [(size, *pair) for pair in self._pairs(room - size, inner, 1)]
                self.count[size] += 1
                if sum(found[-1]) == room:
                    break
        found = [self._topped_up(filling, room, fit) for filling in found]
        return sorted(set(found), key=lambda x: (-sum(x), len(x)))[:top]

    def _topped_up(self, filling: tuple[int, ...], room: int, fit: np.ndarray) -> tuple[int, ...]:
        """Add the largest pieces that still fit: a filling dominates its parts."""
        left = room - sum(filling)
        while left > 0 and (size := int(fit[left])) > 0:
            while size and self.count[size] <= filling.count(size):
                size = int(fit[size - 1])
            if not size:
                break
            filling += (size,)
            left -= size
        return tuple(sorted(filling, reverse=True))


def bin_completion(sizes: np.ndarray, capacity: int, top: int = 4, extra_steps: int = 2_000) -> list[list[int]]:
    """The bins, as lists of sizes, of the best packing found.

    The search ends when a packing meets the lower bound, when every branch is
    ruled out, or ``extra_steps`` bins after the first full descent. The bound on
    steps limits effort only: the result always holds every piece.
    """
    best = best_fit(sizes, capacity)
    least, total = fewest_bins(sizes, capacity), int(sizes.sum())
    search, path, steps = _Search(sizes, capacity), [], 0
    waste, left, limit = 0, len(sizes), len(sizes) + extra_steps
    options: list[list[tuple[int, ...]]] = []
    while len(best) > least and steps < limit:
        allowed = (len(best) - 1) * capacity - total
        if left and waste <= allowed:
            largest = int(np.flatnonzero(search.count)[-1])
            search.take((largest,))
            ways = [(largest, *x) for x in search.fillings(capacity - largest, top)]
            search.take((largest,), 1)
            options.append(ways[::-1])
            steps += 1
        else:
            if not left and len(path) < len(best):
                best = [list(x) for x in path]
            if not path:
                break
            undone = path.pop()
            search.take(undone, 1)
            waste, left = waste - (capacity - sum(undone)), left + len(undone)
        while options and not options[-1]:
            options.pop()
            if not path:
                return best
            undone = path.pop()
            search.take(undone, 1)
            waste, left = waste - (capacity - sum(undone)), left + len(undone)
        if not options:
            break
        chosen = options[-1].pop()
        search.take(chosen)
        path.append(chosen)
        waste, left = waste + capacity - sum(chosen), left - len(chosen)
    return best


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    The rows are dealt evenly into blocks of about ``block_pieces``, each packed
    by one task; a block wastes at most a part of one sequence more than packing
    all rows at once would. Pass a written table, and only light columns.
    """
    blocks = max(1, -(-pieces.count() // block_pieces))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        sizes = rows["length"].to_numpy(np.int64)
        order = np.argsort(sizes, kind="stable")
        ends = np.searchsorted(sizes[order], np.arange(capacity + 2)).tolist()
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        first = TaskContext.get().partitionId() << 33
        for number, filling in enumerate(bin_completion(sizes, capacity)):
            at = 0
            for size in filling:
                row = order[ends[size]]
                ends[size] += 1
                sequence[row], offset[row] = first + number, at
                at += size
        yield rows.assign(sequence_id=sequence, offset=offset)

    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return pieces.repartition(blocks).mapInPandas(pack, f"{columns}, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """One row per sequence: ``sequence_id`` and the ``ids`` of its pieces in a row."""
    keys = ["doc_id", "piece"]
    held = placed.select(*keys, "sequence_id", "offset").join(pieces.select(*keys, "ids"), keys)
    ordered = held.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids")))).alias("parts"))
    return ordered.select("sequence_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with the CRC-32 of its ids.

    Only documents longer than ``capacity`` are cut. Null and empty texts are the
    end id alone; repeated rows are packed as often as they occur; an empty table
    gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity)
    light = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return assign_sequences(light, capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all of ``documents`` by the word tokenizer in the folder that TOKENIZER_DIR names."""
    return pack_kept_documents(spark, table(spark, data_dir, "documents"), data_dir)


def pack_kept_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the given documents into sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
