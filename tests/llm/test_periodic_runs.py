"""Periodic runs against a search that compares all words at all distances."""

import random

import numpy as np

from zonecast.llm import periodic_runs as module
from zonecast.llm.periodic_runs import find_runs, periodic_runs, transform


def plain_runs(words):
    """Every stretch of at least four periods that no smaller period explains."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                end = at + period
                explained = any(s <= start and s + n >= end for s, n, _ in found)
                if end - start >= max(6, 4 * period) and not explained:
                    found.append((start, end - start, period))
                start = at + 1
    return sorted(found)


def made_up_words(generator):
    kinds, size = generator.choice([1, 2, 3, 50]), generator.choice([0, 1, 5, 6, 7, 40, 200, 400])
    words = [generator.randrange(kinds) for _ in range(size)]
    if size > 10 and generator.random() < 0.7:
        a = generator.randrange(size)
        period = 1 + (size - a) // (3 + generator.randrange(8))
        words = [words[i if i < a else a + (i - a) % period] for i in range(size)]
    return words


def test_runs_equal_a_plain_search():
    generator = random.Random(5)
    for _ in range(200):
        texts = [made_up_words(generator) for _ in range(generator.randrange(6))]
        assert find_runs([np.array(t, int) for t in texts]) == [plain_runs(t) for t in texts]


def test_blocks_smaller_than_the_distance(monkeypatch):
    monkeypatch.setattr(module, "LARGEST_BLOCK", 8)
    generator = random.Random(6)
    texts = [made_up_words(generator) for _ in range(60)]
    assert find_runs([np.array(t, int) for t in texts]) == [plain_runs(t) for t in texts]


def test_transforms_are_exact():
    generator = np.random.default_rng(2)
    for size in (2, 128, 256, 32768):
        x = module._reduced(generator.integers(0, module.PRIME, (2, size)).astype(float))
        assert (transform(transform(x), inverse=True) == module._reduced(x * size)).all()


def test_rows(spark):
    # Made up for the test: nothing, too short a run, a run in the middle, other columns, repeated ids.
    texts = [None, "", " \n", "a a a a a", "x a a a a a a y", "so it goes " * 4 + "so on", "one\ttwo\x0bthree\x0cfour"]
    docs = spark.createDataFrame([(i % 4, t, i) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    rows = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    assert rows == sorted(
        [
            (0, 0, [], ""), (1, 0, [], ""), (2, 0, [], ""), (3, 5, [], "a a a a a"), (0, 8, [(1, 6, 1)], "x a y"),
            (1, 14, [(0, 13, 3)], "so it goes on"), (2, 4, [], "one two three four"),
        ],
        key=str,
    )
    assert periodic_runs(docs.limit(0)).collect() == []
