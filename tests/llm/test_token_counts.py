"""Counted tokens against those that the tokenizer itself makes."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st

from zonecast.llm.token_counts import merged_length, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made up for the test: letters whose lower case depends on the place, special tokens, odd white space.
TEXTS = [
    None, "", "  \n", "ΑΣ Σ ΣΑΣ", "<|endoftext|>", "a<|startoftext|>b <|ENDOFTEXT|>", "İstanbul ǅ KELVIN K", "é ño É",
    "日本語 テスト1234", "\x1c\x1d a\x85b　c", "'S don't I'LL", "x" * 3000, "ﬁ½ ", "a\x00b", "👩‍👩‍👧 ok!!!???", "same", "same",
]


def test_counts_equal_the_tokenizer(spark, small_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    supplied = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    texts = TEXTS + [r.text for r in supplied]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    rows = {r.doc_id: r for r in token_counts(docs, FILE, limit=700).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_tokens, rows[i].n_bytes, rows[i].over_limit) == (n, len((text or "").encode()), n > 700), text


def test_no_documents(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), FILE).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=30), st.permutations(range(7)))
def test_merging_equals_repeated_scans(symbols, order):
    """Merges of made-up symbols, against scanning for the lowest rank again after every merge."""
    pairs = [(0, 1, 3), (1, 0, 4), (3, 3, 5), (0, 0, 6), (4, 1, 7), (6, 6, 8), (3, 0, 9)]
    merges = [pairs[i] for i in order]
    ranks = {(a, b): rank for rank, (a, b, _) in enumerate(merges)}
    left = list(symbols)
    while found := [(ranks[p], i) for i, p in enumerate(zip(left, left[1:])) if p in ranks]:
        rank, at = min(found)
        left[at : at + 2] = [merges[rank][2]]
    assert merged_length(symbols, ranks, merges) == len(left)
