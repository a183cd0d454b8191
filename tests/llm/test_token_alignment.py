"""Aligned tokens against a plain alignment of whole texts."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np

from zonecast.llm.token_alignment import common_groups, merge_path, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: odd white space, special tokens as text, marks that one tokenizer changes.
TEXTS = [
    None, "", " ", "a", "The cat  sat\n\n on the mat. ", "The cat sat on the mat.", "a\r\nb\r\n\r\n  c();\r", "tab\there \r end\r",
    "x <|endoftext|> </s><s> y", "▁kept apart", "naïve café 日本語 テスト 👩‍👧", "ﬁ ½ é \x00 \x1c\x85 z", "=" * 3000, "ab" * 900,
    "The cat sat on the mat.", "　wide　space", "unbelievable antidisestablishmentarianism 12345678",
]


def plain(rows):
    """The same figures from whole texts, with sets and loops."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from zonecast.llm.token_alignment import ByteLevelTokens

    a_bytes = ByteLevelTokens(FILES[0]).pieces
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    found, docs = {}, Counter()
    for name, text in rows:
        found[name] = groups = []
        if not text:
            continue
        whole = (" " + text).encode()
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        pieces = [second.id_to_piece(x) for x in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(x) else p.replace("▁", " ").encode() for x, p in zip(b, pieces)]
        if b"".join(a_bytes[x] for x in a) != whole or b"".join(b_bytes) != whole:
            continue
        ends_a, ends_b = list(accumulate(len(a_bytes[x]) for x in a)), list(accumulate(map(len, b_bytes)))
        i = j = 0
        for end in sorted(set(ends_a) & set(ends_b)):
            next_i, next_j = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
            groups.append((a[i:next_i], b[j:next_j]))
            i, j = next_i, next_j
        docs.update({(x, y) for xs, ys in groups for x in xs for y in ys})
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    out = {}
    for name, groups in found.items():
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        out[name] = (
            sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(docs[x] == most[x[0]] for x in links), sum(docs[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )
    return out


def test_merge_pieces_need_nothing_from_each_other():
    generator = np.random.default_rng(3)
    for size in (0, 1, 5, 300):
        a = np.cumsum(generator.integers(1, 4, size))
        b = np.unique(np.append(np.cumsum(generator.integers(1, 5, size)), a[-1:]))
        b = b[b <= a[-1]] if size else b[:0]
        whole = common_groups(a, b, 10**6)
        for piece in (1, 2, 7):
            starts = merge_path(a, b, piece)
            assert (np.diff(starts[0] + starts[1])[:-1] == piece).all()
            for found, expected in zip(common_groups(a, b, piece), whole):
                assert found.tolist() == expected.tolist()
        shared = sorted(set(a) & set(b))
        assert whole[0].tolist() == [sum(x < e for x in shared) for e in a]


def test_alignment_equals_plain_alignment(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, chunk string").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment(docs, *FILES).collect()}
    assert found == plain(rows)


def test_alignment_of_the_supplied_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    found = {r[0]: tuple(r)[1:] for r in token_alignment(docs, *FILES).collect()}
    assert found == plain([tuple(r) for r in docs.collect()])


def test_no_documents(spark):
    assert token_alignment(spark.createDataFrame([], "doc_id long, text string"), *FILES).collect() == []
