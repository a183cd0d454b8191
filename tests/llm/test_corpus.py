"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from zonecast.llm import byte_bpe, language_id, neighbours, packing, quality_cotraining, quality_rules, simhash, token_pieces, toxicity, web_archive

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, body string"
WORDS = "the river ran past old mills and quiet farms where people kept bees wrote long letters walked slowly home".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls in every column but the id, empty and very long texts, repeated rows, and columns with clashing names."""
    texts = [None, "", "  \n\t ", "one", prose(1, 80), prose(1, 80), prose(2, 20_000), "x" * 5_000, "!!! ### 123", "a b c\na b c\na b c"]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else "s", i, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_counts_match_brute_force(spark, odd_docs):
    found = rows_of(quality_rules.quality_verdicts(odd_docs))
    for doc in odd_docs.collect():
        text = doc["text"] or ""
        words = [w for w in text.translate(str.maketrans("\t\n\x0b\x0c\r", "     ")).split(" ") if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip()]
        row = found[doc["doc_id"]]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(row[c] for c in quality_rules.COUNTS) == expected
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_shared_lines_deplete_documents_but_copies_do_not(spark):
    banner = prose(5, 60)
    shared = [(i, f"{banner}\n{prose(100 + i, 8)}", "site") for i in range(80)]
    copies = [(1000 + i, "\n".join(prose(900 + k, 30) for k in range(4)), "site") for i in range(80)]
    docs = spark.createDataFrame(shared + copies, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality_rules.quality_verdicts(docs, max_repeat_percent=100).filter("kept").collect()}
    assert kept == {i for i, _, _ in copies}


def test_several_shared_lines_are_all_removed(spark):
    banner = "\n".join(prose(50 + k, 40) for k in range(3))
    docs = spark.createDataFrame([(i, f"{banner}\n{prose(100 + i, 15)}", "site") for i in range(300)], "doc_id long, text string, source string")
    found = quality_rules.quality_verdicts(docs, max_repeat_percent=100).collect()
    assert len(found) == 300 and all(0 < r["left_share"] < 0.2 and not r["kept"] for r in found)


def test_shared_lines_are_removed_in_a_large_host_too(spark):
    banner = prose(5, 60)
    rows = [(i, f"{banner}\n{prose(100 + i, 8)}" if i < 60 else f"page {i}", "site") for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality_rules.quality_verdicts(docs, max_repeat_percent=100).filter("doc_id < 60 and left_share < 0.3 and not kept")
    assert found.count() == 60


def test_language_of_held_out_text_and_odd_rows(spark, odd_docs):
    other = "der fluss lief an alten muehlen und stillen hoefen vorbei wo leute bienen hielten".split()
    rows = [(i, " ".join(np.random.default_rng(i).choice(other if i % 2 else WORDS, 12)), "de" if i % 2 else "en") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_language_models(docs.filter("doc_id < 120"))
    guess = language_id.with_language(docs.filter("doc_id >= 120"), models)
    assert guess.filter("language.lang_pred = lang").count() == 80
    found = rows_of(language_id.with_language(odd_docs, models))
    assert [found[i]["language"]["lang_pred"] for i in (0, 1, 2, 8)] == ["und"] * 4 and found[4]["language"]["lang_pred"] == "en"
    assert language_id.fit_language_models(docs.limit(0)) is None


def test_fingerprint_bits_and_linked_groups(spark, odd_docs):
    for row in simhash.fingerprints(odd_docs, 4).join(odd_docs, "doc_id").collect():
        words = (row["text"] or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert row["fp"] % 2**64 == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    random = np.random.default_rng(0)
    values = [int(x) for x in random.integers(-(2**63), 2**63 - 1, 60)]
    values += [v ^ sum(1 << int(b) for b in random.choice(63, random.integers(1, 7), replace=False)) for v in values * 3]
    values = sorted(set(values))
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 4}
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    for segments in (2, 3, 5):
        assert {tuple(r) for r in simhash.close_pairs(fps, 4, segments).collect()} == expected
    assert [simhash.cheapest_segments(n, 4) for n in (100, 10**6, 10**9)] == [5, 3, 2] and simhash.cheapest_segments(5, 0) == 1
    groups = rows_of(simhash.near_duplicates(odd_docs))
    assert groups[0]["component_id"] == groups[2]["component_id"] == 0 and groups[5]["component_id"] == 4


def test_different_texts_without_or_with_equal_ids_all_stay(spark):
    other = "seven green boats drifted under a broken bridge while children counted the slow grey clouds above them"
    rows = [(None, prose(1, 80)), (None, other), (None, "x y z"), (7, prose(3, 80)), (7, prose(4, 80)), (9, prose(1, 80)), (8, prose(1, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, simhash.keep_one_of_each_group(spark, docs, "").collect()), key=str)
    assert found == sorted([*rows[1:5], rows[6]], key=str)


def test_packing_is_whole_and_near_the_bound():
    for seed, (low, high, n) in enumerate([(1, 2048, 3000), (500, 800, 400), (1, 20, 50), (2048, 2049, 5)]):
        sizes = np.random.default_rng(seed).integers(low, high, n)
        bins = packing.bin_completion(sizes, 2048)
        assert sorted(x for b in bins for x in b) == sorted(sizes.tolist()) and max(map(sum, bins)) <= 2048
        assert packing.fewest_bins(sizes, 2048) <= len(bins) <= len(packing.best_fit(sizes, 2048))


def test_pieces_are_the_tokenizers_ids_and_sequences_have_no_gaps(spark, odd_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, ids = Tokenizer.from_file(file), {}
    pieces = token_pieces.token_pieces(odd_docs.dropDuplicates(["doc_id"]), file, 2048).cache()
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r["start"] == len(ids.setdefault(r["doc_id"], []))
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    for r in odd_docs.collect():
        assert ids[r["doc_id"]] == [*whole.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    placed = packing.assign_sequences(pieces.drop("ids"))
    packed = {r["sequence_id"]: r["ids"] for r in packing.packed_sequences(pieces, placed).collect()}
    assert sum(map(len, packed.values())) == 4 * sum(map(len, ids.values()))
    for r in placed.join(pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"]).collect():
        assert packed[r["sequence_id"]][4 * r["offset"] :].startswith(r["ids"])


def test_byte_pairs_match_the_library_and_decode_back(spark, odd_docs):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    more = spark.createDataFrame([(99, "Hello  world's\n\n \x1c# a\x85\xa0b été 12½ 日本 ")], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    found = byte_bpe.encode(docs, file).withColumn("bytes", byte_bpe.decode(F.col("ids"), file)).collect()
    assert len(found) == docs.count()
    for r in found:
        assert np.frombuffer(r["ids"], "<i4").tolist() == library.encode_ordinary(texts[r["doc_id"]])
        assert bytes(r["bytes"]).decode() == texts[r["doc_id"]]


def test_common_matches_are_folded_once_for_all_tasks():
    ranks = {bytes([b]): b for b in range(256)} | {b" a": 256}
    splitter = byte_bpe._Splitter(ranks, [" a", "b"])
    joiner = byte_bpe._Joiner(np.array([1, 1]), np.array([256, 98]))
    anew, codes, fresh = splitter.split("b a a c")
    assert not anew and [x.tolist() for x in fresh] == [[32, 99]]
    for _ in range(2):
        joiner.learn(np.array([2]), fresh[0])
        assert np.frombuffer(joiner.joined(codes), "<i4").tolist() == [98, 256, 256, 32, 99]
        joiner.clear()


def test_byte_pairs_without_common_matches(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    ids = {r["doc_id"]: bytes(r["ids"]) for r in byte_bpe.encode(docs, file).collect()}
    assert ids == {1: np.array([byte_bpe.read_ranks(file)[b"a"]], "<i4").tobytes(), 2: b""}
    assert byte_bpe.encode(docs.limit(0), file).count() == 0


def test_digests_are_made_in_small_batches(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    sizes, written = {}, byte_bpe.written
    monkeypatch.setattr(byte_bpe, "written", lambda df, name, batch_rows=None, **k: sizes.update({name: batch_rows}) or written(df, name, batch_rows, **k))
    found = byte_bpe.encoded_documents(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert sizes == {"byte-pair-ids": 500, "byte-pair-digests": 500}
    assert [r["decoded_sha256"] for r in found] == [hashlib.sha256(x).hexdigest() for x in (b"a b", b"")]


def test_neighbours_recall_ties_and_invalid_vectors(spark):
    random = np.random.default_rng(1)
    points = (random.normal(0, 1, (20, 16))[random.integers(0, 20, 4000)] + random.normal(0, 0.3, (4000, 16))).tolist()
    points[7] = points[3]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    docs = spark.createDataFrame(list(enumerate(points + bad)), "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(docs, docs.filter("vec_id % 50 = 0 or vec_id in (3, 4001, 4004)"), rows_per_part=400).collect()
    matrix, hits = np.array(points), 0
    for query in {r["query_id"] for r in found}:
        distance = np.sqrt(((matrix - matrix[query]) ** 2).sum(1))
        distance[query] = np.inf
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(distance[v] == s for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * len(found) and len(found) == 810
    assert min((r["rank"], r["vec_id"]) for r in found if r["query_id"] == 3) == (1, 7)
    assert neighbours.nearest_neighbours(docs.limit(0), docs.limit(0)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "line\r\n\r\né" * 200
    rows = [(1, "http://a", big), (2, None, big), (3, "u\r\nX-Bad: 1", big), (4, "c", None), (5, "d", ""), (6, "e", "short"), (7, "e", "short")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    found = rows_of(web_archive.read_archives(spark, str(tmp_path / "warc")), "page_id")
    assert [(found[i]["record_type"], found[i]["refers_to"]) for i in (1, 2, 3, 6, 7)] == [("revisit", 3)] * 2 + [("response", None)] * 3
    assert all(bytes(found[i]["payload"]) == (html or "").encode() for i, _, html in rows[2:])


def test_bundle_finds_records_by_identifier():
    bundle, payloads = web_archive.Bundle(), {i: bytes([65 + i % 26]) * 3000 * (i % 7) for i in range(300)}
    for page, payload in [*payloads.items(), (5, b"again"), (None, b"no id")]:
        name = web_archive.record_id(page)
        bundle.add(name, web_archive.warc_record(name, "2025-01-01T00:00:00Z", None, payload, "", None))
    reader = web_archive.BundleReader(bundle.finish())

    def held(page):
        return [web_archive.read_record(r) for r in reader.records(web_archive.record_id(page))]

    assert len(bundle.frames) > 3 and [p for _, p in held(250)] == [payloads[250]] and held(250)[0][0]["WARC-Record-ID"] == "<urn:page:250>"
    assert [p for _, p in held(5)] == [payloads[5], b"again"] and [p for _, p in held(None)] == [b"no id"] and held(300) == []


def test_toxicity_and_quality_on_held_out_rows(spark, odd_docs):
    # The insult and the noise marks are made up for the test.
    rows = [(i, prose(i, 30) + (" you glorp" if i % 5 == 0 else ""), "en", "s", int(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int")
    model = toxicity.fit_toxicity(docs.filter("doc_id < 1000"))
    scored = docs.filter("doc_id >= 1000").withColumn("score", toxicity.toxicity(docs, model))
    assert scored.filter((F.col("score") >= 0.3) == (F.col("toxic") == 1)).count() >= 490
    assert odd_docs.select(toxicity.toxicity(odd_docs, model).alias("s")).filter("s between 0 and 1").count() == 11
    noisy = docs.withColumn("text", F.when(F.col("toxic") == 1, F.regexp_replace("text", " ", "### ")).otherwise(F.col("text")))
    labels = noisy.filter("doc_id < 400").select("doc_id", (1 - F.col("toxic")).alias("quality"))
    judge = quality_cotraining.fit_quality(noisy, labels)
    good = quality_cotraining.quality_scores(noisy, judge).join(noisy, "doc_id").filter("(score >= 0.5) = (toxic = 0)")
    assert good.count() >= 1450 and quality_cotraining.quality_scores(odd_docs, judge).count() == 11


def test_digest_of_ids(spark):
    df = spark.createDataFrame([(bytearray(np.array([5, 70], "<i4").tobytes()),), (bytearray(),)], "ids binary")
    found = [tuple(r["d"]) for r in df.select(byte_bpe.id_digest(F.col("ids")).alias("d")).collect()]
    assert found == [(2, hashlib.sha256(b"5 70").hexdigest()), (0, hashlib.sha256(b"").hexdigest())]
