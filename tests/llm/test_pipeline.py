"""The corpus pipeline and its stages on documents with missing and repeated ids and without labels."""

import numpy as np
import pytest

import corpus_pipeline
from zonecast.llm.language_id import keep_known_languages
from zonecast.llm.quality_cotraining import fit_quality, quality_scores
from zonecast.llm.quality_rules import keep_good_documents

WORDS = {
    "en": "the river ran past old mills and quiet farms where people kept bees wrote long letters walked slowly home".split(),
    "de": "der fluss lief an alten mühlen vorbei wo leute bienen hielten und lange briefe schrieben bevor sie heim gingen".split(),
}
FIELDS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, lang="en", n=90):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the test: good texts without an id or with the id of a bad one, and bad texts likewise."""
    rows = [(i, prose(i, "de" if i % 2 else "en"), "de" if i % 2 else "en", "s", 1) for i in range(40)]
    rows += [(None, prose(100), "en", "s", 1), (None, prose(101), None, None, None), (None, "too short", "en", "s", 1)]
    rows += [(7, "too short as well", "en", "s", 1), (7, None, None, None, None), (8, "", "en", "s", 1)]
    return spark.createDataFrame(rows, FIELDS)


def kept(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in df.collect())


def test_rules_judge_each_text_by_itself(spark, docs):
    good = docs.where("length(text) > 100")
    found = keep_good_documents(spark, docs, "")
    assert found.columns == docs.columns and kept(found) == kept(good)


def test_languages_without_labels_keep_texts_with_letters(spark, docs):
    bare = docs.withColumn("lang", docs["lang"].substr(1, 0)).replace("", None, ["lang"])
    more = spark.createDataFrame([(1, "12 34 !", None, "s", 1)], FIELDS)
    assert kept(keep_known_languages(spark, bare.unionAll(more), "")) == kept(docs.where("text rlike '[a-z]'"))
    assert kept(keep_known_languages(spark, docs.where("length(text) > 100"), "")) == kept(docs.where("length(text) > 100"))


def test_whole_pipeline(spark, docs, tmp_path):
    copies = spark.createDataFrame([(500, prose(3, "de"), "de", "t", 1), (None, prose(100), "en", "t", 1)], FIELDS)
    docs.unionAll(copies).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # The copies go with the texts that they repeat; ids of the others stay as they are.
    ids = sorted(r.doc_id for r in found if r.doc_id is not None)
    assert ids == list(range(40)) and sum(r.doc_id is None for r in found) == 2
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for (s, at, n), (t, after, _) in zip(places, places[1:]):
        assert after == (at + n if s == t else 0)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("labelled", [0, 40])
def test_quality_with_no_or_only_labelled_documents(spark, docs, labelled):
    known = docs.where("doc_id is not null and length(text) > 100")
    labels = spark.createDataFrame([(i, i % 2) for i in range(labelled)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(known, fit_quality(known, labels)).collect()}
    if labelled:
        assert min(s for i, s in scores.items() if i % 2) > max(s for i, s in scores.items() if not i % 2)
    else:
        assert set(scores.values()) == {0.5}
