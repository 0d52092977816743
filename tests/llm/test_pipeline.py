"""Every stage of the corpus pipeline on rows made up for the tests: odd texts, clashing columns, no rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from funnelkit.llm.near_duplicates import near_duplicate_classes
from test_operators import sentence

CLASHING = ["score", "target", "size", "spans", "removed_words", "taken", "source_size", "_id", "_size", "_words"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = sentence(1, 60)
    texts = [sentence(10 + i, 80) for i in range(30)] + [f"{sentence(50, 40)}\n{passage}", f"{passage}\n{sentence(51, 40)}", passage, sentence(10, 80), None, "", " "]
    texts += [sentence(60 + i, 80).replace(" ", " blockhead ", 9) for i in range(20)]
    rows = [(i, t, "en", "ab"[i % 2], None if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in CLASHING}).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i >= 37)) for i in range(len(texts)) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_every_column_of_the_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert set(columns) <= set(docs.columns)
        rows = docs.collect()
        assert all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in CLASHING)
        kept.append({r["doc_id"] for r in rows})
    # Rude texts go first, then a text that is only a repeated passage, then the copy of the first text, emptied or not.
    assert kept[0] == set(range(37)) and 32 not in kept[1] and {34, 35, 36} <= kept[1] and 33 not in kept[2]
    assert len(docs.columns) > len(columns)


def test_stages_accept_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0


def test_a_tiny_corpus_is_not_mixed_away(spark):
    docs = spark.createDataFrame([(1, "only a few words", "s")], "doc_id long, text string, source string")
    assert [r["text"] for r in corpus_pipeline.mix(spark, docs, "").collect()] == ["only a few words"]


def test_similarities_below_the_bands_are_refused(spark):
    with pytest.raises(ValueError):
        near_duplicate_classes(spark.createDataFrame([(1, "a")], "doc_id long, text string"), 0.5)
