"""The document pipeline on the odd tables, stage by stage."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bimarts.llm.text import stored


@pytest.fixture(scope="module")
def folder():
    return f"{os.environ['TEST_DATA_DIR']}/odd"


def test_every_stage_keeps_the_columns_and_takes_effect(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == given.columns
    assert given.count() > sizes[0] > sizes[1] == sizes[2] > sizes[3] == sizes[4] > 0
    assert docs.filter("element_at(ids, -1) = 2").count() == sizes[4]


def test_stages_take_repeated_unnamed_and_missing_rows(spark, folder):
    given = spark.read.parquet(f"{folder}/documents.parquet")
    few = given.filter("text is not null").limit(3)
    odd = few.union(few).union(few.withColumn("doc_id", F.lit(None).cast("long"))).union(given.limit(1).withColumn("text", F.lit(None).cast("string")))
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, odd, folder).count() >= 1
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, given.limit(0), folder).count() == 0


def test_columns_named_like_those_of_a_stage_keep_their_values(spark, folder):
    names = ["row_key", "p_top", "expected_grade", "n_words", "n_removed", "a.b", "_others"]
    given = spark.read.parquet(f"{folder}/documents.parquet").filter("doc_id < 40").select("doc_id", "text", *[F.lit(n).alias(n) for n in names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, given, folder)
        assert got.columns == given.columns
        assert {tuple(r[2:]) for r in got.collect()} == {tuple(names)}


def test_rows_with_repeated_or_missing_ids_are_judged_by_their_texts(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").filter("length(text) > 100").first().text
    texts = ["one fine day the miller left his house for good", "prices of copper fell again in the second quarter"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[1]), (None, texts[0]), (None, item), (None, "rain is expected all over the north")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = stored(corpus_pipeline.keep_one_copy(spark, docs, folder), "stage")
    assert sorted(map(tuple, single.collect()), key=str) == sorted([rows[0], rows[1], rows[5], rows[6]], key=str)
    clean = corpus_pipeline.drop_leaks(spark, single, folder)
    assert {r.text for r in clean.collect()} == {*texts, rows[6][1]}
