"""Stages of the corpus pipeline on made-up rows: what they must drop and what they must keep."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

PROSE = ("the river ran past old mills while farmers carried grain to market and children watched boats drift slowly "
         "under wooden bridges before evening bells called everyone home for supper")
OTHER = "a surgeon explained how careful stitches help deep wounds close without leaving wide scars on young skin"
DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, extra int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "en", "web", None if text is None else len(text), n) for n, (i, text) in enumerate(rows)], DDL)


def kept(frame):
    return sorted((row.doc_id or 0, row.text or "") for row in frame.collect())


def test_duplicates_go_by_text_and_not_by_id(spark):
    docs = documents(spark, [(1, PROSE), (5, PROSE), (5, OTHER), (None, PROSE), (None, OTHER[::-1]), (7, None), (8, None), (9, OTHER.upper())])
    found = pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    texts = [text.lower() for _, text in kept(found)]
    assert sorted(texts) == sorted(["", PROSE, OTHER, OTHER[::-1]])


def test_leaks_go_by_text_and_not_by_id(spark, tmp_path):
    spark.createDataFrame([(1, OTHER)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, PROSE + ". " + OTHER), (1, PROSE), (None, OTHER), (None, PROSE), (3, None), (3, "")])
    found = pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept(found) == [(0, PROSE), (1, PROSE), (3, ""), (3, "")]


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_stages_take_an_empty_table(spark, sf0001, stage):
    assert stage(spark, documents(spark, []), sf0001).isEmpty()


def test_all_documents_that_stay_are_packed_whole(spark, sf0001):
    docs = pipeline.read_table(spark, sf0001, "documents")
    for name, stage in pipeline.STAGES[:-1]:
        docs, before = stage(spark, docs, sf0001), docs
        assert docs.columns == before.columns and docs.join(before, "doc_id", "left_anti").isEmpty()
    pieces = pipeline.pack_sequences(spark, docs, sf0001).groupBy("doc_id").agg(F.sum("length").alias("ids"), F.max("doc_tokens").alias("all"))
    assert pieces.count() == docs.count() > 0 and pieces.where("ids != all").isEmpty()
