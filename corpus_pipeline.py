"""Turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept.  All but the last return the columns of ``documents``; extra
columns of the input go along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.decontamination import leaked_questions
from ledgerflow.llm.packing import packed_documents
from ledgerflow.llm.personal_data import mask_personal_data
from ledgerflow.llm.quality_model import judge_quality
from ledgerflow.llm.simhash_dedup import near_duplicates
from ledgerflow.llm.storage import materialise
from ledgerflow.llm.tokens import tokenizer_path
from ledgerflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that read unlike the trusted ones of their language."""
    return judge_quality(docs, read_table(spark, tables_dir, "labels")).where("kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by id and text together, so different texts under one
    id, or under none, are judged each on its own.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    # Should two rows ever share a hash, both stay.
    kept = near_duplicates(keyed, id_col="_row").select(F.col("component_id").alias("_row")).distinct()
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question; other texts under the same id stay."""
    row = F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), F.xxhash64("text").cast("string"))
    keyed = docs.withColumn("_row", row)
    leaks = leaked_questions(keyed, read_table(spark, tables_dir, "benchmark"), id_col="_row").select(F.col("doc_id").alias("_row"))
    return keyed.join(leaks.distinct(), "_row", "left_anti").select(*docs.columns)


def mask_identities(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count the characters anew."""
    masked = mask_personal_data(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place all documents in sequences of 2048 tokens."""
    return packed_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_identities),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each one's result written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name)
    return docs
