"""Dividing records into shards of near-equal size by sampled splitters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.sources.tables import read_table

SHARDS = 24
SAMPLE_ROWS = 50_000
RANGES = 512  # a power of two
SEED = 7


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted splitters are at most ``key``, found by halving."""
    size = 1 << len(splitters).bit_length()
    padded = F.array(*(F.lit(s).cast("bigint") for s in splitters), *[F.lit(None).cast("bigint")] * (size - len(splitters)))
    steps = F.array(*(F.lit(size >> i) for i in range(1, size.bit_length())))
    reached = lambda at, step: F.coalesce(F.element_at(padded, at + step) <= key, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(reached(at, step), at + step).otherwise(at))


def size_splitters(records: DataFrame, total: int) -> list[int]:
    """Boundaries of ``key`` that cut ``records`` into ranges of about equal size.

    Rows are drawn with a chance in proportion to their size, about
    ``SAMPLE_ROWS`` of them at any scale, and the boundaries are quantiles of
    that sample.
    """
    drawn = records.where(F.rand(SEED) * total < F.col("size") * SAMPLE_ROWS)
    shares = [i / RANGES for i in range(1, RANGES)]
    found = drawn.agg(F.percentile_approx("key", shares, 10 * RANGES)).first()[0]
    return sorted(set(found or []))


def assign_shards(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard) to ``doc_id``, ``size`` and ``key``.

    Records are ordered by ranges of ``key`` and cut where the running size
    passes equal shares, so a shard's size is off by no more than one record.
    Records with equal keys lie together, except in ranges with over twice
    the usual bytes or rows: those are subdivided by a hash of the id, so that
    neither a key with many records nor a mass of tiny ones fills a task.
    Sizes must be positive.  Other columns go along.
    """
    total, rows = records.agg(F.sum("size"), F.count("*")).first()
    if not rows:
        return records.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})
    ranged = records.withColumn("_range", _range_of(F.col("key"), size_splitters(records, total)))
    share = F.greatest(F.sum("size") / F.lit(total), F.count("*") / F.lit(rows)) * RANGES
    fill = ranged.groupBy("_range").agg(F.ceil(share / 2).alias("_parts"))
    ranged = ranged.join(F.broadcast(fill), "_range").withColumn(
        "_part", F.pmod(F.xxhash64("doc_id"), F.col("_parts"))).drop("_parts")

    cell = ["_range", "_part"]
    cells = ranged.groupBy(*cell).agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    # At most a few thousand cells, whatever the number of records.
    ahead = Window.orderBy(*cell).rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(*cell, *(
        F.coalesce(F.sum(c).over(ahead), F.lit(0)).alias(f"{c}_ahead") for c in ("_bytes", "_rows")))
    inside = Window.partitionBy(*cell).orderBy("key", "doc_id")
    before = F.col("_bytes_ahead") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    middle = (2 * before + F.col("size")) * shards / (2 * F.lit(total))
    placed = materialise(
        ranged.join(F.broadcast(cells), cell)
        .withColumn("shard", F.least(F.floor(middle), F.lit(shards - 1)).cast("int"))
        .withColumn("_row", F.col("_rows_ahead") + F.row_number().over(inside) - 1)
        .select(*records.columns, "shard", "_row"), "shards")
    first = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *records.columns, "shard", (F.col("_row") - F.col("_first")).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    A document's size is its text's UTF-8 bytes plus 8.  A null text counts as
    empty; equal texts stay together as far as equal shard sizes allow.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    return assign_shards(materialise(records, "record-sizes"), shards).drop("key")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
