"""Checking the constraints of the stored tables, which Parquet does not enforce."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.sources.tables import read_table

WIDTH = 255
# The unique keys of each table and the condition its values must not meet.
TABLES = {
    "dds_couriers": ([["_id"]], None),
    "dds_restaurants": ([["_id"]], None),
    "dds_deliveries": ([["id"], ["order_id"]], "sum < 0"),
    "dm_courier_ledger": ([["id"], ["courier_id", "settlement_year", "settlement_month"]], "settlement_month NOT BETWEEN 1 AND 12"),
}


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _repeated(table: DataFrame, keys: list[list[str]]) -> DataFrame:
    """``rows_checked`` and ``violations``: all rows, and those that share a key with another row, each counted once.

    Keys that occur more than once are found by counting; only their rows are
    looked at again.
    """
    marks = []
    for i, key in enumerate(keys):
        again = table.dropna(subset=key).groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias(f"_again{i}"))
        table = table.join(maybe_broadcast(again, fits_broadcast(again)), key, "left")
        marks.append(F.coalesce(f"_again{i}", F.lit(False)))
    return table.agg(F.count("*").alias("rows_checked"), F.count_if(_any(marks)).alias("violations"))


def _orphans(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """The same two counts for deliveries whose courier is not in the dimension."""
    known = couriers.select(F.col("_id").alias("courier_id")).distinct().withColumn("known", F.lit(True))
    joined = deliveries.select("courier_id").join(maybe_broadcast(known, fits_broadcast(known)), "courier_id", "left")
    missing = F.col("courier_id").isNotNull() & F.col("known").isNull()
    return joined.agg(F.count("*").alias("rows_checked"), F.count_if(missing).alias("violations"))


def warehouse_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows of each stored table break each rule of the schema; rules that hold have a row too."""
    found = []
    for name, (keys, bad_range) in TABLES.items():
        table = read_table(spark, tables_dir, name)
        texts = [field.name for field in table.schema if field.dataType.simpleString() == "string"]
        rules = {
            "not_null": _any([F.col(c).isNull() for c in table.columns]),
            "too_long": _any([F.coalesce(F.char_length(F.rtrim(c)) > WIDTH, F.lit(False)) for c in texts]),
        }
        if bad_range:
            rules["range"] = F.expr(bad_range)
        counts = table.agg(F.count("*").alias("rows_checked"), *(F.count_if(rule).alias(rule_name) for rule_name, rule in rules.items()))
        listed = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules)))
        found.append(counts.select(F.lit(name).alias("table_name"), listed.alias("r"), "rows_checked").select(
            "table_name", "r.rule", "rows_checked", "r.violations"))
        extra = {"unique": _repeated(table.select(*{c for key in keys for c in key}), keys)}
        if name == "dds_deliveries":
            extra["foreign_key"] = _orphans(table, read_table(spark, tables_dir, "dds_couriers"))
        for rule, result in extra.items():
            found.append(result.select(F.lit(name).alias("table_name"), F.lit(rule).alias("rule"), "rows_checked", "violations"))
    return reduce(DataFrame.unionByName, found)
