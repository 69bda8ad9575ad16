"""Landing the given staged tables as several files, then running the library's stream jobs.

The given tables hold each staging table as one Parquet file, while a file
stream follows a folder of arriving files.  These functions copy the staged
rows into a fresh warehouse's landing folders, split by load minute into
several files, and read them one file per micro-batch, so every stream runs
over the whole staged input in more than one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import parse_as_of, to_minute
from ledgerflow.plans.warehouse_jobs import seeded_warehouse
from ledgerflow.session import scratch_location
from ledgerflow.sources.tables import read_table
from ledgerflow.warehouse import Warehouse

FILES = 4


def _land(spark: SparkSession, wh: Warehouse, tables_dir: str, table: str, by: str) -> str:
    rows = read_table(spark, tables_dir, table)
    split = rows.repartition(FILES, to_minute(F.col(by)))
    wh.land(table, split)
    return wh.landing_path(table)


def _prepared(spark: SparkSession, tables_dir: str, purpose: str) -> tuple[Warehouse, str, str, str]:
    wh = seeded_warehouse(spark, tables_dir, purpose)
    couriers = _land(spark, wh, tables_dir, "stg_couriers", "update_ts")
    deliveries = _land(spark, wh, tables_dir, "stg_deliveries", "update_ts")
    return wh, couriers, deliveries, scratch_location(spark, purpose + "-checkpoint")
