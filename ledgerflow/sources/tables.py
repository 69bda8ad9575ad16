"""Reading warehouse tables stored as Parquet, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import ALL_DDL


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, so nothing is inferred."""
    reader = spark.read
    if name in ALL_DDL:
        reader = reader.schema(ALL_DDL[name])
    return reader.parquet(table_path(tables_dir, name))
