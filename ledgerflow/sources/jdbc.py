"""Reading and writing warehouse tables through a JDBC connection.

Reads are split into ``num_partitions`` range queries on a numeric column
(normally the surrogate ``id``) so executors fetch in parallel; writes use
batched inserts from every partition.  Credentials come from the caller's
options and are never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import TABLE_DDL


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     num_partitions: int, options: dict[str, str] | None = None) -> DataFrame:
    """A table read as ``num_partitions`` parallel range queries on ``column``."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(num_partitions)))
    if table in TABLE_DDL:
        reader = reader.option("customSchema", TABLE_DDL[table])
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_batched(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
                  max_connections: int | None = None, options: dict[str, str] | None = None) -> None:
    """Insert rows in batches; ``max_connections`` caps concurrent writers by coalescing."""
    out = df.coalesce(max_connections) if max_connections else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
