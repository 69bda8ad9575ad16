"""Writing and reading intermediate tables and binary files on shared storage."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from ledgerflow.session import scratch_location


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the cluster's checkpoint folder and read it back.

    This cuts the lineage: lost executors cost only the tasks they ran, and
    several later steps can use the rows without computing them again.
    """
    path = scratch_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_shared(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it, for use in tasks."""
    return fs.FileSystem.from_uri(uri)
