"""Ordering record versions across overlapping snapshots.

A version is ordered by ``update_ts`` (NULL oldest), then the staging row
id, then the array position, so the newest version of a key is unique and
does not depend on how staging rows were split or ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_key(update_ts: str = "update_ts", staging_id: str = "staging_id", array_pos: str = "array_pos") -> Column:
    """A comparable struct: larger means newer."""
    return F.struct(
        F.col(update_ts).isNotNull().alias("has_ts"),
        F.col(update_ts).alias("ts"),
        F.col(staging_id).alias("sid"),
        F.col(array_pos).alias("pos"),
    )


def newest_per_key(records: DataFrame, key: str) -> DataFrame:
    """Keep the newest version of each non-null key.

    A grouped ``max_by`` combines partially before the shuffle, so a key
    repeated in many snapshots costs one row per task, not one per copy.
    Applying it to its own output changes nothing.
    """
    cols = records.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), version_key())
    return (
        records.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner.alias("_w"))
        .select(*[F.col("_w")[c].alias(c) for c in cols])
    )
