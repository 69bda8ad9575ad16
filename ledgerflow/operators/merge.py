"""Upserts and surrogate keys for Parquet tables, which have no MERGE.

``upsert`` never deletes: a stored row missing from the batch stays.  Values
are picked by a row-presence flag, never by ``coalesce``, so an incoming
value always wins, even when it is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import maybe_broadcast
from ledgerflow.operators.ordering import with_global_position

# Batches up to this many rows are broadcast, so the stored table is never shuffled.
# A delivery has up to four texts of at most 255 characters, so this bounds a broadcast
# at 400 MB; usual ones take a tenth of that.
BATCH_BROADCAST_ROWS = 200_000


def max_id(table: DataFrame, id_col: str = "id") -> int:
    """The largest stored id, 0 for an empty table (a single scalar to the driver)."""
    value = table.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(new_keys: DataFrame, key: str | list[str], start_after: int, id_col: str = "id") -> DataFrame:
    """Ids ``start_after + 1 ..`` in ascending binary order of the (unique) key.

    Uses a range sort plus per-partition offsets, not a global window.
    """
    keys = [key] if isinstance(key, str) else list(key)
    positioned = with_global_position(new_keys.select(*keys), [F.col(k).asc() for k in keys], "_pos")
    return positioned.select(*keys, (F.lit(start_after) + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_col))


def upsert(
    target: DataFrame, batch: DataFrame, key: str, update_cols: tuple[str, ...],
    batch_is_small: bool, id_col: str | None = None, version_col: str | None = None, id_floor: int | None = None,
) -> DataFrame:
    """Stored rows with matched values replaced, plus batch rows with new keys.

    With ``id_col``, matched rows keep their id and new rows get ids above
    ``id_floor`` (default: the largest in ``target``), ranked by key.  Columns come out in ``target`` order.
    ``batch_is_small`` must come from a size check: a small batch is
    broadcast and the stored table is read in place without a shuffle;
    otherwise both sides are shuffled on the key in one full outer join.

    With ``version_col`` (present on both sides), a stored row is replaced
    only by a strictly newer version, so replaying a batch changes nothing.
    """
    out_cols = target.columns
    if version_col is not None:
        update_cols = tuple(update_cols) + (version_col,)
    b = batch.select(key, *[F.col(c).alias("_b_" + c) for c in update_cols]).withColumn("_in_b", F.lit(True))
    take = F.coalesce(F.col("_in_b"), F.lit(False))
    if version_col is not None:
        take = take & (F.col(version_col).isNull() | (F.col("_b_" + version_col) > F.col(version_col)))
    pick = [
        F.when(take, F.col("_b_" + c)).otherwise(F.col(c)).alias(c) if c in update_cols else F.col(c)
        for c in out_cols
    ]
    if batch_is_small:
        updated = target.join(maybe_broadcast(b, True), key, "left").select(*pick)
        matched = target.select(key).join(F.broadcast(b.select(key)), key, "left_semi")
        fresh = b.join(F.broadcast(matched), key, "left_anti")
    else:
        t = target.withColumn("_in_t", F.lit(True))
        j = t.join(b, key, "full_outer")
        updated = j.filter(F.col("_in_t")).select(*pick)
        fresh = j.filter(F.col("_in_t").isNull()).select(key, *[F.col("_b_" + c) for c in update_cols], "_in_b")
    fresh = fresh.select(key, *[F.col("_b_" + c).alias(c) for c in update_cols])
    if id_col is not None:
        floor = max_id(target, id_col) if id_floor is None else id_floor
        ids = assign_ids(fresh.select(key), key, floor, id_col)
        fresh = fresh.join(ids, key, "inner")
    for c in out_cols:
        if c not in fresh.columns:
            fresh = fresh.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return updated.unionByName(fresh.select(*out_cols))
