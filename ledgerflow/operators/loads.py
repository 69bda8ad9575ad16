"""Loading staged feeds into the detail tables.

Each load flattens, types and validates the staged records, keeps the
newest valid version per key and upserts it.  Rejected records are
returned with their reasons so callers can quarantine them or fail.
The batch of winners is checkpointed once: it is sized, joined and
anti-joined, and its lineage (JSON parsing of every envelope) is cut.

Deliveries are stored in one folder per order month.  A load reads whole,
writes and checks only the months that its batch takes orders from or puts
them in; the files of all other months stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.operators.merge import BATCH_BROADCAST_ROWS, assign_ids, max_id, upsert
from ledgerflow.operators.versions import newest_per_key, version_key
from ledgerflow.schemas import DELIVERY_VALUE_COLUMNS
from ledgerflow.session import checkpoint_root
from ledgerflow.warehouse import PART, VERSION, Rule, Warehouse

ORDER_MONTH = "year(order_ts) * 100 + month(order_ts)"
# Spark's name for the folder of rows without a month.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
# Months in more files than this on average are put together into few by the next load.
MOST_FILES = 32


@dataclass
class Batch:
    """The newest valid version per key, with the hidden version column, and what was rejected."""
    winners: DataFrame
    rejects: DataFrame


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dimension_batch(staged: DataFrame) -> Batch:
    """Names to load into a dimension."""
    records = S.flatten(staged, ("_id", "name"))
    winners = newest_per_key(Q.valid_dimension_records(records), "_id")
    bad = S.bad_envelopes(staged).select(
        F.col("id").alias("staging_id"), F.lit(None).cast("int").alias("array_pos"),
        F.lit(None).cast("string").alias("_id"), F.lit(Q.BAD_ENVELOPE).alias("reason"))
    return Batch(_materialise(winners.select("_id", "name", version_key().alias(VERSION))),
                 Q.dimension_rejects(records).unionByName(bad))


def merged_dimension(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """``stored``, which has the version column, with newer names and new keys."""
    return upsert(stored, winners, "_id", ("name",), fits_broadcast(winners, BATCH_BROADCAST_ROWS), version_col=VERSION)


def delivery_winners(checked: DataFrame) -> DataFrame:
    """Newest valid typed version per order, with provenance."""
    valid = checked.filter(F.size("reasons") == 0).select(
        "staging_id", "update_ts", "array_pos", "order_id", *DELIVERY_VALUE_COLUMNS)
    return newest_per_key(valid, "order_id")


def checked_once(staged: DataFrame, known_couriers: DataFrame | None) -> DataFrame:
    """Staged deliveries with typed values and ``reasons``, parsed and checked once for the winners and the rejects."""
    checked = Q.checked_deliveries(staged, known_couriers)
    return _materialise(checked.select("staging_id", "update_ts", "array_pos", "order_id", *DELIVERY_VALUE_COLUMNS, "reasons"))


def delivery_batch(staged: DataFrame, known_couriers: DataFrame | None) -> Batch:
    """Deliveries to load.

    ``known_couriers`` (one ``courier_id`` column) should be the courier
    dimension as the same run's courier load leaves it.
    """
    checked = checked_once(staged, known_couriers)
    winners = delivery_winners(checked).select("order_id", *DELIVERY_VALUE_COLUMNS, version_key().alias(VERSION))
    return Batch(_materialise(winners), Q.delivery_quarantine(staged, checked))


def merged_deliveries(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """``stored``, which has the version column, with newer versions and new orders."""
    small = fits_broadcast(winners, BATCH_BROADCAST_ROWS)
    return upsert(stored, winners, "order_id", DELIVERY_VALUE_COLUMNS, small, id_col="id", version_col=VERSION)


def _placed(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """``winners`` newer than what is stored, with the ``id`` and ``old_month`` of the row they replace (null: a new order)."""
    month = F.coalesce(F.expr(ORDER_MONTH).cast("string"), F.lit(NO_MONTH))
    before = stored_rows_for(
        stored.select("order_id", "id", month.alias("old_month"), F.col(VERSION).alias("old")), winners, "order_id")
    newer = F.col("old").isNull() | (F.col(VERSION) > F.col("old"))
    return _materialise(winners.join(before, "order_id", "left").where(newer).drop("old"))


def _with_replaced(stored: DataFrame, placed: DataFrame) -> DataFrame:
    """``stored`` with the flag ``replaced``, told by ids alone, so that the stored table is not shuffled.

    Ids are unique and grow with time.  So 64 of them share one row, and even a
    batch of millions of recent orders makes a small table.
    """
    word, bit = lambda: F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    one = F.expr("shiftleft(1L, int(id & 63))")
    bits = placed.where("id is not null").groupBy(word().alias("_word")).agg(F.bit_or(one).alias("_bits"))
    marked = stored.withColumn("_word", word()).join(maybe_broadcast(bits, fits_broadcast(bits)), "_word", "left")
    return marked.withColumn("replaced", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def _changed(stored: DataFrame, placed: DataFrame) -> DataFrame:
    """``values`` and ``before`` (null: a new order) of each order that a load replaces or adds."""
    values = F.struct(*DELIVERY_VALUE_COLUMNS)
    old = _with_replaced(stored, placed).where("replaced").select("id", values.alias("before"))
    return placed.select("id", values.alias("values")).join(old, "id", "left").drop("id")


def publish_deliveries(wh: Warehouse, winners: DataFrame, rules: list[Rule] = (),
                       checks: dict[str, Callable[[DataFrame], int]] | None = None,
                       before_publish: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Upsert ``winners`` into ``dds_deliveries``, writing only the order months they touch.

    A table not stored by month yet is written and checked whole, once.  Only
    keys and versions of stored rows are shuffled; rows that stay go from their
    month's old files to its new ones.  ``before_publish`` gets ``values`` and
    ``before`` of the orders that change, while the stored rows are still the old ones.
    """
    table, unique_keys = "dds_deliveries", [["order_id"], ["id"]]
    stored = wh.read_versioned(table)
    by_month = [f for f in wh.folders(table) if f"/{PART}=" in f]
    if not by_month:
        wh.check(table, stored, unique_keys=unique_keys)
    last_id = max_id(stored)
    # Overlapping feeds repeat most orders; what is stored already touches no month.
    placed = _placed(stored, winners)
    if before_publish is not None:
        before_publish(_changed(stored, placed))
    carried, in_place = [], False
    if by_month:
        months = placed.select(F.expr(ORDER_MONTH).cast("string")).union(
            placed.select("old_month").where("old_month is not null")).distinct()
        # One value per calendar month reaches the driver.
        touched = tuple(f"/{PART}={month}" for month, in months.collect())
        if not touched:
            return wh.read(table)
        carried = [f for f in by_month if not f.endswith(touched)]
        stored = wh.read_versioned(table, [f for f in by_month if f.endswith(touched)])
        in_place = len(stored.inputFiles()) <= MOST_FILES * len(touched)
    ids = assign_ids(placed.where("id is null").select("order_id"), "order_id", last_id, "new_id")
    changed = placed.join(ids, "order_id", "left").withColumn("id", F.coalesce("id", "new_id")).select(*stored.columns)
    kept = _with_replaced(stored, placed).where(~F.col("replaced")).drop("replaced").select(*stored.columns)

    keys = placed.select("order_id")
    keys = maybe_broadcast(keys, fits_broadcast(keys))
    # Other rows were checked when they were first written, and new ids lie above all of theirs.
    of_batch = cache(lambda written: _materialise(written.select("order_id", "id").join(keys, "order_id", "left_semi")))

    def repeated(key: str) -> Callable[[DataFrame], int]:
        return lambda written: of_batch(written).groupBy(key).count().where("count > 1").count()

    checks = {**(checks or {}), "unique:order_id": repeated("order_id"), "unique:id": repeated("id")}
    return wh.publish(table, changed if in_place else kept.unionByName(changed), rules, checks=checks,
                      part=F.expr(ORDER_MONTH), carried=carried, in_place=kept if in_place else None)


def stored_rows_for(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key appears in ``keys``.

    When the key set passes the size check it is broadcast and the stored
    table is filtered where it lies; otherwise a shuffled semi join is used.
    """
    k = keys.select(key).distinct()
    return stored.join(maybe_broadcast(k, fits_broadcast(k)), key, "left_semi")
