"""Version histories and change reports between stored and staged data.

Only keys that the staged batch touches can change, so the stored side is
looked up for the batch's keys (a broadcast semi join when the key set
passes its size check) instead of joining two whole fact tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import tariff
from ledgerflow.functions.periods import settlement_month, settlement_year
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.operators.loads import stored_rows_for
from ledgerflow.operators.merge import BATCH_BROADCAST_ROWS
from ledgerflow.schemas import DELIVERY_VALUE_COLUMNS
from ledgerflow.session import checkpoint_root


def _any_differs(left: str, right: str, cols) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in cols])


def version_history(stored: DataFrame, staged_valid: DataFrame, key: str, value_cols: tuple[str, ...]) -> DataFrame:
    """Distinct consecutive versions per key: the stored row, then staged records in version order.

    ``staged_valid`` carries provenance (update_ts, staging_id, array_pos).
    Stored keys the batch never touches keep a single stored version and
    skip the window; the window only sees touched keys, each bounded by the
    number of snapshots that carried it.
    """
    touched_keys = staged_valid.select(key).distinct()
    small = fits_broadcast(touched_keys, BATCH_BROADCAST_ROWS)
    tk = maybe_broadcast(touched_keys, small)
    untouched = stored.join(tk, key, "left_anti").select(
        key, F.lit(1).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"), *value_cols)
    order = [F.lit(0).alias("kind"), F.lit(False).alias("has_ts"), F.lit(None).cast("timestamp_ntz").alias("ts"),
             F.lit(None).cast("bigint").alias("sid"), F.lit(None).cast("int").alias("pos")]
    before = stored.join(tk, key, "left_semi").select(key, *order, *value_cols)
    staged = staged_valid.select(
        key, F.lit(1).alias("kind"), F.col("update_ts").isNotNull().alias("has_ts"), F.col("update_ts").alias("ts"),
        F.col("staging_id").cast("bigint").alias("sid"), F.col("array_pos").cast("int").alias("pos"), *value_cols)
    seq = before.unionByName(staged)
    w = Window.partitionBy(key).orderBy("kind", "has_ts", "ts", "sid", "pos")
    values = F.struct(*value_cols)
    seq = seq.withColumn("_prev", F.lag(values).over(w))
    starts = seq.filter(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(values)).drop("_prev")
    wv = Window.partitionBy(key).orderBy("kind", "has_ts", "ts", "sid", "pos")
    starts = starts.withColumn("valid_from", F.when(F.col("kind") == 1, F.col("ts")))
    starts = starts.withColumn("version", F.row_number().over(wv).cast("int"))
    nxt = F.lead("valid_from").over(wv)
    last = F.lead("version").over(wv).isNull()
    touched = starts.select(key, "version", "valid_from", nxt.alias("valid_to"), last.alias("is_current"), *value_cols)
    return untouched.unionByName(touched)


def change_pairs(stored: DataFrame, winners: DataFrame, key: str = "order_id") -> DataFrame:
    """Batch winners next to the stored row they would replace (``o.*`` old, ``n.*`` new)."""
    old = stored_rows_for(stored, winners, key)
    return winners.alias("n").join(old.alias("o"), key, "inner")


def delivery_change_log(stored: DataFrame, winners: DataFrame) -> DataFrame:
    pairs = change_pairs(stored, winners)
    names = F.concat_ws(",", *[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c))
                               for c in DELIVERY_VALUE_COLUMNS])
    out = pairs.filter(_any_differs("o", "n", DELIVERY_VALUE_COLUMNS)).select(
        "order_id", names.alias("changed_fields"),
        *[F.col(f"{side}.{c}").alias(f"{'old' if side == 'o' else 'new'}_{c}")
          for c in ("order_ts", "courier_id", "rate", "sum", "tip_sum") for side in ("o", "n")],
    )
    return out


def settlement_month_moves(stored: DataFrame, winners: DataFrame) -> DataFrame:
    pairs = change_pairs(stored, winners)
    moved = (F.year("o.order_ts") != F.year("n.order_ts")) | (F.month("o.order_ts") != F.month("n.order_ts"))
    return pairs.filter(moved).select(
        "order_id", F.col("o.courier_id").alias("old_courier_id"), F.col("n.courier_id").alias("new_courier_id"),
        F.year("o.order_ts").alias("old_year"), F.month("o.order_ts").alias("old_month"),
        F.year("n.order_ts").alias("new_year"), F.month("n.order_ts").alias("new_month"),
        F.col("n.sum").alias("sum"),
    )


def restated_courier_months(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Courier-month totals before and after applying the winners, where they differ.

    Old totals are read for the touched courier-months only; new totals are
    old totals minus replaced rows plus their replacements.
    """
    pairs = winners.alias("n").join(stored_rows_for(stored, winners, "order_id").alias("o"), "order_id", "left")
    pairs = pairs.filter(F.col("o.order_id").isNull() | _any_differs("o", "n", DELIVERY_VALUE_COLUMNS))
    keys = ["courier_id", "settlement_year", "settlement_month"]

    def contrib(side: str, sign: int) -> DataFrame:
        rows = pairs.filter(F.col(f"{side}.order_id").isNotNull()) if side == "o" else pairs
        return rows.select(
            F.col(f"{side}.courier_id").alias("courier_id"),
            settlement_year(F.col(f"{side}.order_ts")).alias("settlement_year"),
            settlement_month(F.col(f"{side}.order_ts")).alias("settlement_month"),
            F.lit(sign).alias("d_count"),
            (F.col(f"{side}.sum") * F.lit(sign)).alias("d_sum"),
            (F.col(f"{side}.tip_sum") * F.lit(sign)).alias("d_tips"),
        )

    delta = contrib("n", 1).unionByName(contrib("o", -1)).groupBy(*keys).agg(
        F.sum("d_count").alias("d_count"), F.sum("d_sum").alias("d_sum"), F.sum("d_tips").alias("d_tips"))
    checkpoint_root(delta.sparkSession)
    delta = delta.checkpoint(eager=True)
    small = fits_broadcast(delta, BATCH_BROADCAST_ROWS)
    facts = stored.select(
        "courier_id", settlement_year(F.col("order_ts")).alias("settlement_year"),
        settlement_month(F.col("order_ts")).alias("settlement_month"), "sum", "tip_sum")
    old = facts.join(maybe_broadcast(delta.select(*keys), small), keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("old_orders_count"),
        F.sum("sum").cast(tariff.TOTAL_TYPE).alias("old_orders_total_sum"),
        F.sum("tip_sum").cast(tariff.TOTAL_TYPE).alias("old_tips_sum"))
    j = delta.join(old, keys, "left")
    zero = F.lit(0).cast(tariff.TOTAL_TYPE)
    out = j.select(
        *keys,
        F.coalesce("old_orders_count", F.lit(0)).cast("bigint").alias("old_orders_count"),
        (F.coalesce("old_orders_count", F.lit(0)) + F.col("d_count")).cast("bigint").alias("new_orders_count"),
        F.coalesce("old_orders_total_sum", zero).alias("old_orders_total_sum"),
        (F.coalesce("old_orders_total_sum", zero) + F.col("d_sum")).cast(tariff.TOTAL_TYPE).alias("new_orders_total_sum"),
        F.coalesce("old_tips_sum", zero).alias("old_tips_sum"),
        (F.coalesce("old_tips_sum", zero) + F.col("d_tips")).cast(tariff.TOTAL_TYPE).alias("new_tips_sum"),
    )
    return out.filter(
        (F.col("old_orders_count") != F.col("new_orders_count"))
        | (F.col("old_orders_total_sum") != F.col("new_orders_total_sum"))
        | (F.col("old_tips_sum") != F.col("new_tips_sum")))
