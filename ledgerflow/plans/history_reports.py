"""Histories, change reports and exports over stored and staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import history as H
from ledgerflow.operators import loads as LD
from ledgerflow.operators import pack as PK
from ledgerflow.functions.periods import micros_between
from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.schemas import DELIVERY_VALUE_COLUMNS
from ledgerflow.sources.tables import read_table

LOOKBACK_DAYS = 7


def _winners_and_valid(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    known = Q.known_courier_ids(read_table(spark, tables_dir, "dds_couriers"),
                                read_table(spark, tables_dir, "stg_couriers"))
    checked = Q.checked_deliveries(read_table(spark, tables_dir, "stg_deliveries"), known)
    valid = checked.filter(F.size("reasons") == 0).select(
        "staging_id", "update_ts", "array_pos", "order_id", *DELIVERY_VALUE_COLUMNS)
    return LD.delivery_winners(checked), valid


def delivery_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, valid = _winners_and_valid(spark, tables_dir)
    stored = read_table(spark, tables_dir, "dds_deliveries")
    return H.version_history(stored, valid, "order_id", DELIVERY_VALUE_COLUMNS)


def courier_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = Q.valid_dimension_records(S.flatten_couriers(read_table(spark, tables_dir, "stg_couriers")))
    stored = read_table(spark, tables_dir, "dds_couriers")
    h = H.version_history(stored, valid, "_id", ("name",))
    return h.select("_id", "version", "name", "valid_from", "valid_to", "is_current")


def delivery_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners, _ = _winners_and_valid(spark, tables_dir)
    return H.delivery_change_log(read_table(spark, tables_dir, "dds_deliveries"), winners)


def settlement_month_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners, _ = _winners_and_valid(spark, tables_dir)
    return H.settlement_month_moves(read_table(spark, tables_dir, "dds_deliveries"), winners)


def late_data_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    winners, _ = _winners_and_valid(spark, tables_dir)
    return H.restated_courier_months(read_table(spark, tables_dir, "dds_deliveries"), winners)


def late_corrections(spark: SparkSession, tables_dir: str, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Valid staged records for orders older than the lookback when they were staged."""
    _, valid = _winners_and_valid(spark, tables_dir)
    late = valid.filter(F.col("update_ts").isNotNull()
                        & (F.col("order_ts") < F.col("update_ts") - F.expr(f"INTERVAL {int(lookback_days)} DAYS")))
    stored = LD.stored_rows_for(read_table(spark, tables_dir, "dds_deliveries"), late, "order_id")
    small = fits_broadcast(stored, LD.BATCH_BROADCAST_ROWS)
    pairs = late.alias("n").join(maybe_broadcast(stored, small).alias("o"), "order_id", "left")
    micros = micros_between(F.col("n.order_ts"), F.col("n.update_ts"))
    changes = F.when(F.col("o.order_id").isNull(), F.lit(None).cast("boolean")).otherwise(
        H._any_differs("o", "n", DELIVERY_VALUE_COLUMNS))
    return pairs.select(
        F.col("n.staging_id").alias("staging_id"), F.col("n.array_pos").alias("array_pos"), "order_id",
        F.col("n.order_ts").alias("order_ts"), F.col("n.update_ts").alias("update_ts"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("lag_days"),
        changes.alias("changes_stored"),
    )


def deliveries_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PK.delivery_records(read_table(spark, tables_dir, "dds_deliveries"))


def envelope_pack(spark: SparkSession, tables_dir: str, chunk: int = 50) -> DataFrame:
    return PK.pack_dimension(read_table(spark, tables_dir, "dds_couriers"), chunk)


def sorted_page(spark: SparkSession, tables_dir: str, page_offset: int = 0, page_limit: int = 50) -> DataFrame:
    return PK.sorted_page(read_table(spark, tables_dir, "dds_couriers"), page_offset, page_limit)



def snapshot_fold_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery table totals after each staging run, applied in load order."""
    from ledgerflow.operators.folding import fold_runs

    return fold_runs(read_table(spark, tables_dir, "dds_deliveries"), read_table(spark, tables_dir, "dds_couriers"),
                     read_table(spark, tables_dir, "stg_couriers"), read_table(spark, tables_dir, "stg_deliveries"))
