"""Closing a settlement month: what each courier is still due, corrections of earlier months included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import ntz, parse_as_of, previous_month
from ledgerflow.operators import ledger as L
from ledgerflow.operators.joins import fits_broadcast, maybe_broadcast
from ledgerflow.operators.ledger_merge import ledger_rules, merge_ledger
from ledgerflow.operators.merge import max_id
from ledgerflow.plans.warehouse_jobs import run_load_deliveries, run_load_dimension, seeded_warehouse
from ledgerflow.schemas import LEDGER_KEY
from ledgerflow.warehouse import Warehouse


def amounts_due(earned: DataFrame, paid: DataFrame, year: int, month: int) -> DataFrame:
    """Rewards earned less those paid, per courier: for the given month, for all others, and together."""
    rewards = earned.select(*LEDGER_KEY, F.col("courier_reward_sum").alias("amount")).unionByName(
        paid.select(*LEDGER_KEY, (-F.col("courier_reward_sum")).alias("amount")))
    in_period = (F.col("settlement_year") == year) & (F.col("settlement_month") == month)
    money = lambda amount: F.sum(amount).cast("decimal(24,2)")
    return rewards.groupBy("courier_id").agg(
        money(F.when(in_period, F.col("amount")).otherwise(0)).alias("month_due"),
        money(F.when(in_period, 0).otherwise(F.col("amount"))).alias("corrections_due"),
        money("amount").alias("total_due"))


def run_monthly_payout(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Load what is staged, list the payouts for the month before ``as_of``'s, and book them in the ledger.

    The list, ``courier_payouts``, is published before the ledger changes: a
    run that stops in between finds the same amounts again.  Once both are
    published, a further run over the same staged rows finds nothing due.
    Ledger rows of later months stay as they are.
    """
    run_load_dimension(wh, "dds_couriers", "stg_couriers")
    run_load_deliveries(wh)
    year, month = previous_month(as_of)
    end = ntz(dt.datetime(as_of.year, as_of.month, 1))
    couriers, stored = wh.read("dds_couriers"), wh.read("dm_courier_ledger")
    earned = L.courier_ledger(wh.read("dds_deliveries").where(F.col("order_ts") < end), couriers, L.MONTHLY)
    earned = earned.checkpoint(eager=True)
    settled = F.col("settlement_year") * 12 + F.col("settlement_month") <= year * 12 + month
    paid, later = stored.where(settled), stored.where(~settled)
    names = couriers.select(F.col("_id").alias("courier_id"), F.col("name").alias("courier_name"))
    due = amounts_due(earned, paid, year, month).join(maybe_broadcast(names, fits_broadcast(names)), "courier_id", "left")
    payouts = wh.publish("courier_payouts", due.select(
        "courier_id", "courier_name", "month_due", "corrections_due", "total_due"), unique_keys=[["courier_id"]])
    booked = merge_ledger(paid, earned, L.MONTHLY, id_floor=max_id(stored))
    wh.publish("dm_courier_ledger", booked.unionByName(later), rules=ledger_rules(), unique_keys=[list(LEDGER_KEY), ["id"]])
    return payouts


def monthly_payout_run(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    return run_monthly_payout(seeded_warehouse(spark, tables_dir, "payout"), parse_as_of(as_of))
