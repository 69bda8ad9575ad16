"""Ledger and delivery reports over the detail tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import tariff
from ledgerflow.functions.periods import lookback_bound, lookback_text, ntz, parse_as_of
from ledgerflow.operators import ledger as L
from ledgerflow.operators import reports as R
from ledgerflow.sources.tables import read_table


def _facts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "dds_deliveries"), read_table(spark, tables_dir, "dds_couriers")


def courier_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy-compatible ledger: month-number totals, all-time payouts."""
    d, c = _facts(spark, tables_dir)
    return L.courier_ledger(d, c, L.COMPAT)


def courier_ledger_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger as the business rule states it: every measure per courier and month."""
    d, c = _facts(spark, tables_dir)
    return L.courier_ledger(d, c, L.MONTHLY)


def monthly_courier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_courier_totals(read_table(spark, tables_dir, "dds_deliveries"))


def distinct_courier_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.distinct_courier_months(d, c)


def previous_month_settlement(spark: SparkSession, tables_dir: str,
                              as_of: dt.datetime | str | None = None) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.previous_month_settlement(d, c, parse_as_of(as_of))


def courier_rating_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.courier_rating_tiers(d, c)


def tier_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.tier_distribution(d, c)


def window_month_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.month_number_windows(d, c).select(
        "order_id", F.col("settlement_month").cast("int"), "month_orders_count")


def window_month_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    w = R.month_number_windows(d, c)
    return w.select(
        "order_id", F.col("settlement_month").cast("int"), "month_total_sum",
        tariff.processing_fee(F.col("month_total_sum")).cast("decimal(27,4)").alias("month_fee"),
    )


def window_courier_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.courier_windows(d, c).select(
        "order_id", "courier_id", "courier_orders", "courier_rate_sum", "courier_rating")


def window_courier_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.courier_windows(d, c).select("order_id", "courier_id", "courier_total_sum")


def window_courier_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.courier_windows(d, c).select("order_id", "courier_id", "courier_tips_sum")


def courier_annual_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.courier_annual_statement(R.monthly_ledger_detail(d, c))


def courier_cumulative_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.courier_cumulative_reward(L.courier_ledger(d, c, L.MONTHLY))


def monthly_settlement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.monthly_settlement_summary(L.courier_ledger(d, c, L.MONTHLY))


def monthly_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.monthly_tier_transitions(R.monthly_ledger_detail(d, c))


def top_couriers_by_reward(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.top_couriers_by_reward(L.courier_ledger(d, c, L.MONTHLY), k)


def delivery_time_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.delivery_time_stats(read_table(spark, tables_dir, "dds_deliveries"))


def delivery_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.delivery_time_quantiles(read_table(spark, tables_dir, "dds_deliveries"))


def approx_active_couriers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_active_couriers_by_month(read_table(spark, tables_dir, "dds_deliveries"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_order_value_quantiles(read_table(spark, tables_dir, "dds_deliveries"))


def ledger_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    return R.ledger_reconciliation(d, c, read_table(spark, tables_dir, "dm_courier_ledger"))


def ledger_stored_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, c = _facts(spark, tables_dir)
    fresh = L.courier_ledger(d, c, L.MONTHLY)
    return R.ledger_stored_diff(fresh, read_table(spark, tables_dir, "dm_courier_ledger"))


def lookback_scan(spark: SparkSession, tables_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Deliveries the seven-day extract lookback asks for; the bound reaches the scan."""
    when = parse_as_of(as_of)
    d = read_table(spark, tables_dir, "dds_deliveries")
    return d.filter(F.col("order_ts") >= ntz(lookback_bound(when))) \
        .withColumn("bound_text", F.lit(lookback_text(when)))


def tariff_impact(spark: SparkSession, tables_dir: str,
                  new_factors: tuple[str, ...] = ("0.90", "0.92", "0.93", "0.95")) -> DataFrame:
    """What each settlement month would have cost under other payout factors, by rating tier.

    ``new_factors`` has one factor per tier, lowest ratings first; the default
    turns the tariff around, so that better ratings earn more.
    """
    d, c = _facts(spark, tables_dir)
    months = L.known_courier_months(d, c)
    rating = tariff.rounded_rating(F.col("rate_sum"), F.col("orders_count"))
    other = [(bound, Decimal(factor)) for (bound, _), factor in zip(tariff.PAYOUT_TIERS, new_factors, strict=True)]
    payout = lambda tiers: tariff.money(tariff.courier_payout(F.col("orders_total_sum"), tariff.payout_factor(rating, tiers)))
    total = lambda column: F.sum(column).cast(tariff.TOTAL_TYPE).alias(column)
    return months.select(
        F.col("settlement_year").cast("int"), F.col("settlement_month").cast("int"),
        tariff.tier_number(tariff.payout_factor(rating)).alias("tier"), "orders_total_sum",
        payout(tariff.PAYOUT_TIERS).alias("current_payout"), payout(other).alias("new_payout"),
    ).groupBy("settlement_year", "settlement_month", "tier").agg(
        F.count("*").alias("couriers"), total("orders_total_sum"), total("current_payout"), total("new_payout"),
    ).withColumn("difference", (F.col("new_payout") - F.col("current_payout")).cast(tariff.TOTAL_TYPE))
