"""The courier payout ledger and its building blocks.

Plan shape, chosen for a fact table far larger than memory with one
courier holding a large share of rows:

1. Aggregate deliveries per (courier, year, month).  Spark combines map-side,
   so a hot courier becomes one partial row per task and month instead of a
   skewed partition.  This is the only fact-sized aggregation.
2. Join the aggregate (not the facts) to the courier dimension.
3. Month-number totals roll step 2 up to at most 12 rows and are broadcast.
4. All-time courier totals come from a window over step 2, which holds one
   row per active month of a courier.

Two modes are offered.  ``compat`` reproduces the legacy ledger's arithmetic, so
stored history stays comparable: month totals span every courier and year, and the payout is the courier's
all-time value repeated on each of their months.  ``monthly`` computes every
measure per courier, year and month, as the business rule describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import tariff
from ledgerflow.functions.periods import settlement_month, settlement_year
from ledgerflow.operators.joins import DIMENSION_BROADCAST_ROWS, fits_broadcast, maybe_broadcast
from ledgerflow.session import checkpoint_root

COMPAT = "compat"
MONTHLY = "monthly"
MODES = (COMPAT, MONTHLY)


def courier_month_totals(deliveries: DataFrame) -> DataFrame:
    """Per (courier, settlement year, month): count, order value, rating sum, tips."""
    return (
        deliveries
        .select(
            "courier_id",
            settlement_year(F.col("order_ts")).alias("settlement_year"),
            settlement_month(F.col("order_ts")).alias("settlement_month"),
            "sum", "tip_sum", "rate",
        )
        .groupBy("courier_id", "settlement_year", "settlement_month")
        .agg(
            F.count(F.lit(1)).alias("orders_count"),
            F.sum("sum").alias("orders_total_sum"),
            F.sum("tip_sum").alias("tips_sum"),
            F.sum(F.col("rate").cast("bigint")).alias("rate_sum"),
        )
    )


def order_measures(state: str, sign: int = 1) -> list[Column]:
    """What the delivery in the struct ``state`` adds to :func:`courier_month_totals`, or with -1 takes out."""
    of = lambda field: F.col(f"{state}.{field}")
    return [
        of("courier_id").alias("courier_id"), settlement_year(of("order_ts")).alias("settlement_year"),
        settlement_month(of("order_ts")).alias("settlement_month"), F.lit(sign).cast("bigint").alias("orders_count"),
        (of("sum") * sign).alias("orders_total_sum"), (of("tip_sum") * sign).alias("tips_sum"),
        (of("rate").cast("bigint") * sign).alias("rate_sum")]


def known_courier_months(
    deliveries: DataFrame, couriers: DataFrame, broadcast_rows: int = DIMENSION_BROADCAST_ROWS
) -> DataFrame:
    """Courier-month totals of deliveries whose courier is in the dimension, with the name.

    Deliveries with an unknown courier drop out here, as in an inner join of
    the facts; joining after the aggregation moves far fewer rows.
    """
    dim = couriers.select(F.col("_id").alias("courier_id"), F.col("name").alias("courier_name"))
    totals = courier_month_totals(deliveries)
    return totals.join(maybe_broadcast(dim, fits_broadcast(dim, broadcast_rows)), "courier_id", "inner")


def _with_rating(df: DataFrame, rate_sum: str, count: str, out: str = "rating") -> DataFrame:
    return df.withColumn(out, tariff.rounded_rating(F.col(rate_sum), F.col(count)))


def _ledger_columns(
    courier_id: Column, courier_name: Column, year: Column, month: Column,
    orders_count: Column, orders_total: Column, rating: Column,
    payout_base: Column, tips: Column,
) -> list[Column]:
    factor = tariff.payout_factor(rating)
    payout = tariff.courier_payout(payout_base, factor)
    return [
        courier_id.alias("courier_id"),
        courier_name.alias("courier_name"),
        year.cast("int").alias("settlement_year"),
        month.cast("int").alias("settlement_month"),
        orders_count.cast("int").alias("orders_count"),
        tariff.money(orders_total).alias("orders_total_sum"),
        tariff.money(rating).alias("rate_avg"),
        tariff.money(tariff.processing_fee(orders_total)).alias("order_processing_fee"),
        tariff.money(payout).alias("courier_order_sum"),
        tariff.money(tips).alias("courier_tips_sum"),
        tariff.money(tariff.courier_reward(payout, tips)).alias("courier_reward_sum"),
    ]


def monthly_ledger_from_totals(cm: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Monthly-mode ledger rows from known courier-month totals.

    ``keep`` names extra columns to carry along, such as ``rate_sum`` or the
    three-place ``rating`` that chose the tier.
    """
    cm = _with_rating(cm, "rate_sum", "orders_count")
    return cm.select(*_ledger_columns(
        F.col("courier_id"), F.col("courier_name"), F.col("settlement_year"), F.col("settlement_month"),
        F.col("orders_count"), F.col("orders_total_sum"), F.col("rating"),
        F.col("orders_total_sum"), F.col("tips_sum"),
    ), *[F.col(k) for k in keep])


def compat_ledger_from_totals(cm: DataFrame) -> DataFrame:
    """Compat-mode ledger rows from known courier-month totals.

    Month-number totals and courier totals both derive from ``cm``.  The two
    branches prune different columns, so Spark would scan the facts twice;
    ``cm`` (one row per active courier-month) is materialised once instead.
    """
    checkpoint_root(cm.sparkSession)
    cm = cm.checkpoint(eager=True)
    month_totals = (
        cm.groupBy("settlement_month")
        .agg(
            F.sum("orders_count").alias("month_orders_count"),
            F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("month_total_sum"),
        )
    )
    by_courier = Window.partitionBy("courier_id")
    with_courier = cm.select(
        "courier_id", "courier_name", "settlement_year", "settlement_month",
        F.sum("orders_count").over(by_courier).alias("courier_orders"),
        F.sum("rate_sum").over(by_courier).alias("courier_rate_sum"),
        F.sum("orders_total_sum").over(by_courier).cast(tariff.TOTAL_TYPE).alias("courier_total_sum"),
        F.sum("tips_sum").over(by_courier).cast(tariff.TOTAL_TYPE).alias("courier_tips_sum"),
    )
    # At most twelve month numbers exist, so this broadcast has a fixed bound.
    joined = with_courier.join(F.broadcast(month_totals), "settlement_month", "inner")
    return compat_rows(joined)


def compat_rows(courier_months: DataFrame) -> DataFrame:
    """Compat-mode ledger rows from courier-months with the totals of their courier and month number."""
    rated = _with_rating(courier_months, "courier_rate_sum", "courier_orders")
    return rated.select(*_ledger_columns(
        F.col("courier_id"), F.col("courier_name"), F.col("settlement_year"), F.col("settlement_month"),
        F.col("month_orders_count"), F.col("month_total_sum"), F.col("rating"),
        F.col("courier_total_sum"), F.col("courier_tips_sum"),
    ))


def courier_ledger(
    deliveries: DataFrame, couriers: DataFrame, mode: str,
    broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
) -> DataFrame:
    """The payout ledger in ``compat`` or ``monthly`` mode.

    The mode is required: summing ``compat`` rows over months overpays,
    so the caller must choose knowingly.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    cm = known_courier_months(deliveries, couriers, broadcast_rows)
    if mode == COMPAT:
        return compat_ledger_from_totals(cm)
    return monthly_ledger_from_totals(cm)


def courier_ratings(deliveries: DataFrame, couriers: DataFrame,
                    broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Each known courier's all-time order count, rating sum, 3-place rating and factor."""
    cm = known_courier_months(deliveries, couriers, broadcast_rows)
    per_courier = cm.groupBy("courier_id", "courier_name").agg(
        F.sum("orders_count").alias("orders_count"),
        F.sum("rate_sum").alias("rate_sum"),
        F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("orders_total_sum"),
    )
    rated = _with_rating(per_courier, "rate_sum", "orders_count")
    return rated.withColumn("payout_factor", tariff.payout_factor(F.col("rating")))
