"""Reports derived from the detail tables and the ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import tariff
from ledgerflow.functions.periods import (
    duration_minutes, ntz, previous_month, settlement_month, settlement_year,
)
from ledgerflow.operators import ledger as L
from ledgerflow.operators.joins import DIMENSION_BROADCAST_ROWS, fits_broadcast, maybe_broadcast


def known_deliveries(deliveries: DataFrame, couriers: DataFrame,
                     broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Deliveries whose courier exists in the dimension (a semi join)."""
    dim = couriers.select(F.col("_id").alias("courier_id"))
    return deliveries.join(maybe_broadcast(dim, fits_broadcast(dim, broadcast_rows)), "courier_id", "left_semi")


def monthly_courier_totals(deliveries: DataFrame) -> DataFrame:
    cm = L.courier_month_totals(deliveries)
    return cm.select(
        "courier_id", "settlement_year", "settlement_month",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("orders_total_sum"),
        F.col("tips_sum").cast(tariff.TOTAL_TYPE).alias("tips_sum"),
        F.col("rate_sum").cast("bigint").alias("rate_sum"),
        tariff.rounded_rating(F.col("rate_sum"), F.col("orders_count")).alias("rate_avg"),
    )


def distinct_courier_months(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    return L.known_courier_months(deliveries, couriers).select(
        "courier_id", "courier_name", "settlement_year", "settlement_month")


def previous_month_settlement(deliveries: DataFrame, couriers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The monthly ledger of the month before ``as_of``.

    A monthly-mode row depends only on its own month's deliveries, so the
    order-time range is filtered before aggregating and reaches the scan.
    """
    year, month = previous_month(as_of)
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month // 12), month % 12 + 1, 1)
    window = deliveries.filter((F.col("order_ts") >= ntz(start)) & (F.col("order_ts") < ntz(end)))
    return L.courier_ledger(window, couriers, L.MONTHLY)


def courier_rating_tiers(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    r = L.courier_ratings(deliveries, couriers)
    return r.select(
        "courier_id", "courier_name",
        F.col("orders_count").cast("bigint").alias("orders_count"),
        F.col("rate_sum").cast("bigint").alias("rate_sum"),
        "rating", "payout_factor",
    )


def tier_distribution(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Couriers per payout tier; every tier appears, empty ones with zeros."""
    spark = deliveries.sparkSession
    r = L.courier_ratings(deliveries, couriers)
    per_tier = r.groupBy(tariff.tier_number(F.col("payout_factor")).alias("tier")).agg(
        F.count(F.lit(1)).alias("couriers"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("orders_total_sum"),
    )
    tiers = spark.createDataFrame(
        [(i, f) for i, (_, f) in enumerate(tariff.PAYOUT_TIERS, start=1)],
        f"tier int, payout_factor {tariff.FACTOR_TYPE}",
    )
    return tiers.join(F.broadcast(per_tier), "tier", "left").select(
        "tier", "payout_factor",
        F.coalesce("couriers", F.lit(0)).cast("bigint").alias("couriers"),
        F.coalesce("orders_count", F.lit(0)).cast("bigint").alias("orders_count"),
        F.coalesce("orders_total_sum", F.lit(0)).cast(tariff.TOTAL_TYPE).alias("orders_total_sum"),
    )


def month_number_windows(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Each known delivery with its month number's count and order value over all couriers and years."""
    cm = L.known_courier_months(deliveries, couriers)
    months = cm.groupBy("settlement_month").agg(
        F.sum("orders_count").cast("bigint").alias("month_orders_count"),
        F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("month_total_sum"),
    )
    facts = known_deliveries(deliveries, couriers).select(
        "order_id", settlement_month(F.col("order_ts")).alias("settlement_month"))
    # Twelve month numbers at most: a fixed-size broadcast.
    return facts.join(F.broadcast(months), "settlement_month", "inner")


def courier_windows(deliveries: DataFrame, couriers: DataFrame,
                    broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Each known delivery with its courier's all-time count, rating sum, rating, value and tips.

    Courier totals are aggregated (combining map-side) and joined back, rather
    than computed by a window partitioned on the courier, which would put a
    hot courier's every delivery in one task.  The totals have at most one row
    per dimension row, so the dimension's checked size bounds the broadcast.
    """
    dim = couriers.select(F.col("_id").alias("courier_id"))
    small = fits_broadcast(dim, broadcast_rows)
    facts = deliveries.join(maybe_broadcast(dim, small), "courier_id", "left_semi")
    totals = (
        L.courier_month_totals(facts)
        .groupBy("courier_id")
        .agg(
            F.sum("orders_count").cast("bigint").alias("courier_orders"),
            F.sum("rate_sum").cast("bigint").alias("courier_rate_sum"),
            F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("courier_total_sum"),
            F.sum("tips_sum").cast(tariff.TOTAL_TYPE).alias("courier_tips_sum"),
        )
        .withColumn("courier_rating", tariff.rounded_rating(F.col("courier_rate_sum"), F.col("courier_orders")))
    )
    return facts.select("order_id", "courier_id").join(maybe_broadcast(totals, small), "courier_id", "inner")


def monthly_ledger_detail(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly ledger rows plus the month's ``rate_sum`` and three-place ``rating``."""
    cm = L.known_courier_months(deliveries, couriers)
    return L.monthly_ledger_from_totals(cm, keep=("rate_sum", "rating"))


def courier_annual_statement(monthly: DataFrame) -> DataFrame:
    """Yearly sums of monthly ledger rows; ``monthly`` must carry ``rate_sum``."""
    return monthly.groupBy("courier_id", "courier_name", "settlement_year").agg(
        F.count(F.lit(1)).alias("months_active"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        *[F.sum(c).cast(tariff.TOTAL_TYPE).alias(c) for c in (
            "orders_total_sum", "courier_order_sum", "courier_tips_sum", "courier_reward_sum")],
        F.sum("rate_sum").cast("bigint").alias("rate_sum"),
    )


def courier_cumulative_reward(monthly: DataFrame) -> DataFrame:
    """Running totals per courier; a courier's window holds one row per active month."""
    w = (Window.partitionBy("courier_id").orderBy("settlement_year", "settlement_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "courier_id", "settlement_year", "settlement_month", "courier_reward_sum",
        F.sum("courier_reward_sum").over(w).cast(tariff.TOTAL_TYPE).alias("cumulative_reward"),
        F.sum("orders_count").over(w).cast("bigint").alias("cumulative_orders"),
    )


def monthly_settlement_summary(monthly: DataFrame) -> DataFrame:
    return monthly.groupBy("settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("couriers"),
        F.sum("orders_count").cast("bigint").alias("orders_count"),
        *[F.sum(c).cast(tariff.TOTAL_TYPE).alias(c) for c in (
            "orders_total_sum", "order_processing_fee", "courier_order_sum",
            "courier_tips_sum", "courier_reward_sum")],
    )


def monthly_tier_transitions(monthly: DataFrame) -> DataFrame:
    """Each courier-month's factor against the courier's previous active month."""
    w = Window.partitionBy("courier_id").orderBy("settlement_year", "settlement_month")
    rated = monthly.select(
        "courier_id", "settlement_year", "settlement_month",
        tariff.payout_factor(F.col("rating")).alias("payout_factor"),
    )
    rated = rated.withColumn("prev_payout_factor", F.lag("payout_factor").over(w))
    direction = (
        F.when(F.col("prev_payout_factor").isNull(), F.lit(None).cast("string"))
        .when(F.col("payout_factor") < F.col("prev_payout_factor"), F.lit("up"))
        .when(F.col("payout_factor") > F.col("prev_payout_factor"), F.lit("down"))
        .otherwise(F.lit("same"))
    )
    return rated.withColumn("direction", direction)


def top_couriers_by_reward(monthly: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-paid couriers per month.

    A ``row_number() <= k`` filter lets Spark insert a partial per-group limit
    before the shuffle, so each month sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("settlement_year", "settlement_month").orderBy(
        F.col("courier_reward_sum").desc(), F.col("courier_id").asc())
    ranked = monthly.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "settlement_year", "settlement_month", F.col("rank").cast("int").alias("rank"),
        "courier_id", "courier_name", "orders_count", "courier_reward_sum",
    )


def _durations(deliveries: DataFrame) -> DataFrame:
    return deliveries.select(
        "courier_id",
        settlement_year(F.col("order_ts")).alias("settlement_year"),
        settlement_month(F.col("order_ts")).alias("settlement_month"),
        duration_minutes(F.col("order_ts"), F.col("delivery_ts")).alias("minutes"),
    )


def delivery_time_stats(deliveries: DataFrame) -> DataFrame:
    return _durations(deliveries).groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("minutes").alias("min_minutes"),
        F.max("minutes").alias("max_minutes"),
        F.avg("minutes").alias("mean_minutes"),
        F.count_if(F.col("minutes") < 0).alias("negative_count"),
    )


# Rank error of percentile_approx is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def delivery_time_quantiles(deliveries: DataFrame) -> DataFrame:
    q = F.percentile_approx("minutes", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = _durations(deliveries).groupBy("courier_id", "settlement_year", "settlement_month").agg(
        F.count(F.lit(1)).alias("deliveries"), q.alias("q"))
    return agg.select(
        "courier_id", "settlement_year", "settlement_month", "deliveries",
        F.col("q")[0].cast("double").alias("p50_minutes"),
        F.col("q")[1].cast("double").alias("p90_minutes"),
    )


def approx_active_couriers_by_month(deliveries: DataFrame) -> DataFrame:
    agg = deliveries.groupBy(
        settlement_year(F.col("order_ts")).alias("settlement_year"),
        settlement_month(F.col("order_ts")).alias("settlement_month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("courier_id", DISTINCT_RSD).alias("estimate"),
    )
    return agg.select(
        "settlement_year", "settlement_month", "orders",
        F.least(F.col("estimate"), F.col("orders")).cast("bigint").alias("active_couriers"),
    )


def approx_order_value_quantiles(deliveries: DataFrame) -> DataFrame:
    agg = deliveries.groupBy(
        settlement_year(F.col("order_ts")).alias("settlement_year"),
        settlement_month(F.col("order_ts")).alias("settlement_month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(F.col("sum").cast("double"), [0.5, 0.95], QUANTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "settlement_year", "settlement_month", "orders",
        F.col("q")[0].alias("p50_sum"), F.col("q")[1].alias("p95_sum"),
    )


def ledger_reconciliation(deliveries: DataFrame, couriers: DataFrame, stored: DataFrame) -> DataFrame:
    """Fact totals against stored ledger totals, per settlement month."""
    facts = L.known_courier_months(deliveries, couriers).groupBy("settlement_year", "settlement_month").agg(
        F.sum("orders_count").cast("bigint").alias("fact_orders_count"),
        F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("fact_total_sum"),
    )
    kept = stored.groupBy("settlement_year", "settlement_month").agg(
        F.sum("orders_count").cast("bigint").alias("stored_orders_count"),
        F.sum("orders_total_sum").cast(tariff.TOTAL_TYPE).alias("stored_total_sum"),
    )
    j = facts.join(kept, ["settlement_year", "settlement_month"], "full_outer")
    zero_total = F.lit(0).cast(tariff.TOTAL_TYPE)
    j = j.select(
        "settlement_year", "settlement_month",
        F.coalesce("fact_orders_count", F.lit(0)).cast("bigint").alias("fact_orders_count"),
        F.coalesce("fact_total_sum", zero_total).alias("fact_total_sum"),
        F.coalesce("stored_orders_count", F.lit(0)).cast("bigint").alias("stored_orders_count"),
        F.coalesce("stored_total_sum", zero_total).alias("stored_total_sum"),
    )
    return j.withColumn("count_diff", F.col("stored_orders_count") - F.col("fact_orders_count")) \
        .withColumn("total_diff", (F.col("stored_total_sum") - F.col("fact_total_sum")).cast("decimal(25,2)"))


def ledger_stored_diff(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Courier-months added, removed or changed between a fresh ledger and the stored one.

    Compared columns are the name and the seven measures, in ledger order.
    """
    compared = ("courier_name",) + L_MEASURES
    f = fresh.select(*LEDGER_KEY_COLS, *[F.col(c).alias("f_" + c) for c in compared], F.lit(True).alias("in_f"))
    s = stored.select(*LEDGER_KEY_COLS, *[F.col(c).alias("s_" + c) for c in compared], F.lit(True).alias("in_s"))
    j = f.join(s, list(LEDGER_KEY_COLS), "full_outer")
    diffs = [F.when(~F.col("f_" + c).eqNullSafe(F.col("s_" + c)), F.lit(c)) for c in compared]
    changed = F.concat_ws(",", *diffs)
    status = (
        F.when(F.col("in_s").isNull(), F.lit("added"))
        .when(F.col("in_f").isNull(), F.lit("removed"))
        .when(changed != F.lit(""), F.lit("changed"))
    )
    out = j.select(*LEDGER_KEY_COLS, status.alias("status"),
                   F.when(status == F.lit("changed"), changed).alias("changed_columns"))
    return out.filter(F.col("status").isNotNull())


LEDGER_KEY_COLS = ("courier_id", "settlement_year", "settlement_month")
L_MEASURES = (
    "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
    "courier_order_sum", "courier_tips_sum", "courier_reward_sum",
)
