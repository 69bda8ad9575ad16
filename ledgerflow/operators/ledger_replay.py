"""The ledger that a series of runs leaves, without refreshing it run by run.

After each run the compat ledger is refreshed.  A stored courier-month keeps the
tips of the run that inserted it, and one that a correction empties keeps the
values of the last run that had it.  So each ledger row needs two points in time
only: when its courier-month first had orders, and when it last had any.  What
its courier and its month number had sold at such a point comes from running sums
of the changes that each run makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import tariff
from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.operators.folding import courier_runs, order_changes, run_of, staged_versions
from ledgerflow.operators.ledger import compat_rows, courier_month_totals, order_measures
from ledgerflow.operators.versions import version_key
from ledgerflow.schemas import LEDGER_KEY
from ledgerflow.session import checkpoint_root

SUMS = ("orders_count", "orders_total_sum", "tips_sum", "rate_sum")
# Sorts above every run.
LATEST = "9999-12-31 00:00:00"


def _summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(
        F.sum(c).cast(tariff.TOTAL_TYPE if c in ("orders_total_sum", "tips_sum") else "bigint").alias(c) for c in SUMS))


def _running(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``run`` and in ``state`` the sums after each run that changes them."""
    so_far = Window.partitionBy(*keys).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _summed(changes, [*keys, "run"]).select(*keys, "run", F.struct(*(F.sum(c).over(so_far).alias(c) for c in SUMS)).alias("state"))


def state_before(history: DataFrame, points: DataFrame, keys: list[str]) -> DataFrame:
    """For each distinct ``keys`` and ``at`` of ``points``, the last ``state`` of a run before ``at``.

    Both are sorted together by time within their key, so that nothing is
    compared with every run.
    """
    marks = points.select(*keys, "at").distinct().withColumn("is_run", F.lit(0))
    both = history.select(*keys, F.col("run").alias("at"), F.lit(1).alias("is_run"), "state").unionByName(marks, allowMissingColumns=True)
    # A point stands before a run of the same minute.
    so_far = Window.partitionBy(*keys).orderBy("at", "is_run").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return both.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("is_run = 0").drop("is_run")


def _lifetimes(changes: DataFrame) -> DataFrame:
    """``first``, when a courier-month first has orders, and ``gone``, when its last ones leave (null: never)."""
    keys = list(LEDGER_KEY)
    history = _running(changes, keys).withColumn("next", F.lead("run").over(Window.partitionBy(*keys).orderBy("run")))
    return history.where(F.col("state.orders_count") > 0).groupBy(*keys).agg(
        F.min("run").alias("first"), F.max_by("next", "run").alias("gone"))


def replayed_ledger(deliveries: DataFrame, couriers: DataFrame, staged_couriers: DataFrame, staged_deliveries: DataFrame,
                    start: Column, after: Column | None = None) -> DataFrame:
    """Ledger rows to merge into the stored ledger in compat mode, as all runs together leave them.

    ``deliveries`` and ``couriers`` are the stored tables, in the state of the
    run ``after`` if one is given; ``start`` is the first run to apply.
    """
    known = courier_runs(couriers, staged_couriers)
    # The stored orders take part from the first run on, or from when their courier is known.
    base = courier_month_totals(deliveries).withColumn("run", start)
    moved = order_changes(deliveries, staged_versions(staged_deliveries, known), after)
    gone = moved.where("before is not null").select("run", *order_measures("before", -1))
    changes = base.unionByName(moved.select("run", *order_measures("values"))).unionByName(gone)
    changes = _summed(changes.join(known, "courier_id").withColumn("run", F.greatest("run", "known")), [*LEDGER_KEY, "run"])
    checkpoint_root(deliveries.sparkSession)
    changes = changes.checkpoint()

    names = Q.valid_dimension_records(S.flatten_couriers(staged_couriers)).groupBy(
        F.col("_id").alias("courier_id"), run_of().alias("run")).agg(F.max_by("name", version_key()).alias("state"))
    rows = _lifetimes(changes).select(
        *LEDGER_KEY, F.coalesce("gone", F.lit(LATEST).cast("timestamp_ntz")).alias("at"),
        (F.col("first") + F.expr("interval 1 minute")).alias("inserted"))
    by_courier = _running(changes, ["courier_id"])
    totals = state_before(by_courier, rows.select("courier_id", "at").unionByName(
        rows.select("courier_id", F.col("inserted").alias("at"))), ["courier_id"]).checkpoint()
    months = state_before(_running(changes, ["settlement_month"]), rows, ["settlement_month"])
    found = (
        rows.join(totals.withColumnRenamed("state", "courier"), ["courier_id", "at"])
        .join(totals.select("courier_id", F.col("at").alias("inserted"), F.col("state.tips_sum").alias("tips")), ["courier_id", "inserted"])
        .join(months.withColumnRenamed("state", "month"), ["settlement_month", "at"])
        .join(state_before(names, rows, ["courier_id"]), ["courier_id", "at"])
        .join(couriers.select(F.col("_id").alias("courier_id"), "name"), "courier_id", "left"))
    ledger = compat_rows(found.select(
        *LEDGER_KEY, F.coalesce("state", "name").alias("courier_name"),
        F.col("month.orders_count").alias("month_orders_count"), F.col("month.orders_total_sum").cast(tariff.TOTAL_TYPE).alias("month_total_sum"),
        F.col("courier.orders_count").alias("courier_orders"), F.col("courier.rate_sum").alias("courier_rate_sum"),
        F.col("courier.orders_total_sum").cast(tariff.TOTAL_TYPE).alias("courier_total_sum"),
        F.col("courier.tips_sum").cast(tariff.TOTAL_TYPE).alias("courier_tips_sum")))
    tips = found.select(*LEDGER_KEY, tariff.money(F.col("tips")).alias("tips"))
    return ledger.join(tips, list(LEDGER_KEY)).withColumn("courier_tips_sum", F.col("tips")).drop("tips")
