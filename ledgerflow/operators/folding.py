"""What each staging run changes, without replaying runs one by one.

A run is a staging load minute (rows with no load time form the first run).
State k is the stored table updated by the newest valid version of each
order among runs up to k, where a record is valid at k only once its courier
is known: stored, or staged validly in a run up to k.  Each order therefore
changes only at a few runs, and totals per run are running sums of these
changes on top of the stored totals.  Work is proportional to the staged
records plus one aggregate of the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import tariff
from ledgerflow.functions.periods import to_minute
from ledgerflow.operators import quality as Q
from ledgerflow.operators import staging as S
from ledgerflow.operators.loads import checked_once, stored_rows_for
from ledgerflow.operators.ordering import with_running_sums
from ledgerflow.operators.versions import version_key
from ledgerflow.schemas import DELIVERY_VALUE_COLUMNS
from ledgerflow.session import checkpoint_root

# Sorts below every real load minute; stands for the run of rows with no load time.
FIRST_RUN = "0001-01-01 00:00:00"


def first_run() -> Column:
    return F.lit(FIRST_RUN).cast("timestamp_ntz")


def run_of(update_ts: str = "update_ts") -> Column:
    """The run that staged a row."""
    return F.coalesce(to_minute(F.col(update_ts)), first_run())


def courier_runs(stored_couriers: DataFrame, staged_couriers: DataFrame) -> DataFrame:
    """``courier_id`` and ``known``, the run from which on its deliveries are valid."""
    staged = Q.valid_dimension_records(S.flatten_couriers(staged_couriers)).select(
        F.col("_id").alias("courier_id"), run_of().alias("known"))
    stored = stored_couriers.select(F.col("_id").alias("courier_id"), first_run().alias("known"))
    return stored.unionByName(staged).groupBy("courier_id").agg(F.min("known").alias("known"))


def staged_versions(staged_deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """``order_id``, ``run``, ``v`` and ``values`` of every valid staged record with a courier of ``couriers``."""
    # A filter on the reasons would type and check every record twice if they were not stored first.
    checked = checked_once(staged_deliveries, None)
    valid = checked.filter(F.size("reasons") == 0).join(couriers, "courier_id")
    return valid.select("order_id", F.greatest(run_of(), "known").alias("run"), version_key().alias("v"),
                        F.struct(*DELIVERY_VALUE_COLUMNS).alias("values"))


def order_changes(stored: DataFrame, versions: DataFrame, after: Column | None = None) -> DataFrame:
    """``order_id``, ``run``, ``values`` and ``before`` for each run that gives an order a newer version.

    ``before`` is null for an order that the run adds.  With ``after``, changes
    up to that run are taken as stored already and left out.
    """
    best = versions.groupBy("order_id", "run").agg(F.max_by("values", "v").alias("values"), F.max("v").alias("v"))
    order = Window.partitionBy("order_id").orderBy("run")
    newest = F.max("v").over(order.rowsBetween(Window.unboundedPreceding, -1))
    changes = best.withColumn("newest", newest).filter(F.col("newest").isNull() | (F.col("v") > F.col("newest")))
    if after is not None:
        changes = changes.filter(F.col("run") > after)
    # Sized, matched with the stored orders and joined again, so all records are parsed for it once.
    checkpoint_root(stored.sparkSession)
    changes = changes.select("order_id", "run", "values", F.lag("values").over(order).alias("earlier")).checkpoint()
    old = stored_rows_for(stored, changes, "order_id").select("order_id", F.struct(*DELIVERY_VALUE_COLUMNS).alias("old"))
    return changes.join(old, "order_id", "left").select(
        "order_id", "run", "values", F.coalesce("earlier", "old").alias("before"))


def _next_runs(times: DataFrame, runs: DataFrame) -> DataFrame:
    """``known`` and ``run``, the first of ``runs`` at or after it."""
    both = runs.select(F.col("run").alias("at"), F.lit(1).alias("is_run")).unionByName(
        times.select(F.col("known").alias("at"), F.lit(0).alias("is_run")).distinct())
    # A time stands before a run of the same minute, so the runs before it are counted.
    counted = with_running_sums(both, [F.col("at"), F.col("is_run")], {"passed": "is_run"})
    numbered = counted.where("is_run = 1").select(F.col("at").alias("run"), (F.col("passed") - 1).alias("passed"))
    return counted.where("is_run = 0").select(F.col("at").alias("known"), "passed").join(numbered, "passed").drop("passed")


def fold_runs(stored: DataFrame, stored_couriers: DataFrame, staged_couriers: DataFrame,
              staged_deliveries: DataFrame) -> DataFrame:
    """Orders, order value and tips of the delivery table after each run of the delivery feed."""
    runs = staged_deliveries.select(run_of().alias("run")).distinct()
    couriers = courier_runs(stored_couriers, staged_couriers)
    # A courier that arrives between two runs of this feed counts from the next one on.
    couriers = couriers.join(_next_runs(couriers, runs), "known").select("courier_id", F.col("run").alias("known"))
    changes = order_changes(stored, staged_versions(staged_deliveries, couriers))
    added, zero = F.col("before").isNull(), F.lit(0).cast(tariff.MONEY_TYPE)
    more = lambda column: F.sum(F.col(f"values.{column}") - F.coalesce(f"before.{column}", zero))
    deltas = changes.groupBy("run").agg(
        F.count_if(added).alias("orders"), more("sum").alias("sum"), more("tip_sum").alias("tips"),
        F.count_if(added | (F.col("values") != F.col("before"))).alias("changed"))
    per_run = runs.join(deltas, "run", "left")
    running = with_running_sums(per_run, [F.col("run")], {"all_orders": "orders", "all_sum": "sum", "all_tips": "tips"})
    orders, total_sum, tips_sum = stored.agg(F.count("*"), F.sum("sum"), F.sum("tip_sum")).first()
    total = lambda before, more: (F.lit(before or 0).cast(tariff.TOTAL_TYPE) + F.col(more)).cast(tariff.TOTAL_TYPE)
    return running.select(
        F.when(F.col("run") > first_run(), F.col("run")).alias("run_minute"),
        (F.lit(orders) + F.col("all_orders")).cast("bigint").alias("orders"),
        total(total_sum, "all_sum").alias("total_sum"), total(tips_sum, "all_tips").alias("tips_sum"),
        F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed_orders"))
