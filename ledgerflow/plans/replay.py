"""Catching up on runs that were missed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.periods import ntz
from ledgerflow.operators.folding import run_of
from ledgerflow.operators.ledger import COMPAT
from ledgerflow.operators.ledger_merge import ledger_rules, merge_ledger
from ledgerflow.operators.ledger_replay import replayed_ledger
from ledgerflow.plans.warehouse_jobs import run_load_deliveries, run_load_dimension, seeded_warehouse
from ledgerflow.schemas import LEDGER_KEY
from ledgerflow.warehouse import Warehouse

APPLIED, PENDING_RUNS, PENDING_LEDGER = "applied_runs", "pending_runs", "pending_ledger"


def run_ledger_replay(wh: Warehouse, until: dt.datetime | None = None) -> DataFrame:
    """Apply every staged run not applied yet, up to ``until``, each followed by a refresh of the compat ledger.

    The detail tables get the state after the last run.  The new ledger is
    worked out and stored before they change, so a job that stops on the way is
    finished by the next one.  ``applied_runs`` lists the runs that are done.
    """
    _finish(wh)
    feeds = {table: wh.read(table) for table in ("stg_couriers", "stg_deliveries")}
    runs = feeds["stg_couriers"].select(run_of().alias("run")).union(feeds["stg_deliveries"].select(run_of())).distinct()
    if until is not None:
        runs = runs.where(F.col("run") <= ntz(until))
    last = wh.read(APPLIED).agg(F.max("run")).first()[0] if wh.exists(APPLIED) else None
    after = None if last is None else ntz(last)
    if after is not None:
        runs = runs.where(F.col("run") > after)
    start, end = runs.agg(F.min("run"), F.max("run")).first()
    if start is None:
        return wh.read("dm_courier_ledger")
    staged = {table: rows.where(run_of() <= ntz(end)) for table, rows in feeds.items()}
    fresh = replayed_ledger(
        wh.read("dds_deliveries"), wh.read("dds_couriers"), staged["stg_couriers"], staged["stg_deliveries"], ntz(start), after)
    wh.publish(PENDING_LEDGER, merge_ledger(wh.read("dm_courier_ledger"), fresh.checkpoint(), COMPAT),
               rules=ledger_rules(), unique_keys=[list(LEDGER_KEY), ["id"]])
    wh.publish(PENDING_RUNS, runs)
    _finish(wh)
    return wh.read("dm_courier_ledger")


def _finish(wh: Warehouse) -> None:
    """Carry out what the last replay has decided; doing it twice changes nothing."""
    if not wh.exists(PENDING_RUNS) or wh.read(PENDING_RUNS).isEmpty():
        return
    runs = wh.read(PENDING_RUNS)
    end = ntz(runs.agg(F.max("run")).first()[0])
    run_load_dimension(wh, "dds_couriers", "stg_couriers", rows=run_of() <= end)
    run_load_deliveries(wh, rows=run_of() <= end)
    wh.publish("dm_courier_ledger", wh.read(PENDING_LEDGER))
    wh.publish(APPLIED, (wh.read(APPLIED).union(runs) if wh.exists(APPLIED) else runs).distinct())
    wh.publish(PENDING_RUNS, runs.limit(0))


def ledger_run_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after all staged runs, each followed by its refresh."""
    return run_ledger_replay(seeded_warehouse(spark, tables_dir, "replay"))
