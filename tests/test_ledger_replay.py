"""The replay of all runs at once against refreshing the ledger after each run."""

from functools import reduce
from operator import or_

import pytest

from ledgerflow.functions.periods import ntz
from ledgerflow.operators.folding import run_of
from ledgerflow.operators.ledger import COMPAT
from ledgerflow.plans.replay import APPLIED, run_ledger_replay
from ledgerflow.plans.warehouse_jobs import run_load_deliveries, run_load_dimension, run_refresh_ledger, seeded_warehouse


def values(ledger):
    return sorted(tuple(row) for row in ledger.drop("id").collect())


def with_few_runs(spark, tables, purpose):
    """A warehouse with every third staged run, as each one takes a whole refresh here."""
    wh = seeded_warehouse(spark, tables, purpose)
    chosen = reduce(or_, (run_of() == ntz(run) for run in staged_runs(wh)[::3]))
    for table in ("stg_couriers", "stg_deliveries"):
        wh.publish(table, wh.read(table).where(chosen))
    return wh


def staged_runs(wh):
    both = wh.read("stg_couriers").select(run_of().alias("run")).union(wh.read("stg_deliveries").select(run_of()))
    return [row.run for row in both.distinct().orderBy("run").collect()]


@pytest.fixture(scope="module")
def refreshed(spark, sf001):
    """The ledger after a refresh for each run in turn."""
    wh = with_few_runs(spark, sf001, "each-run")
    for run in staged_runs(wh):
        rows = run_of() <= ntz(run)
        run_load_dimension(wh, "dds_couriers", "stg_couriers", rows=rows)
        run_load_deliveries(wh, rows=rows)
        run_refresh_ledger(wh, COMPAT)
    return wh


def test_replay_equals_a_refresh_after_each_run(spark, sf001, refreshed):
    wh = with_few_runs(spark, sf001, "replay")
    stored = {row.id: tuple(row)[1:2] + tuple(row)[3:5] for row in wh.read("dm_courier_ledger").collect()}
    ledger = run_ledger_replay(wh)
    assert values(ledger) == values(refreshed.read("dm_courier_ledger"))
    assert values(wh.read("dds_deliveries")) == values(refreshed.read("dds_deliveries"))
    ids = {row.id: tuple(row)[1:2] + tuple(row)[3:5] for row in ledger.collect()}
    assert len(ids) == ledger.count() and {i: ids[i] for i in stored} == stored
    assert sorted(row.run for row in wh.read(APPLIED).collect()) == staged_runs(wh)
    # Nothing is applied twice.
    assert values(run_ledger_replay(wh)) == values(ledger)


def test_replay_can_stop_after_any_run_and_go_on(spark, sf001, refreshed):
    wh = with_few_runs(spark, sf001, "replay-halves")
    runs = staged_runs(wh)
    for until in (runs[len(runs) // 2], None):
        ledger = run_ledger_replay(wh, until)
    assert values(ledger) == values(refreshed.read("dm_courier_ledger"))
