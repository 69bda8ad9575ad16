"""Run-by-run fold against a brute-force replay of the batch load for every prefix of runs."""

from pyspark.sql import functions as F

from ledgerflow.operators import folding
from ledgerflow.operators import loads as LD
from ledgerflow.operators import quality as Q
from ledgerflow.operators.merge import upsert
from ledgerflow.plans.history_reports import snapshot_fold_totals
from ledgerflow.schemas import DELIVERY_VALUE_COLUMNS
from ledgerflow.sources.tables import read_table


def _run(col):
    return F.date_trunc("minute", F.col(col)).cast("timestamp_ntz")


def test_fold_matches_replay(spark, sf001):
    got = sorted(snapshot_fold_totals(spark, sf001).collect(), key=lambda r: (r.run_minute is not None, r.run_minute))
    stored = read_table(spark, sf001, "dds_deliveries")
    dim = read_table(spark, sf001, "dds_couriers")
    stg_c = read_table(spark, sf001, "stg_couriers")
    stg_d = read_table(spark, sf001, "stg_deliveries")
    previous = {tuple(r) for r in stored.drop("id").collect()}
    for row in got:
        if row.run_minute is None:
            upto = F.col("update_ts").isNull()
        else:
            upto = F.col("update_ts").isNull() | (_run("update_ts") <= F.lit(row.run_minute))
        known = Q.known_courier_ids(dim, stg_c.filter(upto))
        winners = LD.delivery_batch(stg_d.filter(upto), known).winners
        state = upsert(stored, winners, "order_id", DELIVERY_VALUE_COLUMNS, True, id_col="id")
        totals = state.agg(F.count(F.lit(1)), F.sum("sum"), F.sum("tip_sum")).first()
        assert (row.orders, row.total_sum, row.tips_sum) == tuple(totals)
        current = {tuple(r) for r in state.drop("id").collect()}
        changed = len(current - previous)
        assert row.changed_orders == changed
        previous = current


def test_changes_are_found_once(spark, sf001):
    couriers = folding.courier_runs(read_table(spark, sf001, "dds_couriers"), read_table(spark, sf001, "stg_couriers"))
    versions = folding.staged_versions(read_table(spark, sf001, "stg_deliveries"), couriers)
    changes = folding.order_changes(read_table(spark, sf001, "dds_deliveries"), versions)
    assert "from_json" not in changes._jdf.queryExecution().optimizedPlan().toString()


def test_staged_records_are_typed_before_they_are_filtered(spark, sf001):
    couriers = read_table(spark, sf001, "dds_couriers").selectExpr("_id as courier_id", "timestamp_ntz'0001-01-01 00:00:00' as known")
    versions = folding.staged_versions(read_table(spark, sf001, "stg_deliveries"), couriers)
    assert not versions.isEmpty() and "from_json" not in versions._jdf.queryExecution().optimizedPlan().toString()
