"""Reports and the monthly payout over the small made-up orders, with amounts worked out by hand."""

import json
from decimal import Decimal as D

import pytest

from ledgerflow.functions.periods import DEFAULT_AS_OF, parse_as_of
from ledgerflow.plans import ledger_reports, warehouse_jobs
from ledgerflow.plans.payouts import run_monthly_payout
from ledgerflow.schemas import LEDGER_DDL, STAGING_DDL
from ledgerflow.session import scratch_location
from ledgerflow.warehouse import Warehouse
from tests.test_golden import MONTHLY, ORDERS, couriers, deliveries


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    late = {"order_id": "o9", "order_ts": "2023-05-03 10:00:00", "delivery_id": "d9", "courier_id": "c2", "address": "a",
            "delivery_ts": "2023-05-03 11:00:00", "rate": 5, "sum": 100, "tip_sum": 0}
    staged = [(1, DEFAULT_AS_OF, json.dumps({"objects": [late]}))]
    paid = [(i, c, "x", y, m, 1, D(1), D(1), D(1), D(1), D(1), D(reward)) for i, c, y, m, reward in (
        (1, "c1", 2023, 4, "1000.00"), (2, "c9", 2023, 4, "5.00"), (7, "c3", 2024, 4, "1.00"))]
    for name, df in {
        "dds_deliveries": deliveries(spark, ORDERS), "dds_couriers": couriers(spark),
        "stg_couriers": spark.createDataFrame([], STAGING_DDL), "stg_deliveries": spark.createDataFrame(staged, STAGING_DDL),
        "dm_courier_ledger": spark.createDataFrame(paid, LEDGER_DDL),
    }.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_payout_lists_what_is_due_once(spark, tables):
    wh = Warehouse(spark, scratch_location(spark, "payout-test"), seed_dir=tables)
    as_of = parse_as_of("2023-06-10 02:30:00")
    assert rows(run_monthly_payout(wh, as_of)) == [
        ("c1", "Анна", D("465.00"), D("45.00"), D("510.00")),
        ("c2", "Борис", D("90.00"), D("195.69"), D("285.69")),
        ("c3", "Вера", D("0.00"), D("307.50"), D("307.50")),
        ("c4", "Глеб", D("90.14"), D("0.00"), D("90.14")),
        ("c9", None, D("0.00"), D("-5.00"), D("-5.00"))]
    booked = {(r.courier_id, r.settlement_year, r.settlement_month): r for r in wh.read("dm_courier_ledger").collect()}
    assert booked["c1", 2023, 4].id == 1 and booked["c1", 2023, 4].courier_reward_sum == D("1045.00")
    assert booked["c3", 2024, 4].courier_reward_sum == D("1.00") and ("c9", 2023, 4) not in booked
    assert min(r.id for key, r in booked.items() if key not in {("c1", 2023, 4), ("c3", 2024, 4)}) > 7
    assert {r.total_due for r in run_monthly_payout(wh, as_of).collect()} == {D("0.00")}


def test_previous_month_settlement(spark, tables):
    got = ledger_reports.previous_month_settlement(spark, tables, "2023-05-31 23:00:00")
    assert rows(got, "courier_id", "settlement_year", "settlement_month", "courier_reward_sum") == [
        (*key, MONTHLY[key][-1]) for key in sorted(MONTHLY) if key[1:] == (2023, 4)]
    assert ledger_reports.previous_month_settlement(spark, tables, "2023-01-15 00:00:00").count() == 0


def test_tier_distribution(spark, tables):
    assert rows(ledger_reports.tier_distribution(spark, tables)) == [
        (1, D("0.95"), 1, 2, D("1500.00")), (2, D("0.93"), 1, 1, D("200.10")),
        (3, D("0.92"), 1, 2, D("1000.00")), (4, D("0.90"), 1, 2, D("100.05"))]


def test_monthly_tier_transitions(spark, tables):
    assert rows(ledger_reports.monthly_tier_transitions(spark, tables)) == [
        ("c1", 2023, 4, D("0.95"), None, None), ("c1", 2023, 5, D("0.93"), D("0.95"), "up"),
        ("c2", 2023, 4, D("0.93"), None, None), ("c3", 2023, 4, D("0.93"), None, None),
        ("c3", 2024, 4, D("0.90"), D("0.93"), "up"), ("c4", 2023, 5, D("0.90"), None, None)]


def test_top_couriers_by_reward(spark, tables):
    got = ledger_reports.top_couriers_by_reward(spark, tables)
    assert rows(got, "settlement_year", "settlement_month", "rank", "courier_id", "courier_reward_sum") == [
        (2023, 4, 1, "c1", D("1045.00")), (2023, 4, 2, "c3", D("307.50")), (2023, 4, 3, "c2", D("195.69")),
        (2023, 5, 1, "c1", D("465.00")), (2023, 5, 2, "c4", D("90.14")), (2024, 4, 1, "c3", D("649.00"))]


def test_courier_annual_statement(spark, tables):
    got = ledger_reports.courier_annual_statement(spark, tables)
    assert rows(got.drop("courier_name")) == [
        ("c1", 2023, 2, 2, D("1500.00"), D("1415.00"), D("100.00"), D("1510.00"), 7),
        ("c2", 2023, 1, 1, D("200.10"), D("186.09"), D("10.10"), D("195.69"), 4),
        ("c3", 2023, 1, 1, D("300.00"), D("279.00"), D("30.00"), D("307.50"), 4),
        ("c3", 2024, 1, 1, D("700.00"), D("630.00"), D("20.00"), D("649.00"), 5),
        ("c4", 2023, 1, 2, D("100.05"), D("90.05"), D("0.10"), D("90.14"), 10)]


def test_courier_cumulative_reward(spark, tables):
    got = ledger_reports.courier_cumulative_reward(spark, tables)
    assert rows(got, "courier_id", "settlement_year", "settlement_month", "cumulative_reward", "cumulative_orders") == [
        ("c1", 2023, 4, D("1045.00"), 1), ("c1", 2023, 5, D("1510.00"), 2), ("c2", 2023, 4, D("195.69"), 1),
        ("c3", 2023, 4, D("307.50"), 1), ("c3", 2024, 4, D("956.50"), 2), ("c4", 2023, 5, D("90.14"), 2)]


def test_ledger_stored_diff(spark, tables):
    got = ledger_reports.ledger_stored_diff(spark, tables)
    assert rows(got, "courier_id", "settlement_year", "settlement_month", "status") == [
        ("c1", 2023, 4, "changed"), ("c1", 2023, 5, "added"), ("c2", 2023, 4, "added"), ("c3", 2023, 4, "added"),
        ("c3", 2024, 4, "changed"), ("c4", 2023, 5, "added"), ("c9", 2023, 4, "removed")]
    c1 = got.where("courier_id = 'c1' and status = 'changed'").first()
    assert c1.changed_columns == ("courier_name,orders_total_sum,rate_avg,order_processing_fee,courier_order_sum,"
                                  "courier_tips_sum,courier_reward_sum")


def test_incremental_ledger_changes_touched_months_only(spark, tables):
    got = warehouse_jobs.incremental_ledger_monthly(spark, tables)
    assert rows(got, "courier_id", "settlement_year", "settlement_month", "courier_reward_sum") == [
        ("c1", 2023, 4, D("1000.00")), ("c2", 2023, 5, D("90.00")), ("c3", 2024, 4, D("1.00")), ("c9", 2023, 4, D("5.00"))]


def test_staging_retention_drops_old_rows_and_keeps_undated_ones(spark):
    wh = Warehouse(spark, scratch_location(spark, "retention-test"))
    times = [None, "2024-06-30 00:00:00", "2024-06-30 00:00:00.000001", "2024-06-01 12:00:00"]
    wh.publish("stg_couriers", spark.createDataFrame(
        [(i, t and parse_as_of(t), "v") for i, t in enumerate(times)], STAGING_DDL))
    for _ in range(2):
        left = warehouse_jobs.run_staging_retention(wh, parse_as_of("2024-07-01 02:30:00"))
        assert rows(left, "source", "id") == [("couriers", 0), ("couriers", 2)]
