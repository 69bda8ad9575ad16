"""Every report and load over one small made-up feed, with rows worked out by hand."""

import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal as D

import pytest

from ledgerflow.plans import history_reports, ledger_reports, staging_reports, warehouse_jobs
from ledgerflow.schemas import API_PAGES_DDL, DELIVERIES_DDL, DIMENSION_DDL, LEDGER_DDL, STAGING_DDL
from ledgerflow.sources.tables import read_table

MAY, FIRST, EARLY, END, EVE = (dt.datetime(2024, *day, 10) for day in ((5, 10), (6, 1), (6, 10), (6, 28), (6, 29)))
OLD, NEW = dt.datetime(2024, 6, 30, 2, 0, 5), dt.datetime(2024, 7, 1, 2, 0, 5)


def order(name, courier, ts, amount, tip=0, **changes):
    record = {"order_id": name, "courier_id": courier, "order_ts": str(ts), "delivery_ts": str(ts + dt.timedelta(minutes=30)),
              "delivery_id": "d" + name, "address": "a", "rate": 5, "sum": amount, "tip_sum": tip}
    return record | changes


def envelope(*records):
    return json.dumps({"objects": list(records)}, ensure_ascii=False)


def person(key, name):
    return {"_id": key, "name": name}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    stored = [(1, "o1", "c1", MAY, 10, 1), (2, "o2", "c2", EARLY, 20, 2), (3, "o3", "c1", END, 30, 3)]
    facts = [(i, o, ts, "d" + o, c, "a", ts + dt.timedelta(minutes=30), 5, D(s), D(t)) for i, o, c, ts, s, t in stored]
    ledger = [(i, c, "x", 2024, m, 1, D(s), D(5), D(1), D(1), D(1), D(1)) for i, c, m, s in ((5, "c1", 5, 9), (7, "c2", 13, 4))]
    deliveries = [
        (10, OLD, envelope(order("o3", "c1", END, 30, 3), order("o2", "c2", EARLY, 25, 2), order("o5", "c3", EVE, 40), order("o6", "zz", EVE, 1))),
        (11, NEW, envelope(order("o1", "c1", FIRST, 10, 1), order("o2", "c2", EARLY, -1), order("o2", "c2", EARLY, 26, 2),
                           order("o7", "c1", EVE, 1, "1e12", address="я" * 256))),
        (12, None, envelope(order("o1", "c1", MAY, 99, 1))), (13, NEW + dt.timedelta(seconds=9), "{bad")]
    couriers = [(1, OLD, envelope(person("c1", "Ann"), person("c3", "Cy"))), (3, None, envelope(person("c3", "C0"))),
                (2, NEW, envelope(person("c1", "Anna"), person("c3", "Cyd"), person("c4", None), person("c5", "n" * 256 + " ")))]
    page = lambda i, offset, body: (i, 1, "deliveries", "2024-06-24 02:00:00", "_id", 50, offset, 200, NEW + dt.timedelta(minutes=i), body)
    for name, rows, ddl in (
        ("dds_deliveries", facts, DELIVERIES_DDL), ("dds_couriers", [("c2", "Bob"), ("c1", "Ann")], DIMENSION_DDL),
        ("dds_restaurants", [("r1", "Old"), ("r2", "Kept")], DIMENSION_DDL), ("dm_courier_ledger", ledger, LEDGER_DDL),
        ("stg_deliveries", deliveries, STAGING_DDL), ("stg_couriers", couriers, STAGING_DDL),
        ("stg_restaurants", [(1, NEW, envelope(person("r1", "New"), person(None, "?"))), (2, OLD, envelope(person("r1", "Older"), person("r3", "r")))], STAGING_DDL),
        ("api_pages", [page(1, 0, json.dumps([order("o8", "c2", dt.datetime(2024, 4, 2), 100)])), page(2, 1, "[]")], API_PAGES_DDL),
    ):
        spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


O7 = ("deliveries", 11, 3)
EXPECTED = {
    staging_reports.check_ranges: [("deliveries", "11:1", "sum_negative"), ("ledger", "7", "month_range")],
    staging_reports.check_widths: [("couriers", 2, 3, "name", 256), (*O7, "address", 256), (*O7, "tip_sum", None)],
    staging_reports.check_unique: [
        ("couriers", "c1", 2, 2, 2), ("couriers", "c3", 3, 3, 3), ("deliveries", "o1", 2, 2, 2), ("deliveries", "o2", 3, 2, 3)],
    staging_reports.check_foreign_key: [(10, 3, "o6", "zz")],
    staging_reports.quarantine_deliveries: [
        (10, 3, "o6", "unknown_courier"), (11, 1, "o2", "negative_sum"), (11, 3, "o7", "amount_overflow"), (11, 3, "o7", "too_long"),
        (13, None, None, "bad_envelope")],
    staging_reports.validation_summary: [
        ("unknown_courier", 1, 1, 1), ("negative_sum", 1, 1, 1), ("amount_overflow", 1, 1, 1), ("too_long", 1, 1, 1),
        ("bad_envelope", 1, 0, 1), ("total", 4, 3, 3)],
    staging_reports.new_couriers_in_feed: [("c3", "Cyd", OLD, 3)],
    staging_reports.snapshot_overlap_stats: [
        (None, 1, 0, 1, 1, 1, 0), (OLD.replace(second=0), 1, 0, 4, 4, 2, 2), (NEW.replace(second=0), 2, 1, 4, 3, 2, 1)],
    history_reports.courier_name_history: [
        ("c1", 1, "Ann", None, NEW, False), ("c1", 2, "Anna", NEW, None, True), ("c2", 1, "Bob", None, None, True),
        ("c3", 1, "C0", None, OLD, False), ("c3", 2, "Cy", OLD, NEW, False), ("c3", 3, "Cyd", NEW, None, True)],
    history_reports.delivery_change_log: [
        ("o1", "order_ts,delivery_ts", MAY, FIRST, "c1", "c1", 5, 5, D(10), D(10), D(1), D(1)),
        ("o2", "sum", EARLY, EARLY, "c2", "c2", 5, 5, D(20), D(26), D(2), D(2))],
    history_reports.settlement_month_moves: [("o1", "c1", "c1", 2024, 5, 2024, 6, D(10))],
    history_reports.late_data_replay: [
        ("c1", 2024, 5, 1, 0, D(10), D(0), D(1), D(0)), ("c1", 2024, 6, 1, 2, D(30), D(40), D(3), D(4)),
        ("c2", 2024, 6, 1, 1, D(20), D(26), D(2), D(2)), ("c3", 2024, 6, 0, 1, D(0), D(40), D(0), D(0))],
    history_reports.late_corrections: [
        (10, 1, "o2", EARLY, OLD, 19, True), (11, 0, "o1", FIRST, NEW, 29, True), (11, 2, "o2", EARLY, NEW, 20, True)],
    history_reports.sorted_page: [(0, "c1", "Ann"), (1, "c2", "Bob")],
    ledger_reports.ledger_reconciliation: [
        (2024, 5, 1, D(10), 1, D(9), 0, D(-1)), (2024, 6, 2, D(50), 0, D(0), -2, D(-50)), (2024, 13, 0, D(0), 1, D(4), 1, D(4))],
    warehouse_jobs.load_couriers: [("c1", "Anna"), ("c2", "Bob"), ("c3", "Cyd")],
    warehouse_jobs.load_restaurants: [("r1", "New"), ("r2", "Kept"), ("r3", "r")],
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_rows_worked_out_by_hand(spark, tables, report):
    found = [tuple(row) for row in report(spark, tables).collect()]
    assert len(found) == len(EXPECTED[report]) and {*found} == {*EXPECTED[report]}


def test_delivery_versions(spark, tables):
    found = history_reports.delivery_version_history(spark, tables).select(
        "order_id", "version", "valid_from", "valid_to", "is_current", "order_ts", "sum")
    assert {tuple(row) for row in found.collect()} == {
        ("o1", 1, None, None, False, MAY, D(10)), ("o1", 2, None, NEW, False, MAY, D(99)), ("o1", 3, NEW, None, True, FIRST, D(10)),
        ("o2", 1, None, OLD, False, EARLY, D(20)), ("o2", 2, OLD, NEW, False, EARLY, D(25)), ("o2", 3, NEW, None, True, EARLY, D(26)),
        ("o3", 1, None, None, True, END, D(30)), ("o5", 1, OLD, None, True, EVE, D(40))}


def test_envelopes_hold_the_sorted_table(spark, tables):
    found = [(row.seq, row.record_count, json.loads(row.value)) for row in history_reports.envelope_pack(spark, tables, chunk=1).collect()]
    assert sorted(found, key=str) == [(0, 1, {"objects": [person("c1", "Ann")]}), (1, 1, {"objects": [person("c2", "Bob")]})]


def test_a_whole_run_refreshes_the_ledger(spark, tables):
    """One extract brings an order of April; a stored row that no delivery backs any more stays."""
    wh = warehouse_jobs.seeded_warehouse(spark, tables, "whole-run")
    wh.publish("dm_courier_ledger", wh.read("dm_courier_ledger").where("settlement_month <= 12"))
    ledger = warehouse_jobs.run_warehouse_refresh(wh, wh.read("api_pages"), NEW + dt.timedelta(minutes=30))
    found = {(row.courier_id, row.settlement_month): row for row in ledger.collect()}
    measures = lambda row: (row.courier_name, row.orders_count, row.orders_total_sum, row.courier_order_sum, row.courier_tips_sum, row.courier_reward_sum)
    june = (4, D(106))
    assert {key: measures(row) for key, row in found.items()} == {
        ("c1", 5): ("x", 1, D(9), D(1), D(1), D(1)),
        ("c1", 6): ("Anna", *june, D("36.00"), D(4), D("39.80")), ("c3", 6): ("Cyd", *june, D("36.00"), D(0), D("36.00")),
        ("c2", 6): ("Bob", *june, D("113.40"), D(2), D("115.30")), ("c2", 4): ("Bob", 1, D(100), D("113.40"), D(2), D("115.30"))}
    assert sorted(row.id for row in found.values()) == [5, 6, 7, 8, 9]


def assert_quantile(found, q, values):
    values, n = sorted(values), len(values)
    low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
    assert values[low - 1] - 1e-6 <= found <= values[max(low, high) - 1] + 1e-6


def test_approximate_reports_stay_within_their_error(spark, sf001):
    times, sums, couriers = defaultdict(list), defaultdict(list), defaultdict(set)
    for row in read_table(spark, sf001, "dds_deliveries").collect():
        month = row.order_ts.year, row.order_ts.month
        times[row.courier_id, *month].append((row.delivery_ts - row.order_ts) / dt.timedelta(minutes=1))
        sums[month].append(float(row.sum))
        couriers[month].add(row.courier_id)
    found = ledger_reports.delivery_time_quantiles(spark, sf001).collect()
    assert {tuple(row)[:3]: row.deliveries for row in found} == {key: len(values) for key, values in times.items()}
    for row in found:
        assert_quantile(row.p50_minutes, 0.5, times[tuple(row)[:3]])
        assert_quantile(row.p90_minutes, 0.9, times[tuple(row)[:3]])
    found = ledger_reports.approx_order_value_quantiles(spark, sf001).collect()
    assert {tuple(row)[:2]: row.orders for row in found} == {key: len(values) for key, values in sums.items()}
    for row in found:
        assert_quantile(row.p50_sum, 0.5, sums[tuple(row)[:2]])
        assert_quantile(row.p95_sum, 0.95, sums[tuple(row)[:2]])
    found = ledger_reports.approx_active_couriers_by_month(spark, sf001).collect()
    assert len(found) == len(couriers)
    for row in found:
        exact = len(couriers[tuple(row)[:2]])
        assert row.orders == len(sums[tuple(row)[:2]]) and abs(row.active_couriers - exact) <= 0.05 * exact
