"""Streams that stop between two publishes and start again, on made-up rows."""

import json
from pathlib import Path

from ledgerflow.functions.periods import DEFAULT_AS_OF
from ledgerflow.operators.ledger import COMPAT, courier_ledger, courier_month_totals
from ledgerflow import warehouse
from ledgerflow.session import scratch_location
from ledgerflow.warehouse import Warehouse
from tests.test_strictness import page


class Stop(Exception):
    pass


def run_with_stops(wh, monkeypatch, run):
    """Stop the job once before each publish in turn, starting again each time, until it runs through."""
    publish, at = Warehouse.publish, 0
    for _ in range(40):
        calls = iter(range(10_000))

        def stopping(self, *args, **kwargs):
            if next(calls) == at:
                raise Stop
            return publish(self, *args, **kwargs)

        monkeypatch.setattr(Warehouse, "publish", stopping)
        try:
            return run()
        except Exception as error:
            assert "Stop" in str(error) or isinstance(error, Stop), error
            at += 1
        finally:
            monkeypatch.setattr(Warehouse, "publish", publish)
    raise AssertionError("the stream never ran through")


def _without_id(df):
    return sorted(tuple(r) for r in df.drop("id").collect())


def _files(wh, table):
    """Every data file of a table's newest version with the time it was written."""
    paths = [Path(wh.root, table, folder) for folder in wh.folders(table)]
    return {(str(file), file.stat().st_mtime_ns) for path in paths for file in path.rglob("*.parquet")}


def test_batches_are_appended_once_and_leave_older_files_alone(spark, sf0001, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_FOLDERS", 4)
    wh = Warehouse(spark, scratch_location(spark, "log"), seed_dir=sf0001)
    before = set()
    for number in range(3):
        rows = spark.range(number * 10, number * 10 + 10)
        wh.append_batch("log", rows, f"stream-{number}")
        # A repeated batch is taken as it was written first.
        wh.append_batch("log", rows.union(rows), f"stream-{number}")
        files = _files(wh, "log")
        assert before < files
        before = files
    for number in range(3, 9):
        wh.append_batch("log", spark.range(number * 10, number * 10 + 10), f"stream-{number}")
        wh.append_batch("log", spark.range(1000), f"stream-{number}")
        assert len(wh.folders("log")) <= 5
    assert sorted(row.id for row in wh.read("log").collect()) == list(range(90))


def delivery(order, **changes):
    record = {c: str(order[c]) for c in ("address", "courier_id", "delivery_id", "delivery_ts", "order_id", "order_ts", "rate", "sum", "tip_sum")}
    return json.dumps({"objects": [record | changes]}, ensure_ascii=False)
