"""JSON validity, session time zones, failure reports and failed publishes, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions import periods
from ledgerflow.functions.envelope import envelope_status
from ledgerflow.plans import warehouse_jobs as jobs
from ledgerflow.schemas import API_PAGES_DDL
from ledgerflow.session import scratch_location
from ledgerflow.warehouse import Warehouse

# Deliberately damaged texts among valid ones.
STATUS = {
    '{"objects": []}\n': "ok", ' {"objects": [1]} ': "ok", "{}": "ok", '{"objects": 5}': "not_array",
    '{"objects": []}}': "malformed", '{"objects": []} {"x":1}': "malformed", '{"objects": []} x}': "malformed",
    "{'objects': []}": "malformed", '{"objects": []},{"x":1}': "malformed", '{"objects": []}] [{}': "malformed",
    '{"objects": []}} {"z":{}': "malformed", '{"a": NaN}': "malformed", "[1]": "malformed", "": "malformed",
}


def test_only_whole_strict_objects_are_envelopes(spark):
    rows = spark.createDataFrame([(text,) for text in STATUS], "value string")
    assert dict(rows.select("value", envelope_status(F.col("value"))).collect()) == STATUS


def test_run_times_are_converted_to_utc():
    assert periods.parse_as_of("2024-07-01T02:30:00+03:00") == dt.datetime(2024, 6, 30, 23, 30)
    assert periods.parse_as_of("2024-07-01T02:30:00Z") == periods.parse_as_of("2024-07-01 02:30:00") == dt.datetime(2024, 7, 1, 2, 30)


def page(number, extract, offset, body, status=200, minute=0):
    at = dt.datetime(2024, 7, 1, 2, minute)
    return (number, extract, "couriers", "2024-06-24 00:00:00", "_id", 50, offset, status, at, body)


def test_every_failed_extract_is_listed(spark, sf0001):
    pages = [page(i, i, 0, '{"error": 1}') for i in range(130)] + [page(200, 200, 0, '[{"_id": "a"}, null]'), page(201, 200, 2, "[]")]
    wh = Warehouse(spark, scratch_location(spark, "failures"), seed_dir=sf0001)
    rows = jobs.run_extract_to_staging(wh, spark.createDataFrame(pages, API_PAGES_DDL), periods.DEFAULT_AS_OF).collect()
    assert [(r.extract_id, r.record_count, r.value) for r in rows] == [(200, 2, '{"objects": [{"_id":"a"}, null]}')]
    failed = wh.read("failed_extracts").collect()
    assert sorted((r.extract_id, r.offending_page_id, r.offending_offset) for r in failed) == [(i, i, 0) for i in range(130)]


def test_failed_publish_changes_no_table(spark, sf001, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "seeded_warehouse", lambda s, d, p: made.append(Warehouse(s, scratch_location(s, p), seed_dir=d)) or made[-1])
    found = jobs.validated_publish(spark, sf001)
    for table in ("dds_couriers", "dds_deliveries"):
        stored = spark.read.parquet(f"{sf001}/{table}.parquet")
        assert made[0].read(table).exceptAll(stored).count() == 0
    assert found.count() == stored.count()
