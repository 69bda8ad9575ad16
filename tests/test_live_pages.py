"""Live paged sources, answered in the same process by a made-up endpoint."""

import http.client
import json
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerflow.schemas import TABLE_DDL
from ledgerflow.sources.live_pages import (
    DENIED, FAILED, RANGE, SameHostRedirects, fetch_page, page_request, request_from, scan_live, whole_sources,
)
from ledgerflow.sources.paged_format import FORMAT, PagedApi, sources_option
from ledgerflow.streaming.live import live_ledger_stream
from ledgerflow.warehouse import Warehouse

SIZES = {"long": 9 * RANGE + 7, "edge": 4 * RANGE, "short": 3, "empty": 0, "locked": 10, "broken": 2 * RANGE}


def answer(endpoint, headers, query):
    """Pages of uneven length; ``broken`` never answers past its first range."""
    offset = query["offset"]
    if headers != {"X-Key": "right", "X-User": "me"}:
        return 401, ""
    if endpoint == "broken" and offset >= RANGE:
        raise TimeoutError
    length = 300 + offset % 7
    return 200, json.dumps([{"n": n, "name": "Анна"} for n in range(offset, min(offset + length, SIZES[endpoint]))])


def made_up_sources(spark, names=tuple(SIZES)):
    rows = [(i, name, {"X-Key": "wrong" if name == "locked" else "right", "X-User": "me"}, "2024-06-24 00:00:00")
            for i, name in enumerate(SIZES) if name in names]
    return spark.createDataFrame(rows, "source_id bigint, endpoint string, headers map<string,string>, request_from string")


class MadeUpApi(PagedApi):
    fetch = staticmethod(answer)


def test_every_record_once_and_errors_without_records(spark):
    found = scan_live(made_up_sources(spark), answer)
    assert found.columns == ["source_id", "endpoint", "request_from", "record_offset", "record", "error"]
    got = {}
    for r in found.collect():
        got.setdefault(r.endpoint, []).append(r.error or (r.record_offset, json.loads(r.record)["n"]))
    assert got.pop("locked") == [DENIED] and got.pop("broken") == [FAILED]
    assert {name: sorted(records) for name, records in got.items()} == {
        name: [(n, n) for n in range(SIZES[name])] for name in ("long", "edge", "short")}


def test_tries_are_bounded_and_refusals_final():
    calls = []

    def flaky(*request):
        calls.append(request)
        return [(500, ""), (200, '{"not": "a list"}'), (200, "[1]")][len(calls) - 1]

    assert fetch_page(flaky, "e", {}, "f", 0) == [1] and len(calls) == 3
    calls.clear()
    assert fetch_page(lambda *r: calls.append(r) or (503, ""), "e", {}, "f", 0) == FAILED and len(calls) == 3
    calls.clear()
    assert fetch_page(lambda *r: calls.append(r) or (401, ""), "e", {}, "f", 0) == DENIED and len(calls) == 1


def test_answers_cut_short_count_as_failed_tries():
    def cut_short(*request):
        raise http.client.IncompleteRead(b"[")

    assert fetch_page(cut_short, "e", {}, "f", 0) == FAILED


def test_requests_are_ordered_and_keep_keys_out_of_addresses_and_other_hosts():
    seen = []
    fetch_page(lambda *request: seen.append(page_request(*request)) or (200, "[]"), "https://a.test/x", {"X-Key": "secret"}, "2024-06-24", 50)
    assert seen[0].full_url == "https://a.test/x?from=2024-06-24&sort_field=_id&sort_direction=asc&limit=50&offset=50"
    assert seen[0].get_header("X-key") == "secret"
    moved = lambda url: SameHostRedirects().redirect_request(seen[0], None, 302, "Found", {}, url)
    assert moved("https://b.test/x") is None and moved("http://a.test/x") is None
    assert moved("https://a.test/y").full_url == "https://a.test/y"


def test_data_source_reads_what_a_scan_reads(spark):
    spark.dataSource.register(MadeUpApi)
    sources = made_up_sources(spark)
    found = whole_sources(spark.read.format(FORMAT).option("secretSources", sources_option(sources)).load())
    scanned = scan_live(sources, answer).select(*found.columns)
    assert found.exceptAll(scanned).isEmpty() and scanned.exceptAll(found).isEmpty()
    assert "right" not in spark.read.format(FORMAT).option("secretSources", sources_option(sources)).load()._jdf.queryExecution().toString()


def test_stream_asks_busy_sources_again_and_reads_each_page_once(spark, tmp_path):
    """Made-up sources whose pages answer from the seventh try on; none is read again because another was busy."""
    asked = tmp_path / "asked"

    def busy(endpoint, headers, query):
        mine = asked / f"{endpoint}-{query['offset']}"
        mine.mkdir(parents=True, exist_ok=True)
        (mine / uuid.uuid4().hex).touch()
        if query["offset"] == 0 and len(list(mine.iterdir())) < 7:
            return 503, ""
        return answer(endpoint, headers, query)

    spark.dataSource.register(type("BusyApi", (PagedApi,), {"fetch": staticmethod(busy)}))
    sources = sources_option(made_up_sources(spark, ("long", "short")))
    records = spark.readStream.format(FORMAT).option("secretSources", sources).load()
    wh, seen = Warehouse(spark, str(tmp_path / "warehouse")), made_up_sources(spark, ("long", "short"))
    for feed in ("couriers", "restaurants", "deliveries"):
        wh.publish(f"dds_{feed}", spark.createDataFrame([], TABLE_DDL[f"dds_{feed}"]))
    wh.publish("dm_courier_ledger", spark.createDataFrame([], TABLE_DDL["dm_courier_ledger"]))
    seen = seen.selectExpr("source_id", "'restaurants' as feed", "timestamp_ntz'2024-06-24 00:00:00' as update_ts")
    live_ledger_stream(wh, records, seen, str(tmp_path / "checkpoint"), rounds=1)
    # Six tries without an answer, then one for the size and one for the records.
    assert {name: len(list((asked / name).iterdir())) for name in ("long-0", "short-0")} == {"long-0": 8, "short-0": 8}


def test_request_from_is_utc_text(spark):
    times = spark.sql("select timestamp_ntz'2024-03-10 01:15:07.9' as t, -90 as m")
    assert times.select(request_from(F.col("t"), F.col("m"))).first()[0] == "2024-03-03 02:45:07"
