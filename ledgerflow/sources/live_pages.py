"""Reading live paged JSON endpoints in parallel ranges of offsets.

An endpoint answers a request for an offset with a JSON array of the records
from there on, as many as it likes, and with an empty one past its end.  Its
size is unknown, so it is read in waves: each wave splits the next stretch of
offsets into ranges, which tasks read side by side, and is twice as long as
the one before.  A source is done once a range meets its end.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import urlencode, urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.periods import LOOKBACK
from ledgerflow.session import scratch_location

# (endpoint, headers, query) -> (HTTP status, body); may raise OSError.
Fetch = Callable[[str, dict[str, str], dict[str, str | int]], tuple[int, str]]
# Offsets only mean something in a fixed order.
ORDER = {"sort_field": "_id", "sort_direction": "asc"}
PAGE_LIMIT = 50
TRIES = 3
TIMEOUT_SECONDS = 30
PAUSE_SECONDS = 0.2
RANGE = 1000
# Ranges that a task reads at the same time, as most of its time is spent waiting.
AT_ONCE = 16
DENIED, FAILED = "denied", "failed"
FOUND_DDL = "source_id bigint, record_offset bigint, record string, error string, ended boolean"


def request_from(started_at: Column, utc_offset_minutes: Column) -> Column:
    """The lookback bound of a run that began at a local time, as text in UTC; the fraction is dropped."""
    utc = started_at - F.make_dt_interval(mins=utc_offset_minutes)
    return F.substring((utc - F.lit(LOOKBACK)).cast("string"), 1, 19)


class SameHostRedirects(urllib.request.HTTPRedirectHandler):
    """Follows redirects inside a host only, as access keys go along."""

    def redirect_request(self, req, fp, code, msg, headers, newurl):
        if urlsplit(newurl)[:2] != urlsplit(req.full_url)[:2]:
            return None
        return super().redirect_request(req, fp, code, msg, headers, newurl)


def page_request(endpoint: str, headers: dict[str, str], query: dict[str, str | int]) -> urllib.request.Request:
    """One GET request; access keys go in headers, never in the address."""
    return urllib.request.Request(f"{endpoint}{'&' if '?' in endpoint else '?'}{urlencode(query)}", headers=headers)


def http_fetch(endpoint: str, headers: dict[str, str], query: dict[str, str | int]) -> tuple[int, str]:
    opener = urllib.request.build_opener(SameHostRedirects)
    try:
        with opener.open(page_request(endpoint, headers, query), timeout=TIMEOUT_SECONDS) as answer:
            return answer.status, answer.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, ""


def fetch_page(fetch: Fetch, endpoint: str, headers: dict[str, str], request_from: str, offset: int) -> list | str:
    """The records from ``offset`` on in ``_id`` order, or the error after a refusal or the last try."""
    query = {"from": request_from, **ORDER, "limit": PAGE_LIMIT, "offset": offset}
    for tried in range(TRIES):
        # Busy endpoints get a longer pause before each further try.
        time.sleep(PAUSE_SECONDS * tried)
        try:
            status, body = fetch(endpoint, headers, query)
            if status == 401:
                return DENIED
            page = json.loads(body) if status == 200 else None
        except (OSError, ValueError, http.client.HTTPException):
            continue
        if isinstance(page, list):
            return page
    return FAILED


def _range_reader(fetch: Fetch) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    columns = [part.split()[0] for part in FOUND_DDL.split(", ")]

    def read_range(row) -> pd.DataFrame:
        found, offset, end = [], row.start, row.start + RANGE
        while offset < end:
            page = fetch_page(fetch, row.endpoint, dict(row.headers), row.request_from, offset)
            if not page or isinstance(page, str):
                found.append((row.source_id, None, None, page or None, not page))
                break
            # The page may run on into the next range, which reads those records itself.
            found += [(row.source_id, offset + i, json.dumps(record, ensure_ascii=False), None, False)
                      for i, record in enumerate(page[: end - offset])]
            offset += len(page)
        return pd.DataFrame(found, columns=columns).astype({"record_offset": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for batch in batches:
                for at in range(0, len(batch), AT_ONCE):
                    yield from pool.map(read_range, batch.iloc[at : at + AT_ONCE].itertuples())

    return read


def scan_live(sources: DataFrame, fetch: Fetch = http_fetch, first_ranges: int = 4) -> DataFrame:
    """Every record of each source that can be read whole, and one row for each that cannot.

    ``sources`` has ``source_id`` (unique), ``endpoint``, ``request_from`` and
    ``headers``, a map that every request sends.  A refusal (401) is final and gives the error
    ``denied``; anything else but a JSON array is tried three times in all,
    then gives ``failed``.  Such a source has no record rows.  Access keys
    reach the tasks that send them and are in no output.
    """
    spark = sources.sparkSession
    waves, left, start, ranges = [], sources, 0, first_ranges
    while True:
        offsets = F.expr(f"sequence({start}L, {start + (ranges - 1) * RANGE}L, {RANGE}L)")
        stretch = left.withColumn("start", F.explode(offsets))
        path = scratch_location(spark, "live-pages")
        spread = stretch.repartition(max(ranges, spark.sparkContext.defaultParallelism), "source_id", "start")
        spread.mapInPandas(_range_reader(fetch), FOUND_DDL).write.parquet(path)
        waves.append(spark.read.schema(FOUND_DDL).parquet(path))
        done = waves[-1].where("ended or error is not null").select("source_id").distinct()
        left = left.join(done, "source_id", "left_anti")
        if left.isEmpty():
            break
        start, ranges = start + ranges * RANGE, ranges * 2
    found = reduce(DataFrame.unionByName, waves)
    rows = whole_sources(found.drop("ended"))
    return sources.select("source_id", "endpoint", "request_from").join(rows, "source_id")


def whole_sources(found: DataFrame) -> DataFrame:
    """``source_id``, ``record_offset``, ``record`` and ``error``, without the records of sources that met an error.

    Such a source has one row; a refusal counts before a failure, whichever range met it.
    """
    errors = found.where("error is not null").groupBy("source_id").agg(F.min("error").alias("error"))
    records = found.where("record_offset is not null").join(errors.select("source_id"), "source_id", "left_anti")
    return records.unionByName(errors, allowMissingColumns=True)
