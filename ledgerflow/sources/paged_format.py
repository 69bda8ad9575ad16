"""Paged JSON endpoints as a Spark data source, for batches and streams.

    spark.dataSource.register(PagedApi)
    spark.read.format("paged_api").option("secretSources", sources_option(sources)).load()

Every source is cut into ranges of offsets.  Tasks read them side by side, each task
several at once, so that waiting for busy endpoints takes little of their time.  Its
size is found beforehand with a few requests, many sources at a time.  A stream's position is the offset
that each source has reached, so it goes on from there after a restart.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ledgerflow.sources.live_pages import AT_ONCE, DENIED, FAILED, RANGE, Fetch, fetch_page, http_fetch

FORMAT = "paged_api"
ROW_DDL = "source_id bigint, record_offset bigint, record string, error string"
# Sources whose size is looked for at the same time.
ASKED_AT_ONCE = 32
# How often a stream repeats the tries of a request before it stops.
ROUNDS = 4


def sources_option(sources: DataFrame) -> str:
    """The option ``secretSources`` from a table as :func:`~ledgerflow.sources.live_pages.scan_live` takes it.

    It holds access keys; Spark hides options of such a name in plans and logs.
    ``sources`` has one row for each endpoint and goes through the driver.
    """
    return json.dumps([row.asDict() for row in sources.select("source_id", "endpoint", "request_from", "headers").collect()])


class OffsetRange:
    """Records ``start`` to ``end`` of a source, or the error it gave instead."""

    def __init__(self, source: dict, start: int, end: int, error: str | None = None):
        self.source, self.start, self.end, self.error = source, start, end, error


class Ranges(InputPartition):
    """What one task reads."""

    def __init__(self, parts: list[OffsetRange]):
        self.parts = parts


def shared_out(parts: list[OffsetRange]) -> list[Ranges]:
    return [Ranges(parts[at : at + AT_ONCE]) for at in range(0, len(parts), AT_ONCE)]


def ranges(source: dict, start: int, end: int | str) -> list[OffsetRange]:
    if isinstance(end, str):
        return [OffsetRange(source, 0, 0, end)]
    return [OffsetRange(source, at, min(at + RANGE, end)) for at in range(start, end, RANGE)]


class _Endpoints:
    """Requests that planning and reading share."""

    def __init__(self, fetch: Fetch, sources: list[dict]):
        self.fetch, self.sources = fetch, sources

    def page(self, source: dict, offset: int) -> list | str:
        return fetch_page(self.fetch, source["endpoint"], source["headers"], source["request_from"], offset)

    def end(self, source: dict) -> int | str:
        """The number of a source's records, found by doubling an offset and then halving the gap, or its error."""
        known, beyond, offset = 0, None, 0
        while beyond is None or known < beyond:
            page = self.page(source, offset)
            if isinstance(page, str):
                return page
            if page:
                known = max(known, offset + len(page))
            else:
                beyond = offset
            offset = max(known, 2 * offset) if beyond is None else (known + beyond) // 2
        return known

    def ends(self) -> list[int | str]:
        with ThreadPoolExecutor(ASKED_AT_ONCE) as pool:
            return list(pool.map(self.end, self.sources))

    def rows(self, part: OffsetRange) -> Iterator[tuple]:
        """A range's records; its error, if any, comes as a last row."""
        offset, error = part.start, part.error
        while offset < part.end and not error:
            page = self.page(part.source, offset)
            if not page:
                break
            if isinstance(page, str):
                error = page
            else:
                # The page may run on into the next range, which reads those records itself.
                for i, record in enumerate(page[: part.end - offset]):
                    yield part.source["source_id"], offset + i, json.dumps(record, ensure_ascii=False), None
                offset += len(page)
        if error:
            yield part.source["source_id"], None, None, error

    def read(self, partition: Ranges) -> Iterator[tuple]:
        with ThreadPoolExecutor(AT_ONCE) as pool:
            for rows in pool.map(lambda part: list(self.rows(part)), partition.parts):
                yield from rows


class _BatchReader(_Endpoints, DataSourceReader):
    def partitions(self) -> list[Ranges]:
        return shared_out([part for source, end in zip(self.sources, self.ends()) for part in ranges(source, 0, end)])


class _StreamReader(_Endpoints, DataSourceStreamReader):
    """A source that does not answer is asked again, as a stop makes a stream read all of a batch's sources anew.

    After ``ROUNDS`` it stops the stream, which tries again when it is started anew.

    One that refuses its key gives a row with the error ``denied``, once.
    """

    def page(self, source: dict, offset: int) -> list | str:
        for _ in range(ROUNDS):
            page = super().page(source, offset)
            if page != FAILED:
                break
        return page

    def initialOffset(self) -> dict:
        return {str(source["source_id"]): 0 for source in self.sources}

    def latestOffset(self) -> dict:
        ends = {str(source["source_id"]): end for source, end in zip(self.sources, self.ends())}
        if silent := [name for name, end in ends.items() if end == FAILED]:
            raise OSError(f"sources {', '.join(silent)} did not answer")
        return ends

    def partitions(self, start: dict, end: dict) -> list[Ranges]:
        parts = []
        for source in self.sources:
            since, until = (offsets.get(str(source["source_id"]), 0) for offsets in (start, end))
            if since != until:
                parts += ranges(source, 0 if since == DENIED else since, until)
        return shared_out(parts)

    def read(self, partition: Ranges) -> Iterator[tuple]:
        for row in super().read(partition):
            if row[3] == FAILED:
                raise OSError(f"source {row[0]} did not answer")
            yield row


class PagedApi(DataSource):
    """Rows of ``source_id``, ``record_offset`` and ``record``, or of ``source_id`` and ``error``.

    Give batches to :func:`~ledgerflow.sources.live_pages.whole_sources`, which
    drops what was read of a source before it failed.
    """

    fetch: Fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return ROW_DDL

    def _sources(self) -> list[dict]:
        return json.loads(self.options["secretSources"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.fetch, self._sources())

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.fetch, self._sources())
