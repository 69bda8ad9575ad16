"""Writing pages to WARC archives and streaming them back in bounded chunks.

Records are separate gzip members.  Reading yields a table of chunks, so that a
payload of any size passes through memory one chunk at a time; each chunk
carries the digest and size of the payload up to its own end.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import open_shared
from ledgerflow.session import scratch_location
from ledgerflow.sources.tables import read_table

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"
CHUNKS = pa.schema([
    ("record_id", pa.string()), ("chunk_no", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("uri", pa.string()), ("declared_digest", pa.string()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("last", pa.bool_()),
])


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``digest`` (SHA-1, hexadecimal) and ``refers_to`` to pages with ``page_id`` and a binary ``payload``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, all but
    the one with the smallest id refer to it.  Only ids and digests are
    compared; payloads stay out of that join.
    """
    pages = pages.withColumn("digest", F.sha1("payload"))
    ids = pages.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    first = ids.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    again = ids.join(first.where("n > 1"), "digest").where("page_id > refers_to").select("page_id", "refers_to")
    return pages.join(again.distinct(), "page_id", "left")


def _record(page: dict, date: str) -> tuple[bytes, bytes]:
    """The headers of a page's record and those of the HTTP answer inside it."""
    digest = b32encode(bytes.fromhex(page["digest"])).decode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(page['payload'])}\r\n\r\n").encode()
    revisit = page["refers_to"] is not None
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{RECORD}{page['page_id']}>"),
        ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(http) + (0 if revisit else len(page["payload"]))),
    ]
    if page["url"]:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{RECORD}{page['refers_to']}>")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode(), http


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to archives in the new folder ``folder``.

    A null ``html`` counts as empty, a null ``url`` leaves the target out, and
    repeated rows give repeated records.  Archives are named afresh in every
    task attempt and count only if ``folder``'s ``manifest`` table names them.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = mark_revisits(pages.select("page_id", "url", payload.alias("payload")), least_bytes)
    files, root = open_shared(folder)
    files.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_shared(folder)
        names, out, written = [], None, 0
        for batch in batches:
            for at in range(batch.num_rows):
                page = batch.slice(at, 1).to_pylist()[0]
                if out is None or written >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out, written = files.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                member = zlib.compressobj(level=4, wbits=31)
                blocks = [*_record(page, date)]
                if page["refers_to"] is None:
                    body = memoryview(page["payload"])
                    blocks += [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
                for block in [*blocks, b"\r\n\r\n"]:
                    packed = member.compress(block)
                    out.write(packed)
                    written += len(packed)
                out.write(member.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array(names)], ["archive"])

    pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(
        write, "archive string").write.parquet(f"{folder}/manifest")


def _headers(source: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while (line := source.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def stream_records(source: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The chunks of every record in an uncompressed WARC stream, at least one for each record.

    A revisit has no payload of its own: its size comes from the HTTP header
    and its digest from the record header.
    """
    while (line := source.readline()):
        if not line.strip():
            continue
        fields = _headers(source)
        left = int(fields["content-length"])
        http = {}
        if fields.get("content-type", "").startswith("application/http") and left:
            begin = source.readline()
            lines = [begin]
            while lines[-1].strip():
                lines.append(source.readline())
            left -= sum(map(len, lines))
            http = dict(x.decode("latin-1").lower().strip().split(":", 1) for x in lines[1:-1] if b":" in x)
        declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        row = {
            "record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "uri": fields.get("warc-target-uri"),
            "declared_digest": declared,
        }
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "data": b"", "last": True, "payload_digest": declared,
                         "payload_bytes": int(http["content-length"]) if "content-length" in http else None}
            continue
        digest, size, chunk = hashlib.sha1(), 0, 0
        while True:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"{row['record_id']} ends {left} bytes early")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield row | {"chunk_no": chunk, "data": data, "payload_bytes": size, "last": not left,
                         "payload_digest": b32encode(digest.digest()).decode()}
            chunk += 1
            if not left:
                break


def read_archives(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunks of all records in ``folder``'s archives, numbered from 0 within each record.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to the end of
    the chunk, so the row with ``last`` set describes the whole payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_shared(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, held = [], 0
            with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                for row in stream_records(source, chunk_bytes):
                    rows.append(row)
                    held += len(row["data"])
                    if held >= 4 * CHUNK_BYTES or len(rows) >= 5_000:
                        yield pa.RecordBatch.from_pylist(rows, CHUNKS)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, CHUNKS)

    return spark.read.parquet(f"{folder}/manifest").mapInArrow(
        read,
        "record_id string, chunk_no bigint, record_type string, refers_to string, uri string, declared_digest string, "
        "data binary, payload_bytes bigint, payload_digest string, last boolean")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe each one's record as the archives give it back; one without an id has none."""
    folder = scratch_location(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = lambda column: F.substring_index(column, ":", -1).try_cast("bigint")
    return read_archives(spark, folder).where("last").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
