"""Embedding groups against brute force, components, and archives read back."""

import gzip
import hashlib
import io
from base64 import b32encode

import numpy as np
import pytest

from ledgerflow.llm import embedding_dedup, warc
from ledgerflow.llm.components import connected_components
from ledgerflow.session import scratch_location


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 30)] + [(3, 3), (None, 4), (8, 7)]
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(7, 30)}}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


@pytest.mark.parametrize("window", [256, 16])
def test_vector_links_equal_brute_force(spark, window):
    random = np.random.default_rng(4)
    centres = random.standard_normal((60, 24))
    # One dense group is larger than the smaller window.
    near = np.concatenate([np.repeat(centres[:1], 90, 0), np.repeat(centres, 5, 0)])
    data = (near + 0.08 * random.standard_normal(near.shape)).tolist()
    data += [data[0], data[0], [0.0] * 24, None, [], [float("nan")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0], [float("inf")] + [1.0] * 23]
    rows = [(i, vector, "x") for i, vector in enumerate(data)]
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string"), window=window).collect()}
    usable = [i for i, v in enumerate(data) if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([data[i] for i in usable])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    assert len(found) == len(data)
    assert [found[i].n_links for i in usable] == linked.sum(axis=1).tolist()
    assert all(found[i].component_id == found[j].component_id for a, i in enumerate(usable) for b, j in enumerate(usable) if linked[a, b])
    last = len(data) - 1
    assert found[last - 1].component_id == last - 2 and found[last].kept and found[last].n_links == 0


# Invented pages; two payloads repeat, one is larger than a chunk.
PAGES = [
    (5, "http://a.example/x y", "<p>één</p>"), (2, None, "<p>één</p>"), (9, "http://b.example/", None), (3, "u", ""),
    (4, "v", "WARC/1.1\r\n\r\n" * 9), (6, "w", "ab" * 900_000),
]


def test_archives_give_back_every_payload(spark):
    pages = spark.createDataFrame([(*page, "x", "y") for page in PAGES], "page_id long, url string, html string, digest string, n string")
    warc.write_archives(pages, folder := scratch_location(spark, "archives"))
    rows = warc.read_archives(spark, folder, chunk_bytes=500_000).toPandas().sort_values("chunk_no")
    first = {}
    for page, _, html in sorted(PAGES):
        payload = (html or "").encode()
        own = rows[rows.record_id == f"urn:page:{page}"]
        last = own[own["last"]].iloc[0]
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        assert (last.payload_bytes, last.payload_digest, last.declared_digest) == (len(payload), digest, digest)
        again = payload in first
        assert last.refers_to == (f"urn:page:{first[payload]}" if again else None)
        assert b"".join(own.data) == (b"" if again else payload)
        first.setdefault(payload, page)
    assert own.shape[0] == 1 and (rows.record_id == "urn:page:6").sum() == 4
    warc.write_archives(pages.where("false"), empty := scratch_location(spark, "archives"))
    assert warc.read_archives(spark, empty).count() == 0


def test_truncated_record_is_an_error():
    # A record made up to end early.
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nContent-Length: 90\r\n\r\nshort"
    with pytest.raises(EOFError):
        list(warc.stream_records(gzip.GzipFile(fileobj=io.BytesIO(gzip.compress(record)))))


def test_pairs_are_found_among_vectors_in_a_cone(spark):
    # Invented vectors with a mean cosine of 0.75, each of the first 300 with a partner at 0.91.
    random = np.random.default_rng(8)
    rows = random.standard_normal((1500, 64))
    rows[:, 0] = 0
    rows *= 0.5 / np.linalg.norm(rows, axis=1, keepdims=True)
    rows[:, 0] = 0.75**0.5
    aside = random.standard_normal((300, 64))
    aside -= (aside * rows[:300]).sum(axis=1, keepdims=True) * rows[:300]
    partners = 0.91 * rows[:300] + (1 - 0.91**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = spark.createDataFrame(list(enumerate(np.concatenate([rows, partners]).tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.component_id for r in embedding_dedup.similar_vectors(vectors, window=8).collect()}
    assert sum(found[i] == found[1500 + i] for i in range(300)) >= 0.98 * 300


def test_pages_without_an_id_or_payload_are_archived_too(spark, tmp_path):
    """Made-up pages: two share a payload with one that has no id."""
    pages = [(3, "http://a.test/", "x"), (None, "http://b.test/", "x"), (1, None, "x"), (4, "http://c.test/", None)]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = {(row.page_id, row.payload_bytes, row.record_type, row.refers_to) for row in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert found == {(1, 1, "response", None), (3, 1, "revisit", 1), (None, 1, "response", None), (4, 0, "response", None)}
