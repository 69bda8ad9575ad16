"""The manifest against a plain Merkle tree, and its proofs against changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import manifest as merkle


def plain_hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The top node, and for each leaf the siblings of its path, put together."""
    paths, places, ups = [""] * len(nodes), list(range(len(nodes))), []
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, place in enumerate(places):
            run, slot = runs[place // fanout], place % fanout
            paths[leaf] += "".join(run[:slot] + run[slot + 1 :])
        places = [place // fanout for place in places]
        nodes = [plain_hash(*run) for run in runs]
    return nodes[0], paths


@pytest.mark.parametrize("fanout, levels", [(2, 2), (3, 1), (2, 10)])
def test_roots_and_paths_equal_a_plain_tree(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 1, "": 2, "=": 7, "de": 8, "en": 37, "é": 5}
    rows = [(lang, i, f"{lang}{i}") for lang, size in sizes.items() for i in range(size)]
    # Columns whose names the operator uses itself, a repeated row and a row without an id.
    rows += [("en", 3, "en3"), ("en", None, "none")]
    leaves = spark.createDataFrame(rows, "lang string, pos int, row string").withColumns(
        {"leaf": F.sha2("row", 256), "path": F.lit(1)})
    found = merkle.manifest(leaves, "lang", "pos", fanout=fanout)
    proof = F.aggregate("path", F.lit(""), lambda text, beside: F.concat(text, beside["before"], beside["after"]))
    got = found.select("lang", "pos", "leaf", "subroot", "root", proof, merkle.fold("leaf")).collect()

    want, tops = [], {}
    for lang in sizes:
        own = sorted(((i, plain_hash(text)) for name, i, text in rows if name == lang), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        tops[lang], paths = plain_tree([leaf for _, leaf in own], fanout)
        want += [(lang, i, leaf, tops[lang], path) for (i, leaf), path in zip(own, paths)]
    order = sorted(tops, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = plain_tree([tops[lang] for lang in order], fanout)
    want = [(lang, i, leaf, top, root, path + above[order.index(lang)], root) for lang, i, leaf, top, path in want]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_table_has_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], "lang string, id int, leaf string"), "lang", "id").collect() == []


def test_changed_documents_fail_their_proof(spark, odd):
    docs = {row.doc_id: row for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = merkle.document_manifest(spark, odd).collect()
    assert len(found) == len(docs) and len({row.root for row in found}) == 1
    for row in found:
        doc = docs[row.doc_id]
        values = [None if v is None else str(v) for v in (doc.doc_id, doc.source, doc.lang, doc.n_chars, doc.text)]
        assert row.leaf == plain_hash(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))
        changed = merkle_hit(doc.doc_id) and doc.n_chars is not None
        assert row.verified == (not changed) == (row.folded_root == row.root)


def merkle_hit(doc_id):
    from zlib import crc32

    return crc32(str(doc_id).encode()) % 7 == 0
