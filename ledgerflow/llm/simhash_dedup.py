"""Near-duplicate texts by SimHash fingerprints of word shingles.

Fingerprints within ``d`` bits of each other differ in at most ``d`` of their
eight bytes, so they share at least ``8 - d`` bytes at the same positions.  An
inverted index lists fingerprints under every choice of that many positions and
the bytes found there; pairs that meet in a posting are tallied, kept if they
reach the guaranteed number of shared bytes, and verified by their distance.
With two free bytes a posting holds at most 65,536 distinct fingerprints,
however many documents there are.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import materialise
from ledgerflow.sources.tables import read_table

SEED = 42
SHINGLE_WORDS = 3
DISTANCE = 2
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's shingles, repeats included, as a signed integer.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(ends))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (long)."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: fingerprint(text, shingle_words)).astype("int64")

    return docs.withColumn("fingerprint", simhash(text_col))


def _shared_bytes(difference: Column) -> Column:
    """How many of the eight bytes are zero."""
    return sum(F.when(F.shiftright(difference, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for i in range(8))


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``u``, ``v`` of node numbers whose distinct fingerprints differ in at most ``distance`` bits.

    ``prints`` holds ``fingerprint`` and ``node``, one row for each fingerprint.
    """
    least = 8 - distance
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = [signed(sum(255 << 8 * i for i in chosen)) for chosen in combinations(range(8), least)]
    postings = prints.select(
        "fingerprint", "node",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("positions", "bytes"))
    # The planner sizes postings by the far smaller table of fingerprints and would broadcast them.
    a, b = postings.alias("a"), postings.alias("b").hint("merge")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    return a.join(
        b,
        (F.col("a.positions") == F.col("b.positions")) & (F.col("a.bytes") == F.col("b.bytes"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & (_shared_bytes(difference) >= least) & (F.bit_count(difference) <= distance),
    ).select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Documents link at ``distance`` or fewer differing bits, and a component is
    named by its smallest id.  Documents with equal fingerprints, such as all
    empty and null texts, count as one until the end, so a large group of
    copies costs one row in the search.
    """
    own = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = materialise(
        with_fingerprint(own, shingle_words=shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    prints = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(prints, distance))
    named = prints.join(components.hint("merge"), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
