"""Near-duplicate embeddings by sorted projection passes.

In each pass every vector gets a key of 64 random hashes, one bit for the side
of each random hyperplane.  Sorted by that key, similar vectors tend to stand
close together, so each is compared with a bounded number of neighbours, in
overlapping blocks of the sorted order.  Verified pairs of all passes are united
into components.  Inside a component all pairs are then counted exactly, in
tiles of bounded size, so a dense group larger than the window loses no link.
"""

from __future__ import annotations

from math import acos, ceil, log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.storage import materialise
from ledgerflow.operators.ordering import with_global_position
from ledgerflow.sources.tables import read_table

THRESHOLD = 0.9
WINDOW = 256
MISSED = 0.01
TILE = 1024
SEED = 11
# Passes that are sorted to see how the hashes divide the vectors, and the part of the places that must be covered.
TRIALS = 4
COVERED = 0.95


def passes_needed(bits: int, threshold: float, missed: float) -> int:
    """Passes after which a pair at ``threshold`` has been missed with a chance of about ``missed``.

    Two vectors meet in a window if they agree on the ``bits`` leading hashes
    that it takes to cut the table into windows.
    """
    agree = (1 - acos(threshold) / pi) ** max(1, bits)
    return max(2, ceil(log(missed) / log(1 - agree)))


def _units(vectors: pd.Series) -> np.ndarray:
    """Rows of unit length in double precision; scaling first keeps squares within range."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _roots(linked: np.ndarray) -> np.ndarray:
    """The lowest row reachable from each row of a symmetric link matrix."""
    roots = np.arange(len(linked))
    while True:
        lower = np.minimum(roots, np.where(linked, roots, len(roots)).min(axis=1, initial=len(roots)))
        lower = lower[lower]
        if (lower == roots).all():
            return roots
        roots = lower


def _projection_keys(passes: int):
    @F.pandas_udf("array<bigint>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for size, group in vectors.groupby(vectors.map(len)):
            planes = np.random.default_rng(SEED).standard_normal((size, 64 * passes))
            bits = np.packbits(_units(group) @ planes > 0, axis=1)
            signed = (bits.view(">u8").astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
            out[group.index] = list(signed)
        return out

    return keys


def _sorted_keys(classes: DataFrame, passes: int) -> DataFrame:
    """``node``, ``dimension``, ``turn`` and ``key`` of each vector in each pass, with the ``position`` in sorted order."""
    rows = classes.select(
        "node", F.size("vector").alias("dimension"), F.posexplode(_projection_keys(passes)("vector")).alias("turn", "key"))
    return with_global_position(rows, [F.col(c) for c in ("dimension", "turn", "key", "node")], "position")


def bits_to_windows(classes: DataFrame, threshold: float, window: int) -> int:
    """How many leading hashes cut nearly all of the table into windows.

    Vectors that point in similar directions share many hashes, so this is
    measured: rows one window apart still share all but the last of them.
    Rows whose whole keys are as close as those of linked vectors do not count,
    since a group larger than the window is held together by its neighbours.
    """
    placed = materialise(_sorted_keys(classes, TRIALS), "trial-keys")
    later = placed.select((F.col("position") - window).alias("position"), "dimension", "turn", F.col("key").alias("other"))
    unlike = placed.join(later, ["position", "dimension", "turn"]).select(F.col("key").bitwiseXOR(F.col("other")).alias("unlike")).where(
        F.bit_count("unlike") > 64 * acos(threshold) / pi)
    shared = unlike.agg(F.percentile_approx(64 - F.length(F.bin("unlike")), COVERED, 10_000)).first()[0]
    return 0 if shared is None else shared + 1


def window_links(classes: DataFrame, threshold: float, window: int, passes: int) -> DataFrame:
    """Links ``u``, ``v`` that join all vectors found similar within a window of some pass.

    A block holds ``4 * window`` rows of the sorted order and the ``window``
    rows after them.  It returns the links that hold its groups together, not
    all of their pairs.
    """
    placed = _sorted_keys(classes, passes)
    length = 4 * window
    block, place = F.floor(F.col("position") / length), F.col("position") % length
    placed = placed.withColumn(
        "block", F.explode(F.when((place < window) & (block > 0), F.array(block - 1, block)).otherwise(F.array(block))))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"u": [], "v": []}, dtype="int64")]
        for _, part in rows.sort_values("position").groupby(["dimension", "turn"]):
            units, at = _units(part["vector"]), part["position"].to_numpy()
            linked = (units @ units.T >= threshold) & (np.abs(at[:, None] - at) <= window)
            nodes = part["node"].to_numpy()
            found.append(pd.DataFrame({"u": nodes, "v": nodes[_roots(linked)]}).query("u != v"))
        return pd.concat(found)

    return placed.select("block", "position", "dimension", "turn", "node").join(
        classes.select("node", "vector"), "node").groupBy("block").applyInPandas(link, "u bigint, v bigint")


def exact_link_counts(members: DataFrame, threshold: float, tile: int = TILE) -> DataFrame:
    """``node`` and ``linked``: how many vectors of its component each class links to, copies included.

    ``members`` has ``component``, ``node``, ``copies`` and ``vector``.  Small
    components share a task; a large one is cut into tiles, and each pair of
    tiles is compared on its own.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / tile).alias("tiles"))
    total = members.count()
    shared = F.pmod(F.xxhash64("component"), F.lit(max(1, total // tile)))
    small, mine = F.col("tiles") == 1, F.col("mine")
    pairs = members.join(sizes, "component").withColumn("mine", F.pmod(F.xxhash64("node"), F.col("tiles"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    ).select(
        F.when(small, shared).otherwise(F.col("component")).alias("place"),
        F.least(mine, "other").alias("low"), F.greatest(mine, "other").alias("high"),
        "component", "node", "copies", "vector", "mine")

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        out = []
        for _, part in rows.groupby(["component", part_size(rows)]):
            units, copies = _units(part["vector"]), part["copies"].to_numpy()
            linked = units @ units.T >= threshold
            np.fill_diagonal(linked, False)
            if low != high:
                mine = part["mine"].to_numpy()
                linked &= mine[:, None] != mine
            out.append(pd.DataFrame({"node": part["node"], "linked": linked @ copies}))
        return pd.concat(out)

    def part_size(rows: pd.DataFrame) -> pd.Series:
        return rows["vector"].map(len).rename("dimension")

    counted = pairs.groupBy("place", "low", "high").applyInPandas(count, "node bigint, linked bigint")
    return counted.groupBy("node").agg(F.sum("linked").alias("linked"))


def similar_vectors(
    vectors: DataFrame, threshold: float = THRESHOLD, window: int = WINDOW, missed: float = MISSED,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors link at a cosine of at least ``threshold``; one is kept for each
    component, that with the smallest id.  Equal vectors are compared once and
    counted as often as they occur.  Vectors that are null, empty, zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different lengths.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    usable = F.coalesce(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0), F.lit(False))
    classes = materialise(
        rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    passes = passes_needed(bits_to_windows(classes, threshold, window), threshold, missed)
    components = connected_components(window_links(classes, threshold, window, passes))
    members = materialise(classes.join(components, "node"), "similar-vectors")
    counts = exact_link_counts(members, threshold)
    named = classes.join(members.select("node", "component"), "node", "left").join(counts, "node", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    found = rows.where(usable).join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select(
        "vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings, whatever their labels, and the one to keep of each."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
