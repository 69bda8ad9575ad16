"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root

MAX_ROUNDS = 60


def _state(edges: DataFrame) -> tuple:
    """A size and an order-free digest: equal for equal link sets."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two long columns ``u`` and ``v``, in either direction and
    with repeats; rows with a null end or ``u = v`` link nothing.  Every step
    moves links towards smaller nodes by a grouped minimum and a join, so no
    component is ever gathered in one task, nor broadcast.  Links are
    checkpointed after each round; nodes without links are not returned.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where("u > v").distinct().checkpoint()
    before = _state(edges)
    for _ in range(MAX_ROUNDS):
        if not before[0]:
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.where("v > u").join(low.hint("merge"), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        joined = large.join(low.hint("merge"), "u")
        edges = joined.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u > v").unionByName(
            low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        now = _state(edges)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
