"""A Merkle manifest of a table: one hash for the whole, one for each language, and a proof for each row.

Rows are leaves, ordered by id within their language.  Up to ``fanout``
neighbouring nodes make a run, whose hash is a node of the next level, until one
node is left.  The languages' top nodes are joined to one root in the same way.

Levels are computed with windows over blocks of neighbouring leaves.  A node is
kept in the row of its first leaf, so a node's siblings stand at fixed offsets,
which grow by the fanout with each level.  All levels inside a block share one
sort, and no language is ever gathered in one task: the blocks' top nodes are the
leaves of the next, far smaller table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import materialise
from ledgerflow.operators.ordering import with_global_position
from ledgerflow.sources.tables import read_table

FANOUT = 2
# Levels computed in one block: 1024 leaves for a fanout of 2.
LEVELS = 10


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: str | Column) -> Column:
    """The hash of a row: each value with its length in bytes, so that no two rows look alike; nulls are ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def _levels(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add ``path`` and ``top`` to ``tree``, ``size``, ``pos`` and ``node``, as far as one block goes.

    ``path`` lists what stands ``before`` and ``after`` a leaf's own branch in
    its run, level by level; ``top`` is the block's last node.
    """
    span = fanout ** LEVELS
    block = Window.partitionBy("tree", "block").orderBy("pos")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("block", F.floor(F.col("pos") / span))
    none = F.lit("")
    for level in range(LEVELS):
        step = fanout ** level
        slot = F.floor(F.col("pos") / step) % fanout
        first, running = F.col("pos") % step == 0, F.col("size") > step
        beside = {
            "before": [F.when(slot >= i, F.lag("node", i * step).over(block)) for i in range(fanout - 1, 0, -1)],
            "after": [F.when(slot + i < fanout, F.lead("node", i * step).over(block)) for i in range(1, fanout)]}
        siblings = F.struct(*(F.concat(*(F.coalesce(c, none) for c in columns)).alias(name) for name, columns in beside.items()))
        rows = rows.withColumn("siblings", F.when(first & running, siblings))
        parent = digest(F.col("node"), F.col("siblings.after"))
        rows = rows.withColumns({
            f"siblings_{level}": F.col("siblings"),
            "node": F.when(~running, F.col("node")).when(F.col("pos") % (step * fanout) == 0, parent)})
    # A leaf's siblings on a level stand in the last row before it that starts a node of that level.
    path = F.array(*(F.last(f"siblings_{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)))
    return rows.select(
        *nodes.drop("node").columns, "block", F.filter(path, lambda siblings: siblings.isNotNull()).alias("path"),
        F.first("node").over(so_far).alias("top"))


def prove(leaves: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Add each leaf's ``path`` and its tree's ``top`` to ``tree``, ``pos`` (gapless from 0), ``size`` and ``node``.

    ``size`` is the number of the tree's leaves.  Other columns go along;
    ``node`` is left out.
    """
    inside = materialise(_levels(leaves, fanout), "tree-blocks")
    span = fanout ** LEVELS
    if not inside.where(F.col("size") > span).take(1):
        return inside.drop("block")
    tops = inside.where(F.col("pos") % span == 0).select(
        "tree", F.col("block").alias("pos"), F.ceil(F.col("size") / span).alias("size"), F.col("top").alias("node"))
    above = prove(tops, fanout).select("tree", F.col("pos").alias("block"), F.col("path").alias("above"), F.col("top").alias("whole"))
    return inside.join(above, ["tree", "block"]).select(
        *leaves.drop("node").columns, F.concat("path", "above").alias("path"), F.col("whole").alias("top"))


def fold(leaf: str, path: str = "path") -> Column:
    """The root that a leaf leads to with the siblings of its path."""
    return F.aggregate(path, F.col(leaf), lambda node, beside: digest(beside["before"], node, beside["after"]))


def manifest(rows: DataFrame, tree: str, order: str, leaf: str = "leaf", fanout: int = FANOUT) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row; columns of these names are replaced.

    Each value of the column ``tree``, null included, has a tree of its own,
    with its leaves in the order of the column ``order``, nulls first.  Rows
    with equal values there are ordered by their leaf, so repeated rows are
    leaves of their own.  An empty table gives no rows.
    """
    # Nulls become a key that sorts before all others.
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    keyed = rows.select(key.alias("tree"), F.col(leaf).alias("node"), F.struct(*kept).alias("row"))
    placed = with_global_position(keyed, [F.col("tree"), F.asc_nulls_first(F.col("row")[order]), F.col("node")], "at")
    sizes = placed.groupBy("tree").agg(F.min("at").alias("start"), F.count("*").alias("size"))
    proven = prove(placed.join(sizes, "tree").select(
        "tree", (F.col("at") - F.col("start")).alias("pos"), "size", "node", "row"), fanout)

    tops = with_global_position(proven.where("pos = 0").select("tree", F.col("top").alias("node")), [F.col("tree")], "pos")
    whole = prove(tops.select(
        F.lit("").alias("tree"), "pos", F.lit(tops.count()).cast("bigint").alias("size"), "node", F.struct("tree").alias("row")), fanout)
    above = whole.select("row.tree", F.col("path").alias("above"), F.col("top").alias("root"))
    return proven.join(above, "tree").select(
        "row.*", F.col("top").alias("subroot"), "root", F.concat("path", "above").alias("path"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its proof still holds after some were tampered with.

    One is added to ``n_chars`` where 7 divides the CRC-32 of the id.
    """
    docs = read_table(spark, tables_dir, "documents")
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    leaves = docs.select("doc_id", "lang", row_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
                         F.when(hit, changed).alias("tampered"))
    proven = manifest(leaves, "lang", "doc_id")
    proof = F.aggregate("path", F.lit(""), lambda text, beside: F.concat(text, beside["before"], beside["after"]))
    folded = proven.withColumns({"tampered": F.coalesce("tampered", "leaf"), "proof_sha256": F.sha2(proof, 256)})
    return folded.withColumn("folded_root", fold("tampered")).select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))
