"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one binary hash tree for each language, and the trees'
tops are the leaves of a last tree.  Leaves are numbered in their order and cut
into blocks of neighbours.  On the way up, every block shrinks to one node, and
these nodes are cut into blocks again, until one is left.  On the way down, a
block's rows meet the few nodes outside the block that they need: one task then
reduces the block, joins its proofs with the outer ones and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.components import cut_lineage

#: Neighbouring nodes that one task reduces, as a power of two.
BLOCK_LEVELS = 12
PATHS = "tree STRING, position BIGINT, path ARRAY<STRING>, subroot STRING, root STRING"
PROOFS = "doc_id STRING, leaf STRING, subroot STRING, root STRING, proof ARRAY<STRING>, folded_root STRING"


def digest(nodes: list[str]) -> str:
    """SHA-256 of the texts one after another, in lower-case hexadecimal digits."""
    return sha256("".join(nodes).encode()).hexdigest()


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else byte count, colon and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_of(nodes: list[str], count: int) -> list[list[str]]:
    """``nodes`` and ``count`` levels above them; each node covers two of the level below, the last perhaps one."""
    levels = [nodes]
    for _ in range(count):
        below = levels[-1]
        levels.append([digest(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def path_of(levels: list[list[str]], place: int) -> list[str]:
    """A node's siblings on the way up: ``L`` or ``R`` for their side and the digest, or nothing."""
    path = []
    for level in levels[:-1]:
        other = place ^ 1
        path.append(("L" if other < place else "R") + level[other] if other < len(level) else "")
        place >>= 1
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The top that a leaf and its siblings give."""
    for step in path:
        leaf = digest([step[1:], leaf] if step[:1] == "L" else [leaf, step[1:]])
    return leaf


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` among those of their ``tree``, from 0, and the tree's ``size``.

    Rows are sorted in ranges, so that a large tree is spread over many
    tasks; only each range's count is then summed up.
    """
    lines = nodes.withColumn("line", F.monotonically_increasing_id())
    ranges = lines.repartitionByRange("tree", *order, "line").sortWithinPartitions("tree", *order, "line")
    ranges = cut_lineage(
        ranges.withColumn("range", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id())
    )
    counts = ranges.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    before = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree",
        "range",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    return ranges.join(starts, ["tree", "range"]).withColumn("position", F.col("line") + F.col("shift")).drop(
        "range", "line", "shift"
    )


def _levels_in_block(size: int) -> int:
    """Levels that a block of a tree with ``size`` nodes still has, itself left out."""
    return min(int(size - 1).bit_length(), BLOCK_LEVELS)


def _block() -> Column:
    return F.shiftright("position", BLOCK_LEVELS)


def _block_tops(nodes: DataFrame) -> DataFrame:
    """One node for each block of ``nodes``."""

    def top(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block, size = block.sort_values("position"), int(block["size"].iloc[0])
        found = levels_of(block["digest"].tolist(), _levels_in_block(size))[-1][0]
        return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [-(-size >> BLOCK_LEVELS)], "digest": [found]})

    groups = nodes.select("tree", "position", "size", "digest").groupBy("tree", _block().alias("block"))
    return cut_lineage(groups.applyInPandas(top, "tree STRING, position BIGINT, size BIGINT, digest STRING"))


def _meet(nodes: DataFrame, outer: DataFrame, finish, schema: str) -> DataFrame:
    """``finish(rows, paths, subroot, root)`` for each block of nodes and the path of its top."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block, top = block.sort_values("position"), above.iloc[0]
        levels = levels_of(block["digest"].tolist(), _levels_in_block(int(block["size"].iloc[0])))
        rest = list(top["path"])
        return finish(block, [path_of(levels, i) + rest for i in range(len(block))], top["subroot"], top["root"])

    outer = outer.withColumnRenamed("position", "block")
    return nodes.withColumn("block", _block()).groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(join, schema)


def _paths(nodes: DataFrame, forest: bool = True) -> DataFrame:
    """What leads from each node to its tree's top and, of a ``forest``, on to the root."""
    if (nodes.agg(F.max("size")).first()[0] or 0) > 1:

        def finish(block, paths, subroot, root):
            return pd.DataFrame(
                {"tree": block["tree"], "position": block["position"], "path": paths, "subroot": subroot, "root": root}
            )

        return _meet(nodes, _paths(_block_tops(nodes), forest), finish, PATHS)
    if not forest:
        nothing = F.array().cast("array<string>").alias("path")
        return nodes.select("tree", "position", nothing, F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    trees = numbered(nodes.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    tops = _paths(trees, forest=False).select("position", "path", "root")
    return trees.join(tops, "position").selectExpr("name AS tree", "0L AS position", "path", "digest AS subroot", "root")


def dataset_manifest(
    docs: DataFrame,
    leaf: Column,
    tree: Column,
    claimed: Column | None = None,
    id_column: str = "doc_id",
) -> DataFrame:
    """The proof of every row and what it gives for the row as ``claimed``.

    ``leaf`` is a row's digest (see ``row_digest``), ``tree`` the text that
    names its tree; trees are ordered by name, null first.  Within a tree, rows
    are ordered by id, null first, then by leaf, so repeated rows stand next to
    each other, each a leaf of its own.  Returns ``(doc_id, leaf, subroot, root,
    proof, folded_root)``: ``proof`` lists the siblings from the leaf to the
    root as ``L`` or ``R`` for their side and their digest, with an empty text
    where a node has none; ``folded_root`` is the root from the digest
    ``claimed`` (the leaf where null) and the proof.  It equals ``root`` if
    the row is unchanged.  A very long text only has to fit its own row, and
    other columns of ``docs`` are ignored.  An empty table returns no rows.
    """
    leaves = cut_lineage(
        docs.select(
            docs[id_column].cast("bigint").alias("doc_id"),
            F.coalesce(F.concat(F.lit("="), tree.cast("string")), F.lit("")).alias("tree"),
            leaf.alias("digest"),
            (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed"),
        )
    )
    nodes = numbered(leaves, ["doc_id", "digest"])

    def finish(block, paths, subroot, root):
        claims = block["claimed"].where(block["claimed"].notna(), block["digest"])
        folded = [fold(c, p) for c, p in zip(claims, paths)]
        return pd.DataFrame(
            {"doc_id": block["doc_id"], "leaf": block["digest"], "subroot": subroot, "root": root, "proof": paths, "folded_root": folded}
        )

    # As text, ids keep all their digits where pandas has nulls beside them.
    named = nodes.withColumn("doc_id", F.col("doc_id").cast("string"))
    proofs = _meet(named, _paths(_block_tops(nodes)), finish, PROOFS)
    return proofs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
