"""Merkle manifest of a dataset: a hash tree over its rows, with a proof for every row.

Rows are the leaves, one tree per group, and the groups' roots are the leaves of a last tree. Every
eight neighbours have the hash of their hashes as parent. The trees are cut into superblocks: subtrees of
4,096 nodes, whatever the size of a group. Going up, a superblock leaves one node for the next stage. Going
down, its nodes meet the siblings that lie outside of it ("outer nodes") in one cogroup, which finishes
the paths inside, joins them with those outside and folds the leaves back to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import materialize

ARITY = 8
LEVELS = 4
SUPERBLOCK = ARITY**LEVELS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 over all fields, each written as its length in bytes, a colon and its value, or as ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def levels_above(nodes: list[str], tree_size: int) -> list[list[str]]:
    """The nodes of a superblock and of each level above them, up to the one node that it leaves."""
    levels = [nodes]
    while len(levels) <= LEVELS and (tree_size > SUPERBLOCK or len(levels[-1]) > 1):
        below = levels[-1]
        levels.append([digest("".join(below[i : i + ARITY])) for i in range(0, len(below), ARITY)])
    return levels


def siblings(nodes: list[str], tree_size: int) -> list[list[tuple[str, str]]]:
    """For every node of a superblock, level by level, the hashes to the left and to the right in its run."""
    around = []
    for level in levels_above(nodes, tree_size)[:-1]:
        runs = [level[i : i + ARITY] for i in range(0, len(level), ARITY)]
        around.append([("".join(run[:i]), "".join(run[i + 1 :])) for run in runs for i in range(len(run))])
    return [[level[i // ARITY**up] for up, level in enumerate(around)] for i in range(len(nodes))]


def fold(node: str, path: Sequence[tuple[str, str]]) -> str:
    """The root that a node and the siblings on its path lead to."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def number_nodes(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``at``, the place of a row in its ``tree`` by ``order``, and ``tree_size``.

    Rows are dealt by ranges, written in order and numbered by where they lie, so that no task holds a whole tree.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    stored = materialize(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "manifest")
    runs = stored.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("tree_size"))
    return stored.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def climb(nodes: DataFrame) -> list[DataFrame]:
    """Stages of all trees: ``nodes``, then what their superblocks leave, until every tree has one node."""

    def leave(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at")
        top, size = group.iloc[0], int(group["tree_size"].iloc[0])
        node = levels_above(group["node"].tolist(), size)[-1][0]
        return pd.DataFrame({"tree": [top["tree"]], "at": [top["at"] // SUPERBLOCK], "node": [node], "tree_size": [-(-size // SUPERBLOCK)]})

    stages = [nodes]
    while len(stages) == 1 or not stages[-1].where("tree_size > 1").isEmpty():
        narrow = stages[-1].select("tree", "at", "node", "tree_size")
        blocks = narrow.groupBy("tree", F.expr(f"at DIV {SUPERBLOCK}"))
        stages.append(materialize(blocks.applyInPandas(leave, "tree string, at long, node string, tree_size long"), "manifest"))
    return stages


def descend(stages: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Outer nodes of every node of the lowest of ``stages``, from those of the trees' roots."""

    def spread(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("at"), outer.iloc[0]
        paths = siblings(nodes["node"].tolist(), int(nodes["tree_size"].iloc[0]))
        found = nodes[["tree", "at", "node"]].assign(subroot=above["subroot"], root=above["root"])
        found["lefts"] = [[left for left, _ in path] + list(above["lefts"]) for path in paths]
        found["rights"] = [[right for _, right in path] + list(above["rights"]) for path in paths]
        return found

    for nodes in reversed(stages):
        inner = nodes.select("tree", "at", "node", "tree_size").groupBy("tree", F.expr(f"at DIV {SUPERBLOCK}"))
        outer = inner.cogroup(outer.groupBy("tree", "at")).applyInPandas(spread, OUTER)
    return outer


OUTER = "tree string, at long, node string, subroot string, root string, lefts array<string>, rights array<string>"


def prove_rows(docs: DataFrame, fields: Sequence[str], group: str, received: Mapping[str, Column]) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, folded_root, verified`` for every row.

    ``leaf`` is the digest of ``fields``. Leaves form one tree for each value of ``group`` (null first), by
    ascending ``doc_id``; equal ids are ordered by their digests. ``proof`` holds the siblings on the way to the
    root. ``received`` replaces fields by what a receiver got; ``folded_root`` is the root that these values lead to,
    and ``verified`` tells whether it is the true one. Other columns play no part. An empty table has no rows.
    """
    # Names of trees sort like the groups, byte by byte, with null before empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    got = row_digest([received.get(name, F.col(name)) for name in fields])
    leaves = materialize(docs.select("doc_id", tree.alias("tree"), row_digest([F.col(f) for f in fields]).alias("node"), got.alias("got")), "manifest")
    rows = number_nodes(leaves, ["doc_id", "node"])
    *stages, subroots = climb(rows)

    named = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("node"))
    groups = number_nodes(named, ["group"])
    *upper, top = climb(groups)
    top = top.select("tree", "at", "node", F.lit("").alias("subroot"), F.col("node").alias("root"))
    nothing = F.array().cast("array<string>")
    paths = descend(upper, top.withColumns({"lefts": nothing, "rights": nothing}))
    outer = paths.join(groups.select("at", "group"), "at").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("at"), "node", F.col("node").alias("subroot"), "root", "lefts", "rights"
    )
    outer = descend(stages[1:], outer)

    def prove(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows, above = rows.sort_values("at"), outer.iloc[0]
        outside = list(zip(above["lefts"], above["rights"], strict=True))
        paths = [path + outside for path in siblings(rows["node"].tolist(), int(rows["tree_size"].iloc[0]))]
        proofs = ["".join(left + right for left, right in path) for path in paths]
        folded = list(map(fold, rows["got"], paths))
        found = rows[["doc_id"]].assign(leaf=rows["node"], subroot=above["subroot"], root=above["root"], proof=proofs, folded_root=folded)
        return found.assign(verified=found["folded_root"] == found["root"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    blocks = rows.groupBy("tree", F.expr(f"at DIV {SUPERBLOCK}"))
    return blocks.cogroup(outer.groupBy("tree", "at")).applyInPandas(prove, schema)
