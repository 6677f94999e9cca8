"""Totals over all subtrees of a forest, for trees of any size, width and depth.

Nodes are dealt into blocks of bounded size. Inside a block, each connected piece is split by
centroid decomposition: take out the node whose removal leaves parts of at most half the size,
total the parts below it, and add that total to every node on the way from the centroid to the
top; then do the same with each part. The work is balanced however deep a piece is.

What hangs from a node in other blocks is first totalled per piece and added to the node it hangs
from. These attachment nodes form a much smaller forest, whose own subtree totals come from the
same procedure.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

BLOCK = 50_000


def _parents(block: pd.DataFrame) -> np.ndarray:
    """The place of each node's parent in the block; a node whose parent is elsewhere gets its own place."""
    at = pd.Index(block["node"]).get_indexer(block["parent"])
    return np.where(at < 0, np.arange(len(block)), at)


def _tops(up: np.ndarray) -> np.ndarray:
    """The topmost node above each node, where tops point to themselves."""
    while True:
        further = up[up]
        if np.array_equal(further, up):
            return up
        up = further


def centroid_totals(up: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Every node's subtree total of ``values`` (one row per node); ``up`` as in :func:`_tops`."""
    size = np.ones(len(up), np.int64)
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        below = level[up[level] != level]
        np.add.at(size, up[below], size[below])
    totals = np.zeros_like(values)
    left, links = np.arange(len(up)), up.copy()  # nodes not yet taken out, and their parents among these
    top = _tops(links)
    while len(left):
        # nodes that hold over half of their part lie on one path, from its top down to its centroid
        path = left[2 * size[left] > size[top[left]]]
        path = path[np.argsort(depth[path], kind="stable")]
        centroid = np.full(len(up), -1)
        centroid[top[path]] = path  # the deepest comes last and stays
        of = centroid[top[path]]
        taken = np.zeros(len(up), bool)
        taken[of] = True
        left = left[~taken[left]]
        loose = left[taken[links[left]]]
        links[loose] = loose
        part = np.zeros_like(values)
        new = top.copy()
        new[left] = _tops_among(links, left)
        np.add.at(part, new[left], values[left])
        below = values.copy()
        np.add.at(below, up[loose], part[loose])
        totals[path] += below[of]
        above = path[path != of]
        size[above] -= size[of[path != of]]
        top = new
    return totals


def _tops_among(links: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """:func:`_tops` of some nodes that hold all nodes above them."""
    place = np.zeros(len(links), np.int64)
    place[nodes] = np.arange(len(nodes))
    return nodes[_tops(place[links[nodes]])]


def _hanging_from(block: pd.DataFrame) -> pd.DataFrame:
    """For each node of a block, the node outside it from which its piece hangs (None for a root's piece)."""
    return block.assign(outside=block["parent"].to_numpy()[_tops(_parents(block))]).drop(columns=["parent", "block"])


def subtree_totals(nodes: DataFrame, values: Sequence[str], folder: str, block: int = BLOCK) -> DataFrame:
    """``node`` and its subtree's total (the node included) of each of ``values``, which hold whole numbers.

    ``nodes`` has columns ``node`` and ``parent`` (binary; NULL for roots), ``depth`` (greater
    than the parent's) and ``place``, by which nodes are dealt: nodes of one subtree should sort
    near each other, which only affects speed. Intermediate tables go to ``folder``.
    """
    names = ["node", "parent", "depth", "place", *values]
    blocks = -(-nodes.count() // block)
    if blocks < 2:
        dealt, held = nodes.select(*names, F.lit(0).alias("block")), None
    else:
        dealt = stored(nodes.select(*names).repartitionByRange(blocks, "place", "depth", "node").withColumn("block", F.spark_partition_id()), f"{folder}/dealt")
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.schema if f.name not in ("parent", "block"))
        pieces = stored(dealt.groupBy("block").applyInPandas(_hanging_from, f"{kinds}, outside binary"), f"{folder}/pieces")
        hanging = pieces.where(F.col("outside").isNotNull()).groupBy(F.col("outside").alias("node")).agg(*[F.sum(v).alias(v) for v in values])
        points = stored(pieces.drop(*values).join(hanging, "node").withColumnRenamed("outside", "parent"), f"{folder}/points")
        held = None if points.isEmpty() else subtree_totals(points, values, f"{folder}/points-of", block)
    if held is not None:
        more = held.select("node", *[F.col(v).alias(f"more_{v}") for v in values])
        dealt = dealt.join(more, "node", "left").select("node", "parent", "depth", *[(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values], "block")

    def total(block: pd.DataFrame) -> pd.DataFrame:
        totals = centroid_totals(_parents(block), block["depth"].to_numpy(), block[list(values)].to_numpy(np.int64))
        return pd.DataFrame({"node": block["node"], **dict(zip(values, totals.T))})

    return dealt.groupBy("block").applyInPandas(total, ", ".join(["node binary", *[f"{v} long" for v in values]]))
