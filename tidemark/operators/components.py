"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: every node hands the smallest node it
knows to its neighbours, so the distance to a component's smallest node shrinks by
a constant factor each round and long chains settle in logarithmically many. Each
step is a minimum per node (combined before the shuffle) and a join back, so a node
with very many neighbours never lands whole in one task. Lineage is cut with
``checkpoint()`` after each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node it knows."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = _smallest_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them; edges point from larger to smaller."""
    joined = edges.join(_smallest_neighbour(edges), "u")
    moved = joined.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(joined.select("u", F.col("m").alias("v"))).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether each node points to one other node at most, and that one points nowhere."""
    ends = edges.unionByName(edges.select(F.col("v").alias("u"), F.lit(None).cast(edges.schema["v"].dataType).alias("v")))
    nodes = ends.groupBy("u").agg(F.min("v").alias("least"), F.max("v").alias("most"), F.count("v").alias("out"), F.count("*").alias("n"))
    return nodes.where((F.col("least") != F.col("most")) | F.col("out").between(1, F.col("n") - 1)).isEmpty()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node that has an edge.

    Edges with a NULL end and edges from a node to itself are ignored. Runs until every
    node points straight to its component's smallest one, whatever the length of the longest chain.
    """
    ends = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where(F.col("u") != F.col("v"))
    shared_dir(ends.sparkSession)
    current = ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    while not _is_settled(current):
        current = _small_star(_large_star(current)).checkpoint()
    roots = current.select(F.col("v").alias("node")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
