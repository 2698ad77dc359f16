"""Connected components of very large graphs by alternating star operations.

Every round points the neighbours of a node at the smallest node it knows, first
the larger ones and then the smaller ones, until each component is a star around
its smallest node. The number of rounds grows with the logarithm of the graph's
size, not with its diameter. Nodes with huge numbers of neighbours are fine: the
smallest neighbour is found by an aggregation that combines map-side, and is
joined back to the edges, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.session import ensure_checkpoint_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    # At most one row per edge. Repeated ones go in the small star, which spares a shuffle here.
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or larger ones only."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))
    return (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
            .where(F.col("smaller") + F.col("larger") > 1).isEmpty())


def component_of_nodes(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node and component (the smallest node reachable by edges in any
    direction) for every node that has an edge to another one.

    Edges with a null end and edges from a node to itself count as none. Each
    round is checkpointed. Edges that are stars around their smallest node already need none.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    while not _are_stars(stars):
        stars = _small_star(_large_star(stars)).checkpoint()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
