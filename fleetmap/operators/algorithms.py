"""Iterative algorithms over the address graph (one node per address, an edge
a -> b when a depends on b).

Each algorithm is a loop of joins and aggregations on DataFrames. The loop
count depends on the graph's depth or on convergence, not on its size; the
driver only reads one scalar per iteration to decide whether to stop. The
working table is checkpointed every few iterations so the plan does not
grow without bound and a lost executor recomputes at most a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.operators.components import component_of_nodes
from fleetmap.session import ensure_checkpoint_dir

CHECKPOINT_EVERY = 5


def _prepare(edges: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(edges.sparkSession)
    return edges.select("a", "b").distinct().checkpoint(eager=True)


def reverse_reach(edges: DataFrame, target: str) -> DataFrame:
    """Every address from which ``target`` is reachable along a -> b edges,
    with the shortest number of hops (1 for direct dependents). Breadth-first:
    one join per level; addresses already reached are never expanded again,
    so cycles end."""
    g = _prepare(edges)
    spark = edges.sparkSession
    reached = spark.createDataFrame([(target, 0)], "address string, hops bigint")
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = (g.join(frontier.select(F.col("address").alias("b")), "b")
                .select(F.col("a").alias("address")).distinct()
                .join(reached.select("address"), "address", "left_anti")
                .select("address", F.lit(hops).cast("bigint").alias("hops"))).checkpoint(eager=True)
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step)
        if hops % CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint(eager=True)
        frontier = step
    return reached.where(F.col("hops") > 0)


def forward_levels(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Shortest hop count from any of ``sources`` (column address) along a -> b."""
    g = _prepare(edges)
    reached = sources.select("address", F.lit(0).cast("bigint").alias("hops")).distinct().checkpoint(eager=True)
    frontier = reached
    hops = 0
    while True:
        hops += 1
        step = (g.join(frontier.select(F.col("address").alias("a")), "a")
                .select(F.col("b").alias("address")).distinct()
                .join(reached.select("address"), "address", "left_anti")
                .select("address", F.lit(hops).cast("bigint").alias("hops"))).checkpoint(eager=True)
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step)
        if hops % CHECKPOINT_EVERY == 0:
            reached = reached.checkpoint(eager=True)
        frontier = step
    return reached


def connected_components(edges: DataFrame) -> DataFrame:
    """address, component (the smallest address of its weakly connected
    component, as text) and size."""
    labels = component_of_nodes(edges).select(F.col("node").alias("address"), F.col("component").alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("address", F.col("label").alias("component"), F.col("size").cast("bigint"))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 500,
             check_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """address and PageRank score (summing to 1); a node without out-edges
    spreads its score evenly over all nodes.

    Iterates the leaking form x <- (1 - d)/N + d * P^T x, where the mass of
    nodes without out-edges is dropped, and normalises once at the end. The
    teleport and the spread of that mass are both uniform, so the normalised
    result is exactly the PageRank with uniform spreading, while no step needs
    a global sum. Each step is checkpointed (it is read twice by the next);
    every ``check_every`` steps the largest relative change decides whether to stop.
    Contributions combine map-side before the shuffle on the target address.
    The error left after a step is at most d / (1 - d) times that step's
    change, so ``tol`` = 1e-6 leaves every score within about 6e-6 of the
    fixed point.
    """
    g = _prepare(edges)
    spark = edges.sparkSession
    nodes = (g.select(F.col("a").alias("address")).unionByName(g.select(F.col("b").alias("address")))
             .distinct()).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "address string, score double")
    outdeg = g.groupBy("a").agg(F.count(F.lit(1)).alias("outdeg"))
    weighted = g.join(outdeg, "a").select("a", "b", (F.lit(damping) / F.col("outdeg")).alias("w")) \
        .checkpoint(eager=True)
    teleport = (1.0 - damping) / n
    x = nodes.select("address", F.lit(teleport).alias("x")).checkpoint(eager=True)
    for i in range(1, max_iter + 1):
        scores = x.select(F.col("address").alias("a"), F.col("x").alias("xa"))
        contrib = weighted.join(scores, "a").select(
            F.col("b").alias("address"), F.lit(None).cast("double").alias("old"), (F.col("xa") * F.col("w")).alias("c"))
        own = x.select("address", F.col("x").alias("old"), F.lit(0.0).alias("c"))
        step = own.unionByName(contrib).groupBy("address").agg(
            F.max("old").alias("old"), (F.lit(teleport) + F.sum("c")).alias("x")).checkpoint(eager=True)
        x = step.select("address", "x")
        if i % check_every == 0:
            delta = step.agg(F.max(F.abs(F.col("x") - F.col("old")) / F.col("x"))).first()[0]
            if delta is None or delta < tol:
                break
    total = x.agg(F.sum("x")).first()[0]
    return x.select("address", (F.col("x") / F.lit(total)).alias("score"))


def _circular_core(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """The given addresses without those from which no circle is reached: the ones
    that depend on none of the rest drop out, round by round."""
    core = nodes
    left = core.count()
    while left:
        core = core.join(edges.join(core.select(F.col("address").alias("b")), "b", "left_semi")
                         .select(F.col("a").alias("address")).distinct(), "address", "left_semi").checkpoint()
        before, left = left, core.count()
        if left == before:
            break
    return core


def dependency_tiers(edges: DataFrame) -> DataFrame:
    """address, tier and role. Front ends (nobody depends on them) are tier 0;
    every other address gets the fewest hops from a front end along its
    dependencies. Addresses that no front end reaches hang on circles of addresses
    that depend on each other; those circles stand at tier 0 as well, and what lies
    behind them counts its hops from there. role is 'front_end', 'back_end' (depends
    on nothing), 'middle', or 'cycle' for addresses no front end reaches."""
    g = _prepare(edges)
    nodes = (g.select(F.col("a").alias("address")).unionByName(g.select(F.col("b").alias("address")))
             .distinct())
    has_in = g.select(F.col("b").alias("address")).distinct()
    has_out = g.select(F.col("a").alias("address")).distinct()
    levels = forward_levels(g, nodes.join(has_in, "address", "left_anti")).withColumn("from_front", F.lit(True))
    rest = nodes.join(levels, "address", "left_anti").checkpoint()
    inner = g.join(rest.select(F.col("address").alias("a")), "a", "left_semi")
    behind = forward_levels(inner, _circular_core(inner, rest)).withColumn("from_front", F.lit(False))
    flags = (levels.unionByName(behind.join(rest, "address", "left_semi"))
             .join(has_in.withColumn("i", F.lit(True)), "address", "left")
             .join(has_out.withColumn("o", F.lit(True)), "address", "left"))
    role = (F.when(F.col("i").isNull(), F.lit("front_end"))
            .when(~F.col("from_front"), F.lit("cycle"))
            .when(F.col("o").isNull(), F.lit("back_end")).otherwise(F.lit("middle")))
    return flags.select("address", F.col("hops").alias("tier"), role.alias("role"))
