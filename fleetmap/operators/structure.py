"""Structure of the address graph: circles, the order to start in, cores and cut points.

Edges are rows (a, b) of two different addresses. All algorithms go in rounds of joins
and aggregations that combine before they shuffle, so an address with very many
neighbours never meets them in one task. Each round is written down, and the driver
reads one number of it. The number of rounds follows the graph's depth, not its size.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmap.operators.algorithms import CHECKPOINT_EVERY, forward_levels
from fleetmap.operators.components import component_of_nodes
from fleetmap.session import written


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select("a", "b").distinct().transform(written)


def _neighbours(edges: DataFrame) -> DataFrame:
    """Every edge in both directions, once."""
    return _distinct_edges(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))))


def _ends(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("a", "b")).alias("address")).distinct()


def _spread(values: DataFrame, edges: DataFrame, best: Callable[[str], Column], better: Callable[..., Column],
            passed: Callable[[Column], Column] = lambda value: value) -> DataFrame:
    """Let ``values`` (address, value) move from a to b along the edges until nobody
    receives a better one. Only addresses whose value changed send it on."""
    state = values.select("address", "value", F.lit(True).alias("changed")).transform(written)
    while not state.where("changed").isEmpty():
        news = state.where("changed").select(F.col("address").alias("a"), passed(F.col("value")).alias("sent"))
        received = edges.join(news, "a").groupBy(F.col("b").alias("address")).agg(best("sent").alias("sent"))
        value = better("value", "sent")
        state = state.join(received, "address", "left").select(
            "address", value.alias("value"), (value != F.col("value")).alias("changed")).transform(written)
    return state.select("address", "value")


# ---------------------------------------------------------------- circles

def _without_loose_ends(edges: DataFrame) -> DataFrame:
    """Only the edges between addresses that have both an edge in and an edge out, among
    those that are left. All circles stay."""
    left = edges.count()
    while left:
        edges = (edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                 .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b").transform(written))
        before, left = left, edges.count()
        if left == before:
            break
    return edges


def circular_dependencies(edges: DataFrame) -> DataFrame:
    """address, circle and size for every address that shares a circle with another
    one: each member reaches all others along the edges. A circle is named after its
    smallest address, as text.

    Loose ends are trimmed first. Then each address takes the smallest address that
    reaches it as its colour. The address that gave a colour its name lies in one circle
    with those of its colour that reach it back. The others go on to the next round,
    without the edges between colours, since no circle has two colours.
    """
    left, found = _without_loose_ends(_distinct_edges(edges)), []
    while not left.isEmpty():
        colours = _spread(_ends(left).withColumn("value", F.col("address")), left, F.min, F.least)
        inner = (left.join(colours.select(F.col("address").alias("a"), F.col("value").alias("colour")), "a")
                 .join(colours.select(F.col("address").alias("b"), F.col("value").alias("colour")), ["b", "colour"]))
        back = inner.select(F.col("b").alias("a"), F.col("a").alias("b"))
        circle = (forward_levels(back, colours.where("address = value")).join(colours, "address")
                  .select("address", F.col("value").alias("circle")).transform(written))
        found.append(circle)
        for end in ("a", "b"):
            inner = inner.join(circle.select(F.col("address").alias(end)), end, "left_anti")
        left = _without_loose_ends(inner.select("a", "b").transform(written))
    if not found:
        return edges.sparkSession.createDataFrame([], "address string, circle string, size bigint")
    members = reduce(DataFrame.unionByName, found)
    sizes = members.groupBy("circle").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return members.join(sizes, "circle").select("address", "circle", "size")


def restart_order(edges: DataFrame) -> DataFrame:
    """address, step and circle: the earliest step in which each address can start after
    everything that it depends on. a depends on b. The members of a circle start together;
    ``circle`` is null for all other addresses."""
    edges = _distinct_edges(edges)
    circles = circular_dependencies(edges).select("address", "circle").transform(written)
    units = _ends(edges).join(circles, "address", "left").withColumn("unit", F.coalesce("circle", "address")).transform(written)
    # From what is depended on to what depends on it, so that steps move upwards.
    upwards = (edges.join(units.select(F.col("address").alias("a"), F.col("unit").alias("user")), "a")
               .join(units.select(F.col("address").alias("b"), F.col("unit").alias("used")), "b")
               .where("user <> used").select(F.col("used").alias("a"), F.col("user").alias("b")).distinct().transform(written))
    first = units.select(F.col("unit").alias("address"), F.lit(1).cast("bigint").alias("value")).distinct()
    steps = _spread(first, upwards, F.max, F.greatest, lambda step: step + 1)
    return units.join(steps.select(F.col("address").alias("unit"), F.col("value").alias("step")), "unit").select("address", "step", "circle")


# ------------------------------------------------------------------ cores

def core_numbers(edges: DataFrame) -> DataFrame:
    """address, neighbours and core: the greatest k for which a set of addresses holds
    this one and gives each member k neighbours within the set. Direction doesn't count.

    Every address starts with its number of neighbours and lowers it to the greatest k for
    which k neighbours stand at k or more, until nothing changes. Neighbours are counted
    by their value before they meet, so a hub sees as many rows as there are values. The
    joins are merges: a broadcast would take all addresses through the driver in each round.
    """
    both = _neighbours(edges)
    state = both.groupBy("a").agg(F.count(F.lit(1)).alias("neighbours")).select(
        "a", "neighbours", F.col("neighbours").alias("core"), F.lit(True).alias("changed")).transform(written)
    downwards = Window.partitionBy("a").orderBy(F.desc("level"))
    while not state.where("changed").isEmpty():
        levels = (both.join(state.select(F.col("a").alias("b"), F.col("core").alias("other")).hint("merge"), "b").join(state.select("a", "core").hint("merge"), "a")
                  .groupBy("a", F.least("core", "other").alias("level")).agg(F.count(F.lit(1)).alias("n")))
        reached = levels.withColumn("at_least", F.sum("n").over(downwards)).groupBy("a").agg(
            F.max(F.least("level", "at_least")).alias("supported"))
        state = state.join(reached.hint("merge"), "a").select(
            "a", "neighbours", F.col("supported").alias("core"), (F.col("supported") < F.col("core")).alias("changed")).transform(written)
    return state.select(F.col("a").alias("address"), "neighbours", "core")


# ------------------------------------------------------------- cut points

def _spanning_trees(both: DataFrame, roots: DataFrame) -> DataFrame:
    """address, parent and depth in a breadth-first tree from the root of each island."""
    tree = roots.select("address", F.lit(None).cast("string").alias("parent"), F.lit(0).alias("depth")).transform(written)
    newest, depth = tree, 0
    while not newest.isEmpty():
        depth += 1
        newest = (both.join(newest.select(F.col("address").alias("a")), "a").groupBy(F.col("b").alias("address")).agg(F.min("a").alias("parent"))
                  .join(tree.select("address"), "address", "left_anti").withColumn("depth", F.lit(depth)).transform(written))
        tree = tree.unionByName(newest)
        if depth % CHECKPOINT_EVERY == 0:
            tree = tree.transform(written)
    return tree.transform(written)


def _detours(both: DataFrame, tree: DataFrame) -> DataFrame:
    """Pairs (a, b) of addresses whose links to their parents lie on one ring.

    An edge beside the tree closes a ring with the tree's paths from its two ends up to
    where they meet. All edges climb together, one level in a round, and those that have
    come to the same two places go on as one.
    """
    parent = tree.select("address", "parent", "depth")
    low, high = [parent.select(*[F.col(c).alias(f"{side}_{c}") for c in parent.columns]) for side in ("low", "high")]
    beside = (both.join(low, F.col("a") == F.col("low_address")).join(high, F.col("b") == F.col("high_address"))
              .where("not (low_parent <=> b or high_parent <=> a)")
              .where("low_depth > high_depth or (low_depth = high_depth and a < b)")
              .select("a", "b", "low_parent", (F.col("low_depth") > F.col("high_depth")).alias("uneven")).transform(written))
    # The ends of an edge are at most one level apart.
    rings = [beside.where("uneven").select("a", F.col("low_parent").alias("b"))]
    pairs = beside.select(F.when(F.col("uneven"), F.col("low_parent")).otherwise(F.col("a")).alias("a"), "b")
    up = tree.where("parent is not null")
    while True:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = (pairs.join(up.select(F.col("address").alias("a"), F.col("parent").alias("above_a")), "a")
                 .join(up.select(F.col("address").alias("b"), F.col("parent").alias("above_b")), "b").transform(written))
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, rings).distinct()
        apart = pairs.where("above_a <> above_b")
        rings += [pairs.where("above_a = above_b").select("a", "b"),
                  apart.select(F.inline(F.array(F.struct("a", F.col("above_a").alias("b")), F.struct(F.col("b").alias("a"), F.col("above_b").alias("b")))))]
        if len(rings) > 2 * CHECKPOINT_EVERY:
            rings = [reduce(DataFrame.unionByName, rings).distinct().transform(written)]
        pairs = apart.select(F.col("above_a").alias("a"), F.col("above_b").alias("b"))


def _branch_sizes(tree: DataFrame) -> DataFrame:
    """address and members: how many addresses hang on it in the tree, itself included."""
    up = tree.where("parent is not null").select("address", "parent")
    level = tree.select("address", F.lit(1).cast("bigint").alias("members")).transform(written)
    sizes, rounds = level, 0
    while not level.isEmpty():
        level = level.join(up, "address").groupBy(F.col("parent").alias("address")).agg(F.sum("members").alias("members")).transform(written)
        sizes, rounds = sizes.unionByName(level), rounds + 1
        if rounds % CHECKPOINT_EVERY == 0:
            sizes = sizes.groupBy("address").agg(F.sum("members").alias("members")).transform(written)
    return sizes.groupBy("address").agg(F.sum("members").alias("members"))


def cut_points(edges: DataFrame) -> DataFrame:
    """address, parts and cut_off for every address whose loss splits its island: into
    how many connected parts, and how many addresses are outside the largest of them.

    Links that lie on a common ring hold together whichever single address is lost. Each
    set of such links at an address therefore leads to one part, whose size is the sum
    of the tree's branches behind it; the part above holds the rest of the island.
    """
    both = _neighbours(edges)
    islands = component_of_nodes(both).select(F.col("node").alias("address"), "component").transform(written)
    tree = _spanning_trees(both, islands.where("address = component"))
    rings = component_of_nodes(_detours(both, tree)).select(F.col("node").alias("address"), F.col("component").alias("ring"))
    placed = (tree.join(rings, "address", "left").join(_branch_sizes(tree), "address")
              .select("address", "parent", "members", F.when(F.col("parent").isNotNull(), F.coalesce("ring", "address")).alias("ring")).transform(written))
    own = placed.select(F.col("address").alias("parent"), F.col("ring").alias("own_ring"))
    below = (placed.where("parent is not null").groupBy("parent", "ring").agg(F.sum("members").alias("members"))
             .join(own, "parent").where("not ring <=> own_ring")
             .groupBy(F.col("parent").alias("address")).agg(F.count(F.lit(1)).alias("parts"), F.max("members").alias("largest"), F.sum("members").alias("total")))
    totals = islands.groupBy("component").agg((F.count(F.lit(1)) - 1).alias("others"))
    above = F.col("others") - F.col("total")
    return (below.join(islands, "address").join(totals, "component")
            .select("address", (F.col("parts") + (above > 0).cast("bigint")).alias("parts"),
                    (F.col("others") - F.greatest("largest", above)).alias("cut_off")).where("parts > 1"))
