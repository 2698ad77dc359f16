"""Groups of addresses that belong together: servers with nearly the same clients, and
parts of the fleet that mostly depend on each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.operators.components import component_of_nodes
from fleetmap.operators.numbering import dense_number
from fleetmap.session import written

# Modularity that a round of moves must gain to count. Moves end after two rounds in a row
# that gain less; what they leave undone, the next, smaller graph goes on with.
LEAST_GAIN = 5e-3


# -------------------------------------------------------- similar servers

def similar_pairs(sets: DataFrame, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Pairs (a, b), a before b, of owners whose item sets have at least ``share`` (a
    fraction) of all their items in common. ``sets`` has distinct rows (owner, item).

    Items are ordered from the rarest on. Two sets that share so much have an item in
    common among the first few of each, so only owners that meet there are compared, and
    only if their sizes allow it. Of owners with equal sets, only one should be passed.
    """
    num, den = share
    sizes = sets.groupBy("owner").agg(F.count(F.lit(1)).alias("size"))
    common = sets.groupBy("item").agg(F.count(F.lit(1)).alias("owners"))
    placed = dense_number(sets.join(common, "item"), ["owners", "item"], by=("owner",), name="place").join(sizes, "owner")
    # Of a set's items, at least ceil(size * share) must be shared, so one of the others plus one is.
    prefix = placed.where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * num / den)).select("owner", "item", "size")
    other = prefix.select("item", F.col("owner").alias("b"), F.col("size").alias("size_b"))
    met = (prefix.select("item", F.col("owner").alias("a"), F.col("size").alias("size_a")).join(other, "item")
           .where(f"a < b and {den} * least(size_a, size_b) >= {num} * greatest(size_a, size_b)")
           .select("a", "b", "size_a", "size_b").distinct())
    shared = (met.join(sets.select(F.col("owner").alias("a"), "item"), "a").join(sets.select(F.col("owner").alias("b"), "item"), ["b", "item"])
              .groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared")))
    return shared.where(f"{den} * shared >= {num} * (size_a + size_b - shared)").select("a", "b")


def similar_servers(edges: DataFrame) -> DataFrame:
    """server, server_group (its smallest address), servers and clients for every server
    that has nearly the same clients as another one: four fifths of the clients that
    either has. Groups are joined by chains of such pairs. Edges are rows (a, b): client
    a uses server b.

    Servers with equal sets of clients are found by two sums of hashes and go on as one,
    so that a large cluster isn't compared pair by pair.
    """
    sets = edges.where("a <> b").select(F.col("b").alias("owner"), F.col("a").alias("item")).distinct().transform(written)
    hashes = [F.sum(F.xxhash64(F.lit(seed), "item").cast("decimal(38,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    prints = sets.groupBy("owner").agg(F.count(F.lit(1)).alias("clients"), *hashes).transform(written)
    equal = ["clients", "hash_1", "hash_2"]
    first = prints.groupBy(*equal).agg(F.min("owner").alias("first"))
    owners = prints.join(first, equal).select("owner", "first", "clients").transform(written)
    pairs = similar_pairs(sets.join(owners.where("owner = first").select("owner"), "owner", "left_semi"))
    groups = component_of_nodes(pairs).select(F.col("node").alias("first"), "component")
    named = owners.join(groups, "first", "left").withColumn("server_group", F.coalesce("component", "first"))
    counts = named.groupBy("server_group").agg(F.count(F.lit(1)).alias("servers")).where("servers > 1")
    return named.join(counts, "server_group").select(F.col("owner").alias("server"), "server_group", "servers", "clients")


# ------------------------------------------------------------ move groups

def _both_ways(edges: DataFrame) -> DataFrame:
    """u, v and weight of every link, from each of its ends; links from an address to itself don't count."""
    ends = F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v"), "weight"), F.struct(F.col("b").alias("u"), F.col("a").alias("v"), "weight"))
    return edges.where("a <> b").select(F.inline(ends)).groupBy("u", "v").agg(F.sum("weight").cast("double").alias("weight"))


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """How much more of the links' weight lies within groups than if the same units were
    linked at random: 0 for a single group, below 1 always. ``links`` are rows (u, v,
    weight) in both directions, ``groups`` rows (unit, target)."""
    total = links.agg(F.sum("weight")).first()[0]
    if not total:
        return 0.0
    at_u, at_v = [groups.select(F.col("unit").alias(end), "target").hint("merge") for end in ("u", "v")]
    inside = links.join(at_u, "u").join(at_v, ["v", "target"]).agg(F.sum("weight")).first()[0]
    held = links.join(at_u, "u").groupBy("target").agg(F.sum("weight").alias("held"))
    return float(inside or 0) / total - float(held.agg(F.sum(F.pow(F.col("held") / total, 2))).first()[0] or 0)


def _regroup(links: DataFrame, total: float) -> DataFrame | None:
    """Move units between groups while the modularity grows: (unit, target), or nothing
    if no moves gain enough.

    ``links`` are rows (u, v, weight) in both directions, with u = v for what a unit
    holds inside. Half of the units, drawn anew each round, may move at a time, since two
    neighbours that swap their groups at once would gain nothing.
    """
    degree = links.groupBy(F.col("u").alias("unit")).agg(F.sum("weight").alias("degree"))
    state = degree.withColumn("target", F.col("unit")).transform(written)
    outward = links.where("u <> v")
    best_score, best, idle, number = modularity(links, state), None, 0, 0
    while idle < 2:
        sums = state.groupBy("target").agg(F.sum("degree").alias("held"))
        near = (outward.join(state.select(F.col("unit").alias("v"), "target").hint("merge"), "v").groupBy(F.col("u").alias("unit"), "target")
                .agg(F.sum("weight").alias("shared")))
        own = state.select("unit", "target", F.lit(0).cast("double").alias("shared"))
        options = (near.unionByName(own).groupBy("unit", "target").agg(F.sum("shared").alias("shared")).join(sums.hint("merge"), "target")
                   .join(state.select("unit", "degree", F.col("target").alias("current")).hint("merge"), "unit"))
        stays = F.col("target") == F.col("current")
        held = F.col("held") - F.when(stays, F.col("degree")).otherwise(0)
        gain = F.round(F.col("shared") - F.col("degree") * held / total, 9)
        chosen = options.groupBy("unit", "degree", "current").agg(
            F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "target")).alias("best"))
        may_move = F.xxhash64(F.lit(number), "unit") % 2 == 0
        state = chosen.select("unit", "degree", F.when(may_move, F.col("best.target")).otherwise(F.col("current")).alias("target")).transform(written)
        score = modularity(links, state)
        if score > best_score + LEAST_GAIN:
            best_score, best, idle = score, state, 0
        else:
            idle += 1
        number += 1
    return best and best.select("unit", "target")


def move_groups(edges: DataFrame) -> DataFrame:
    """address, move_group (its smallest address) and members: groups of addresses that
    mostly depend on each other. ``edges`` are rows (a, b, weight); direction doesn't count.

    Each address starts alone and moves to the neighbouring group that it is linked to
    most, beyond what the group's size explains. The groups then become the units of a
    smaller graph, until no merging helps. A group never spans two islands of the graph.
    The joins are merges: a broadcast would take all units through the driver in each round.
    """
    links = _both_ways(edges).transform(written)
    groups = links.select(F.col("u").alias("address"), F.col("u").alias("unit")).distinct().transform(written)
    total = links.agg(F.sum("weight")).first()[0]
    while total and (targets := _regroup(links, total)) is not None:
        groups = groups.join(targets.hint("merge"), "unit").select("address", F.col("target").alias("unit")).transform(written)
        links = (links.join(targets.select(F.col("unit").alias("u"), F.col("target").alias("to_u")).hint("merge"), "u")
                 .join(targets.select(F.col("unit").alias("v"), F.col("target").alias("to_v")).hint("merge"), "v")
                 .groupBy(F.col("to_u").alias("u"), F.col("to_v").alias("v")).agg(F.sum("weight").alias("weight")).transform(written))
    named = groups.groupBy("unit").agg(F.min("address").alias("move_group"), F.count(F.lit(1)).alias("members"))
    return groups.join(named.hint("merge"), "unit").select("address", "move_group", "members")
