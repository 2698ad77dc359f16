"""Similar servers against all pairs, and move groups by their modularity, on made-up graphs."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetmap.operators import groups as GR
from fleetmap.operators.algorithms import connected_components


def client_sets(seed):
    """Servers in families whose clients differ a little, with one client that uses nearly all of them."""
    rng = random.Random(seed)
    sets = {}
    for family in range(8):
        base = {f"c{rng.randrange(60)}" for _ in range(rng.choice([1, 3, 5, 10, 30]))}
        for member in range(5):
            own = set(base)
            for _ in range(rng.choice([0, 0, 1, 2])):
                own ^= {f"c{rng.randrange(60)}"}
            sets[f"s{family}-{member}"] = own | ({"monitor"} if rng.random() < 0.9 else set())
    return {s: c for s, c in sets.items() if c}


@pytest.mark.parametrize("seed", range(5))
def test_similar_servers_equal_all_pairs(spark, seed):
    sets = client_sets(seed)
    near = {s: {t for t in sets if 5 * len(sets[s] & sets[t]) >= 4 * len(sets[s] | sets[t])} for s in sets}
    want = {}
    for s in sets:
        group, todo = set(), [s]
        while todo:
            t = todo.pop()
            if t not in group:
                group.add(t)
                todo += near[t]
        if len(group) > 1:
            want[s] = (min(group), len(group), len(sets[s]))
    rows = [(c, s) for s, clients in sets.items() for c in clients] * 2 + [("s0-0", "s0-0"), (None, "s0-0")]
    got = GR.similar_servers(spark.createDataFrame(rows, "a string, b string")).collect()
    assert {r["server"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_move_groups_find_planted_groups(spark):
    rng = random.Random(7)
    planted = {f"{g}-{i}": g for g in range(6) for i in range(12)}
    names = list(planted)
    edges = [(a, b, 1 if planted[a] == planted[b] else 0) for a in names for b in names if a < b]
    edges = [(a, b, 3) for a, b, inside in edges if rng.random() < (0.6 if inside else 0.03)] + [("far-1", "far-2", 1), ("x", "x", 5)]
    links = spark.createDataFrame(edges, "a string, b string, weight long")
    got = {r["address"]: (r["move_group"], r["members"]) for r in GR.move_groups(links).collect()}
    members = defaultdict(set)
    for address, (group, _) in got.items():
        members[group].add(address)
    assert all(min(m) == g and {got[a][1] for a in m} == {len(m)} for g, m in members.items())
    assert sorted(map(sorted, members.values())) == sorted(sorted(n for n in names if planted[n] == g) for g in range(6)) + [["far-1", "far-2"]]
    both = GR._both_ways(links)
    groups = spark.createDataFrame([(a, g) for a, (g, _) in got.items()], "unit string, target string")
    islands = connected_components(links).select(F.col("address").alias("unit"), F.col("component").alias("target"))
    assert GR.modularity(both, groups) > GR.modularity(both, islands) + 0.5


def test_empty_graphs(spark):
    assert GR.similar_servers(spark.createDataFrame([], "a string, b string")).count() == 0
    assert GR.move_groups(spark.createDataFrame([("a", "a", 1)], "a string, b string, weight long")).count() == 0


def test_rounds_of_moves_broadcast_nothing(spark, monkeypatch):
    plans, write = [], GR.written
    monkeypatch.setattr(GR, "written", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    edges = [(f"{g}{i}", f"{g}{j}", 1) for g in "xyz" for i in range(4) for j in range(i)] + [("x0", "y0", 1), ("y1", "z0", 1)]
    groups = GR.move_groups(spark.createDataFrame(edges, "a string, b string, weight long")).collect()
    assert len({r["move_group"] for r in groups}) == 3
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
