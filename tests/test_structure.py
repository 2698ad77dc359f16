"""Circles, restart order, cores and cut points against brute force on made-up graphs."""

import random
from collections import defaultdict

import pytest

from fleetmap.operators import structure as ST


def random_graph(seed):
    """Sparse and dense parts, chains and circles; some edges repeat or lead back to their start."""
    rng = random.Random(seed)
    names = [f"10.0.0.{i}" for i in range(rng.choice([8, 30, 60]))]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(int(len(names) * rng.choice([0.7, 1.1, 2.5])))]
    ring = rng.sample(names, 5)
    edges += list(zip(ring, ring[1:] + ring[:1], strict=True)) + edges[:5]
    chain = [f"chain{i}" for i in range(7)]
    return edges + list(zip(chain, chain[1:], strict=False)) + [("pair1", "pair2"), ("pair2", "pair1")]


def frame(spark, edges):
    return spark.createDataFrame([(a, b, "more") for a, b in edges], "a string, b string, address string")


def reach(edges):
    """Every address with all those that it reaches, itself included."""
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    found = {n: {n} for n in nodes}
    grown = True
    while grown:
        grown = False
        for a, b in edges:
            if a != b and not found[b] <= found[a]:
                found[a] |= found[b]
                grown = True
    return found


def circles_by_reach(edges):
    found = reach(edges)
    groups = {n: {m for m in found[n] if n in found[m]} for n in found}
    return {n: (min(g), len(g)) for n, g in groups.items() if len(g) > 1}


def undirected(edges):
    near = defaultdict(set)
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def parts_of(near, without=None):
    left, parts = set(near) - {without}, []
    while left:
        part, todo = set(), [next(iter(left))]
        while todo:
            n = todo.pop()
            if n not in part:
                part.add(n)
                todo += near[n] - {without}
        parts.append(part)
        left -= part
    return parts


@pytest.mark.parametrize("seed", range(4))
def test_circles_and_steps_equal_brute_force(spark, seed):
    edges = random_graph(seed)
    circles = circles_by_reach(edges)
    assert {r["address"]: (r["circle"], r["size"]) for r in ST.circular_dependencies(frame(spark, edges)).collect()} == circles
    unit = {n: circles.get(n, (n,))[0] for n in reach(edges)}
    used = defaultdict(set)
    for a, b in edges:
        if a != b and unit[a] != unit[b]:
            used[unit[a]].add(unit[b])

    def step(u):
        return 1 + max((step(v) for v in used[u]), default=0)
    rows = ST.restart_order(frame(spark, edges)).collect()
    assert {r["address"]: (r["step"], r["circle"]) for r in rows} == {n: (step(unit[n]), circles.get(n, (None,))[0]) for n in unit}
    assert len(rows) == len(unit)


@pytest.mark.parametrize("seed", range(4))
def test_cores_equal_peeling(spark, seed):
    near = undirected(random_graph(seed))
    core, left, k = {}, {n: set(m) for n, m in near.items()}, 0
    while left:
        k = max(k, min(map(len, left.values())))
        for n in [n for n in left if len(left[n]) <= k]:
            core[n] = k
            for m in left.pop(n):
                left[m].discard(n)
    rows = ST.core_numbers(frame(spark, random_graph(seed))).collect()
    assert {r["address"]: (r["neighbours"], r["core"]) for r in rows} == {n: (len(near[n]), core[n]) for n in near}


def test_core_rounds_broadcast_nothing(spark, monkeypatch):
    plans, write = [], ST.written
    monkeypatch.setattr(ST, "written", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or write(df))
    ST.core_numbers(frame(spark, random_graph(1))).collect()
    assert len(plans) > 2 and not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("seed", range(6))
def test_cut_points_equal_removing_each_address(spark, seed):
    near = undirected(random_graph(seed))
    want = {}
    for island in parts_of(near):
        for n in island:
            sizes = sorted(len(p) for p in parts_of({m: near[m] for m in island}, without=n))
            if len(sizes) > 1:
                want[n] = (len(sizes), sum(sizes[:-1]))
    rows = ST.cut_points(frame(spark, random_graph(seed))).collect()
    assert {r["address"]: (r["parts"], r["cut_off"]) for r in rows} == want
    assert len(rows) == len(want)


def test_graphs_without_edges(spark):
    for edges in ([], [("a", "a"), (None, "b"), ("b", None)]):
        for algorithm in (ST.circular_dependencies, ST.restart_order, ST.core_numbers, ST.cut_points):
            assert algorithm(frame(spark, edges)).count() == 0
