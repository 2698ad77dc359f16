"""Queries without reference SQL, checked against brute-force versions."""

import math
from collections import defaultdict, deque

from pyspark.sql import functions as F

from conftest import lines_frame
from fleetmap.operators import agents as A
from fleetmap.operators import algorithms as ALG
from fleetmap.operators.components import component_of_nodes
from fleetmap.operators.numbering import dense_number
from fleetmap.plans import common
from fleetmap.plans import graph_queries as G
from fleetmap.plans import line_queries as L
from fleetmap.plans import run_queries as R
from fleetmap.plans import store_queries as SQ


def address_graph(spark, tables):
    rows = common.links(spark, tables).select("ip_s", "ip_d").distinct().collect()
    return [(r["ip_s"], r["ip_d"]) for r in rows]


def test_dense_number_ignores_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    want = sorted(r["k"] for r in df.collect())
    for parts in (1, 3, 11):
        got = dense_number(df.repartition(parts), ["k"], num_ranges=parts).collect()
        assert sorted((r["id"], r["k"]) for r in got) == list(enumerate(want))


def test_dense_number_per_group(spark):
    df = spark.createDataFrame([(g, f"k{i:03d}") for g in (1, 2) for i in range(50)], "g int, k string")
    got = dense_number(df, ["k"], by=("g",), start=1, num_ranges=4).collect()
    for g in (1, 2):
        ids = sorted(r["id"] for r in got if r["g"] == g)
        assert ids == list(range(1, 51))


def test_blast_radius_is_shortest_reverse_reach(spark, small_tables):
    edges = address_graph(spark, small_tables)
    incoming = defaultdict(set)
    for a, b in edges:
        incoming[b].add(a)
    target = max(incoming, key=lambda k: len(incoming[k]))
    hops, todo = {target: 0}, deque([target])
    while todo:
        node = todo.popleft()
        for a in incoming[node]:
            if a not in hops:
                hops[a] = hops[node] + 1
                todo.append(a)
    del hops[target]
    got = {r["address"]: r["hops"] for r in G.blast_radius_query(spark, small_tables, target).collect()}
    assert got == hops
    assert G.blast_radius_query(spark, small_tables, "no-such-address").count() == 0


def test_components_match_union_find(spark, small_tables):
    edges = address_graph(spark, small_tables)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r["address"]: (r["component"], r["size"]) for r in G.dependency_components_query(spark, small_tables).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, small_tables):
    edges = address_graph(spark, small_tables)
    nodes = sorted({a for a, _ in edges} | {b for _, b in edges})
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    n, d = len(nodes), 0.85
    score = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dangling = sum(score[v] for v in nodes if not out[v])
        nxt = {v: (1 - d) / n + d * dangling / n for v in nodes}
        for a in nodes:
            for b in out[a]:
                nxt[b] += d * score[a] / len(out[a])
        done = max(abs(nxt[v] - score[v]) for v in nodes) < 1e-15
        score = nxt
        if done:
            break
    got = {r["address"]: r["score"] for r in G.server_criticality_rank_query(spark, small_tables).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    assert all(abs(got[v] - score[v]) <= 1e-4 * score[v] for v in nodes)


def test_tiers_start_at_front_ends(spark, small_tables):
    edges = address_graph(spark, small_tables)
    has_in = {b for _, b in edges}
    rows = G.dependency_tiers_query(spark, small_tables).collect()
    for r in rows:
        if r["address"] not in has_in:
            assert r["tier"] == 0 and r["role"] == "front_end"
        elif r["tier"] is not None:
            assert r["tier"] >= 1


def test_approx_distinct_within_bounds(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        exact = {}
        for a, b in address_graph(spark, tables):
            exact.setdefault(b, set()).add(a)
        got = {r["server"]: r["clients_est"] for r in G.approx_distinct_clients_per_server_query(spark, tables).collect()}
        assert set(got) == set(exact)
        for server, clients in exact.items():
            assert abs(got[server] - len(clients)) <= 0.05 * len(clients) + 1
            assert got[server] >= 1


def test_heavy_processes_bounds(spark, odd_tables):
    counts = defaultdict(int)
    rows = common.records(spark, odd_tables).select("process").collect()
    for r in rows:
        counts[r["process"]] += 1
    n, k = len(rows), 10
    got = {r["process"]: r["lines_est"] for r in L.approx_top_processes_query(spark, odd_tables).collect()}
    assert len(got) <= k
    assert {p for p, c in counts.items() if c > n / k} <= set(got)
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n
        assert counts[p] >= n / k - 0.002 * n


def test_sample_preview_is_true_and_sized(spark, odd_tables):
    edges = {tuple(r) for r in G.graph_triplets_query(spark, odd_tables).collect()}
    sample = [tuple(r) for r in G.sample_graph_preview_query(spark, odd_tables, fraction=0.3, seed=7).collect()]
    again = [tuple(r) for r in G.sample_graph_preview_query(spark, odd_tables, fraction=0.3, seed=7).collect()]
    assert sorted(sample) == sorted(again)
    assert set(sample) <= edges
    n, f = len(edges), 0.3
    assert abs(len(sample) - n * f) <= 4 * math.sqrt(n * f * (1 - f))


def test_layout_is_stable_and_in_range(spark, small_tables):
    a = {r["key"]: (r["x"], r["y"]) for r in G.node_layout_query(spark, small_tables).collect()}
    assert all(3 <= x < 4 and 3 <= y < 4 for x, y in a.values())
    lines = lines_frame(spark, ["h,10.0.0.1,5000,10.0.0.2,80,java"])
    from fleetmap.operators.display import node_layout
    from fleetmap.operators.graph import build_dependency_graph
    b = {r["key"]: (r["x"], r["y"]) for r in node_layout(build_dependency_graph(lines).vertices).collect()}
    for key in set(a) & set(b):
        assert a[key] == b[key]


def test_learned_sides_beat_port_rules_on_held_out_records(spark, odd_tables):
    recs = A.labelled_records(common.agent_records(spark, odd_tables))
    split = F.xxhash64("record_id") % 2 == 0
    train, test = recs.where(split), recs.where(~split)
    endpoints, ports = A.learn_service_sides(train)
    test_records = test.withColumn("line_id", F.col("record_id"))
    oriented = A.apply_learned_sides(test_records, endpoints, ports, keep=("line_id", "run_id"))
    truth = test_records.select("line_id", F.when(F.col("local_role") == "server", F.col("ip_1"))
                                .otherwise(F.col("ip_2")).alias("true_server"))
    scored = oriented.join(truth, "line_id").agg(
        F.avg((F.col("ip_d") == F.col("true_server")).cast("double")).alias("acc")).first()["acc"]
    lexical = [r for r in A.orientation_accuracy(test).collect() if r["rule"] == "lexical"][0]["accuracy"]
    assert scored >= lexical


def test_run_statistics_totals(spark, small_tables):
    stats = {r["run_id"]: r for r in R.run_statistics_query(spark, small_tables).collect()}
    labels = R.client_server_labels_query(spark, small_tables).groupBy("run_id").count().collect()
    for r in labels:
        assert stats[r["run_id"]]["edges"] == r["count"]
    lines = common.lines(spark, small_tables).groupBy("run_id").agg(F.count_distinct("line_id").alias("n")).collect()
    for r in lines:
        assert stats[r["run_id"]]["lines"] == r["n"]
    assert len(stats) == common.runs(spark, small_tables).count()


def test_refresh_matches_first_step_of_replay(spark, small_tables):
    nodes = {r["id"]: tuple(r) for r in SQ.refresh_dependency_store_query(spark, small_tables).collect()}
    assert all(r[4] is None or r[4] > 0 for r in nodes.values())
    stamped = {r["id"] for r in SQ.stamp_run_query(spark, small_tables).collect()}
    assert stamped <= set(nodes)
    diff = {(r["item"], r["change"]) for r in SQ.export_store_snapshot_diff_query(spark, small_tables).collect()}
    assert ("node", "added") in diff or ("node", "updated") in diff


def test_components_of_stars_and_chains(spark):
    stars = [(1, 5), (1, 7), (9, 2), (3, 3), (None, 4), (5, 1)]
    for edges, expected in ((stars, {1: 1, 5: 1, 7: 1, 2: 2, 9: 2}), (stars[:3] + [(7, 9)], {1: 1, 5: 1, 7: 1, 9: 1, 2: 1}),
                            ([(i, i + 1) for i in range(40)], dict.fromkeys(range(41), 0)), (stars[3:5], {})):
        found = component_of_nodes(spark.createDataFrame(edges, "a long, b long")).collect()
        assert len(found) == len(expected) and {r["node"]: r["component"] for r in found} == expected
