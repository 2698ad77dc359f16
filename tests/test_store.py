"""The stored graph: upserts, retention, identity modes, snapshots and replay."""

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from fleetmap.operators import store as S
from fleetmap.operators.graph import vertex_ids
from fleetmap.plans import store_queries as SQ
from fleetmap.plans.jobs import refresh_with_run
from fleetmap.session import new_work_dir

T1 = 1705276800000
T2 = 1707868800000


def labels_frame(spark, rows):
    return spark.createDataFrame([(a, b, lab, 1) for a, b, lab in rows],
                                 "ip_s string, ip_d string, label string, conn_count bigint")


def empty_store(spark):
    return S.Store(spark.createDataFrame([], "id string, ip string, category string, lastupdatetime string, "
                                             "timestamp bigint"),
                   spark.createDataFrame([], "src string, dst string, type string"))


def ids(df):
    return sorted(r["id"] for r in df.collect())


def edges(df):
    return sorted((r["src"], r["dst"], r["type"]) for r in df.collect())


RUN1 = [("a", "b", "x(1)-1"), ("c", "b", "x(1)-1")]
RUN2 = [("a", "b", "y(2)-1"), ("a", "d", "x(1)-1")]


def test_two_runs_by_key(spark):
    first = refresh_with_run(empty_store(spark), labels_frame(spark, RUN1), T1)
    second = refresh_with_run(first, labels_frame(spark, RUN2), T2)
    assert ids(second.nodes) == ["a_s", "b_d", "d_d"]
    assert edges(second.edges) == [("a_s", "b_d", "y(2)-1"), ("a_s", "d_d", "x(1)-1")]
    day = {r["id"]: r["lastupdatetime"] for r in second.nodes.collect()}
    assert day["a_s"] == "14-02-2024"
    # Repeating run 2 changes nothing.
    again = refresh_with_run(second, labels_frame(spark, RUN2), T2)
    assert as_bag(again.nodes.collect()) == as_bag(second.nodes.collect())
    assert edges(again.edges) == edges(second.edges)


def test_node_one_ms_inside_retention_survives(spark):
    first = refresh_with_run(empty_store(spark), labels_frame(spark, RUN1), T1)
    second = refresh_with_run(first, labels_frame(spark, RUN2), T2 - 1)
    assert ids(second.nodes) == ["a_s", "b_d", "c_s", "d_d"]
    assert ("c_s", "b_d", "x(1)-1") in edges(second.edges)


def test_positional_identity_relabels(spark):
    def positional(store, run, ms):
        lab = labels_frame(spark, run)
        vertices = vertex_ids(lab.select("ip_s", "ip_d"))
        nodes = S.stamp_run(vertices, ms, id_col="id")
        keyed = lab.withColumn("src_key", F.concat("ip_s", F.lit("_s"))).withColumn(
            "dst_key", F.concat("ip_d", F.lit("_d")))
        src = vertices.select(F.col("key").alias("src_key"), F.col("id").cast("string").alias("src"))
        dst = vertices.select(F.col("key").alias("dst_key"), F.col("id").cast("string").alias("dst"))
        new_edges = keyed.join(src, "src_key").join(dst, "dst_key").select("src", "dst", F.col("label").alias("type"))
        return S.refresh_store(store, nodes, new_edges, ms, retention_days=10_000)

    first = positional(empty_store(spark), RUN1, T1)
    second = positional(first, RUN2, T2)
    ip_of = {r["id"]: r["ip"] for r in second.nodes.collect()}
    assert ip_of["2"] == "d"
    pairs = {(ip_of[s], ip_of[d]) for s, d, _ in edges(second.edges)}
    assert ("d", "b") in pairs  # a dependency that was never observed


def test_null_timestamp_never_expires(spark):
    nodes = spark.createDataFrame([("s_s", None, None, None, None), ("old_s", "old", "SOURCE", "x", 1)],
                                  "id string, ip string, category string, lastupdatetime string, timestamp bigint")
    assert ids(S.expire_nodes(nodes, T2)) == ["s_s"]


def test_snapshots_commit_and_resume(spark):
    root = new_work_dir(spark, "test-snapshots")
    snaps = S.SnapshotStore(spark, root)
    assert snaps.latest_seq() == 0
    first = refresh_with_run(empty_store(spark), labels_frame(spark, RUN1), T1)
    snaps.write(1, 11, T1, first)
    assert snaps.latest_seq() == 1
    assert ids(snaps.read(1).nodes) == ids(first.nodes)
    # Writing the next step without a marker (a stop mid-step) leaves step 1 as the newest.
    second = refresh_with_run(snaps.read(1), labels_frame(spark, RUN2), T2)
    second.nodes.write.mode("overwrite").parquet(f"{root}/data/seq=2/kind=node")
    assert snaps.latest_seq() == 1
    snaps.write(2, 12, T2, second)
    assert [s for s, _, _ in snaps.committed()] == [1, 2]
    hist = snaps.history()
    assert sorted(r["seq"] for r in hist.nodes.select("seq").distinct().collect()) == [1, 2]


def brute_force_replay(spark, tables_dir, history=None):
    """Apply every complete run with plain Python sets, for comparison; with
    ``history`` (a dict), the state after each run is kept under its run_id."""
    from fleetmap.plans import common
    from fleetmap.plans.jobs import complete_runs_in_order
    from fleetmap.operators.history import client_server_labels
    runs = complete_runs_in_order(common.runs(spark, tables_dir))
    labels = {}
    for r in client_server_labels(common.lines(spark, tables_dir)).collect():
        labels.setdefault(r["run_id"], []).append((r["ip_s"], r["ip_d"], r["label"]))
    nodes = {r["id"]: tuple(r) for r in common.store(spark, tables_dir).nodes.collect()}
    stored = {(r["src"], r["dst"]): r["type"] for r in common.store(spark, tables_dir).edges.collect()}
    for _, run_id, run_ms in runs:
        import datetime
        day = datetime.datetime.fromtimestamp(run_ms // 1000, datetime.UTC).strftime("%d-%m-%Y")
        for ip_s, ip_d, label in labels.get(run_id, []):
            nodes[ip_s + "_s"] = (ip_s + "_s", ip_s, "SOURCE", day, run_ms)
            nodes[ip_d + "_d"] = (ip_d + "_d", ip_d, "TARGET", day, run_ms)
        for ip_s, ip_d, label in labels.get(run_id, []):
            stored[(ip_s + "_s", ip_d + "_d")] = label
        cutoff = run_ms - 30 * 86400000
        nodes = {k: v for k, v in nodes.items() if v[4] is None or v[4] > cutoff}
        stored = {k: v for k, v in stored.items() if k[0] in nodes and k[1] in nodes}
        if history is not None:
            history[run_id] = (dict(nodes), dict(stored))
    return nodes, stored


@pytest.mark.parametrize("which", ["small", "odd"])
def test_replay_matches_brute_force(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    nodes, stored = brute_force_replay(spark, tables)
    got_nodes = {r["id"]: tuple(r) for r in SQ.replay_store_history_query(spark, tables).collect()}
    got_edges = {(r["src"], r["dst"]): r["type"] for r in SQ.replay_store_history_edges_query(spark, tables).collect()}
    assert got_nodes == nodes
    assert got_edges == stored
    growth = SQ.store_growth_by_run_query(spark, tables).collect()
    last = max(growth, key=lambda r: r["run_id"])
    assert (last["nodes"], last["edges"]) == (len(nodes), len(stored))
    stale = SQ.stale_stored_edges_query(spark, tables).collect()
    assert {(r["src"], r["dst"]) for r in stale} <= set(stored)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_snapshots_by_run_match_brute_force(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    history = {}
    brute_force_replay(spark, tables, history)
    got_nodes, got_edges = {}, {}
    for r in SQ.stored_nodes_by_run_query(spark, tables).collect():
        got_nodes.setdefault(r["run_id"], {})[r["id"]] = tuple(r)[1:]
    for r in SQ.stored_edges_by_run_query(spark, tables).collect():
        got_edges.setdefault(r["run_id"], {})[(r["src"], r["dst"])] = r["type"]
    assert history
    for run_id, (nodes, stored) in history.items():
        assert got_nodes.get(run_id, {}) == nodes
        assert got_edges.get(run_id, {}) == stored
    assert set(got_nodes) <= set(history)
    some_run = sorted(history)[len(history) // 2]
    at = SQ.snapshot_at_run(SQ.replay(spark, tables), some_run)
    assert {r["id"] for r in at.nodes.collect()} == set(history[some_run][0])


def test_snapshots_written_together_have_few_files(spark):
    steps = [(n, n, T1 + n) for n in (1, 2, 3)]
    rows = spark.range(0, 300, 1, 6).select((F.col("id") % 3 + 1).alias("step"), F.col("id").cast("string").alias("id"))
    nodes = rows.select("step", "id", F.lit("10.0.0.1").alias("ip"), F.lit("SOURCE").alias("category"),
                        F.lit("15-01-2024").alias("lastupdatetime"), F.lit(T1).alias("timestamp"))
    edges = rows.select("step", F.col("id").alias("src"), F.lit("x_d").alias("dst"), F.lit("java").alias("type"))
    snaps = S.SnapshotStore(spark, new_work_dir(spark, "few-files"))
    snaps.write_states(nodes, edges, steps)
    for seq, _, _ in steps:
        stored = snaps.read(seq)
        assert ids(stored.nodes) == sorted(str(i) for i in range(300) if i % 3 + 1 == seq)
        assert stored.edges.count() == 100
        assert len(stored.nodes.inputFiles()) == 2  # one of nodes and one of edges
