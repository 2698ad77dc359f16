"""Job-level behaviour: written files, idempotent appends and resumable replays."""

import json
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from test_fixtures import SAMPLE

from fleetmap.operators import agents as A
from fleetmap.operators.ingest import write_quarantine
from fleetmap.operators.store import SnapshotStore
from fleetmap.plans import common
from fleetmap import cli
from fleetmap.plans.jobs import (
    _write_run_labels,
    complete_runs_in_order,
    refresh_job,
    replay_store_history_job,
    run_dependency_graph_job,
    staged_run_labels,
)
from fleetmap.session import new_work_dir


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def read_text(folder: str) -> str:
    parts = sorted(p for p in os.listdir(local(folder)) if p.startswith("part-"))
    return "".join(open(os.path.join(local(folder), p), encoding="utf-8").read() for p in parts)


def test_run_job_writes_documents_and_script(spark, small_tables):
    run_id, run_ms = common.first_run(spark, small_tables)
    out = new_work_dir(spark, "test-run-job")
    result = run_dependency_graph_job(spark, f"{small_tables}/conn_lines.parquet", run_id, out, run_ms)
    n_edges = result.graph.edges.count()
    doc = json.loads(read_text(f"{out}/graph.json"))
    assert len(doc["edges"]) == n_edges and len(doc["nodes"]) == result.graph.vertices.count()
    assert [e["id"] for e in doc["edges"]] == [str(i) for i in range(1, n_edges + 1)]
    root = ET.fromstring(read_text(f"{out}/graph.gexf").encode())
    assert len(list(root.iter("{http://www.gexf.net/1.2draft}edge"))) == n_edges
    triplets = read_text(f"{out}/triplets").splitlines()
    assert len(triplets) == n_edges
    keys = [tuple(int(x) for x in line[2:].split(",", 1)[0:1]) for line in triplets]
    assert keys == sorted(keys)
    script = read_text(f"{out}/load_script.cypher").splitlines()
    assert script[0].startswith("UNWIND [") and script[-1].startswith("MATCH (n:Nodes) WHERE n.timestamp <=")


def test_agent_run_rerun_adds_no_duplicates(spark, small_tables):
    records = common.agent_records(spark, small_tables)
    run = records.select("run_id").where(F.col("run_id").isNotNull()).first()["run_id"]
    one_run = records.where(F.col("run_id") == run)
    conns, quarantine = new_work_dir(spark, "test-conns"), new_work_dir(spark, "test-quarantine")
    A.write_agent_run(records, conns, quarantine)
    total = spark.read.parquet(conns).count()
    A.write_agent_run(one_run, conns, quarantine)
    assert spark.read.parquet(conns).count() == total
    assert spark.read.parquet(conns).count() == A.ingest_agent_records(records).count()
    assert spark.read.parquet(quarantine).count() == A.quarantine_agent_records(records).count()


def test_quarantine_table_holds_rejected_lines(spark, small_tables):
    path = new_work_dir(spark, "test-malformed")
    lines = common.lines(spark, small_tables)
    write_quarantine(lines, path)
    write_quarantine(lines, path)
    from fleetmap.operators.ingest import malformed_lines
    assert spark.read.parquet(path).count() == malformed_lines(lines).count()


def test_replay_resumes_without_reapplying(spark, small_tables):
    lines, runs, store = common.lines(spark, small_tables), common.runs(spark, small_tables), common.store(
        spark, small_tables)
    order = complete_runs_in_order(runs)
    work = new_work_dir(spark, "test-resume")
    # First attempt stops after half of the runs: only their snapshots are committed.
    half = [r["run_id"] for r in runs.collect() if r["run_id"] in {run_id for _, run_id, _ in order[:len(order) // 2]}]
    partial_runs = runs.where(F.col("run_id").isin(half) | (F.col("status") != "complete"))
    replay_store_history_job(spark, lines, partial_runs, store, work)
    snapshots = SnapshotStore(spark, f"{work}/store-1")
    assert snapshots.latest_seq() == len(order) // 2
    before = {seq: run_id for seq, run_id, _ in snapshots.committed()}
    final = replay_store_history_job(spark, lines, runs, store, work).final
    after = {seq: run_id for seq, run_id, _ in snapshots.committed()}
    assert len(after) == len(order)
    assert all(after[seq] == run_id for seq, run_id in before.items())
    fresh = replay_store_history_job(spark, lines, runs, store, new_work_dir(spark, "test-fresh")).final
    assert sorted(map(tuple, final.nodes.collect())) == sorted(map(tuple, fresh.nodes.collect()))
    assert sorted(map(tuple, final.edges.collect())) == sorted(map(tuple, fresh.edges.collect()))


def store_rows(store):
    return sorted(map(tuple, store.nodes.collect())), sorted(map(tuple, store.edges.collect()))


def test_replay_with_a_run_added_in_the_middle_equals_a_fresh_one(spark, small_tables):
    lines, runs, store = common.lines(spark, small_tables), common.runs(spark, small_tables), common.store(spark, small_tables)
    left_out = complete_runs_in_order(runs)[-3][1]
    work = new_work_dir(spark, "test-late-run")
    replay_store_history_job(spark, lines, runs.where(F.col("run_id") != left_out), store, work)
    late = replay_store_history_job(spark, lines, runs, store, work)
    assert [run for _, run, _ in late.snapshots.committed()] == [run for _, run, _ in complete_runs_in_order(runs)]
    fresh = replay_store_history_job(spark, lines, runs, store, new_work_dir(spark, "test-fresh-run"))
    assert store_rows(late.final) == store_rows(fresh.final)


def test_refresh_refuses_runs_out_of_order(spark, small_tables):
    lines, runs, store = common.lines(spark, small_tables), common.runs(spark, small_tables), common.store(spark, small_tables)
    order = [run for _, run, _ in complete_runs_in_order(runs)]
    unfinished = runs.where("status <> 'complete'").first()["run_id"]
    work = new_work_dir(spark, "test-refresh")
    refresh_job(spark, lines, runs, store, work, order[1])
    for run in (order[0], order[1], unfinished):
        with pytest.raises(ValueError):
            refresh_job(spark, lines, runs, store, work, run)
    after = refresh_job(spark, lines, runs, store, work, order[2])
    assert after.nodes.where(F.col("timestamp") == complete_runs_in_order(runs)[2][2]).count() > 0


def test_a_run_delivered_in_parts_is_whole(spark, small_tables):
    records, lines = common.agent_records(spark, small_tables), common.lines(spark, small_tables)
    conns, quarantine, malformed = (new_work_dir(spark, f"test-{n}") for n in ("parts", "parts-quarantine", "parts-lines"))
    for half in (0, 1, 1):
        A.write_agent_run(records.where(F.col("record_id") % 2 == half), conns, quarantine)
        write_quarantine(lines.where(F.col("line_id") % 2 == half), malformed)
    key = lambda df, c: sorted(r[c] for r in df.select(c).collect())
    assert key(spark.read.parquet(conns), "record_id") == key(A.ingest_agent_records(records), "record_id")
    assert key(spark.read.parquet(quarantine), "record_id") == key(A.quarantine_agent_records(records), "record_id")
    from fleetmap.operators.ingest import malformed_lines
    assert key(spark.read.parquet(malformed), "line_id") == key(malformed_lines(lines), "line_id")


def test_text_log_with_audits_from_the_command_line(spark, tmp_path):
    log = tmp_path / "connections.out"
    log.write_bytes("\r\n".join([*SAMPLE, "no connection"]).encode())
    cli.main(["graph", "--text", "--lines", str(log), "--out", str(tmp_path / "map"), "--audits"])
    records = [f"Some(NetstatRecord({line}))" for line in SAMPLE]
    assert read_text(str(tmp_path / "map/audit_records")).splitlines() == records
    links = {("10.22.0.127", "10.23.233.110"), ("10.22.0.127", "172.31.11.118"), ("10.22.0.1274", "10.23.233.110"),
             ("10.23.233.110", "10.22.0.127"), ("10.23.233.110", "172.31.11.118"), ("172.31.11.118", "10.22.0.127"),
             ("172.31.11.118", "10.23.233.110")}
    keys = [f"ip_s: {a}_s - ip_d: {b}_d" for a, b in sorted(links)]
    assert read_text(str(tmp_path / "map/audit_edges")).splitlines() == ["Starting debug ", *keys]
    assert read_text(str(tmp_path / "map/audit_pairs")).splitlines() == [
        "Starting debug ", *[f"row: [{a},{b}] - {k}" for (a, b), k in zip(sorted(links), keys, strict=True)]]
    assert len(os.listdir(tmp_path / "map/audit_edges")) > 4


def test_labels_of_a_run_are_gathered_before_they_are_written(spark):
    labels = spark.range(0, 300, 1, 6).select((F.col("id") % 3).alias("run_id"), F.col("id").cast("string").alias("ip_s"), F.lit("10.0.0.1").alias("ip_d"),
                                              F.lit("java(80)-1").alias("label"), F.lit(1).cast("bigint").alias("conn_count"))
    path = new_work_dir(spark, "test-run-labels")
    _write_run_labels(labels, path)
    staged = staged_run_labels(spark, path)
    assert sorted(map(tuple, staged.select("run_id", "ip_s").collect())) == sorted((i % 3, str(i)) for i in range(300))
    assert len(staged.inputFiles()) == 3
