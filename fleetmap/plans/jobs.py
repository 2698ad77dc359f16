"""End-to-end jobs: log to graph files, one run to graph files, and store refreshes.

These are the entry points a scheduler calls. Paths, the run and its time are
arguments; nothing reads a clock or a fixed folder.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmap.operators import export as X
from fleetmap.functions import columns as C
from fleetmap.operators.graph import Graph, build_dependency_graph, edge_ids, graph_from_labels, pair_labels
from fleetmap.operators.history import RUN, late_label_changes, run_links_with_lateness, run_order
from fleetmap.operators.ingest import drop_self_loops, orient_connections, parse_lines, parse_records
from fleetmap.operators.links import edge_labels, service_links
from fleetmap.operators.store import (
    SnapshotStore,
    Store,
    migrate_positional_ids,
    newest_snapshots,
    refresh_store,
    run_edge_keys,
    run_vertex_keys,
    snapshots_for_runs,
    stamp_run,
)
from fleetmap.operators.numbering import dense_number
from fleetmap.operators.replay import store_states
from fleetmap.session import ensure_checkpoint_dir
from fleetmap.sources.tables import CONN_LINES_SCHEMA, RUN_IN_PATH, read_or_empty, scan_run_logs


class GraphOutputs(NamedTuple):
    graph: Graph
    numbered_edges: DataFrame


def write_graph_files(graph: Graph, out_dir: str, single_file: bool = False, seed: int = 0,
                      records: DataFrame | None = None, audits: bool = False) -> GraphOutputs:
    """Write triplet text, the Sigma JSON document and the GEXF document under
    ``out_dir`` (each replacing earlier output), and the record, pair and edge
    audits when ``audits`` is set. An empty graph gives empty but valid documents."""
    out = out_dir.rstrip("/")
    numbered = edge_ids(graph.edges)
    # The numbered edges are written once and hold all that the documents need.
    graph = Graph(graph.vertices, numbered.drop("edge_id"))
    X.write_triplets(graph, f"{out}/triplets", single_file)
    X.write_lines(X.sigma_document(graph, numbered, seed), f"{out}/graph.json", single_file)
    X.write_lines(X.gexf_document(graph, numbered), f"{out}/graph.gexf", single_file)
    if audits:
        if records is not None:
            X.write_lines(X.audit_record_lines(records), f"{out}/audit_records", single_file)
        pairs = graph.edges.select("ip_s", "ip_d")
        numbered_pairs = dense_number(pairs, ["ip_s", "ip_d"], name="pos")
        X.write_lines(X.audit_pair_lines(numbered_pairs).select(F.lit(0).alias("section"), "pos", "line"),
                      f"{out}/audit_pairs", single_file)
        X.write_lines(X.edge_audit_document(numbered_pairs), f"{out}/audit_edges", single_file)
    return GraphOutputs(graph, numbered)


def dependency_graph_job(spark: SparkSession, lines: DataFrame, out_dir: str | None = None,
                         port_order: str = "lexical", single_file: bool = False, audits: bool = False,
                         seed: int = 0) -> GraphOutputs:
    """The whole job: all gathered lines -> dependency graph -> graph files.

    ``lines`` has at least ``value``; plain-text logs, whose lines have no ids, are
    audited in the order of the file. Malformed lines drop silently; repeated and redelivered
    lines do not change the graph.
    """
    graph = build_dependency_graph(lines, port_order)
    if out_dir is None:
        return GraphOutputs(graph, edge_ids(graph.edges))
    records = None
    if audits:
        records = parse_records(lines) if "line_id" in lines.columns else parse_lines(
            lines.withColumn("line_id", F.monotonically_increasing_id()), keep=("line_id",))
    return write_graph_files(graph, out_dir, single_file, seed, records, audits)


def text_logs_job(spark: SparkSession, path: str | list[str], out_dir: str, port_order: str = "lexical", single_file: bool = False,
                  audits: bool = False, run_in_path: str = RUN_IN_PATH) -> DataFrame:
    """Plain-text logs of many runs -> their records and the graph files of the whole log.

    The records are written to ``out_dir``/records and returned: run_id (from the file's
    path), the six fields, and the number of lines that gave them. Text has no line ids,
    so equal lines all count. The graph is built from the records, which are parsed once.
    ``audits`` adds the audits of records (one line per parsed line), pairs and edges.
    """
    lines = scan_run_logs(spark, path, run_in_path)
    records_dir = f"{out_dir.rstrip('/')}/records"
    counted = parse_lines(lines, keep=RUN).groupBy("run_id", *C.RECORD_FIELDS).agg(F.count(F.lit(1)).alias("lines"))
    counted.write.mode("overwrite").parquet(records_dir)
    records = spark.read.schema(counted.schema).parquet(records_dir)
    links = service_links(drop_self_loops(orient_connections(records, port_order, keep=())))
    parsed = parse_lines(lines.withColumn("line_id", F.monotonically_increasing_id()), keep=("line_id",)) if audits else None
    write_graph_files(graph_from_labels(edge_labels(links).checkpoint()), out_dir, single_file, records=parsed, audits=audits)
    return records


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read gathered lines (Parquet in the conn_lines shape) with an explicit schema."""
    return spark.read.schema(CONN_LINES_SCHEMA).parquet(path)


def run_dependency_graph_job(spark: SparkSession, lines_path: str, run_id: int, out_dir: str | None = None,
                             run_ms: int | None = None, port_order: str = "lexical",
                             single_file: bool = False) -> GraphOutputs:
    """The per-run job: the graph of one collection run's lines, whenever they
    were received; vertex ids are positions within this run. With ``run_ms``
    the run's graph-database load script is written next to the graph files."""
    lines = read_lines(spark, lines_path).where(F.col("run_id") == F.lit(int(run_id)))
    result = dependency_graph_job(spark, lines, out_dir, port_order, single_file)
    if out_dir is not None and run_ms is not None:
        script = X.cypher_script(result.graph, result.numbered_edges, run_ms)
        X.write_lines(script.select(F.col("phase_no").alias("section"), F.col("batch").alias("pos"),
                                    F.col("statement").alias("line")),
                      f"{out_dir.rstrip('/')}/load_script.cypher", single_file)
    return result


# ------------------------------------------------------------- the store

def stage_run_labels(lines: DataFrame, runs: DataFrame, path: str, port_order: str = "lexical") -> DataFrame:
    """Per-pair labels of every run in ``runs``, computed in one pass over the
    lines and written partitioned by run_id, so each refresh reads only its
    own run's folder. Folders of other runs stay."""
    labels = pair_labels(lines.join(runs.select("run_id"), "run_id", "left_semi"), port_order, by=RUN)
    _write_run_labels(labels, path)
    return staged_run_labels(lines.sparkSession, path)


def _write_run_labels(labels: DataFrame, path: str) -> None:
    # Gathered by run in parts of bounded size, since each task sorts its rows by folder before it writes them.
    labels.hint("rebalance", "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path)


def staged_run_labels(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, "ip_s string, ip_d string, label string, conn_count bigint, run_id bigint")


def rebuild_late_runs_job(lines: DataFrame, collect_runs: DataFrame, maps_dir: str, port_order: str = "lexical") -> DataFrame:
    """Bring the stored maps of complete runs up to date with lines that came late, and
    return what these lines change: run_id, ip_s, ip_d, old_label and new_label.

    ``maps_dir`` holds a map per run, as ``stage_run_labels`` writes them. Only the maps
    of runs whose stored labels lack something are written again, each in its own folder;
    a second call finds nothing to write.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    links = run_links_with_lateness(lines, collect_runs, port_order).checkpoint()
    changes = late_label_changes(links).checkpoint()
    held = staged_run_labels(spark, maps_dir).select("run_id", "ip_s", "ip_d", F.col("label").alias("new_label"))
    stale = changes.join(held, ["run_id", "ip_s", "ip_d", "new_label"], "left_anti").select("run_id").distinct()
    # Run ids are run metadata, one per run. They are read before their folders are replaced.
    if runs := [r["run_id"] for r in stale.collect()]:
        _write_run_labels(edge_labels(links.where(F.col("run_id").isin(runs)), RUN), maps_dir)
    return changes


def run_store_inputs(labels: DataFrame, run_ms: int) -> tuple[DataFrame, DataFrame]:
    """A run's graph in store form: stamped nodes (id = vertex key) and edges."""
    return stamp_run(run_vertex_keys(labels), run_ms), run_edge_keys(labels)


def refresh_with_run(store: Store, labels: DataFrame, run_ms: int, retention_days: int = 30) -> Store:
    """Merge one run's graph into the store: nodes, edges, then retention."""
    nodes, edges = run_store_inputs(labels, run_ms)
    return refresh_store(store, nodes, edges, run_ms, retention_days)


def replay_runs(spark: SparkSession, staged_labels: DataFrame, runs: list[tuple[int, int, int]],
                initial: Store, snapshots: SnapshotStore, retention_days: int = 30) -> Store:
    """Apply runs (seq, run_id, run_ms; seqs consecutive from 1) in seq order,
    one committed snapshot each.

    Resumes after the newest committed snapshot, so no run is applied twice
    after a stop. The remaining runs are applied in one pass (see
    ``store_states``) and their snapshots written by one job, then committed
    in order; a stop before a commit leaves that run to the next attempt.
    """
    done = snapshots.latest_seq()
    base = snapshots.read(done) if done else initial
    todo = [r for r in runs if r[0] > done]
    if not todo:
        return base
    steps = spark.createDataFrame([(i + 1, run_id) for i, (_, run_id, _) in enumerate(todo)],
                                  "step int, run_id bigint")
    # One row per run to apply: metadata, small whatever the volume of lines.
    labels = staged_labels.join(F.broadcast(steps), "run_id")
    nodes, edges = store_states(base, labels, [run_ms for _, _, run_ms in todo], retention_days)
    snapshots.write_states(nodes, edges, todo)
    return snapshots.read(todo[-1][0])


def complete_runs_in_order(collect_runs: DataFrame) -> list[tuple[int, int, int]]:
    """(seq, run_id, run_ms) of complete runs by started_at: run metadata, one row per run."""
    rows = run_order(collect_runs).select("seq", "run_id", "run_ms").orderBy("seq").collect()
    return [(int(r["seq"]), int(r["run_id"]), int(r["run_ms"])) for r in rows]


class Replay(NamedTuple):
    final: Store
    snapshots: SnapshotStore
    staged_labels: DataFrame
    runs: list[tuple[int, int, int]]


def replay_store_history_job(spark: SparkSession, lines: DataFrame, collect_runs: DataFrame, initial: Store,
                             work_dir: str, retention_days: int = 30, port_order: str = "lexical") -> Replay:
    """Rebuild the stored graph by applying every complete run in time order,
    starting from ``initial``; one snapshot per run under ``work_dir``.

    A later call goes on behind the runs that it has in common with the earlier
    one and reads the lines of the others only. It takes for granted that the lines of
    applied runs are still the same; a new ``work_dir`` starts afresh.
    """
    runs = complete_runs_in_order(collect_runs)
    snapshots = snapshots_for_runs(spark, work_dir, runs)
    staged_path = f"{snapshots.root}/run_labels"
    if todo := runs[snapshots.latest_seq():]:
        ids = spark.createDataFrame([(run_id,) for _, run_id, _ in todo], "run_id bigint")
        stage_run_labels(lines, ids, staged_path, port_order)
    staged = staged_run_labels(spark, staged_path)
    final = replay_runs(spark, staged, runs, initial, snapshots, retention_days)
    return Replay(final, snapshots, staged, runs)


def migrate_store_job(spark: SparkSession, store: Store, out_dir: str) -> Store:
    """Write a stored graph as it is and, as the next snapshot, with ids of key form in
    place of positional ones; returns the latter."""
    snapshots = SnapshotStore(spark, out_dir)
    done = snapshots.latest_seq()
    before = snapshots.write(done + 1, 0, 0, store)
    return snapshots.write(done + 2, 0, 0, migrate_positional_ids(before))


def refresh_job(spark: SparkSession, lines: DataFrame, collect_runs: DataFrame, initial: Store, work_dir: str,
                run_id: int, retention_days: int = 30) -> Store:
    """Merge one more run into the newest stored graph under ``work_dir``.

    The run must be complete and have started after all runs merged so far:
    an older one would overwrite newer times and labels.
    """
    snapshots = newest_snapshots(spark, work_dir)
    done = snapshots.committed()
    ms_of = {run: run_ms for _, run, run_ms in complete_runs_in_order(collect_runs)}
    if run_id not in ms_of:
        raise ValueError(f"run {run_id} is not a complete run")
    if run_id in {run for _, run, _ in done}:
        raise ValueError(f"run {run_id} has been merged already")
    if done and ms_of[run_id] <= done[-1][2]:
        raise ValueError(f"run {run_id} started before run {done[-1][1]}, which has been merged already")
    current = snapshots.read(done[-1][0]) if done else initial
    labels = pair_labels(lines.where(F.col("run_id") == F.lit(run_id)))
    return snapshots.write(len(done) + 1, run_id, ms_of[run_id], refresh_with_run(current, labels, ms_of[run_id], retention_days))
