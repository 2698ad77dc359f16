"""Named queries about collection runs: each run's own graph and how the
graph changes from run to run. Each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetmap.operators import history as H
from fleetmap.operators.graph import sorted_vertices, vertex_ids
from fleetmap.plans import common
from fleetmap.plans.jobs import dependency_graph_job, rebuild_late_runs_job, run_dependency_graph_job, stage_run_labels
from fleetmap.plans.sql_fragments import RUN_LABELS_CTE
from fleetmap.session import new_work_dir

CLIENT_SERVER_LABELS_SQL = f"WITH {RUN_LABELS_CTE} SELECT * FROM run_labels"

DEPENDENCY_FIRST_LAST_SEEN_SQL = f"""
WITH {RUN_LABELS_CTE}
SELECT ip_s, ip_d, arg_min(l.run_id, (r.started_at, l.run_id)) AS first_run_id,
       arg_max(l.run_id, (r.started_at, l.run_id)) AS last_run_id, count(DISTINCT l.run_id) AS runs_seen
FROM run_labels l JOIN collect_runs r USING (run_id) GROUP BY ip_s, ip_d"""

NEW_DEPENDENCIES_BY_RUN_SQL = f"""
WITH {RUN_LABELS_CTE}
SELECT l.run_id, ip_s, ip_d, label FROM run_labels l JOIN complete_runs c USING (run_id)
QUALIFY row_number() OVER (PARTITION BY ip_s, ip_d ORDER BY c.seq) = 1"""

VANISHED_DEPENDENCIES_SQL = f"""
WITH {RUN_LABELS_CTE},
seqd AS (SELECT l.*, c.seq FROM run_labels l JOIN complete_runs c USING (run_id))
SELECT n.run_id, p.ip_s, p.ip_d, p.run_id AS previous_run_id, p.label AS previous_label
FROM seqd p JOIN complete_runs n ON n.seq = p.seq + 1
WHERE NOT EXISTS (SELECT 1 FROM seqd q WHERE q.seq = n.seq AND q.ip_s = p.ip_s AND q.ip_d = p.ip_d)"""

LABEL_CHANGES_BY_RUN_SQL = f"""
WITH {RUN_LABELS_CTE},
seqd AS (SELECT l.*, c.seq FROM run_labels l JOIN complete_runs c USING (run_id))
SELECT n.run_id, n.ip_s, n.ip_d, p.label AS old_label, n.label AS new_label
FROM seqd n JOIN seqd p ON p.seq = n.seq - 1 AND p.ip_s = n.ip_s AND p.ip_d = n.ip_d
WHERE p.label <> n.label"""

EDGE_LABEL_HISTORY_SQL = f"""
WITH {RUN_LABELS_CTE}
SELECT ip_s || '_s' AS src_key, ip_d || '_d' AS dst_key, label, count(DISTINCT run_id) AS runs
FROM run_labels GROUP BY ALL"""

REPORTING_HOST_GAPS_SQL = """
WITH complete_runs AS (
  SELECT run_id, row_number() OVER (ORDER BY started_at, run_id) AS seq FROM collect_runs WHERE status = 'complete'
),
host_runs AS (
  SELECT h.run_id, h.host, count(DISTINCT h.line_id) AS previous_lines, c.seq
  FROM conn_lines h JOIN complete_runs c USING (run_id) WHERE h.host IS NOT NULL GROUP BY h.run_id, h.host, c.seq
)
SELECT n.run_id, p.host, p.run_id AS previous_run_id, p.previous_lines
FROM host_runs p JOIN complete_runs n ON n.seq = p.seq + 1
WHERE NOT EXISTS (SELECT 1 FROM host_runs q WHERE q.seq = n.seq AND q.host = p.host)"""

POSITIONAL_ID_CHURN_SQL = f"""
WITH {RUN_LABELS_CTE},
pairs AS (SELECT DISTINCT l.run_id, c.seq, ip_s, ip_d FROM run_labels l JOIN complete_runs c USING (run_id)),
tagged AS (
  SELECT run_id, seq, ip_s, ip_d, 0 AS slot, ip_s || '_s' AS key FROM pairs
  UNION ALL SELECT run_id, seq, ip_s, ip_d, 1, ip_d || '_d' FROM pairs
),
firsts AS (SELECT * FROM tagged QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY ip_s, ip_d, slot) = 1),
ids AS (SELECT seq, key, row_number() OVER (PARTITION BY run_id ORDER BY ip_s, ip_d, slot) - 1 AS id FROM firsts),
shared AS (
  SELECT n.seq, count(*) AS shared_keys, count(*) FILTER (WHERE n.id <> p.id) AS changed_ids
  FROM ids n JOIN ids p ON p.seq = n.seq - 1 AND p.key = n.key GROUP BY n.seq
)
SELECT c.run_id, p.run_id AS previous_run_id, coalesce(s.shared_keys, 0) AS shared_keys,
       coalesce(s.changed_ids, 0) AS changed_ids
FROM complete_runs c JOIN complete_runs p ON p.seq = c.seq - 1 LEFT JOIN shared s ON s.seq = c.seq"""


SORTED_VERTICES_SQL = f"""
WITH {RUN_LABELS_CTE},
tagged AS (
  SELECT run_id, ip_s, ip_d, 0 AS slot, ip_s || '_s' AS key FROM run_labels
  UNION ALL SELECT run_id, ip_s, ip_d, 1, ip_d || '_d' FROM run_labels
),
firsts AS (SELECT * FROM tagged QUALIFY row_number() OVER (PARTITION BY run_id, key ORDER BY ip_s, ip_d, slot) = 1),
ids AS (SELECT run_id, key, row_number() OVER (PARTITION BY run_id ORDER BY ip_s, ip_d, slot) - 1 AS id FROM firsts)
SELECT row_number() OVER (ORDER BY id, key) - 1 AS pos, id, key, count(*) AS runs FROM ids GROUP BY id, key"""

# The per-run labels from all lines beside those from lines that came in time.
_ON_TIME_LINES = """SELECT DISTINCT l.line_id, l.run_id, l.value FROM conn_lines l JOIN collect_runs r USING (run_id)
  WHERE r.status = 'complete' AND l.received_at <= r.started_at + INTERVAL 24 HOURS"""
REBUILD_LATE_RUNS_SQL = f"""
WITH now AS (WITH {RUN_LABELS_CTE} SELECT l.* FROM run_labels l JOIN complete_runs USING (run_id)),
before AS (WITH {RUN_LABELS_CTE.replace("SELECT DISTINCT line_id, run_id, value FROM conn_lines", _ON_TIME_LINES)} SELECT * FROM run_labels)
SELECT run_id, ip_s, ip_d, b.label AS old_label, n.label AS new_label
FROM now n LEFT JOIN before b USING (run_id, ip_s, ip_d) WHERE b.label IS DISTINCT FROM n.label"""


def sorted_vertices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertices that all runs send to a store with positional ids, in the order of their ids."""
    return sorted_vertices(vertex_ids(_run_labels(spark, tables_dir), by=H.RUN))


def rebuild_late_runs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What late lines change in the maps of complete runs. The maps are first written from
    the lines that came in time, as after each run, and then those that changed anew."""
    lines, runs = common.lines(spark, tables_dir), common.runs(spark, tables_dir)
    maps = new_work_dir(spark, "run-maps")
    complete = runs.where("status = 'complete'")
    stage_run_labels(H.with_run_times(lines, complete).where("on_time").select(lines.columns), complete, maps)
    return rebuild_late_runs_job(lines, runs, maps)


def client_server_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the label and connection count of each pair."""
    return H.client_server_labels(common.lines(spark, tables_dir))


def _run_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.client_server_labels(common.lines(spark, tables_dir))


def dependency_first_last_seen_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last run that saw each pair, and in how many runs."""
    return H.dependency_first_last_seen(_run_labels(spark, tables_dir), common.runs(spark, tables_dir))


def new_dependencies_by_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete run, pairs no earlier complete run had seen."""
    return H.new_dependencies_by_run(_run_labels(spark, tables_dir), common.runs(spark, tables_dir))


def vanished_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete run, pairs of the previous complete run that are gone."""
    return H.vanished_dependencies(_run_labels(spark, tables_dir), common.runs(spark, tables_dir))


def label_changes_by_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete run, pairs whose label changed since the previous one."""
    return H.label_changes_by_run(_run_labels(spark, tables_dir), common.runs(spark, tables_dir))


def positional_id_churn_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared vertices change positional id between runs."""
    return H.positional_id_churn(_run_labels(spark, tables_dir), common.runs(spark, tables_dir))


def reporting_host_gaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts silent in a complete run after reporting in the previous one."""
    return H.reporting_host_gaps(common.lines(spark, tables_dir), common.runs(spark, tables_dir))


def run_statistics_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: lines read, parsed and kept, and the size of its graph."""
    return H.run_statistics(common.lines(spark, tables_dir), common.runs(spark, tables_dir))


def edge_label_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct labelled dependency observed in any single run."""
    return H.edge_label_history(_run_labels(spark, tables_dir))


def run_dependency_graph_query(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The per-run job for one run (default: the first complete run): writes
    its graph files and load script into a new work folder and returns its edges."""
    run_ms = None
    if run_id is None:
        first = common.first_run(spark, tables_dir)
        run_id, run_ms = first if first else (None, None)
    if run_id is None:
        return dependency_graph_job(spark, common.run_lines(spark, tables_dir, None)).graph.edges.select(
            "src", "src_key", "dst", "dst_key", "label", "conn_count")
    out = new_work_dir(spark, "run-graph")
    result = run_dependency_graph_job(spark, f"{tables_dir.rstrip('/')}/conn_lines.parquet", run_id, out, run_ms)
    return result.graph.edges.select("src", "src_key", "dst", "dst_key", "label", "conn_count")
