"""Named queries over the stored dependency graph: merges with the first
complete run, retention, full replays, lookups and checks. Each takes
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmap.operators import store as S
from fleetmap.operators.graph import graph_from_labels, pair_labels, vertex_ids
from fleetmap.plans import common
from fleetmap.plans.jobs import Replay, migrate_store_job, refresh_with_run, replay_store_history_job, run_store_inputs
from fleetmap.plans.sql_fragments import FIRST_RUN_CTE, FIRST_RUN_STORE_INPUTS_CTE, FIRST_RUN_VERTICES_CTE
from fleetmap.session import new_work_dir

EXPIRE_NODES_SQL = f"""
WITH {FIRST_RUN_CTE}
SELECT n.* FROM store_nodes n, first_run f
WHERE n.timestamp IS NULL OR n.timestamp > f.run_ms - 30 * CAST(86400000 AS BIGINT)"""

DETACH_EDGES_SQL = f"""
WITH {FIRST_RUN_CTE},
kept AS (SELECT n.id FROM store_nodes n, first_run f WHERE n.timestamp IS NULL OR n.timestamp > f.run_ms - 30 * CAST(86400000 AS BIGINT))
SELECT e.* FROM store_edges e WHERE e.src IN (SELECT id FROM kept) AND e.dst IN (SELECT id FROM kept)"""

EXPIRED_NODE_REPORT_SQL = f"""
WITH {FIRST_RUN_CTE},
ends AS (SELECT src AS id FROM store_edges UNION ALL SELECT dst FROM store_edges WHERE src <> dst)
SELECT n.id, n.ip, n.timestamp, CAST(floor((f.run_ms - n.timestamp) / CAST(86400000 AS BIGINT)) AS BIGINT) AS days_unseen,
       (SELECT count(*) FROM ends e WHERE e.id = n.id) AS edges
FROM store_nodes n, first_run f
WHERE n.timestamp IS NOT NULL AND n.timestamp <= f.run_ms - 30 * CAST(86400000 AS BIGINT)"""

_LOOKUP_SQL = """
SELECT s.ip AS src_ip, d.ip AS dst_ip, e.src, e.dst, e.type
FROM store_edges e JOIN store_nodes s ON s.id = e.src JOIN store_nodes d ON d.id = e.dst
WHERE s.ip IS NOT NULL AND d.ip IS NOT NULL"""

DEPENDENCIES_OF_ADDRESS_SQL = _LOOKUP_SQL + " AND s.ip = '10.0.0.1'"
DEPENDENTS_OF_ADDRESS_SQL = _LOOKUP_SQL + " AND d.ip = '10.250.0.11'"

STORE_INTEGRITY_CHECK_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'dangling_src' AS kind, src AS id, dst AS other FROM store_edges WHERE src NOT IN (SELECT id FROM store_nodes)
  UNION ALL
  SELECT 'dangling_dst', dst, src FROM store_edges WHERE dst NOT IN (SELECT id FROM store_nodes)
  UNION ALL
  SELECT 'stub', id, NULL FROM store_nodes WHERE timestamp IS NULL
  UNION ALL
  SELECT 'not_key', id, NULL FROM store_nodes WHERE NOT (suffix(id, '_s') OR suffix(id, '_d'))
  UNION ALL
  SELECT 'role_mismatch', id, category FROM store_nodes
  WHERE category IS NOT NULL AND ((suffix(id, '_s') AND category <> 'SOURCE') OR (suffix(id, '_d') AND category <> 'TARGET'))
)"""

MIGRATE_STORED_GRAPH_SQL = """
WITH moved AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9]+') AND ip <> '' AND category IN ('SOURCE', 'TARGET')
              THEN ip || CASE category WHEN 'SOURCE' THEN '_s' ELSE '_d' END ELSE id END AS new_id, *
  FROM store_nodes
)
SELECT new_id AS id, ip, category, lastupdatetime, timestamp FROM moved
QUALIFY row_number() OVER (PARTITION BY new_id ORDER BY timestamp DESC NULLS LAST, id = new_id DESC, id) = 1"""

RUN_DEPENDENCY_GRAPH_SQL = f"""
WITH {FIRST_RUN_VERTICES_CTE}
SELECT src, src_key, dst, dst_key, label, conn_count FROM edges"""

STAMP_RUN_SQL = f"WITH {FIRST_RUN_STORE_INPUTS_CTE} SELECT * FROM new_nodes"

UPSERT_NODES_SQL = f"WITH {FIRST_RUN_STORE_INPUTS_CTE} SELECT * FROM upserted_nodes"

UPSERT_EDGES_SQL = f"WITH {FIRST_RUN_STORE_INPUTS_CTE} SELECT * FROM upserted_edges"

ENSURE_ENDPOINTS_SQL = f"""
WITH {FIRST_RUN_STORE_INPUTS_CTE},
ends AS (SELECT src AS id FROM new_edges UNION SELECT dst FROM new_edges)
SELECT * FROM store_nodes
UNION ALL
SELECT id, NULL, NULL, NULL, NULL FROM ends WHERE id NOT IN (SELECT id FROM store_nodes)"""

UPSERT_NODES_POSITIONAL_SQL = f"""
WITH {FIRST_RUN_VERTICES_CTE},
new_nodes AS (
  SELECT CAST(v.id AS VARCHAR) AS id, v.ip, v.category, strftime(epoch_ms(f.run_ms), '%d-%m-%Y') AS lastupdatetime,
         f.run_ms AS timestamp
  FROM vertices v, first_run f
)
SELECT * FROM store_nodes WHERE id NOT IN (SELECT id FROM new_nodes)
UNION ALL SELECT * FROM new_nodes"""

REFRESH_DEPENDENCY_STORE_SQL = f"WITH {FIRST_RUN_STORE_INPUTS_CTE} SELECT * FROM kept_nodes"

REFRESH_DEPENDENCY_STORE_EDGES_SQL = f"""
WITH {FIRST_RUN_STORE_INPUTS_CTE}
SELECT * FROM upserted_edges
WHERE src IN (SELECT id FROM kept_nodes) AND dst IN (SELECT id FROM kept_nodes)"""

BUILD_GRAPH_DEFAULT_VERTICES_SQL = """
SELECT id, id AS key, ip, category FROM store_nodes
UNION ALL
SELECT DISTINCT e.id, 'none', NULL, NULL FROM (SELECT src AS id FROM store_edges UNION SELECT dst FROM store_edges) e
WHERE e.id NOT IN (SELECT id FROM store_nodes)"""


def _first_run_labels(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    first = common.first_run(spark, tables_dir)
    run_id, run_ms = first if first else (None, 0)
    return pair_labels(common.run_lines(spark, tables_dir, run_id)), run_ms


def stamp_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first complete run's vertices as store nodes, stamped with its time."""
    labels, run_ms = _first_run_labels(spark, tables_dir)
    return S.stamp_run(S.run_vertex_keys(labels), run_ms)


def upsert_nodes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes after inserting the first complete run's vertices by key."""
    labels, run_ms = _first_run_labels(spark, tables_dir)
    new_nodes, _ = run_store_inputs(labels, run_ms)
    return S.upsert_nodes(common.store(spark, tables_dir).nodes, new_nodes)


def upsert_nodes_positional_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merge keyed on positional vertex ids, which relabels numbered nodes."""
    labels, run_ms = _first_run_labels(spark, tables_dir)
    vertices = vertex_ids(labels.select("ip_s", "ip_d"))
    return S.upsert_nodes(common.store(spark, tables_dir).nodes, S.stamp_run(vertices, run_ms, id_col="id"))


def upsert_edges_positional_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge merge keyed on positional vertex ids: an edge between two numbers
    takes the new label even if the numbers meant other addresses before."""
    labels, _ = _first_run_labels(spark, tables_dir)
    edges = graph_from_labels(labels.select("ip_s", "ip_d", "label", "conn_count")).edges
    return S.upsert_edges(common.store(spark, tables_dir).edges, S.positional_edges(edges))


UPSERT_EDGES_POSITIONAL_SQL = f"""
WITH graph AS ({RUN_DEPENDENCY_GRAPH_SQL}),
new_edges AS (SELECT CAST(src AS VARCHAR) AS src, CAST(dst AS VARCHAR) AS dst, label AS type FROM graph)
SELECT src, dst, type FROM new_edges
UNION ALL
SELECT src, dst, type FROM store_edges s
WHERE NOT EXISTS (SELECT 1 FROM new_edges n WHERE n.src = s.src AND n.dst = s.dst)"""


def ensure_endpoints_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes plus an id-only node for each new edge end of the first run."""
    labels, _ = _first_run_labels(spark, tables_dir)
    return S.ensure_endpoints(common.store(spark, tables_dir).nodes, S.run_edge_keys(labels))


def upsert_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges after merging the first complete run's edges."""
    labels, _ = _first_run_labels(spark, tables_dir)
    return S.upsert_edges(common.store(spark, tables_dir).edges, S.run_edge_keys(labels))


def expire_nodes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes that survive 30-day retention at the first complete run."""
    first = common.first_run(spark, tables_dir)
    run_ms = first[1] if first else 0
    return S.expire_nodes(common.store(spark, tables_dir).nodes, run_ms)


def detach_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges whose two ends survive that retention."""
    first = common.first_run(spark, tables_dir)
    run_ms = first[1] if first else 0
    st = common.store(spark, tables_dir)
    return S.detach_edges(st.edges, S.expire_nodes(st.nodes, run_ms))


def expired_node_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes that retention at the first complete run removes, with their edges."""
    first = common.first_run(spark, tables_dir)
    run_ms = first[1] if first else 0
    return S.expired_node_report(common.store(spark, tables_dir), run_ms)


def dependencies_of_address_query(spark: SparkSession, tables_dir: str, ip: str | None = "10.0.0.1") -> DataFrame:
    """Stored dependencies in which ``ip`` is the client."""
    return S.lookup_dependencies(common.store(spark, tables_dir), ip, "out")


def dependents_of_address_query(spark: SparkSession, tables_dir: str, ip: str | None = "10.250.0.11") -> DataFrame:
    """Stored dependencies in which ``ip`` is the server."""
    return S.lookup_dependencies(common.store(spark, tables_dir), ip, "in")


def store_integrity_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows that break the store's rules."""
    return S.integrity_problems(common.store(spark, tables_dir))


# ------------------------------------------------------------- refreshes

def refreshed_store(spark: SparkSession, tables_dir: str) -> S.Store:
    """The store after refreshing it with the first complete run, written as a
    committed snapshot under a new folder (the input store is never touched)."""
    first = common.first_run(spark, tables_dir)
    run_id, run_ms = first if first else (0, 0)
    labels = pair_labels(common.run_lines(spark, tables_dir, run_id if first else None))
    refreshed = refresh_with_run(common.store(spark, tables_dir), labels, run_ms)
    snapshots = S.SnapshotStore(spark, new_work_dir(spark, "store-refresh"))
    return snapshots.write(1, run_id, run_ms, refreshed)


def refresh_dependency_store_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes after merging the first complete run and retention."""
    return refreshed_store(spark, tables_dir).nodes


def refresh_dependency_store_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges after merging the first complete run and retention."""
    return refreshed_store(spark, tables_dir).edges


def export_store_snapshot_diff_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes and edges the first refresh added, updated or removed."""
    return S.snapshot_diff(common.store(spark, tables_dir), refreshed_store(spark, tables_dir))


def replay(spark: SparkSession, tables_dir: str) -> Replay:
    """Apply every complete run in order, in a new work folder: the result depends on the tables alone."""
    return replay_store_history_job(spark, common.lines(spark, tables_dir), common.runs(spark, tables_dir),
                                    common.store(spark, tables_dir), new_work_dir(spark, "replay"))


def replay_store_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes after applying every complete run in time order."""
    return replay(spark, tables_dir).final.nodes


def replay_store_history_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges after applying every complete run in time order."""
    return replay(spark, tables_dir).final.edges


def snapshot_at_run(rep: Replay, run_id: int) -> S.Store:
    """The stored graph as it was right after the complete run ``run_id``,
    read from its committed snapshot (nothing is recomputed)."""
    seq = next((seq for seq, rid, _ in rep.runs if rid == int(run_id)), None)
    if seq is None:
        raise ValueError(f"run {run_id} is not a complete run of this replay")
    return rep.snapshots.read(seq)


def _snapshots_by_run(rep: Replay, snapshot: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    spark = snapshot.sparkSession
    # One row per applied run: run metadata, small whatever the store size.
    runs = spark.createDataFrame(rep.runs, "seq int, run_id bigint, run_ms bigint").select("seq", "run_id")
    return snapshot.join(F.broadcast(runs), "seq").select("run_id", *columns)


def stored_nodes_by_run(rep: Replay) -> DataFrame:
    """Every committed snapshot's nodes, keyed by the run after which they were stored."""
    return _snapshots_by_run(rep, rep.snapshots.history().nodes, S.NODE_COLUMNS)


def stored_edges_by_run(rep: Replay) -> DataFrame:
    """Every committed snapshot's edges, keyed by the run after which they were stored."""
    return _snapshots_by_run(rep, rep.snapshots.history().edges, S.EDGE_COLUMNS)


def stored_nodes_by_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of past maps: the stored nodes as of each complete run."""
    return stored_nodes_by_run(replay(spark, tables_dir))


def stored_edges_by_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of past maps: the stored edges as of each complete run."""
    return stored_edges_by_run(replay(spark, tables_dir))


def _zero_if_null(name: str):
    return F.coalesce(F.col(name), F.lit(0))


def store_growth(rep: Replay, initial: S.Store) -> DataFrame:
    """Per applied run: stored nodes and edges afterwards, node ids inserted,
    nodes expired and edges removed by its retention; computed from the
    committed snapshots in one pass."""
    spark = initial.nodes.sparkSession
    hist = rep.snapshots.history()
    nodes = initial.nodes.select("id", F.lit(0).alias("seq")).unionByName(hist.nodes.select("id", "seq"))
    edges = initial.edges.select("src", "dst", F.lit(0).alias("seq")).unionByName(
        hist.edges.select("src", "dst", "seq"))
    runs = spark.createDataFrame(rep.runs, "seq int, run_id bigint, run_ms bigint")
    staged = rep.staged_labels.join(runs.select("run_id", "seq"), "run_id")
    run_nodes = S.run_vertex_keys(staged, ("seq",)).select("seq", F.col("key").alias("id"))
    run_edges = S.run_edge_keys(staged, ("seq",)).select("seq", "src", "dst")
    before_nodes = nodes.select((F.col("seq") + 1).alias("seq"), "id")
    before_edges = edges.select((F.col("seq") + 1).alias("seq"), "src", "dst")
    inserted = run_nodes.join(before_nodes, ["seq", "id"], "left_anti").groupBy("seq").agg(
        F.count(F.lit(1)).alias("inserted_nodes"))
    n_after = nodes.groupBy("seq").agg(F.count(F.lit(1)).alias("nodes"))
    e_after = edges.groupBy("seq").agg(F.count(F.lit(1)).alias("edges"))
    n_before = n_after.select((F.col("seq") + 1).alias("seq"), F.col("nodes").alias("nodes_before"))
    # An edge went with an expired end if that end was stored or merged in this run and is gone afterwards.
    expired = (before_nodes.unionByName(run_nodes.select("seq", "id"))
               .join(nodes, ["seq", "id"], "left_anti").distinct())
    gone = (before_edges.unionByName(run_edges.select("seq", "src", "dst"))
            .join(edges, ["seq", "src", "dst"], "left_anti").distinct())
    removed = (gone.join(expired.withColumnRenamed("id", "src"), ["seq", "src"], "left_semi").select("seq", "src", "dst")
               .unionByName(gone.join(expired.withColumnRenamed("id", "dst"), ["seq", "dst"], "left_semi").select("seq", "src", "dst"))
               .distinct().groupBy("seq").agg(F.count(F.lit(1)).alias("removed_edges")))
    joined = (runs.join(n_after, "seq", "left").join(e_after, "seq", "left").join(n_before, "seq", "left")
              .join(inserted, "seq", "left").join(removed, "seq", "left"))
    return joined.select(
        "run_id", _zero_if_null("nodes").cast("bigint").alias("nodes"), _zero_if_null("edges").cast("bigint").alias("edges"),
        _zero_if_null("inserted_nodes").cast("bigint").alias("inserted_nodes"),
        (_zero_if_null("nodes_before") + _zero_if_null("inserted_nodes") - _zero_if_null("nodes")).cast("bigint").alias("expired_nodes"),
        _zero_if_null("removed_edges").cast("bigint").alias("removed_edges"))


def store_growth_by_run_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stored graph grows and shrinks with each complete run."""
    return store_growth(replay(spark, tables_dir), common.store(spark, tables_dir))


def stale_edges(rep: Replay, retention_days: int = 30) -> DataFrame:
    """Stored edges after the replay that no complete run within the retention
    window of the last run observed, with the last complete run that did."""
    final_edges = rep.final.edges
    if not rep.runs:
        return final_edges.select("src", "dst", "type", F.lit(None).cast("bigint").alias("last_seen_run_id"))
    spark = final_edges.sparkSession
    last_ms = rep.runs[-1][2]
    cutoff = S.retention_cutoff(last_ms, retention_days)
    runs = spark.createDataFrame(rep.runs, "seq int, run_id bigint, run_ms bigint")
    observed = S.run_edge_keys(rep.staged_labels.join(runs, "run_id"), ("seq", "run_id", "run_ms"))
    last_seen = observed.groupBy("src", "dst").agg(F.max(F.struct("seq", "run_id", "run_ms")).alias("last"))
    joined = final_edges.join(last_seen, ["src", "dst"], "left")
    stale = joined.where(F.col("last").isNull() | (F.col("last.run_ms") <= F.lit(cutoff)))
    return stale.select("src", "dst", "type", F.col("last.run_id").alias("last_seen_run_id"))


def stale_stored_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored edges kept only because both ends are still seen."""
    return stale_edges(replay(spark, tables_dir))


def migrate_stored_graph_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored nodes after moving positional ids to ids of key form, in a new snapshot."""
    return migrate_store_job(spark, common.store(spark, tables_dir), new_work_dir(spark, "migrated-store")).nodes
