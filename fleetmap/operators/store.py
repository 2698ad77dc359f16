"""The stored dependency graph: upserts, retention, lookups and snapshots.

The store is two tables, nodes (id, ip, category, lastupdatetime, timestamp)
and edges (src, dst, type). A run's graph is merged in three steps, in this
order: nodes (insert or overwrite all properties), edges (one per (src, dst),
whose type becomes the newest full label), retention (delete nodes last
updated ``retention_days`` or more before the run, and every edge touching
them). Each step is an anti-join plus a union, or a semi-join: shuffles keyed
on node id or (src, dst), with no driver-side state.

Plain Parquet files cannot be updated in place, so every refresh writes a new
snapshot (nodes, edges, then a commit marker) and readers only ever take
committed snapshots. A snapshot is never overwritten once committed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmap.functions import columns as C
from fleetmap.operators.graph import decode_vertices, tag_roles
from fleetmap.sources.tables import STORE_EDGES_SCHEMA, STORE_NODES_SCHEMA

_SNAPSHOT_SCHEMA = T.StructType(STORE_NODES_SCHEMA.fields + STORE_EDGES_SCHEMA.fields + [
    T.StructField("seq", T.IntegerType()), T.StructField("kind", T.StringType())])
_SNAPSHOT_TYPES = {f.name: f.dataType for f in STORE_NODES_SCHEMA.fields + STORE_EDGES_SCHEMA.fields}

NODE_COLUMNS = ("id", "ip", "category", "lastupdatetime", "timestamp")
EDGE_COLUMNS = ("src", "dst", "type")


class Store(NamedTuple):
    nodes: DataFrame
    edges: DataFrame


# ------------------------------------------------------------ run graphs

def run_vertex_keys(labels: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct vertex keys of per-pair labels, with ip and category."""
    keys = tag_roles(labels.select(*by, "ip_s", "ip_d"), by).select(*by, "key").distinct()
    return decode_vertices(keys)


def run_edge_keys(labels: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The store form of a run's edges: src key, dst key and full label as type."""
    return labels.select(*by, C.client_key("ip_s").alias("src"), C.server_key("ip_d").alias("dst"),
                         F.col("label").alias("type"))


def positional_edges(edges: DataFrame) -> DataFrame:
    """A graph's edges in store form between vertex numbers instead of vertex keys."""
    return edges.select(F.col("src").cast("string").alias("src"), F.col("dst").cast("string").alias("dst"),
                        F.col("label").alias("type"))


def stamp_run(vertices: DataFrame, run_ms, id_col: str = "key") -> DataFrame:
    """Store nodes for a run's vertices: id, ip, category, the run's UTC day
    as dd-MM-yyyy, and the run time in epoch milliseconds."""
    ms = (run_ms if isinstance(run_ms, Column) else F.lit(int(run_ms))).cast("bigint")
    return vertices.select(F.col(id_col).cast("string").alias("id"), "ip", "category",
                           C.utc_day_text(ms).alias("lastupdatetime"), ms.alias("timestamp"))


# --------------------------------------------------------------- merges

def upsert_nodes(store_nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Insert new nodes; a new node replaces all properties of a stored one
    with the same id. Idempotent: applying the same nodes twice changes nothing."""
    kept = store_nodes.join(new_nodes.select("id"), "id", "left_anti")
    return kept.select(*NODE_COLUMNS).unionByName(new_nodes.select(*NODE_COLUMNS))


def ensure_endpoints(store_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add an id-only node for every edge end (src or dst) not stored yet."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id"))).distinct()
    missing = ends.join(store_nodes.select("id"), "id", "left_anti")
    return store_nodes.select(*NODE_COLUMNS).unionByName(missing, allowMissingColumns=True)


def upsert_edges(store_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """One edge per (src, dst): the new full label replaces the stored type."""
    kept = store_edges.join(new_edges.select("src", "dst"), ["src", "dst"], "left_anti")
    return kept.select(*EDGE_COLUMNS).unionByName(new_edges.select(*EDGE_COLUMNS))


def retention_cutoff(run_ms: int, retention_days: int = 30) -> int:
    return int(run_ms) - int(retention_days) * C.MS_PER_DAY


def expire_nodes(store_nodes: DataFrame, run_ms: int, retention_days: int = 30) -> DataFrame:
    """Keep nodes with a null timestamp or one after the cutoff; a node
    exactly at the cutoff is deleted."""
    cutoff = retention_cutoff(run_ms, retention_days)
    return store_nodes.where(F.col("timestamp").isNull() | (F.col("timestamp") > F.lit(cutoff)))


def detach_edges(store_edges: DataFrame, kept_nodes: DataFrame) -> DataFrame:
    """Keep the edges whose two ends are both kept node ids."""
    ids = kept_nodes.select("id")
    return (store_edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
            .select(*EDGE_COLUMNS))


def refresh_store(store: Store, new_nodes: DataFrame, new_edges: DataFrame, run_ms: int,
                  retention_days: int = 30) -> Store:
    """Nodes, then edges, then retention. Retention runs even for an empty run."""
    nodes = upsert_nodes(store.nodes, new_nodes)
    edges = upsert_edges(store.edges, new_edges)
    kept = expire_nodes(nodes, run_ms, retention_days)
    return Store(kept, detach_edges(edges, kept))


def migrate_positional_ids(store: Store) -> Store:
    """Give nodes that are stored under a number the id of key form that their address
    and role call for, so that later runs update them.

    If several nodes then have one id, the one updated last stays; of equally old ones, the
    one that had the id already, then the smallest old id. Numbered nodes without an address
    or a known role keep their number. Edges follow their ends. Of edges that now join the
    same ends, one stays: one that needed no new id if there is one, then the first by its
    old ends. A second migration changes nothing.
    """
    key = F.concat("ip", F.when(F.col("category") == C.SOURCE, C.CLIENT_SUFFIX).when(F.col("category") == C.TARGET, C.SERVER_SUFFIX))
    numbered = F.col("id").rlike(r"\A[0-9]+\z") & (F.col("ip") != "") & key.isNotNull()
    moved = store.nodes.select(F.when(numbered, key).otherwise(F.col("id")).alias("new_id"), *NODE_COLUMNS)
    rank = F.struct(F.col("timestamp").isNull(), -F.col("timestamp"), F.col("id") != F.col("new_id"), "id")
    nodes = moved.groupBy("new_id").agg(F.min_by(F.struct(*NODE_COLUMNS[1:]), rank).alias("kept")).select(F.col("new_id").alias("id"), "kept.*")
    renamed = moved.where("id <> new_id")
    edges = store.edges
    for end in ("src", "dst"):
        edges = edges.join(renamed.select(F.col("id").alias(end), F.col("new_id").alias(f"new_{end}")), end, "left")
    ends = [F.coalesce(f"new_{end}", end).alias(f"to_{end}") for end in ("src", "dst")]
    first = F.struct(F.col("new_src").isNotNull() | F.col("new_dst").isNotNull(), "src", "dst")
    return Store(nodes, edges.groupBy(*ends).agg(F.min_by("type", first).alias("type")).select(
        F.col("to_src").alias("src"), F.col("to_dst").alias("dst"), "type"))


# -------------------------------------------------------------- lookups

def lookup_dependencies(store: Store, ip: str | None = None, direction: str = "out") -> DataFrame:
    """Stored dependencies with both end addresses: src_ip, dst_ip, src, dst, type.

    ``direction='out'``: what ``ip`` uses (it is the client); ``'in'``: who
    uses it (it is the server). Edges with an end missing from the nodes, or
    whose end has no ip, are left out; ``ip=None`` lists every edge.
    """
    ends = store.nodes.where(F.col("ip").isNotNull()).select("id", "ip")
    joined = (store.edges.join(ends.select(F.col("id").alias("src"), F.col("ip").alias("src_ip")), "src")
              .join(ends.select(F.col("id").alias("dst"), F.col("ip").alias("dst_ip")), "dst"))
    if ip is not None:
        side = "src_ip" if direction == "out" else "dst_ip"
        joined = joined.where(F.col(side) == F.lit(ip))
    return joined.select("src_ip", "dst_ip", "src", "dst", "type")


def integrity_problems(store: Store) -> DataFrame:
    """Rows (kind, id, other) for every rule a stored row breaks:
    dangling_src / dangling_dst edges, stub nodes (null timestamp), not_key ids
    and role_mismatch categories. Identical rows appear once."""
    ids = store.nodes.select("id")
    dangling_src = store.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_anti").select(
        F.lit("dangling_src").alias("kind"), F.col("src").alias("id"), F.col("dst").alias("other"))
    dangling_dst = store.edges.join(ids.withColumnRenamed("id", "dst"), "dst", "left_anti").select(
        F.lit("dangling_dst").alias("kind"), F.col("dst").alias("id"), F.col("src").alias("other"))
    role = (F.when(F.col("id").endswith(C.CLIENT_SUFFIX), F.lit(C.SOURCE))
            .when(F.col("id").endswith(C.SERVER_SUFFIX), F.lit(C.TARGET)))
    checks = store.nodes.select("id", "category", "timestamp", role.alias("role"))
    stubs = checks.where(F.col("timestamp").isNull()).select(
        F.lit("stub").alias("kind"), "id", F.lit(None).cast("string").alias("other"))
    not_key = checks.where(F.col("role").isNull()).select(
        F.lit("not_key").alias("kind"), "id", F.lit(None).cast("string").alias("other"))
    mismatch = checks.where(F.col("category").isNotNull() & F.col("role").isNotNull()
                            & (F.col("category") != F.col("role"))).select(
        F.lit("role_mismatch").alias("kind"), "id", F.col("category").alias("other"))
    return dangling_src.unionByName(dangling_dst).unionByName(stubs).unionByName(not_key) \
        .unionByName(mismatch).distinct()


def expired_node_report(store: Store, run_ms: int, retention_days: int = 30) -> DataFrame:
    """Nodes retention will remove, with days unseen and the stored edges that
    go with each (edges touching the node at either end)."""
    cutoff = retention_cutoff(run_ms, retention_days)
    doomed = store.nodes.where(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(cutoff)))
    ends = (store.edges.select(F.col("src").alias("id"), F.lit(1).alias("n"))
            .unionByName(store.edges.where("src <> dst").select(F.col("dst").alias("id"), F.lit(1).alias("n"))))
    edge_counts = ends.join(doomed.select("id"), "id", "left_semi").groupBy("id").agg(F.sum("n").alias("edges"))
    return (doomed.join(edge_counts, "id", "left")
            .select("id", "ip", "timestamp",
                    F.floor((F.lit(int(run_ms)) - F.col("timestamp")) / F.lit(C.MS_PER_DAY)).cast("bigint")
                    .alias("days_unseen"),
                    F.coalesce(F.col("edges"), F.lit(0)).cast("bigint").alias("edges")))


def snapshot_diff(before: Store, after: Store) -> DataFrame:
    """What changed between two stores: (item, id, change) with change
    'added', 'removed' or 'updated' (any column differs, null-safe)."""
    def diff(old: DataFrame, new: DataFrame, item: str, key: list[str], ident) -> DataFrame:
        values = [c for c in old.columns if c not in key]
        o = old.select(*key, F.struct(*values).alias("_old"))
        n = new.select(*key, F.struct(*values).alias("_new"))
        j = o.join(n, key, "full_outer")
        change = (F.when(F.col("_old").isNull(), F.lit("added"))
                  .when(F.col("_new").isNull(), F.lit("removed"))
                  .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("updated")))
        return j.select(F.lit(item).alias("item"), ident.alias("id"), change.alias("change")) \
            .where(F.col("change").isNotNull())
    nodes = diff(before.nodes.select(*NODE_COLUMNS), after.nodes.select(*NODE_COLUMNS), "node", ["id"], F.col("id"))
    edges = diff(before.edges.select(*EDGE_COLUMNS), after.edges.select(*EDGE_COLUMNS), "edge", ["src", "dst"],
                 F.concat(F.col("src"), F.lit("->"), F.col("dst")))
    return nodes.unionByName(edges)


# ------------------------------------------------------------- snapshots

class SnapshotStore:
    """Committed store snapshots under one root folder.

    Layout: ``data/seq=N/kind=node`` and ``data/seq=N/kind=edge`` hold one
    snapshot, written by a single job so the node merge that edges depend on
    is computed once; ``commits/<seq>-<run_id>-<run_ms>`` is an empty marker
    created after the data. A snapshot counts only once its marker exists, so a
    stop at any point leaves the previous committed state or the new one, and
    a rerun of an uncommitted step rewrites only that step's folder. Markers go
    through the Hadoop FileSystem API, so any shared file system works.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def committed(self) -> list[tuple[int, int, int]]:
        """(seq, run_id, run_ms) of every committed snapshot, in seq order."""
        marker_dir = self._path(f"{self.root}/commits")
        if not self._fs.exists(marker_dir):
            return []
        found = []
        for status in self._fs.listStatus(marker_dir):
            seq, run_id, run_ms = status.getPath().getName().split("-")
            found.append((int(seq), int(run_id), int(run_ms)))
        return sorted(found)

    def latest_seq(self) -> int:
        """The newest committed step, 0 when nothing is committed."""
        done = self.committed()
        return done[-1][0] if done else 0

    def _data(self, path: str) -> DataFrame:
        return self.spark.read.schema(_SNAPSHOT_SCHEMA).option("basePath", f"{self.root}/data").parquet(path)

    def read(self, seq: int) -> Store:
        path = f"{self.root}/data/seq={seq}"
        if not self._fs.exists(self._path(path)):
            empty = self.spark.createDataFrame([], _SNAPSHOT_SCHEMA)
            return Store(empty.select(*NODE_COLUMNS), empty.select(*EDGE_COLUMNS))
        data = self._data(path)
        return Store(data.where(F.col("kind") == "node").select(*NODE_COLUMNS),
                     data.where(F.col("kind") == "edge").select(*EDGE_COLUMNS))

    def history(self) -> Store:
        """Every committed snapshot, with its ``seq`` column."""
        seqs = [seq for seq, _, _ in self.committed()]
        if not seqs:
            empty = self.spark.createDataFrame([], _SNAPSHOT_SCHEMA)
            return Store(empty.select(*NODE_COLUMNS, "seq"), empty.select(*EDGE_COLUMNS, "seq"))
        data = self._data(f"{self.root}/data").where(F.col("seq").isin(seqs))
        return Store(data.where(F.col("kind") == "node").select(*NODE_COLUMNS, "seq"),
                     data.where(F.col("kind") == "edge").select(*EDGE_COLUMNS, "seq"))

    def write_states(self, nodes: DataFrame, edges: DataFrame, steps: list[tuple[int, int, int]]) -> None:
        """Write many snapshots in one job, then commit them in order.

        ``nodes`` and ``edges`` carry a ``step`` column (1-based index into
        ``steps``, whose entries are (seq, run_id, run_ms)). Only the folders
        of these seqs are replaced. The rows are gathered by folder first, in parts of
        bounded size, since each task sorts its rows by folder before it writes them.
        """
        nulls = {c: F.lit(None).cast(t) for c, t in _SNAPSHOT_TYPES.items()}
        first_seq = steps[0][0]
        seq = (F.col("step") + F.lit(first_seq - 1)).cast("int").alias("seq")
        rows = nodes.select(seq, F.lit("node").alias("kind"), *NODE_COLUMNS,
                            *[nulls[c].alias(c) for c in EDGE_COLUMNS]).unionByName(
            edges.select(seq, F.lit("edge").alias("kind"), *[nulls[c].alias(c) for c in NODE_COLUMNS],
                         *EDGE_COLUMNS))
        rows.hint("rebalance", "seq", "kind").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("seq", "kind").parquet(f"{self.root}/data")
        for seq_no, run_id, run_ms in steps:
            self._fs.create(self._path(f"{self.root}/commits/{seq_no}-{int(run_id)}-{int(run_ms)}"), True).close()

    def write(self, seq: int, run_id: int, run_ms: int, store: Store) -> Store:
        """Write one snapshot, then its commit marker; returns the committed tables."""
        nulls = {c: F.lit(None).cast(t) for c, t in _SNAPSHOT_TYPES.items()}
        nodes = store.nodes.select(F.lit("node").alias("kind"), *NODE_COLUMNS,
                                   *[nulls[c].alias(c) for c in EDGE_COLUMNS])
        edges = store.edges.select(F.lit("edge").alias("kind"), *[nulls[c].alias(c) for c in NODE_COLUMNS],
                                   *EDGE_COLUMNS)
        nodes.unionByName(edges).write.mode("overwrite").partitionBy("kind") \
            .parquet(f"{self.root}/data/seq={seq}")
        self._fs.create(self._path(f"{self.root}/commits/{seq}-{int(run_id)}-{int(run_ms)}"), True).close()
        return self.read(seq)


def newest_snapshots(spark: SparkSession, work_dir: str) -> SnapshotStore:
    """The store under ``work_dir`` that was begun last, or a new one."""
    number = 1
    while SnapshotStore(spark, f"{work_dir.rstrip('/')}/store-{number + 1}").committed():
        number += 1
    return SnapshotStore(spark, f"{work_dir.rstrip('/')}/store-{number}")


def snapshots_for_runs(spark: SparkSession, work_dir: str, runs: list[tuple[int, int, int]]) -> SnapshotStore:
    """The newest store under ``work_dir`` whose committed runs are the first of
    ``runs`` (seq, run_id, run_ms), or a new one.

    A run that turns up or drops out in the middle changes every later state.
    The store is then built anew beside the old one, which stays as it is.
    """
    number, match = 1, None
    while True:
        snapshots = SnapshotStore(spark, f"{work_dir.rstrip('/')}/store-{number}")
        done = snapshots.committed()
        if not done:
            return match or snapshots
        if done == runs[:len(done)]:
            match = snapshots
        number += 1
