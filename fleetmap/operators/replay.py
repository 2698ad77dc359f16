"""Store states after each of a sequence of runs, computed in one pass.

Applying runs one after another (upsert nodes, upsert edges, retention) has a
closed form, which lets every intermediate store be produced by one job
instead of one job per run:

* A node version starts at a run that saw the node (or, for a stored node,
  before the first run) and lasts until the node is seen again or until the
  first run whose retention cutoff reaches its timestamp, whichever is first.
* An edge version starts at a run that saw the edge (or before the first run
  for a stored edge) and lasts until the edge is seen again or until the
  first run after which one of its ends is not stored, whichever is first.

Versions are intervals of run steps; exploding them gives every snapshot. Each
version makes up to one row per run, so all tasks share the versions before that.
Run times are metadata (one value per run), carried as literal arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.store import EDGE_COLUMNS, NODE_COLUMNS, Store, run_edge_keys, run_vertex_keys
from fleetmap.session import ensure_checkpoint_dir, shuffle_partitions


def _literal_array(values: list[int]) -> Column:
    return F.array(*[F.lit(int(v)).cast("bigint") for v in values])


def _gap(lo: Column, hi: Column) -> Column:
    """Steps lo <= t < hi at which a node is not stored."""
    return F.struct(lo.cast("int").alias("lo"), hi.cast("int").alias("hi"))


def expiry_steps(run_ms: list[int], retention_ms: int) -> list[int]:
    """For each step a (1-based), the first step t >= a whose cutoff
    (run time - retention) reaches run a's time; len + 1 when none does."""
    out = []
    t = 0
    m = len(run_ms)
    for a in range(m):
        t = max(t, a)
        while t < m and run_ms[t] - retention_ms < run_ms[a]:
            t += 1
        out.append(t + 1)
    return out


def store_states(initial: Store, labels: DataFrame, run_ms: list[int], retention_days: int = 30
                 ) -> tuple[DataFrame, DataFrame]:
    """Node and edge rows of the store after each step 1..len(run_ms).

    ``labels`` holds (step, ip_s, ip_d, label) for the runs applied at each
    step, in the order they are applied (run times must not decrease).
    Returns (nodes: step + node columns, edges: step + edge columns).
    """
    m = len(run_ms)
    retention_ms = int(retention_days) * C.MS_PER_DAY
    ms = _literal_array(run_ms)
    cutoffs = _literal_array([v - retention_ms for v in run_ms])
    expire_at = _literal_array(expiry_steps(run_ms, retention_ms))
    end_of_time = F.lit(m + 1)

    # Node versions.
    seen = run_vertex_keys(labels, ("step",))
    by_key = Window.partitionBy("key").orderBy("step")
    run_ms_at = F.element_at(ms, F.col("step"))
    from_runs = seen.select(
        F.col("key").alias("id"), "ip", "category", C.utc_day_text(run_ms_at).alias("lastupdatetime"),
        run_ms_at.alias("timestamp"), F.col("step").alias("start"),
        F.least(F.coalesce(F.lead("step").over(by_key), end_of_time),
                F.element_at(expire_at, F.col("step")).cast("int")).alias("end"))
    first_seen = seen.groupBy(F.col("key").alias("id")).agg(F.min("step").alias("first"))
    stored_expiry = F.when(F.col("timestamp").isNull(), end_of_time).otherwise(
        F.size(F.filter(cutoffs, lambda c: c < F.col("timestamp"))) + 1)
    from_store = initial.nodes.join(first_seen, "id", "left").select(
        *NODE_COLUMNS, F.lit(1).alias("start"),
        F.least(F.coalesce(F.col("first"), end_of_time), stored_expiry).alias("end"))
    node_versions = from_runs.unionByName(from_store).where(F.col("end") > F.col("start"))
    tasks = shuffle_partitions(labels.sparkSession)
    nodes = node_versions.repartition(tasks, "id").select(F.explode(F.sequence("start", F.col("end") - 1)).alias("step"), *NODE_COLUMNS)

    # Steps at which each node is not stored: gaps between its versions.
    by_start = Window.partitionBy("id").orderBy("start")
    spans = node_versions.select("id", "start", "end", F.lag("end").over(by_start).alias("prev_end"),
                                 F.lead("start").over(by_start).alias("next_start"))
    gaps_here = F.array_compact(F.array(
        F.when(F.col("prev_end").isNull() & (F.col("start") > 1), _gap(F.lit(1), F.col("start"))),
        F.when(F.col("prev_end") < F.col("start"), _gap(F.col("prev_end"), F.col("start"))),
        F.when(F.col("next_start").isNull() & (F.col("end") <= m), _gap(F.col("end"), end_of_time))))
    ensure_checkpoint_dir(labels.sparkSession)
    gaps = spans.groupBy("id").agg(F.flatten(F.collect_list(gaps_here)).alias("gaps")).checkpoint()

    # Edge versions, cut at the first step from their start at which an end is missing.
    seen_edges = run_edge_keys(labels, ("step",))
    by_pair = Window.partitionBy("src", "dst").orderBy("step")
    edge_runs = seen_edges.select("src", "dst", "type", F.col("step").alias("start"),
                                  F.coalesce(F.lead("step").over(by_pair), end_of_time).alias("next"))
    first_edge = seen_edges.groupBy("src", "dst").agg(F.min("step").alias("first"))
    edge_store = initial.edges.join(first_edge, ["src", "dst"], "left").select(
        *EDGE_COLUMNS, F.lit(1).alias("start"), F.coalesce(F.col("first"), end_of_time).alias("next"))
    versions = edge_runs.unionByName(edge_store)
    versions = versions.join(gaps.select(F.col("id").alias("src"), F.col("gaps").alias("g_src")), "src", "left") \
        .join(gaps.select(F.col("id").alias("dst"), F.col("gaps").alias("g_dst")), "dst", "left")

    def first_missing(g: str) -> Column:
        start = F.col("start")
        return F.when(F.col(g).isNull(), start).otherwise(F.aggregate(
            F.filter(F.col(g), lambda x: x["hi"] > start), end_of_time,
            lambda acc, x: F.least(acc, F.greatest(x["lo"], start))))

    edge_versions = versions.select(*EDGE_COLUMNS, "start", F.least(
        F.col("next"), first_missing("g_src"), first_missing("g_dst")).alias("end"))
    edges = edge_versions.where(F.col("end") > F.col("start")).repartition(tasks, "src", "dst").select(
        F.explode(F.sequence("start", F.col("end") - 1)).alias("step"), *EDGE_COLUMNS)
    return nodes, edges
