"""Per-run views: each collection run's own graph, and how it changes from run to run.

Every per-run graph is computed for all runs at once, with ``run_id`` leading
every grouping key, so the log is scanned once rather than once per run.
Run-to-run comparisons join a run's rows to its predecessor's through a small
run-order table (one row per collection run).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.graph import pair_labels, vertex_ids
from fleetmap.operators.ingest import one_row_per_line, oriented_links_input
from fleetmap.operators.links import edge_labels, service_links
from fleetmap.operators.store import run_vertex_keys

RUN = ("run_id",)
ON_TIME_HOURS = 24


def run_order(collect_runs: DataFrame, status: str | None = "complete") -> DataFrame:
    """Runs (optionally of one status) in started_at order: run_id, run_ms,
    started_at, seq (from 1) and prev_run_id (the run just before, or null).

    The window runs over the run table, one row per collection run: metadata
    whose size grows with time, not with the volume of lines.
    """
    runs = collect_runs if status is None else collect_runs.where(F.col("status") == F.lit(status))
    order = Window.orderBy("started_at", "run_id")
    return runs.select("run_id", "run_ms", "started_at",
                       F.row_number().over(order).cast("bigint").alias("seq"),
                       F.lag("run_id").over(order).alias("prev_run_id"))


def with_run_times(lines: DataFrame, collect_runs: DataFrame, on_time_hours: int = ON_TIME_HOURS) -> DataFrame:
    """Attach started_at of each line's run, the on-time flag and the delay in seconds."""
    runs = collect_runs.select("run_id", "started_at")
    joined = lines.join(runs, "run_id")
    limit = F.col("started_at") + F.expr(f"INTERVAL {int(on_time_hours)} HOURS")
    return joined.withColumn("on_time", F.col("received_at") <= limit) \
        .withColumn("delay_s", C.whole_seconds_between("received_at", "started_at"))


def first_complete_run(collect_runs: DataFrame) -> DataFrame:
    """The complete run with the smallest started_at (zero or one row)."""
    return run_order(collect_runs).where(F.col("seq") == 1).select("run_id", "run_ms", "started_at")


def client_server_labels(lines: DataFrame, port_order: str = "lexical") -> DataFrame:
    """Per run: label and connection count of each client and server pair."""
    return pair_labels(lines, port_order, by=RUN)


def complete_run_pairs(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """Per-run labels of complete runs, with each run's seq and prev_run_id."""
    return run_labels.join(run_order(collect_runs), "run_id")


def dependency_first_last_seen(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """Per pair: first and last run that saw it (by started_at) and how many runs did."""
    runs = collect_runs.select("run_id", "started_at")
    seen = run_labels.select("run_id", "ip_s", "ip_d").join(runs, "run_id")
    return seen.groupBy("ip_s", "ip_d").agg(
        F.min(F.struct("started_at", "run_id"))["run_id"].alias("first_run_id"),
        F.max(F.struct("started_at", "run_id"))["run_id"].alias("last_run_id"),
        F.count_distinct("run_id").alias("runs_seen"))


def new_dependencies_by_run(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """Per complete run, the pairs no earlier complete run had seen, with their label."""
    pairs = complete_run_pairs(run_labels, collect_runs)
    first = pairs.groupBy("ip_s", "ip_d").agg(F.min(F.struct("seq", "run_id", "label")).alias("f"))
    return first.select(F.col("f.run_id").alias("run_id"), "ip_s", "ip_d", F.col("f.label").alias("label"))


def vanished_dependencies(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """Per complete run, the pairs its previous complete run saw and it does not."""
    runs = run_order(collect_runs)
    pairs = complete_run_pairs(run_labels, collect_runs).select("seq", "run_id", "ip_s", "ip_d", "label")
    nxt = runs.select((F.col("seq") - 1).alias("seq"), F.col("run_id").alias("next_run_id"))
    earlier = pairs.join(nxt, "seq")
    gone = earlier.join(pairs.select((F.col("seq") - 1).alias("seq"), "ip_s", "ip_d"),
                        ["seq", "ip_s", "ip_d"], "left_anti")
    return gone.select(F.col("next_run_id").alias("run_id"), "ip_s", "ip_d",
                       F.col("run_id").alias("previous_run_id"), F.col("label").alias("previous_label"))


def label_changes_by_run(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """Per complete run, the pairs present in it and its previous complete run
    whose labels differ."""
    pairs = complete_run_pairs(run_labels, collect_runs).select("seq", "run_id", "ip_s", "ip_d", "label")
    prev = pairs.select((F.col("seq") + 1).alias("seq"), "ip_s", "ip_d", F.col("label").alias("old_label"))
    return (pairs.join(prev, ["seq", "ip_s", "ip_d"])
            .where(F.col("label") != F.col("old_label"))
            .select("run_id", "ip_s", "ip_d", "old_label", F.col("label").alias("new_label")))


def dependency_validity_periods(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """The history of the map as periods: one row per longest stretch of consecutive
    complete runs in which a pair has the same label, from the start of its first run
    to the start of the run after its last (null if there is none yet).

    The window holds one row per run at most for each pair and label.
    """
    pairs = complete_run_pairs(run_labels, collect_runs)
    order = Window.partitionBy("ip_s", "ip_d", "label").orderBy("seq")
    periods = (pairs.withColumn("stretch", F.col("seq") - F.row_number().over(order)).groupBy("ip_s", "ip_d", "label", "stretch")
               .agg(F.min(F.struct("seq", "run_id", "started_at")).alias("first"), F.max(F.struct("seq", "run_id")).alias("last")))
    after = run_order(collect_runs).select((F.col("seq") - 1).alias("last_seq"), F.col("started_at").alias("valid_to"))
    return periods.join(after, F.col("last.seq") == F.col("last_seq"), "left").select(
        "ip_s", "ip_d", "label", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"),
        F.col("first.started_at").alias("valid_from"), "valid_to")


def positional_id_churn(run_labels: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """For each complete run after the first: keys that are vertices in both it
    and its previous complete run, and how many of them got another positional id."""
    runs = run_order(collect_runs)
    complete_labels = run_labels.join(runs.select("run_id"), "run_id", "left_semi")
    ids = vertex_ids(complete_labels.select("run_id", "ip_s", "ip_d"), by=RUN).join(
        runs.select("run_id", "seq"), "run_id")
    prev = ids.select((F.col("seq") + 1).alias("seq"), "key", F.col("id").alias("prev_id"))
    shared = ids.join(prev, ["seq", "key"]).groupBy("seq").agg(
        F.count(F.lit(1)).alias("shared_keys"),
        F.count_if(F.col("id") != F.col("prev_id")).alias("changed_ids"))
    later = runs.where(F.col("prev_run_id").isNotNull()).select("seq", "run_id", F.col("prev_run_id").alias(
        "previous_run_id"))
    return later.join(shared, "seq", "left").select(
        "run_id", "previous_run_id",
        F.coalesce("shared_keys", F.lit(0)).cast("bigint").alias("shared_keys"),
        F.coalesce("changed_ids", F.lit(0)).cast("bigint").alias("changed_ids"))


def reporting_host_gaps(lines: DataFrame, collect_runs: DataFrame) -> DataFrame:
    """Hosts that delivered lines in a complete run but none in the next one."""
    runs = run_order(collect_runs)
    host_runs = (lines.where(F.col("host").isNotNull()).groupBy("run_id", "host")
                 .agg(F.count_distinct("line_id").alias("previous_lines"))
                 .join(runs.select("run_id", "seq"), "run_id"))
    nxt = runs.select((F.col("seq") - 1).alias("seq"), F.col("run_id").alias("next_run_id"))
    missing = host_runs.join(nxt, "seq").join(
        host_runs.select((F.col("seq") - 1).alias("seq"), "host"), ["seq", "host"], "left_anti")
    return missing.select(F.col("next_run_id").alias("run_id"), "host",
                          F.col("run_id").alias("previous_run_id"), "previous_lines")


def run_statistics(lines: DataFrame, collect_runs: DataFrame, port_order: str = "lexical") -> DataFrame:
    """Per collection run (all statuses): lines, parsed, self_loops, links,
    vertices, edges and long_labels, each computed from that run's lines alone."""
    fields = C.line_fields("value")
    ip_1, ip_2 = fields[1], fields[3]
    parsed = C.line_matches("value")
    # Redelivered copies equal their original in every column, so each line's
    # flags are computed before the copies are dropped and only (line_id,
    # run_id, flags) is shuffled, never the line text.
    flags = lines.select("line_id", "run_id", parsed.alias("_parsed"),
                         # A self-loop has equal addresses whichever side is taken as server.
                         (parsed & (ip_1 == ip_2)).alias("_self_loop"))
    line_counts = (one_row_per_line(flags)
                   .groupBy("run_id").agg(
                       F.count(F.lit(1)).alias("lines"),
                       F.count_if("_parsed").alias("parsed"),
                       F.count_if("_self_loop").alias("self_loops")))
    links = service_links(oriented_links_input(lines, port_order, keep=RUN), RUN)
    link_counts = links.groupBy("run_id").agg(F.count(F.lit(1)).alias("links"))
    run_labels = edge_labels(links, RUN)
    edge_counts = run_labels.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.char_length("label") > C.LABEL_WIDTH).alias("long_labels"))
    vertex_counts = run_vertex_keys(run_labels, RUN).groupBy("run_id").agg(F.count(F.lit(1)).alias("vertices"))
    stats = ["lines", "parsed", "self_loops", "links", "vertices", "edges", "long_labels"]
    joined = (collect_runs.select("run_id").join(line_counts, "run_id", "left")
              .join(link_counts, "run_id", "left").join(vertex_counts, "run_id", "left")
              .join(edge_counts, "run_id", "left"))
    return joined.select("run_id", *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in stats])


def run_links_with_lateness(lines: DataFrame, collect_runs: DataFrame, port_order: str = "lexical",
                            on_time_hours: int = ON_TIME_HOURS) -> DataFrame:
    """Distinct links of every complete run, with ``on_time``: whether a line that came
    in time shows the link. Late lines that repeat a known link change nothing."""
    runs = collect_runs.where(F.col("status") == "complete")
    timed = with_run_times(lines.select("run_id", "received_at", "value"), runs, on_time_hours)
    links = oriented_links_input(timed, port_order, keep=("run_id", "on_time"))
    return links.groupBy("run_id", "ip_s", "ip_d", "port", "process").agg(F.max("on_time").alias("on_time"))


def late_label_changes(run_links: DataFrame) -> DataFrame:
    """run_id, ip_s, ip_d, old_label and new_label of every pair that late lines gave a
    new link; old_label is null for pairs that only late lines show. ``run_links`` are
    those of ``run_links_with_lateness``."""
    pair = ["run_id", "ip_s", "ip_d"]
    touched = run_links.join(run_links.where(~F.col("on_time")).select(*pair).distinct(), pair, "left_semi")
    old = edge_labels(touched.where("on_time"), RUN).select(*pair, F.col("label").alias("old_label"))
    return edge_labels(touched, RUN).join(old, pair, "left").select(*pair, "old_label", F.col("label").alias("new_label"))


def edge_label_history(run_labels: DataFrame) -> DataFrame:
    """Every distinct (src_key, dst_key, label) seen in any single run, with
    the number of runs that produced it."""
    return (run_labels.select(C.client_key("ip_s").alias("src_key"), C.server_key("ip_d").alias("dst_key"),
                              "label", "run_id")
            .groupBy("src_key", "dst_key", "label").agg(F.count_distinct("run_id").alias("runs")))
