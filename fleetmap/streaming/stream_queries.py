"""Structured Streaming jobs over log lines as they arrive.

Lines stream from the collector's Parquet folder; the run table is a static
side of a stream-static join. Each job keeps its progress in a streaming
checkpoint, and every sink write is keyed by the micro-batch id and replaces
that batch's folder, so a restart after a stop repeats no output.

A line is on time when it is received at most ``on_time_hours`` after its run
started; only on-time lines feed a run's refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.history import ON_TIME_HOURS, run_order, with_run_times
from fleetmap.operators.ingest import drop_self_loops, orient_connections, parse_lines
from fleetmap.operators.links import edge_labels
from fleetmap.operators.store import Store, snapshots_for_runs
from fleetmap.plans import common
from fleetmap.plans.jobs import replay_runs
from fleetmap.plans.sql_fragments import LINE_REGEX, RUN_LABELS_CTE
from fleetmap.session import new_work_dir
from fleetmap.sources.tables import CONN_LINES_SCHEMA, read_or_empty

FILES_PER_TRIGGER = 1000


def line_stream(spark: SparkSession, path: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """conn_lines files (Parquet) read as a stream with an explicit schema.

    ``files_per_trigger`` bounds one micro-batch: large enough that a backlog
    of many small files is not worked off one file at a time, small enough
    that a failed batch is cheap to redo."""
    return (spark.readStream.schema(CONN_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))


def _run_to_end(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------- line counts

def stream_run_line_counts(spark: SparkSession, lines_path: str, collect_runs: DataFrame, work_dir: str,
                           on_time_hours: int = ON_TIME_HOURS, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Per run: on-time and late lines, on-time lines that parse, and the
    largest delay. Each micro-batch stages one narrow row per line; a line that
    comes again in a later batch counts once, in whatever order the files arrive."""
    root = work_dir.rstrip("/")
    timed = with_run_times(line_stream(spark, lines_path, files_per_trigger), collect_runs, on_time_hours)

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.select("line_id", "run_id", "on_time", "delay_s", F.coalesce(C.line_matches("value"), F.lit(False)).alias("parsed")) \
            .write.mode("overwrite").parquet(f"{root}/lines/batch={batch_id}")

    _run_to_end(timed.writeStream.foreachBatch(stage), f"{root}/checkpoint")
    staged = read_or_empty(spark, f"{root}/lines", "line_id bigint, run_id bigint, on_time boolean, delay_s bigint, "
                                                   "parsed boolean, batch bigint").dropDuplicates(["line_id"])
    counts = staged.groupBy("run_id").agg(
        F.count_if("on_time").alias("on_time"), F.count_if(~F.col("on_time")).alias("late"),
        F.count_if(F.col("on_time") & F.col("parsed")).alias("parsed_on_time"), F.max("delay_s").alias("max_delay_s"))
    return collect_runs.select("run_id").join(counts, "run_id", "left").fillna(0, ["on_time", "late", "parsed_on_time"])


# ------------------------------------------------------- first sightings

def stream_new_dependencies(spark: SparkSession, lines_path: str, collect_runs: DataFrame, work_dir: str,
                            on_time_hours: int = ON_TIME_HOURS,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> tuple[DataFrame, DataFrame]:
    """First sighting of every dependency from on-time lines.

    The streaming state keeps, per pair, the smallest (run start, run,
    received_at). Each micro-batch writes the pairs it updated and, into the
    alert table, only the pairs no earlier batch alerted. Returns (first
    sightings, alerts).
    """
    root = work_dir.rstrip("/")
    on_time = with_run_times(line_stream(spark, lines_path, files_per_trigger), collect_runs, on_time_hours).where("on_time")
    parsed = parse_lines(on_time, keep=("line_id", "run_id", "started_at", "received_at"))
    oriented = orient_connections(parsed, keep=("run_id", "started_at", "received_at"))
    pairs = oriented.where(F.col("ip_s") != F.col("ip_d")).groupBy("ip_s", "ip_d").agg(
        F.min(F.struct("started_at", "run_id", "received_at")).alias("first"))
    alert_schema = "ip_s string, ip_d string, first_run_id bigint, first_received_at timestamp, batch bigint"

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ip_s", "ip_d", F.col("first.run_id").alias("first_run_id"),
                            F.col("first.started_at").alias("first_started_at"),
                            F.col("first.received_at").alias("first_received_at")).persist()
        rows.write.mode("overwrite").parquet(f"{root}/updates/batch={batch_id}")
        earlier = read_or_empty(spark, f"{root}/alerts", alert_schema).where(F.col("batch") < F.lit(batch_id))
        fresh = rows.join(earlier.select("ip_s", "ip_d"), ["ip_s", "ip_d"], "left_anti")
        fresh.select("ip_s", "ip_d", "first_run_id", "first_received_at").write.mode("overwrite") \
            .parquet(f"{root}/alerts/batch={batch_id}")
        rows.unpersist()

    _run_to_end(pairs.writeStream.outputMode("update").foreachBatch(write_updates), f"{root}/checkpoint")
    updates = read_or_empty(spark, f"{root}/updates",
                            "ip_s string, ip_d string, first_run_id bigint, first_started_at timestamp, "
                            "first_received_at timestamp, batch bigint")
    first = updates.groupBy("ip_s", "ip_d").agg(
        F.min(F.struct("first_started_at", "first_run_id", "first_received_at")).alias("f"))
    sightings = first.select("ip_s", "ip_d", F.col("f.first_run_id").alias("first_run_id"),
                             F.col("f.first_received_at").alias("first_received_at"))
    return sightings, read_or_empty(spark, f"{root}/alerts", alert_schema)


# ------------------------------------------------------- vanished pairs

def stream_vanished_dependencies(spark: SparkSession, lines_path: str, collect_runs: DataFrame, work_dir: str, unseen_runs: int = 3,
                                 on_time_hours: int = ON_TIME_HOURS, flush: bool = False,
                                 files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Alerts on dependencies that ``unseen_runs`` complete runs in a row have not shown:
    ip_s, ip_d, last_run_id (the last run that had it) and alert_run_id.

    The stream stages the pairs of on-time lines by run. A run closes when the newest line
    is past its on-time limit, in the order of their start (a run that still goes on holds
    back those after it); ``flush`` closes all complete runs. Each call reads the pairs of newly closed
    runs and the last sightings carried over, writes the alerts that fall due in these runs,
    and carries over what may still vanish. A call that stopped midway is done again
    under the same name, so no alert is lost or given twice.
    """
    root = work_dir.rstrip("/")

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.agg(F.max("received_at").alias("newest")).write.mode("overwrite").parquet(f"{root}/clock/batch={batch_id}")
        parsed = parse_lines(batch.where("on_time"), keep=("run_id",))
        pairs = drop_self_loops(orient_connections(parsed, keep=("run_id",))).select("run_id", "ip_s", "ip_d").distinct()
        pairs.write.mode("overwrite").partitionBy("run_id").parquet(f"{root}/pairs/batch={batch_id}")
        batch.unpersist()

    timed = with_run_times(line_stream(spark, lines_path, files_per_trigger), collect_runs, on_time_hours)
    _run_to_end(timed.writeStream.foreachBatch(stage), f"{root}/checkpoint")

    newest = read_or_empty(spark, f"{root}/clock", "newest timestamp, batch bigint").agg(F.max("newest")).first()[0]
    going_on = collect_runs.where("status = 'running'").agg(F.min("started_at")).first()[0]
    order = run_order(collect_runs)
    limit = F.col("started_at") + F.expr(f"INTERVAL {int(on_time_hours)} HOURS")
    still_open = F.lit(False) if flush else F.coalesce((F.lit(newest) <= limit) | (F.lit(going_on) < F.col("started_at")), F.lit(newest is None))
    first_open = order.where(still_open).agg(F.min("seq")).first()[0]
    closed = order.count() if first_open is None else first_open - 1
    done = read_or_empty(spark, f"{root}/steps", "closed bigint").agg(F.max("closed")).first()[0] or 0

    alert_schema = "ip_s string, ip_d string, last_run_id bigint, alert_run_id bigint, after bigint"
    if closed > done:
        fresh = order.where(F.col("seq").between(done + 1, closed))
        # Run ids are run metadata, one per run; named here, they pick the folders to read.
        ids = [r["run_id"] for r in fresh.select("run_id").collect()]
        pairs = read_or_empty(spark, f"{root}/pairs", "ip_s string, ip_d string, run_id bigint, batch bigint").where(F.col("run_id").isin(ids))
        earlier = read_or_empty(spark, f"{root}/last_seen", "ip_s string, ip_d string, seq bigint, upto bigint").where(F.col("upto") == done)
        seen = pairs.join(fresh, "run_id").select("ip_s", "ip_d", "seq").distinct().unionByName(earlier.select("ip_s", "ip_d", "seq"))
        # At most one row per run for each pair.
        seen = seen.withColumn("next", F.lead("seq").over(Window.partitionBy("ip_s", "ip_d").orderBy("seq"))) \
            .withColumn("due", F.col("seq") + unseen_runs)
        last, due = [order.select(F.col("seq").alias(at), F.col("run_id").alias(name)) for at, name in (("seq", "last_run_id"), ("due", "alert_run_id"))]
        vanished = seen.where((F.col("due") <= closed) & (F.col("next").isNull() | (F.col("next") > F.col("due"))))
        vanished.join(last, "seq").join(due, "due").select("ip_s", "ip_d", "last_run_id", "alert_run_id") \
            .write.mode("overwrite").parquet(f"{root}/alerts/after={done}")
        seen.where(F.col("next").isNull() & (F.col("due") > closed)).select("ip_s", "ip_d", "seq") \
            .write.mode("overwrite").parquet(f"{root}/last_seen/upto={closed}")
        spark.createDataFrame([(closed,)], "closed bigint").write.mode("append").parquet(f"{root}/steps")
    return read_or_empty(spark, f"{root}/alerts", alert_schema).drop("after")


# --------------------------------------------------------- store refresh

def stream_store_refresh(spark: SparkSession, lines_path: str, collect_runs: DataFrame, initial: Store,
                         work_dir: str, on_time_hours: int = ON_TIME_HOURS, retention_days: int = 30,
                         flush: bool = False, files_per_trigger: int = FILES_PER_TRIGGER) -> tuple[Store, DataFrame]:
    """Keep the stored graph current from streaming lines, one refresh per
    complete run, in started_at order.

    The stream only stages the links and line ids of each micro-batch. Once
    all waiting input is staged, the runs whose on-time limit the newest line has
    passed are applied; ``flush`` applies the open ones too. The order of the files
    and the size of the batches therefore make no difference. Returns the final
    store and, per run, late_lines and missed_lines: on-time lines that only came
    after their run had been applied by an earlier call.
    """
    root = work_dir.rstrip("/")
    order = [(int(r["seq"]), int(r["run_id"]), int(r["run_ms"]), r["started_at"])
             for r in run_order(collect_runs).orderBy("seq").collect()]

    def stage(batch: DataFrame, batch_id: int) -> None:
        timed = batch.select("line_id", "run_id", "value", "received_at", "on_time").persist()
        timed.select("run_id", "line_id", "on_time", "received_at").write.mode("overwrite") \
            .parquet(f"{root}/lines/batch={batch_id}")
        parsed = parse_lines(timed.where("on_time"), keep=("run_id",))
        links = orient_connections(parsed, keep=("run_id",)).where(F.col("ip_s") != F.col("ip_d")) \
            .select("run_id", "ip_s", "ip_d", "port", "process").distinct()
        links.write.mode("overwrite").parquet(f"{root}/links/batch={batch_id}")
        timed.unpersist()

    timed = with_run_times(line_stream(spark, lines_path, files_per_trigger), collect_runs, on_time_hours)
    _run_to_end(timed.writeStream.foreachBatch(stage), f"{root}/checkpoint")

    seen = read_or_empty(spark, f"{root}/lines", "run_id bigint, line_id bigint, on_time boolean, received_at timestamp, batch bigint")
    newest, last_batch = seen.agg(F.max("received_at"), F.max("batch")).first()
    closed = [run for run in order if flush or newest is not None and run[3] is not None
              and newest.timestamp() > run[3].timestamp() + on_time_hours * 3600]
    runs = [run[:3] for run in order]
    snapshots = snapshots_for_runs(spark, root, runs)
    todo = runs[snapshots.latest_seq():len(closed)]
    applied_schema = "run_id bigint, applied bigint"
    if todo:
        # Noted before the runs are applied: a stop in between applies them again, with a later note.
        spark.createDataFrame([(run_id, last_batch) for _, run_id, _ in todo], applied_schema) \
            .write.mode("append").parquet(f"{root}/applied")
        # Run ids are run metadata, one per run.
        staged = read_or_empty(spark, f"{root}/links", "run_id bigint, ip_s string, ip_d string, port string, process string, "
                                                       "batch bigint").where(F.col("run_id").isin([run_id for _, run_id, _ in todo]))
        labels = edge_labels(staged.select("run_id", "ip_s", "ip_d", "port", "process").distinct(), by=("run_id",))
        replay_runs(spark, labels, runs[:len(closed)], initial, snapshots, retention_days)
    done = snapshots.latest_seq()
    applied = read_or_empty(spark, f"{root}/applied", applied_schema).groupBy("run_id").agg(F.max("applied").alias("applied"))
    lines = seen.groupBy("run_id", "line_id").agg(F.min("batch").alias("first"), F.first("on_time").alias("on_time"))
    counts = lines.join(applied, "run_id", "left").groupBy("run_id").agg(
        F.count_if(~F.col("on_time")).alias("late_lines"),
        F.count_if(F.col("on_time") & (F.col("first") > F.col("applied"))).alias("missed_lines"))
    return snapshots.read(done) if done else initial, counts


# ------------------------------------------------------------ named queries

def _lines_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/conn_lines*.parquet"


def stream_run_line_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, lines on time for its refresh and late lines, from a stream."""
    return stream_run_line_counts(spark, _lines_path(tables_dir), common.runs(spark, tables_dir),
                                  new_work_dir(spark, "stream-line-counts"))


def stream_new_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First sighting of every dependency, from a stream of lines."""
    sightings, _ = stream_new_dependencies(spark, _lines_path(tables_dir), common.runs(spark, tables_dir),
                                           new_work_dir(spark, "stream-new-deps"))
    return sightings


def stream_vanished_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependencies that three complete runs in a row have not shown, from a stream of lines."""
    return stream_vanished_dependencies(spark, _lines_path(tables_dir), common.runs(spark, tables_dir),
                                        new_work_dir(spark, "stream-vanished"), flush=True)


def stream_store_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes after streaming every complete run's on-time lines."""
    final, _ = stream_store_refresh(spark, _lines_path(tables_dir), common.runs(spark, tables_dir),
                                    common.store(spark, tables_dir), new_work_dir(spark, "stream-store"), flush=True)
    return final.nodes


# ------------------------------------------------- SQL stating the results

_ON_TIME_LINES_CTE = f"""
one_line AS (
  SELECT DISTINCT l.line_id, l.run_id, l.value, l.received_at, r.started_at,
         l.received_at <= r.started_at + INTERVAL {ON_TIME_HOURS} HOURS AS on_time,
         CAST(floor((epoch_us(l.received_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS delay_s
  FROM conn_lines l JOIN collect_runs r USING (run_id)
)"""

STREAM_RUN_LINE_COUNTS_SQL = f"""
WITH {_ON_TIME_LINES_CTE}
SELECT r.run_id,
       count(t.line_id) FILTER (WHERE t.on_time) AS on_time,
       count(t.line_id) FILTER (WHERE NOT t.on_time) AS late,
       count(t.line_id) FILTER (WHERE t.on_time AND t.value IS NOT NULL
                                AND regexp_matches(t.value, '{LINE_REGEX}')) AS parsed_on_time,
       max(t.delay_s) AS max_delay_s
FROM collect_runs r LEFT JOIN one_line t ON t.run_id = r.run_id
GROUP BY r.run_id"""

STREAM_NEW_DEPENDENCIES_SQL = f"""
WITH {_ON_TIME_LINES_CTE},
parsed AS (
  SELECT run_id, started_at, received_at,
         regexp_extract(value, '{LINE_REGEX}', 2) AS ip_1, regexp_extract(value, '{LINE_REGEX}', 3) AS port_1,
         regexp_extract(value, '{LINE_REGEX}', 4) AS ip_2, regexp_extract(value, '{LINE_REGEX}', 5) AS port_2
  FROM one_line WHERE on_time AND value IS NOT NULL AND regexp_matches(value, '{LINE_REGEX}')
),
oriented AS (
  SELECT run_id, started_at, received_at,
         CASE WHEN port_1 < port_2 THEN ip_2 ELSE ip_1 END AS ip_s,
         CASE WHEN port_1 < port_2 THEN ip_1 ELSE ip_2 END AS ip_d
  FROM parsed
)
SELECT ip_s, ip_d, run_id AS first_run_id, received_at AS first_received_at FROM oriented
WHERE ip_s <> ip_d
QUALIFY row_number() OVER (PARTITION BY ip_s, ip_d ORDER BY started_at, run_id, received_at) = 1"""

STREAM_VANISHED_DEPENDENCIES_SQL = f"""
WITH {RUN_LABELS_CTE.replace("FROM conn_lines", "FROM conn_lines JOIN collect_runs USING (run_id) WHERE received_at <= started_at + INTERVAL 24 HOURS")},
seen AS (
  SELECT ip_s, ip_d, run_id, seq, lead(seq) OVER (PARTITION BY ip_s, ip_d ORDER BY seq) AS next
  FROM run_labels JOIN complete_runs USING (run_id)
)
SELECT ip_s, ip_d, s.run_id AS last_run_id, c.run_id AS alert_run_id
FROM seen s JOIN complete_runs c ON c.seq = s.seq + 3 WHERE next IS NULL OR next > s.seq + 3"""
