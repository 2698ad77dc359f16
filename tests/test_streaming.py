"""Streaming jobs give the batch answers, and a restart repeats nothing."""

import datetime
import os
import shutil

from pyspark.sql import functions as F

from conftest import as_bag, duck
from fleetmap.operators.history import client_server_labels
from fleetmap.plans import common
from fleetmap.plans.jobs import complete_runs_in_order
from fleetmap.session import new_work_dir
from fleetmap.streaming import stream_queries as ST


def test_stream_line_counts_match_sql(spark, odd_tables):
    got = as_bag(ST.stream_run_line_counts_query(spark, odd_tables).collect())
    assert got == as_bag(duck(odd_tables).execute(ST.STREAM_RUN_LINE_COUNTS_SQL).fetchall())


def test_stream_first_sightings_match_sql_and_restart(spark, odd_tables):
    work = new_work_dir(spark, "test-stream-alerts")
    path = f"{odd_tables}/conn_lines*.parquet"
    sightings, alerts = ST.stream_new_dependencies(spark, path, common.runs(spark, odd_tables), work)
    want = as_bag(duck(odd_tables).execute(ST.STREAM_NEW_DEPENDENCIES_SQL).fetchall())
    assert as_bag(sightings.collect()) == want
    first_alerts = alerts.count()
    assert first_alerts == len(want)
    # A restart from the saved progress finds nothing new and alerts nothing again.
    _, alerts_again = ST.stream_new_dependencies(spark, path, common.runs(spark, odd_tables), work)
    assert alerts_again.count() == first_alerts


def test_stream_store_refresh_matches_on_time_replay(spark, small_tables):
    runs = complete_runs_in_order(common.runs(spark, small_tables))
    started = {r["run_id"]: r["started_at"] for r in common.runs(spark, small_tables).collect()}
    lines = common.lines(spark, small_tables)
    on_time = [r for r in lines.collect()
               if r["run_id"] in started and r["received_at"] <= started[r["run_id"]] + datetime.timedelta(hours=24)]
    frame = spark.createDataFrame(on_time, lines.schema)
    labels = {}
    for r in client_server_labels(frame).collect():
        labels.setdefault(r["run_id"], []).append((r["ip_s"], r["ip_d"]))
    nodes = {r["id"]: tuple(r) for r in common.store(spark, small_tables).nodes.collect()}
    for _, run_id, run_ms in runs:
        day = datetime.datetime.fromtimestamp(run_ms // 1000, datetime.UTC).strftime("%d-%m-%Y")
        for ip_s, ip_d in labels.get(run_id, []):
            nodes[ip_s + "_s"] = (ip_s + "_s", ip_s, "SOURCE", day, run_ms)
            nodes[ip_d + "_d"] = (ip_d + "_d", ip_d, "TARGET", day, run_ms)
        cutoff = run_ms - 30 * 86400000
        nodes = {k: v for k, v in nodes.items() if v[4] is None or v[4] > cutoff}
    got = {r["id"]: tuple(r) for r in ST.stream_store_refresh_query(spark, small_tables).collect()}
    assert got == nodes


def deliveries(spark, tables_dir, folder):
    """The lines in four files, the newest lines first."""
    rows = common.lines(spark, tables_dir).orderBy(F.col("received_at").desc()).collect()
    schema = common.lines(spark, tables_dir).schema
    size = -(-len(rows) // 4)
    for i in range(4):
        part = spark.createDataFrame(rows[i * size:(i + 1) * size], schema)
        part.coalesce(1).write.parquet(str(folder / str(i)))
        name = next((folder / str(i)).glob("part-*.parquet"))
        (folder / "lines").mkdir(exist_ok=True)
        target = folder / "lines" / f"{i}.parquet"
        shutil.copy(name, target)
        os.utime(target, (1_700_000_000 + i * 60,) * 2)
    return str(folder / "lines")


def test_streams_do_not_depend_on_files_or_batches(spark, small_tables, tmp_path):
    lines, runs, store = deliveries(spark, small_tables, tmp_path), common.runs(spark, small_tables), common.store(spark, small_tables)
    results = []
    for files in (1, 4):
        work = new_work_dir(spark, f"test-batches-{files}")
        counts = ST.stream_run_line_counts(spark, lines, runs, f"{work}/counts", files_per_trigger=files)
        firsts, _ = ST.stream_new_dependencies(spark, lines, runs, f"{work}/firsts", files_per_trigger=files)
        final, late = ST.stream_store_refresh(spark, lines, runs, store, f"{work}/store", flush=True, files_per_trigger=files)
        results.append([as_bag(x.collect()) for x in (counts, firsts, final.nodes, final.edges, late)])
    assert results[0] == results[1]
    assert results[0][0] == as_bag(duck(small_tables).execute(ST.STREAM_RUN_LINE_COUNTS_SQL).fetchall())


def test_on_time_lines_after_their_run_was_applied_are_counted(spark, small_tables, tmp_path):
    lines, runs, store = deliveries(spark, small_tables, tmp_path), common.runs(spark, small_tables), common.store(spark, small_tables)
    later = tmp_path / "later"
    later.mkdir()
    os.rename(f"{lines}/3.parquet", later / "3.parquet")
    work = new_work_dir(spark, "test-missed")
    _, before = ST.stream_store_refresh(spark, lines, runs, store, work)
    assert before.agg(F.sum("missed_lines")).first()[0] == 0
    shutil.copy(later / "3.parquet", f"{lines}/4.parquet")
    _, after = ST.stream_store_refresh(spark, lines, runs, store, work)
    complete = [run for _, run, _ in complete_runs_in_order(runs)]
    on_time = (spark.read.parquet(str(later)).join(runs.where(F.col("run_id").isin(complete)), "run_id")
               .where("received_at <= started_at + interval 24 hours").select("line_id").distinct())
    earlier = spark.read.parquet(*[f"{lines}/{i}.parquet" for i in range(3)]).select("line_id")
    assert after.agg(F.sum("missed_lines")).first()[0] == on_time.join(earlier, "line_id", "left_anti").count() > 0
