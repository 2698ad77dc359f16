"""Command line for the scheduled jobs.

  python -m fleetmap.cli graph   --lines PATH --out DIR [--text] [--numeric-ports] [--single-file] [--audits]
  python -m fleetmap.cli logs    --path PATH --out DIR [--numeric-ports] [--single-file] [--audits]
  python -m fleetmap.cli run     --lines PATH --run-id N --out DIR [--run-ms MS]
  python -m fleetmap.cli replay  --tables DIR --work DIR
  python -m fleetmap.cli refresh --tables DIR --work DIR --run-id N
  python -m fleetmap.cli late    --tables DIR --maps DIR

``logs`` takes text files whose path names their run, and writes their records too.
``late`` rebuilds the maps (one folder per run) that late lines change.
``--lines`` is Parquet in the conn_lines shape (or plain text with --text);
``--tables`` is a folder holding conn_lines, collect_runs, store_nodes and
store_edges as Parquet. Output folders are created or replaced; the store
folders of replay and refresh receive committed snapshots.
"""

from __future__ import annotations

import argparse

from fleetmap.plans import common
from fleetmap.plans.jobs import (
    dependency_graph_job,
    read_lines,
    rebuild_late_runs_job,
    refresh_job,
    replay_store_history_job,
    run_dependency_graph_job,
    text_logs_job,
)
from fleetmap.session import build_session, ensure_checkpoint_dir
from fleetmap.sources.tables import scan_log


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetmap")
    sub = parser.add_subparsers(dest="command", required=True)
    g = sub.add_parser("graph", help="dependency graph files of all lines")
    g.add_argument("--lines", required=True)
    g.add_argument("--out", required=True)
    g.add_argument("--text", action="store_true", help="lines are plain text files")
    g.add_argument("--numeric-ports", action="store_true")
    g.add_argument("--single-file", action="store_true")
    g.add_argument("--audits", action="store_true")
    t = sub.add_parser("logs", help="records and graph files of text logs of many runs")
    t.add_argument("--path", required=True)
    t.add_argument("--out", required=True)
    for flag in ("--numeric-ports", "--single-file", "--audits"):
        t.add_argument(flag, action="store_true")
    r = sub.add_parser("run", help="graph files of one collection run")
    r.add_argument("--lines", required=True)
    r.add_argument("--run-id", type=int, required=True)
    r.add_argument("--out", required=True)
    r.add_argument("--run-ms", type=int, help="run time in epoch ms; also writes the load script")
    p = sub.add_parser("replay", help="apply every complete run to the store")
    p.add_argument("--tables", required=True)
    p.add_argument("--work", required=True)
    f = sub.add_parser("refresh", help="merge one run into the newest store snapshot")
    f.add_argument("--tables", required=True)
    f.add_argument("--work", required=True)
    f.add_argument("--run-id", type=int, required=True)
    m = sub.add_parser("late", help="rebuild the maps of runs that late lines change")
    m.add_argument("--tables", required=True)
    m.add_argument("--maps", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    ensure_checkpoint_dir(spark)
    if args.command == "graph":
        lines = scan_log(spark, args.lines) if args.text else read_lines(spark, args.lines)
        dependency_graph_job(spark, lines, args.out, "numeric" if args.numeric_ports else "lexical",
                             args.single_file, args.audits)
    elif args.command == "logs":
        text_logs_job(spark, args.path, args.out, "numeric" if args.numeric_ports else "lexical", args.single_file, args.audits)
    elif args.command == "late":
        rebuild_late_runs_job(common.lines(spark, args.tables), common.runs(spark, args.tables), args.maps)
    elif args.command == "run":
        run_dependency_graph_job(spark, args.lines, args.run_id, args.out, args.run_ms)
    elif args.command == "replay":
        replay_store_history_job(spark, common.lines(spark, args.tables), common.runs(spark, args.tables),
                                 common.store(spark, args.tables), args.work)
    elif args.command == "refresh":
        refresh_job(spark, common.lines(spark, args.tables), common.runs(spark, args.tables),
                    common.store(spark, args.tables), args.work, args.run_id)


if __name__ == "__main__":
    main()
