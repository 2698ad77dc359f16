"""Jobs that keep maps current and read other inputs: late lines, text logs, statements as
of a line, vanished dependencies, migrated stores and firewall rules. All input rows are
made up for these tests."""

import datetime
import ipaddress
import json
import os
import random
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from conftest import as_bag
from test_jobs import local, read_text

from fleetmap import cli
from fleetmap.operators import as_of, firewall, store
from fleetmap.operators.history import client_server_labels, with_run_times
from fleetmap.plans import common
from fleetmap.plans.jobs import migrate_store_job, rebuild_late_runs_job, stage_run_labels, text_logs_job
from fleetmap.session import new_work_dir
from fleetmap.streaming import stream_queries as ST

DAY = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
RUNS = "run_id bigint, started_at timestamp, run_ms bigint, finished_at timestamp, env string, status string, log_path string"
LINES = "line_id bigint, run_id bigint, host string, line_no int, received_at timestamp, value string"


def runs_frame(spark, statuses):
    """One run a day."""
    return spark.createDataFrame([(i + 1, DAY + datetime.timedelta(days=i), i, None, "prod", s, None) for i, s in enumerate(statuses)], RUNS)


def line(number, run, hours, client, server, port=80):
    return (number, run, "h", number, DAY + datetime.timedelta(days=run - 1, hours=hours), f"h,{client},90000,{server},{port},java")


# --------------------------------------------------------------- late lines

def test_late_lines_rebuild_only_their_runs(spark):
    rows = [line(1, 1, 1, "a", "b"), line(2, 1, 30, "a", "b", 81), line(3, 1, 30, "a", "c"), line(4, 2, 1, "a", "b"),
            line(5, 2, 40, "a", "b"), line(6, 3, 90, "a", "b"), line(7, 4, 1, "a", "b"), (8, 2, "h", 8, DAY, "malformed")]
    lines, runs = spark.createDataFrame(rows, LINES), runs_frame(spark, ["complete", "complete", "aborted", "complete"])
    maps = new_work_dir(spark, "test-maps")
    stage_run_labels(with_run_times(lines, runs).where("on_time").select(lines.columns), runs.where("status = 'complete'"), maps)
    written = lambda: {(d, f) for d, _, names in os.walk(local(maps)) for f in names if f.startswith("part-")}
    before = written()
    changes = as_bag(rebuild_late_runs_job(lines, runs, maps).collect())
    assert changes == as_bag([(1, "a", "b", "java(80)-1", "java(80,81)-2"), (1, "a", "c", None, "java(80)-1")])
    rebuilt = written()
    assert {d for d, _ in before ^ rebuilt} == {f"{local(maps)}/run_id=1"}
    assert as_bag(rebuild_late_runs_job(lines, runs, maps).collect()) == changes and written() == rebuilt
    complete = client_server_labels(lines.where("run_id <> 3"))
    columns = ["run_id", "ip_s", "ip_d", "label"]
    assert as_bag(spark.read.parquet(maps).select(columns).collect()) == as_bag(complete.select(columns).collect())


# ---------------------------------------------------------------- text logs

def test_text_logs_of_many_runs(spark, tmp_path):
    logs = tmp_path / "20230101" / "logs"
    files = {"2024/01/02/established-014146.out": b"h,a,50000,b,80,java\r\nh,a,50000,b,80,java\rbad line\nh,c,50000,b,80,ssh",
             "2024/01/03/established-000001.out": "h,a,50000,b,80,Größe\n\n".encode(), "2024/01/03/established-000002.out": b"",
             "run=20240104000000/part-000001.txt": b"h,a,50000,a,80,java\n"}
    for name, content in files.items():
        (logs / name).parent.mkdir(parents=True, exist_ok=True)
        (logs / name).write_bytes(content)
    out = new_work_dir(spark, "test-text-logs")
    paths = [f"{logs}/2024/*/*", f"{logs}/run=*"]
    got = text_logs_job(spark, paths, out, audits=True, single_file=True).collect()
    assert as_bag(got) == as_bag([
        (20240102014146, "h", "a", "50000", "b", "80", "java", 2), (20240102014146, "h", "c", "50000", "b", "80", "ssh", 1),
        (20240103000001, "h", "a", "50000", "b", "80", "Größe", 1), (20240104000000, "h", "a", "50000", "a", "80", "java", 1)])
    audit = Counter(read_text(f"{out}/audit_records").splitlines())
    assert audit.total() == 5 and audit["Some(NetstatRecord(h,a,50000,b,80,java))"] == 2
    assert len(read_text(f"{out}/triplets").splitlines()) == 2 == len(json.loads(read_text(f"{out}/graph.json"))["edges"])
    assert read_text(f"{out}/audit_pairs").count("\n") == read_text(f"{out}/audit_edges").count("\n") == 3


def test_empty_text_logs_give_valid_documents(spark, tmp_path):
    (tmp_path / "20240102014146.out").write_bytes(b"")
    out = new_work_dir(spark, "test-empty-logs")
    cli.main(["logs", "--path", str(tmp_path), "--out", out, "--audits"])
    assert json.loads(read_text(f"{out}/graph.json")) == {"nodes": [], "edges": []}
    assert len(ET.fromstring(read_text(f"{out}/graph.gexf").encode())) == 1
    assert spark.read.parquet(f"{out}/records").count() == 0 and read_text(f"{out}/triplets") == ""


# ---------------------------------------------------- statements as of a line

def test_statements_as_of_a_line_with_a_hot_end(spark):
    """Most lines and statements share one end; ties in time are common."""
    rng = random.Random(3)
    end = lambda: ("hub", "80") if rng.random() < 0.6 else (f"ip{rng.randrange(6)}", str(rng.randrange(3)))
    at = lambda: DAY + datetime.timedelta(seconds=rng.randrange(40))
    lines = [(i, at(), *end(), *end()) for i in range(600)]
    stated = [(i, 1, at(), "h", *end(), *end(), "java", rng.choice(["ESTABLISHED"] * 5 + ["LISTEN"]), rng.choice(["server", "client", None])) for i in range(150)]
    want = {}
    for i, received, *ends in lines:
        if ends[0] == ends[2]:
            continue
        best = None
        for r, _, seen, _, ip_1, port_1, ip_2, port_2, _, state, role in stated:
            sides = {(ip_1, port_1): role == "server", (ip_2, port_2): role == "client"}
            for own, other in ((ends[:2], ends[2:]), (ends[2:], ends[:2])):
                if state == "ESTABLISHED" and role and ip_1 != ip_2 and tuple(own) in sides and seen <= received and (best is None or (seen, r) > best[:2]):
                    client, server = (other, own) if sides[tuple(own)] else (own, other)
                    best = (seen, r, client[0], server[0], server[1])
        if best:
            want[i] = best
    frame = spark.createDataFrame(lines, "line_id bigint, received_at timestamp, ip_1 string, port_1 string, ip_2 string, port_2 string")
    records = spark.createDataFrame(stated + stated[:9], "record_id bigint, run_id bigint, observed_at timestamp, hostname string, ip_1 string, port_1 string, "
                                                         "ip_2 string, port_2 string, process string, state string, local_role string")
    got = as_of.server_side_as_of_line(frame.union(frame.limit(50)), records, ranges=16).collect()
    assert as_bag(got) == as_bag([(i, ip_s, ip_d, port, r, seen) for i, (seen, r, ip_s, ip_d, port) in want.items()])
    assert as_of.server_side_as_of_line(frame, records.limit(0)).count() == 0


# ------------------------------------------------------ vanished dependencies

def test_vanished_alerts_come_once_and_survive_restarts(spark, tmp_path):
    runs = runs_frame(spark, ["complete"] * 5 + ["aborted"] + ["complete"] * 5)
    days = [1, 2, 3, 4, 5, 7, 8, 9, 10, 11]
    shown = {"gone": [1, 2], "back": [1, 8], "steady": days, "late": [1], "aborted": [2, 6]}
    rows = [line(100 * i + d, d, 1, name, "server") for i, (name, seen) in enumerate(shown.items()) for d in seen] + [line(900, 4, 30, "late", "server")]
    work, folder = new_work_dir(spark, "test-vanished"), tmp_path / "lines"

    def deliver(first, last):
        spark.createDataFrame([r for r in rows if first <= r[1] <= last], LINES).coalesce(1).write.mode("append").parquet(str(folder))
        return as_bag(ST.stream_vanished_dependencies(spark, str(folder), runs, work, unseen_runs=3).collect())

    assert deliver(1, 4) == as_bag([("back", "server", 1, 4), ("late", "server", 1, 4)])
    alerts = deliver(5, 7)
    assert alerts == as_bag([("back", "server", 1, 4), ("late", "server", 1, 4), ("gone", "server", 2, 5), ("aborted", "server", 2, 5)])
    # The last step is done again after a stop before it was noted.
    steps = [p for p in (tmp_path.__class__(local(work)) / "steps").glob("part-*")]
    newest = max(steps, key=lambda p: p.stat().st_mtime_ns)
    newest.rename(tmp_path / newest.name)
    assert deliver(20, 20) == alerts
    assert deliver(8, 11) == alerts
    final = as_bag(ST.stream_vanished_dependencies(spark, str(folder), runs, work, unseen_runs=3, flush=True).collect())
    assert final == as_bag([("back", "server", 1, 4), ("late", "server", 1, 4), ("gone", "server", 2, 5), ("aborted", "server", 2, 5), ("back", "server", 8, 11)])


# ---------------------------------------------------------- migrated stores

def test_migration_keeps_every_pair_of_ends(spark, odd_tables):
    old = common.store(spark, odd_tables)
    new = migrate_store_job(spark, old, new_work_dir(spark, "test-migration"))
    name = {r["id"]: r["id"] for r in old.nodes.collect()}
    for r in old.nodes.collect():
        if r["id"].isascii() and r["id"].isdigit() and r["ip"] and r["category"] in ("SOURCE", "TARGET"):
            name[r["id"]] = r["ip"] + ("_s" if r["category"] == "SOURCE" else "_d")
    edges = new.edges.collect()
    assert len(edges) == len({(r["src"], r["dst"]) for r in edges})
    assert {(r["src"], r["dst"]) for r in edges} == {(name.get(r["src"], r["src"]), name.get(r["dst"], r["dst"])) for r in old.edges.collect()}
    again = store.migrate_positional_ids(new)
    assert as_bag(again.nodes.collect()) == as_bag(new.nodes.collect()) and as_bag(again.edges.collect()) == as_bag(edges)


# ------------------------------------------------------------ firewall rules

def test_firewall_rules_admit_exactly_the_clients(spark):
    rng = random.Random(5)
    sockets = [(f"10.0.{rng.randrange(2)}.{rng.randrange(40)}", str(rng.randrange(30000, 60000)), f"::FFFF:10.9.0.0{rng.randrange(3)}", "0443") for _ in range(400)]
    sockets += [("10.0.0.1", "70", "10.0.0.2", "90"), ("10.0.0.3", "70", "10.0.0.4", "70")]
    bad = {("a", "1", "10.0.0.1", "2"): "no IPv4 address", ("10.0.0.9", "http", "10.0.0.1", "2"): "no port number", ("10.0.0.9", "65536", "10.0.0.1", "2"): "no port number",
           ("10.0.0.1", "1", "10.0.0.01", "2"): "same address", ("127.0.0.1", "1", "10.0.0.1", "2"): "loopback"}
    frame = spark.createDataFrame(sockets + list(bad), "ip_1 string, port_1 string, ip_2 string, port_2 string")
    checked = firewall.checked_sockets(frame)
    assert {tuple(r[:4]): r["reason"] for r in checked.where("reason is not null").collect()} == bad
    number = lambda ip: ".".join(str(int(p)) for p in ip.lower().removeprefix("::ffff:").split("."))
    joined = defaultdict(set)
    for a, p, b, q in sockets:
        one, two = (number(a), int(p)), (number(b), int(q))
        joined[one].add(two)
        joined[two].add(one)
    clients = defaultdict(set)
    for end, others in joined.items():
        for other in others:
            if (len(others), -end[1]) >= (len(joined[other]), -other[1]):
                clients[end].add(ipaddress.ip_network(other[0]))
    want = {(ip, port, str(net)) for (ip, port), nets in clients.items() for net in ipaddress.collapse_addresses(nets)}
    rules = firewall.firewall_rules(checked).collect()
    assert {tuple(r) for r in rules} == want and len(rules) == len(want)
    assert firewall.firewall_rules(checked.limit(0)).count() == 0
