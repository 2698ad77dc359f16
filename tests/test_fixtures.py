"""Golden and edge cases of parsing, orientation, the graph and its documents."""

import json
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from conftest import lines_frame
from fleetmap.operators import export as X
from fleetmap.operators.display import short_labels
from fleetmap.operators.graph import build_dependency_graph, edge_ids, graph_counts
from fleetmap.operators.ingest import parse_lines, parse_records

SAMPLE = [
    "ServerA,10.23.233.110,61688,10.22.0.127,22,ssh",
    "ServerA,10.23.233.110,22,10.22.0.1274,54219,sshd",
    "ServerA,10.23.233.110,22,172.31.11.118,61049,sshd",
    "ServerA,10.23.233.110,52696,172.31.11.118,65100,klzagent",
    "ServerB,10.22.0.127,445,10.23.233.110,54683,System",
    "ServerB,10.22.0.127,49230,10.23.233.110,3660,kntcma.exe",
    "ServerB,10.22.0.127,61376,172.31.11.118,80,CcmExec.exe",
    "ServerC,172.31.11.118,17443,10.22.0.127,36857,DSSManager.exe",
    "ServerC,172.31.11.118,40000,10.22.0.127,49622,PolicyServer.exe",
    "ServerC,172.31.11.118,40000,10.23.233.110,49803,PolicyServer.exe",
    "ServerC,172.31.11.118,49260,10.23.233.110,3660,kntcma.exe",
]

SAMPLE_TRIPLETS = {
    "((0,10.22.0.127_s),(1,10.23.233.110_d),kntcma.exe(3660)-1)",
    "((0,10.22.0.127_s),(2,172.31.11.118_d),DSSManager.exe(17443),PolicyServer.exe(40000)-2)",
    "((3,10.22.0.1274_s),(1,10.23.233.110_d),sshd(22)-1)",
    "((4,10.23.233.110_s),(2,172.31.11.118_d),PolicyServer.exe(40000)-1)",
    "((4,10.23.233.110_s),(5,10.22.0.127_d),System(445),ssh(22)-2)",
    "((6,172.31.11.118_s),(1,10.23.233.110_d),klzagent(52696),kntcma.exe(3660),sshd(22)-3)",
    "((6,172.31.11.118_s),(5,10.22.0.127_d),CcmExec.exe(61376)-1)",
}

GRAPH_CASES = [
    "web1,192.0.2.10,51000,192.0.2.20,1521,java",
    "web1,192.0.2.10,51001,192.0.2.20,1521,java",
    "web1,192.0.2.10,51002,192.0.2.20,1522,java",
    "db1,192.0.2.20,1521,192.0.2.10,51000,dblistener.exe",
    "web1,192.0.2.10,80,198.51.100.7,60000,httpd",
    "web1,192.0.2.10,40000,192.0.2.10,22,ssh",
    "web1,192.0.2.10,123,192.0.2.30,123,ntpd",
    "ntp1,192.0.2.30,123,192.0.2.10,123,ntpd",
    "broken,192.0.2.99",
]


def triplet_set(graph):
    return {r["line"] for r in X.triplet_lines(graph).collect()}


def test_sample_run_vertices_and_triplets(spark):
    # CRLF line ends, as in a log copied from a Windows host.
    lines = lines_frame(spark, [v + "\r" for v in SAMPLE])
    graph = build_dependency_graph(lines)
    keys = [r["key"] for r in graph.vertices.orderBy("id").collect()]
    assert keys == ["10.22.0.127_s", "10.23.233.110_d", "172.31.11.118_d", "10.22.0.1274_s",
                    "10.23.233.110_s", "10.22.0.127_d", "172.31.11.118_s"]
    assert triplet_set(graph) == SAMPLE_TRIPLETS


def test_sample_numeric_orientation_changes_one_edge(spark):
    graph = build_dependency_graph(lines_frame(spark, SAMPLE), port_order="numeric")
    assert graph.edges.count() == 6


def test_parser_cases(spark):
    cases = {
        "h,a,1,b,2,p": ("h", "a", "1", "b", "2", "p"),
        "": None,
        "h,a,1,b,2": None,
        "h,a,,b,2,p": None,
        "h,a,1,b,2,": None,
        "h, a,1,b,2,p": None,
        "x,h,a,1,b,2,p": ("x,h", "a", "1", "b", "2", "p"),
        "h,a,1,b,2,p,q": ("h,a", "1", "b", "2", "p", "q"),
        "h,a,1,b,2,p,": ("h", "a", "1", "b", "2", "p,"),
        "h,a,1,b,2,My App": ("h", "a", "1", "b", "2", "My"),
        "note h,a,1,b,2,p": ("h", "a", "1", "b", "2", "p"),
        "h,a,1,b,2,p h2,c,3,d,4,q": ("h", "a", "1", "b", "2", "p"),
        "hostname,ip,port,ip,port,process": ("hostname", "ip", "port", "ip", "port", "process"),
        "h,::1,80,fe80::1,http,p": ("h", "::1", "80", "fe80::1", "http", "p"),
        "h,a,1,b,2,p\r": ("h", "a", "1", "b", "2", "p"),
        "h,a,1,b,2,p\x0bq": ("h", "a", "1", "b", "2", "p"),
        "h,a,1,b,2,p\u00a0q": ("h", "a", "1", "b", "2", "p\u00a0q"),
        None: None,
    }
    values = list(cases)
    parsed = {r["line_id"]: tuple(r)[2:] for r in parse_records(lines_frame(spark, values)).collect()}
    for i, value in enumerate(values):
        assert parsed.get(i + 1) == cases[value], value


def test_graph_cases_lexical(spark):
    graph = build_dependency_graph(lines_frame(spark, GRAPH_CASES))
    assert triplet_set(graph) == {
        "((0,192.0.2.10_s),(1,192.0.2.20_d),dblistener.exe(1521),java(1521,1522)-3)",
        "((0,192.0.2.10_s),(2,192.0.2.30_d),ntpd(123)-1)",
        "((0,192.0.2.10_s),(3,198.51.100.7_d),httpd(60000)-1)",
        "((4,192.0.2.30_s),(5,192.0.2.10_d),ntpd(123)-1)",
    }


def test_graph_cases_numeric(spark):
    graph = build_dependency_graph(lines_frame(spark, GRAPH_CASES), port_order="numeric")
    assert triplet_set(graph) == {
        "((0,192.0.2.10_s),(1,192.0.2.20_d),dblistener.exe(1521),java(1521,1522)-3)",
        "((0,192.0.2.10_s),(2,192.0.2.30_d),ntpd(123)-1)",
        "((3,192.0.2.30_s),(4,192.0.2.10_d),ntpd(123)-1)",
        "((5,198.51.100.7_s),(4,192.0.2.10_d),httpd(80)-1)",
    }


def _documents(graph, seed=0):
    numbered = edge_ids(graph.edges)
    sigma = [r["line"] for r in X.sigma_document(graph, numbered, seed).orderBy("section", "pos").collect()]
    gexf = [r["line"] for r in X.gexf_document(graph, numbered).orderBy("section", "pos").collect()]
    return "\n".join(sigma), "\n".join(gexf)


def test_empty_input_gives_valid_empty_documents(spark):
    for values in ([], ["web1,192.0.2.10,40000,192.0.2.10,22,ssh"]):
        graph = build_dependency_graph(lines_frame(spark, values))
        counts = graph_counts(graph).first()
        assert (counts["n_vertices"], counts["n_edges"], counts["is_empty"]) == (0, 0, True)
        sigma, gexf = _documents(graph)
        assert json.loads(sigma) == {"nodes": [], "edges": []}
        root = ET.fromstring(gexf.encode())
        ns = "{http://www.gexf.net/1.2draft}"
        assert root.find(f"{ns}graph").get("defaultedgetype") == "directed"
        assert root.find(f"{ns}graph/{ns}nodes") is not None and len(root.find(f"{ns}graph/{ns}nodes")) == 0


def test_documents_parse_and_escape(spark):
    # A made-up hostile process name with quotes, markup and a control character.
    hostile = "a<\"&'\\b\x01"
    lines = lines_frame(spark, [f"h,db-1,40000,db_1,22,{hostile}", "h,10.0.0.1,5000,10.0.0.2,80,java"])
    graph = build_dependency_graph(lines)
    sigma, gexf = _documents(graph)
    doc = json.loads(sigma)
    assert len(doc["nodes"]) == 4 and len(doc["edges"]) == 2
    assert all(3 <= n["x"] < 4 and 3 <= n["y"] < 4 for n in doc["nodes"])
    assert {n["ip"] for n in doc["nodes"]} == {"db-1", "db_1", "10.0.0.1", "10.0.0.2"}
    assert any(hostile in e["label"] for e in doc["edges"])
    root = ET.fromstring(gexf.encode())
    labels = [e.get("label") for e in root.iter("{http://www.gexf.net/1.2draft}edge")]
    assert any("a<\"&'\\b" in label for label in labels)
    statements = [r["statement"] for r in X.cypher_script(graph, edge_ids(graph.edges), 1705276800000).collect()]
    assert any("a<\\\"&\\'\\\\b" in s or "a<\"&\\'\\\\b" in s for s in statements)


def test_short_labels_width(spark):
    df = spark.createDataFrame([(0, 1, "x" * 30), (0, 2, "y" * 31)], "src bigint, dst bigint, label string")
    rows = {r["dst"]: r["short_label"] for r in short_labels(df).collect()}
    assert rows[1] == "x" * 30
    assert rows[2] == "y" * 30 + "..."


def test_cypher_batches_every_node(spark):
    lines = lines_frame(spark, [f"h,10.1.{i // 250}.{i % 250},5000,10.9.0.1,80,java" for i in range(249)])
    graph = build_dependency_graph(lines)
    assert graph.vertices.count() == 250
    script = X.cypher_script(graph, edge_ids(graph.edges), 1705276800000)
    batches = script.where(F.col("phase") == "nodes").orderBy("batch").collect()
    sizes = [s["statement"].count("{id: '") for s in batches]
    assert sizes == [100, 100, 50]
    assert script.where(F.col("phase") == "edges").count() == 249
    assert script.where(F.col("phase") == "retention").first()["statement"].endswith(
        f"<= {1705276800000 - 30 * 86400000} DETACH DELETE n")


def test_parse_lines_keeps_requested_columns(spark):
    df = parse_lines(lines_frame(spark, ["h,a,1,b,2,p"]), keep=("line_id",))
    assert df.columns == ["line_id", "hostname", "ip_1", "port_1", "ip_2", "port_2", "process"]
