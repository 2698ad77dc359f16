"""Graph exports and audits as ordered text rows.

Each document is built as rows of (section, pos, line): frame lines plus one
line per element, formatted on the executors. Writing sorts by (section, pos)
into range partitions, so the part files concatenate, in name order, to the
whole document; nothing is gathered into one row or onto the driver. With
``single_file=True`` the sorted rows go to one part file instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.graph import Graph
from fleetmap.session import shuffle_partitions

# GEXF 1.2 frame: XML declaration, namespace and version, static directed graph.
GEXF_HEADER = [
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    '    <nodes>',
]
GEXF_MIDDLE = ['    </nodes>', '    <edges>']
GEXF_FOOTER = ['    </edges>', '  </graph>', '</gexf>']

# Audit line wrapper of one parsed record.
RECORD_AUDIT_PREFIX = "Some(NetstatRecord("
RECORD_AUDIT_SUFFIX = "))"

# Characters XML 1.0 cannot carry even as references; they become U+FFFD.
_XML_FORBIDDEN = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x{FFFE}\\x{FFFF}]"
_XML_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;"),
                ("\t", "&#9;"), ("\n", "&#10;"), ("\r", "&#13;")]


def xml_attribute(value) -> F.Column:
    """Escape text for a double-quoted XML attribute (ampersand first)."""
    c = F.regexp_replace(C.col(value), _XML_FORBIDDEN, "�")
    for raw, escaped in _XML_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(escaped))
    return c


def cypher_text(value) -> F.Column:
    """A single-quoted Cypher string literal: backslash, then quote, escaped."""
    c = F.replace(F.replace(C.col(value), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
    return F.concat(F.lit("'"), c, F.lit("'"))


def _frame(spark, section: int, lines: list[str]) -> DataFrame:
    return spark.createDataFrame([(section, i, line) for i, line in enumerate(lines)],
                                 "section int, pos bigint, line string")


def write_lines(doc: DataFrame, path: str, single_file: bool = False) -> None:
    """Write (section, pos, line) rows as text in (section, pos) order, replacing earlier output."""
    if single_file:
        ordered = doc.repartition(1).sortWithinPartitions("section", "pos")
    else:
        ordered = doc.repartitionByRange(shuffle_partitions(doc.sparkSession), "section", "pos") \
            .sortWithinPartitions("section", "pos")
    ordered.select("line").write.mode("overwrite").text(path)


# ---------------------------------------------------------------- triplets

def triplet_lines(graph: Graph) -> DataFrame:
    """src, dst and '((src,src_key),(dst,dst_key),label)' per edge."""
    return graph.edges.select("src", "dst", F.format_string(
        "((%d,%s),(%d,%s),%s)", "src", "src_key", "dst", "dst_key", "label").alias("line"))


def write_triplets(graph: Graph, path: str, single_file: bool = False) -> None:
    """Write the triplet text ordered by (src, dst)."""
    lines = triplet_lines(graph)
    if single_file:
        ordered = lines.repartition(1).sortWithinPartitions("src", "dst")
    else:
        ordered = lines.repartitionByRange(shuffle_partitions(lines.sparkSession), "src", "dst") \
            .sortWithinPartitions("src", "dst")
    ordered.select("line").write.mode("overwrite").text(path)


# ------------------------------------------------------------------- Sigma

def sigma_elements(graph: Graph, numbered_edges: DataFrame, width: int = C.LABEL_WIDTH) -> DataFrame:
    """One row per Sigma element with unescaped values (x and y omitted).

    ``numbered_edges`` is the edge table with ``edge_id`` (see ``edge_ids``).
    """
    nodes = graph.vertices.select(
        F.lit("nodes").alias("section"), F.col("id").cast("string").alias("id"),
        F.col("ip").alias("label"), F.lit(C.NODE_SIZE).alias("size"), C.node_color("category").alias("color"),
        "category", "ip", F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("target"))
    edges = numbered_edges.select(
        F.lit("edges").alias("section"), F.col("edge_id").cast("string").alias("id"),
        C.short_label("label", width).alias("label"), F.lit(None).cast("string").alias("size"),
        F.lit(C.EDGE_COLOR).alias("color"), F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("string").alias("ip"), F.col("src").cast("string").alias("source"),
        F.col("dst").cast("string").alias("target"))
    return nodes.unionByName(edges)


def sigma_document(graph: Graph, numbered_edges: DataFrame, seed: int = 0,
                   width: int = C.LABEL_WIDTH) -> DataFrame:
    """The Sigma JSON document as (section, pos, line) rows.

    Every element but the first of its array starts with a comma, so no count
    of the elements is needed; ids are dense, so the first is id 0 / edge 1.
    """
    spark = graph.vertices.sparkSession
    nodes = graph.vertices.withColumn("x", C.layout_coordinate("key", seed, "x")) \
        .withColumn("y", C.layout_coordinate("key", seed, "y")).select(
        F.lit(1).alias("section"), F.col("id").alias("pos"),
        F.concat(F.when(F.col("id") > 0, F.lit(",")).otherwise(F.lit("")), F.to_json(F.struct(
            F.col("id").cast("string").alias("id"), F.col("ip").alias("label"), "x", "y",
            F.lit(C.NODE_SIZE).alias("size"), C.node_color("category").alias("color"),
            "category", "ip"))).alias("line"))
    edges = numbered_edges.select(
        F.lit(3).alias("section"), F.col("edge_id").alias("pos"),
        F.concat(F.when(F.col("edge_id") > 1, F.lit(",")).otherwise(F.lit("")), F.to_json(F.struct(
            F.col("edge_id").cast("string").alias("id"), C.short_label("label", width).alias("label"),
            F.col("src").cast("string").alias("source"), F.col("dst").cast("string").alias("target"),
            F.lit(C.EDGE_COLOR).alias("color")))).alias("line"))
    frame = (_frame(spark, 0, ['{"nodes":[']).unionByName(_frame(spark, 2, ['],', '"edges":[']))
             .unionByName(_frame(spark, 4, [']}'])))
    return frame.unionByName(nodes).unionByName(edges)


# -------------------------------------------------------------------- GEXF

def gexf_elements(graph: Graph) -> DataFrame:
    """One row per GEXF element with unescaped values: kind, id, label, source, target."""
    nodes = graph.vertices.select(F.lit("node").alias("kind"), F.col("id").cast("string").alias("id"),
                                  F.col("key").alias("label"), F.lit(None).cast("string").alias("source"),
                                  F.lit(None).cast("string").alias("target"))
    edges = graph.edges.select(F.lit("edge").alias("kind"), F.lit(None).cast("string").alias("id"),
                               "label", F.col("src").cast("string").alias("source"),
                               F.col("dst").cast("string").alias("target"))
    return nodes.unionByName(edges)


def gexf_document(graph: Graph, numbered_edges: DataFrame) -> DataFrame:
    """The GEXF document as (section, pos, line): nodes by id, edges by (src, dst)."""
    spark = graph.vertices.sparkSession
    nodes = graph.vertices.select(
        F.lit(1).alias("section"), F.col("id").alias("pos"),
        F.concat(F.lit('      <node id="'), F.col("id").cast("string"), F.lit('" label="'),
                 xml_attribute("key"), F.lit('" />')).alias("line"))
    edges = numbered_edges.select(
        F.lit(3).alias("section"), F.col("edge_id").alias("pos"),
        F.concat(F.lit('      <edge source="'), F.col("src").cast("string"), F.lit('" target="'),
                 F.col("dst").cast("string"), F.lit('" label="'), xml_attribute("label"),
                 F.lit('" />')).alias("line"))
    frame = (_frame(spark, 0, GEXF_HEADER).unionByName(_frame(spark, 2, GEXF_MIDDLE))
             .unionByName(_frame(spark, 4, GEXF_FOOTER)))
    return frame.unionByName(nodes).unionByName(edges)


# ------------------------------------------------------------------ Cypher

def cypher_script(graph: Graph, numbered_edges: DataFrame, run_ms: int, retention_days: int = 30,
                  batch_size: int = 100, identity: str = "key") -> DataFrame:
    """The graph-database load script of a run: (phase_no, phase, batch, statement).

    Phase 1 merges nodes in batches of ``batch_size`` vertex ids (every node,
    the last partial batch included), phase 2 creates the id index, phase 3
    merges one edge per statement (creating missing end nodes), phase 4 deletes
    nodes not updated within ``retention_days``. Values are escaped literals.
    ``identity='position'`` keys nodes on the positional vertex id instead of
    the vertex key.
    """
    spark = graph.vertices.sparkSession
    if identity == "key":
        node_id, src_id, dst_id = F.col("key"), F.col("src_key"), F.col("dst_key")
    elif identity == "position":
        node_id = F.col("id").cast("string")
        src_id, dst_id = F.col("src").cast("string"), F.col("dst").cast("string")
    else:
        raise ValueError("identity must be 'key' or 'position'")
    day = C.utc_day_text(F.lit(run_ms))
    node_maps = graph.vertices.select(
        F.floor(F.col("id") / batch_size).cast("bigint").alias("batch"), "id",
        F.concat(F.lit("{id: "), cypher_text(node_id), F.lit(", ip: "), cypher_text("ip"),
                 F.lit(", category: "), cypher_text("category"), F.lit(", lastupdatetime: "), cypher_text(day),
                 F.lit(f", timestamp: {int(run_ms)}}}")).alias("item"))
    nodes = node_maps.groupBy("batch").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("id", "item"))), lambda s: s["item"]),
                     ", ").alias("items")).select(
        F.lit(1).alias("phase_no"), F.lit("nodes").alias("phase"), "batch",
        F.concat(F.lit("UNWIND ["), F.col("items"), F.lit(
            "] AS row MERGE (n:Nodes {id: row.id}) SET n.ip = row.ip, n.category = row.category, "
            "n.lastupdatetime = row.lastupdatetime, n.timestamp = row.timestamp")).alias("statement"))
    index = spark.createDataFrame([(2, "index", 0, "CREATE INDEX IF NOT EXISTS FOR (n:Nodes) ON (n.id)")],
                                  "phase_no int, phase string, batch bigint, statement string")
    edges = numbered_edges.select(
        F.lit(3).alias("phase_no"), F.lit("edges").alias("phase"), F.col("edge_id").alias("batch"),
        F.concat(F.lit("MERGE (a:Nodes {id: "), cypher_text(src_id), F.lit("}) MERGE (b:Nodes {id: "),
                 cypher_text(dst_id), F.lit("}) MERGE (a)-[r:CONNECTS_TO]->(b) SET r.type = "),
                 cypher_text("label")).alias("statement"))
    cutoff = int(run_ms) - retention_days * C.MS_PER_DAY
    retention = spark.createDataFrame(
        [(4, "retention", 0, f"MATCH (n:Nodes) WHERE n.timestamp <= {cutoff} DETACH DELETE n")],
        "phase_no int, phase string, batch bigint, statement string")
    return nodes.unionByName(index).unionByName(edges).unionByName(retention)


# ------------------------------------------------------------------ audits

def audit_record_fields(records: DataFrame) -> DataFrame:
    """line_id and the six parsed fields joined by ',' exactly as parsed."""
    return records.select("line_id", F.concat_ws(",", *[F.col(c) for c in C.RECORD_FIELDS]).alias("fields"))


def audit_record_lines(records: DataFrame) -> DataFrame:
    """The written record audit: one wrapped line per parsed record."""
    return audit_record_fields(records).select(
        F.lit(1).alias("section"), F.col("line_id").alias("pos"),
        F.concat(F.lit(RECORD_AUDIT_PREFIX), F.col("fields"), F.lit(RECORD_AUDIT_SUFFIX)).alias("line"))


def audit_pair_lines(numbered_pairs: DataFrame) -> DataFrame:
    """pos and line: the header at pos 0, then each sorted pair at its pos + 1."""
    spark = numbered_pairs.sparkSession
    header = spark.createDataFrame([(0, C.AUDIT_HEADER)], "pos bigint, line string")
    rows = numbered_pairs.select(
        (F.col("pos") + 1).alias("pos"),
        F.concat(F.lit("row: ["), F.col("ip_s"), F.lit(","), F.col("ip_d"), F.lit("] - ip_s: "),
                 C.client_key("ip_s"), F.lit(" - ip_d: "), C.server_key("ip_d")).alias("line"))
    return header.unionByName(rows)


def audit_edge_lines(pairs: DataFrame) -> DataFrame:
    """line: the header, then the two vertex keys of every pair (order open)."""
    spark = pairs.sparkSession
    header = spark.createDataFrame([(C.AUDIT_HEADER,)], "line string")
    return header.unionByName(pairs.select(_edge_audit_line()))


def _edge_audit_line() -> F.Column:
    return F.concat(F.lit("ip_s: "), C.client_key("ip_s"), F.lit(" - ip_d: "), C.server_key("ip_d")).alias("line")


def edge_audit_document(numbered_pairs: DataFrame) -> DataFrame:
    """The edge audit as (section, pos, line) in the order of the pairs."""
    return _frame(numbered_pairs.sparkSession, 0, [C.AUDIT_HEADER]).unionByName(
        numbered_pairs.select(F.lit(1).alias("section"), "pos", _edge_audit_line()))
