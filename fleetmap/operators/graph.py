"""The dependency graph: role-tagged vertices with dense ids, and labelled edges.

The graph is bipartite by role: an address seen as a client is the vertex
'<ip>_s' (SOURCE) and as a server '<ip>_d' (TARGET). Every edge runs from a
client key to a server key, at most one per ordered address pair. Vertex ids
number the keys 0..n-1 in the order they first appear when walking the pairs
sorted as text by (ip_s, ip_d), client key before server key.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.ingest import oriented_links_input
from fleetmap.operators.links import edge_labels, service_links
from fleetmap.operators.numbering import dense_number


class Graph(NamedTuple):
    """vertices: id, key, ip, category. edges: src, src_key, dst, dst_key, label,
    conn_count, ip_s, ip_d. Both may carry leading group columns."""
    vertices: DataFrame
    edges: DataFrame


def tag_roles(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per pair: slot 0 with the client key, slot 1 with the server key."""
    return pairs.select(*by, "ip_s", "ip_d",
                        F.posexplode(F.array(C.client_key("ip_s"), C.server_key("ip_d"))).alias("slot", "key"))


def vertex_first_seen(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per distinct key: the smallest (ip_s, ip_d, slot) carrying it, which is
    its first place in the sorted pair list. The key set is the union of all
    client and all server keys."""
    return (tag_roles(pairs, by).groupBy(*by, "key")
            .agg(F.min(F.struct("ip_s", "ip_d", "slot")).alias("first")))


def decode_vertices(vertices: DataFrame) -> DataFrame:
    """Address and role from each key: the key minus its suffix, and TARGET
    for '_d', SOURCE otherwise. Addresses with '_' or '-' stay whole."""
    return vertices.withColumn("ip", C.key_ip("key")).withColumn("category", C.key_category("key"))


def vertex_ids(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Dense ids from 0 in first-seen order, one counter for both roles."""
    first = vertex_first_seen(pairs, by).select(
        *by, "key", F.col("first.ip_s").alias("_ip_s"), F.col("first.ip_d").alias("_ip_d"),
        F.col("first.slot").alias("_slot"))
    numbered = dense_number(first, ["_ip_s", "_ip_d", "_slot"], by=by)
    return decode_vertices(numbered.select(*by, "id", "key"))


def resolve_edges(labels: DataFrame, vertices: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Replace both addresses of each labelled pair with vertex ids; a pair
    whose key has no vertex is dropped."""
    src = vertices.select(*by, F.col("key").alias("src_key"), F.col("id").alias("src"))
    dst = vertices.select(*by, F.col("key").alias("dst_key"), F.col("id").alias("dst"))
    keyed = labels.withColumn("src_key", C.client_key("ip_s")).withColumn("dst_key", C.server_key("ip_d"))
    return (keyed.join(src, [*by, "src_key"]).join(dst, [*by, "dst_key"])
            .select(*by, "src", "src_key", "dst", "dst_key", "label", "conn_count", "ip_s", "ip_d"))


def graph_from_labels(labels: DataFrame, by: tuple[str, ...] = ()) -> Graph:
    """Vertices and edges from per-pair labels (one row per pair)."""
    vertices = vertex_ids(labels.select(*by, "ip_s", "ip_d"), by)
    return Graph(vertices, resolve_edges(labels, vertices, by))


def pair_labels(lines: DataFrame, port_order: str = "lexical", by: tuple[str, ...] = ()) -> DataFrame:
    """Per pair (and group): label and connection count, straight from raw lines."""
    return edge_labels(service_links(oriented_links_input(lines, port_order, keep=by), by), by)


def build_dependency_graph(lines: DataFrame, port_order: str = "lexical", by: tuple[str, ...] = ()) -> Graph:
    """The whole log-to-graph job. The per-pair labels are checkpointed, so the
    input is scanned once and both vertices and edges read the small result."""
    labels = pair_labels(lines, port_order, by).checkpoint(eager=True)
    return graph_from_labels(labels, by)


def edge_ids(edges: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Dense edge numbers from 1 in (src, dst) order."""
    return dense_number(edges, ["src", "dst"], by=by, start=1, name="edge_id")


def graph_counts(graph: Graph) -> DataFrame:
    """One row: n_vertices, n_edges and is_empty (either is 0), in one aggregation."""
    kinds = (graph.vertices.select(F.lit(True).alias("is_vertex"))
             .unionByName(graph.edges.select(F.lit(False).alias("is_vertex"))))
    counts = kinds.agg(F.count_if(F.col("is_vertex")).alias("n_vertices"),
                       F.count_if(~F.col("is_vertex")).alias("n_edges"))
    return counts.select(F.col("n_vertices").cast("bigint"), F.col("n_edges").cast("bigint"),
                         ((F.col("n_vertices") == 0) | (F.col("n_edges") == 0)).alias("is_empty"))


def sorted_vertices(vertices: DataFrame) -> DataFrame:
    """The distinct vertices (id, key) of many runs' graphs, in the order in which they
    are stored: pos from 0 by id and then key, and the number of runs that give each.
    ``vertices`` has a run_id column."""
    rows = vertices.groupBy("id", "key").agg(F.count_distinct("run_id").alias("runs"))
    return dense_number(rows, ["id", "key"], name="pos").select("pos", "id", "key", "runs")


def build_graph(vertices: DataFrame, edges: DataFrame, default: str = "none") -> Graph:
    """Assemble a graph, adding a placeholder vertex (key ``default``, no ip or
    category) for every edge end that has no vertex. Ids may be of any type."""
    ends = (edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
            .distinct())
    missing = ends.join(vertices.select("id"), "id", "left_anti")
    placeholders = missing.select("id", F.lit(default).alias("key"),
                                  F.lit(None).cast("string").alias("ip"),
                                  F.lit(None).cast("string").alias("category"))
    return Graph(vertices.select("id", "key", "ip", "category").unionByName(placeholders), edges)


def triplets(graph: Graph) -> DataFrame:
    """Each edge with the keys of both ends: src, src_key, dst, dst_key, label."""
    return graph.edges.select("src", "src_key", "dst", "dst_key", "label")


def address_edges(links: DataFrame) -> DataFrame:
    """The address graph of the links: one row per distinct (a, b) with a
    depending on b, client and server roles of one address merged."""
    return links.select(F.col("ip_s").alias("a"), F.col("ip_d").alias("b")).distinct()
