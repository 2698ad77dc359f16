"""Named queries over the dependency graph of all gathered lines: links,
labels, vertices, edges, exports and fleet-level reports. Each takes
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators import algorithms as ALG
from fleetmap.operators import analytics as AN
from fleetmap.operators import export as X
from fleetmap.operators.display import node_layout, node_styles, short_labels
from fleetmap.operators.graph import (
    Graph,
    address_edges,
    build_graph,
    edge_ids,
    graph_counts,
    tag_roles,
    triplets,
    vertex_ids,
)
from fleetmap.operators.ingest import oriented_links_input
from fleetmap.operators.links import (
    edge_conn_counts,
    edge_processes,
    endpoint_pairs,
    ports_by_process,
)
from fleetmap.operators.numbering import dense_number
from fleetmap.plans import common
from fleetmap.plans.jobs import dependency_graph_job
from fleetmap.session import new_work_dir
from fleetmap.operators.graph import build_dependency_graph
from fleetmap.plans.sql_fragments import LABELS_CTE, LINKS_CTE, NUMERIC_VERTICES_CTE, VERTICES_CTE

SERVICE_LINKS_SQL = f"WITH {LINKS_CTE} SELECT * FROM links"

ENDPOINT_PAIRS_SQL = f"""
WITH {LINKS_CTE}, pairs AS (SELECT DISTINCT ip_s, ip_d FROM links)
SELECT ip_s, ip_d, CAST(row_number() OVER (ORDER BY ip_s, ip_d) - 1 AS BIGINT) AS pos FROM pairs"""

PORTS_BY_PROCESS_SQL = f"""
WITH {LINKS_CTE}
SELECT ip_s, ip_d, process, list(port ORDER BY port) AS ports FROM links GROUP BY ip_s, ip_d, process"""

EDGE_CONN_COUNTS_SQL = f"WITH {LINKS_CTE} SELECT ip_s, ip_d, count(*) AS conn_count FROM links GROUP BY ip_s, ip_d"

EDGE_LABELS_SQL = f"WITH {LABELS_CTE} SELECT * FROM labels"

TAG_ROLES_SQL = f"""
WITH {LINKS_CTE}, pairs AS (SELECT DISTINCT ip_s, ip_d FROM links)
SELECT ip_s, ip_d, 0 AS slot, ip_s || '_s' AS key FROM pairs
UNION ALL SELECT ip_s, ip_d, 1 AS slot, ip_d || '_d' AS key FROM pairs"""

VERTEX_SET_SQL = f"""
WITH {LINKS_CTE}, pairs AS (SELECT ip_s, ip_d, row_number() OVER (ORDER BY ip_s, ip_d) - 1 AS pos
                             FROM (SELECT DISTINCT ip_s, ip_d FROM links)),
tagged AS (SELECT pos, 0 AS slot, ip_s || '_s' AS key FROM pairs UNION ALL SELECT pos, 1, ip_d || '_d' FROM pairs)
SELECT key, CAST(pos AS BIGINT) AS first_pos, slot AS first_slot FROM tagged
QUALIFY row_number() OVER (PARTITION BY key ORDER BY pos, slot) = 1"""

VERTEX_IDS_SQL = f"WITH {VERTICES_CTE} SELECT id, key, ip, category FROM vertices"

RESOLVE_EDGES_SQL = f"WITH {VERTICES_CTE} SELECT src, dst, label, conn_count FROM edges"

DEPENDENCY_GRAPH_SQL = f"WITH {VERTICES_CTE} SELECT src, src_key, dst, dst_key, label, conn_count FROM edges"

NUMERIC_DEPENDENCY_GRAPH_SQL = (
    f"WITH {NUMERIC_VERTICES_CTE} SELECT src, src_key, dst, dst_key, label, conn_count FROM edges")

GRAPH_TRIPLETS_SQL = f"WITH {VERTICES_CTE} SELECT src, src_key, dst, dst_key, label FROM edges"

EDGE_IDS_SQL = f"""
WITH {VERTICES_CTE}
SELECT src, dst, CAST(row_number() OVER (ORDER BY src, dst) AS BIGINT) AS edge_id FROM edges"""

GRAPH_COUNTS_SQL = f"""
WITH {VERTICES_CTE}
SELECT (SELECT count(*) FROM vertices) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges,
       (SELECT count(*) FROM vertices) = 0 OR (SELECT count(*) FROM edges) = 0 AS is_empty"""

EXPORT_TRIPLETS_SQL = f"""
WITH {VERTICES_CTE}
SELECT src, dst, '((' || src || ',' || src_key || '),(' || dst || ',' || dst_key || '),' || label || ')' AS line
FROM edges"""

SHORT_LABELS_SQL = f"""
WITH {VERTICES_CTE}
SELECT src, dst, label,
       CASE WHEN length(label) > 30 THEN substring(label, 1, 30) || '...' ELSE label END AS short_label
FROM edges"""

NODE_STYLES_SQL = f"""
WITH {VERTICES_CTE}
SELECT id, ip AS label, '55.5' AS size,
       CASE WHEN category = 'TARGET' THEN 'rgb(1,179,255)' ELSE 'rgb(255,51,51)' END AS color, category, ip
FROM vertices"""

EXPORT_SIGMA_SQL = f"""
WITH {VERTICES_CTE}
SELECT 'nodes' AS section, CAST(id AS VARCHAR) AS id, ip AS label, '55.5' AS size,
       CASE WHEN category = 'TARGET' THEN 'rgb(1,179,255)' ELSE 'rgb(255,51,51)' END AS color,
       category, ip, NULL::VARCHAR AS source, NULL::VARCHAR AS target
FROM vertices
UNION ALL
SELECT 'edges', CAST(row_number() OVER (ORDER BY src, dst) AS VARCHAR),
       CASE WHEN length(label) > 30 THEN substring(label, 1, 30) || '...' ELSE label END,
       NULL, 'rgb(0,0,0)', NULL, NULL, CAST(src AS VARCHAR), CAST(dst AS VARCHAR)
FROM edges"""

EXPORT_GEXF_SQL = f"""
WITH {VERTICES_CTE}
SELECT 'node' AS kind, CAST(id AS VARCHAR) AS id, key AS label, NULL::VARCHAR AS source, NULL::VARCHAR AS target
FROM vertices
UNION ALL
SELECT 'edge', NULL, label, CAST(src AS VARCHAR), CAST(dst AS VARCHAR) FROM edges"""

AUDIT_PAIRS_SQL = f"""
WITH {LINKS_CTE}, pairs AS (SELECT ip_s, ip_d, row_number() OVER (ORDER BY ip_s, ip_d) AS pos
                             FROM (SELECT DISTINCT ip_s, ip_d FROM links))
SELECT CAST(0 AS BIGINT) AS pos, 'Starting debug ' AS line
UNION ALL
SELECT CAST(pos AS BIGINT), 'row: [' || ip_s || ',' || ip_d || '] - ip_s: ' || ip_s || '_s - ip_d: ' || ip_d || '_d'
FROM pairs"""

AUDIT_EDGES_SQL = f"""
WITH {LINKS_CTE}, pairs AS (SELECT DISTINCT ip_s, ip_d FROM links)
SELECT 'Starting debug ' AS line
UNION ALL
SELECT 'ip_s: ' || ip_s || '_s - ip_d: ' || ip_d || '_d' FROM pairs"""

TOP_SERVERS_BY_CLIENTS_SQL = f"""
WITH {LINKS_CTE}, c AS (SELECT ip_d, count(DISTINCT ip_s) AS clients FROM links GROUP BY ip_d)
SELECT CAST(row_number() OVER (ORDER BY clients DESC, ip_d) AS BIGINT) AS rank, ip_d AS server, clients
FROM c ORDER BY rank LIMIT 20"""

TOP_CLIENTS_BY_SERVERS_SQL = f"""
WITH {LINKS_CTE}, c AS (SELECT ip_s, count(DISTINCT ip_d) AS servers FROM links GROUP BY ip_s)
SELECT CAST(row_number() OVER (ORDER BY servers DESC, ip_s) AS BIGINT) AS rank, ip_s AS client, servers
FROM c ORDER BY rank LIMIT 20"""

PORT_USAGE_SUMMARY_SQL = f"""
WITH {LINKS_CTE}
SELECT port, count(DISTINCT ip_s) AS clients, count(DISTINCT ip_d) AS servers,
       count(DISTINCT process) AS processes, count(*) AS links
FROM links GROUP BY port"""

SERVICE_CATALOG_SQL = f"""
WITH {LINKS_CTE}
SELECT ip_d AS server, port, list(DISTINCT process ORDER BY process) AS processes,
       count(DISTINCT ip_s) AS clients
FROM links GROUP BY ip_d, port"""

MUTUAL_DEPENDENCIES_SQL = f"""
WITH {LABELS_CTE}
SELECT x.ip_s AS a, x.ip_d AS b, x.label AS ab_label, y.label AS ba_label
FROM labels x JOIN labels y ON x.ip_s = y.ip_d AND x.ip_d = y.ip_s
WHERE x.ip_s < x.ip_d"""

SUBNET_DEPENDENCIES_SQL = f"""
WITH {LINKS_CTE},
nets AS (
  SELECT ip_s, ip_d,
         CASE WHEN regexp_full_match(ip_s, '{C._IPV4}')
              THEN concat_ws('.', CAST(split_part(ip_s, '.', 1) AS INTEGER), CAST(split_part(ip_s, '.', 2) AS INTEGER),
                             CAST(split_part(ip_s, '.', 3) AS INTEGER), '0/24') ELSE 'other' END AS src_net,
         CASE WHEN regexp_full_match(ip_d, '{C._IPV4}')
              THEN concat_ws('.', CAST(split_part(ip_d, '.', 1) AS INTEGER), CAST(split_part(ip_d, '.', 2) AS INTEGER),
                             CAST(split_part(ip_d, '.', 3) AS INTEGER), '0/24') ELSE 'other' END AS dst_net
  FROM links
)
SELECT src_net, dst_net, count(DISTINCT (ip_s, ip_d)) AS pairs, count(*) AS links FROM nets GROUP BY ALL"""

INVALID_ADDRESSES_SQL = f"""
WITH {LINKS_CTE},
roles AS (SELECT ip_s AS address, 1 AS c, 0 AS s FROM links UNION ALL SELECT ip_d, 0, 1 FROM links)
SELECT address, CAST(sum(c) AS BIGINT) AS as_client, CAST(sum(s) AS BIGINT) AS as_server FROM roles
WHERE NOT regexp_full_match(address, '{C._IPV4}') AND NOT regexp_full_match(address, '{C._ipv6_pattern()}')
GROUP BY address"""


# -------------------------------------------------------- links and labels

def service_links_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (client, server, port, process) over all lines."""
    return common.links(spark, tables_dir)


def numbered_pairs(links: DataFrame) -> DataFrame:
    """Distinct pairs with pos, their 0-based rank in (ip_s, ip_d) text order."""
    return dense_number(endpoint_pairs(links), ["ip_s", "ip_d"], name="pos")


def endpoint_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client and server pairs with their position in text order."""
    return numbered_pairs(common.links(spark, tables_dir)).select("ip_s", "ip_d", "pos")


def ports_by_process_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (client, server, process): its service ports, sorted as text."""
    return ports_by_process(common.links(spark, tables_dir))


def edge_processes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: processes with their ports, and the connection count."""
    return edge_processes(common.links(spark, tables_dir))


def edge_conn_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair: distinct (port, process) combinations."""
    return edge_conn_counts(common.links(spark, tables_dir))


def edge_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: which servers each client depends on, through
    which processes and ports, as one label per pair."""
    return common.labels(spark, tables_dir)


def tag_roles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two role-tagged vertex keys of every pair."""
    return tag_roles(endpoint_pairs(common.links(spark, tables_dir)))


def vertex_set_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys with the (pos, slot) where each first appears."""
    tagged = tag_roles(numbered_pairs(common.links(spark, tables_dir)).select("ip_s", "ip_d", "pos"), by=("pos",))
    first = tagged.groupBy("key").agg(F.min(F.struct("pos", "slot")).alias("f"))
    return first.select("key", F.col("f.pos").alias("first_pos"), F.col("f.slot").alias("first_slot"))


def vertex_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices numbered 0..n-1 in first-seen order, with address and role."""
    return vertex_ids(endpoint_pairs(common.links(spark, tables_dir)))


def resolve_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges with vertex ids in place of addresses."""
    return common.graph(spark, tables_dir).edges.select("src", "dst", "label", "conn_count")


def edge_ids_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges numbered 1..n in (src, dst) order."""
    return edge_ids(common.graph(spark, tables_dir).edges.select("src", "dst"))


def graph_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex and edge counts and whether the graph is empty."""
    return graph_counts(common.graph(spark, tables_dir))


def graph_triplets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edge with ids and keys of both ends and its full label."""
    return triplets(common.graph(spark, tables_dir))


def dependency_graph_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job over all lines: writes triplets, Sigma and GEXF files
    into a new work folder and returns the edges."""
    out = new_work_dir(spark, "dependency-graph")
    result = dependency_graph_job(spark, common.lines(spark, tables_dir), out)
    return result.graph.edges.select("src", "src_key", "dst", "dst_key", "label", "conn_count")


def numeric_dependency_graph_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job with ports compared as numbers: a client of port 80 from
    port 61376 is the client, whatever the text order says. Writes the same
    files as the text-order job into a new work folder and returns the edges,
    so the two maps can be compared before switching rules."""
    out = new_work_dir(spark, "dependency-graph-numeric")
    result = dependency_graph_job(spark, common.lines(spark, tables_dir), out, port_order="numeric")
    return result.graph.edges.select("src", "src_key", "dst", "dst_key", "label", "conn_count")


# ----------------------------------------------------------------- exports

def export_triplets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triplet text of the graph: writes it and returns (src, dst, line)."""
    g = common.graph(spark, tables_dir)
    X.write_triplets(g, new_work_dir(spark, "triplets"))
    return X.triplet_lines(g)


def export_sigma_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sigma JSON document: writes it and returns its elements."""
    g = common.graph(spark, tables_dir)
    numbered = edge_ids(g.edges)
    g = Graph(g.vertices, numbered)
    X.write_lines(X.sigma_document(g, numbered), new_work_dir(spark, "sigma"))
    return X.sigma_elements(g, numbered)


def export_gexf_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GEXF document: writes it and returns its node and edge elements."""
    g = common.graph(spark, tables_dir)
    numbered = edge_ids(g.edges)
    g = Graph(g.vertices, numbered)
    X.write_lines(X.gexf_document(g, numbered), new_work_dir(spark, "gexf"))
    return X.gexf_elements(g)


def export_cypher_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load script for the first complete run's graph."""
    first = common.first_run(spark, tables_dir)
    run_id, run_ms = first if first else (None, 0)
    g = build_dependency_graph(common.run_lines(spark, tables_dir, run_id))
    return X.cypher_script(g, edge_ids(g.edges), run_ms)


def short_labels_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full and display labels of every edge."""
    return short_labels(common.graph(spark, tables_dir).edges)


def node_styles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, size and colour of every vertex."""
    return node_styles(common.graph(spark, tables_dir).vertices)


def node_layout_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible initial layout of every vertex (seed 0)."""
    return node_layout(common.graph(spark, tables_dir).vertices, seed=0)


def audit_pairs_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair audit: header, then every sorted pair with its two keys."""
    return X.audit_pair_lines(numbered_pairs(common.links(spark, tables_dir)))


def audit_edges_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge audit: header, then the two keys of every edge."""
    return X.audit_edge_lines(endpoint_pairs(common.links(spark, tables_dir)))


def sample_graph_preview_query(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                               seed: int = 0) -> DataFrame:
    """Each edge kept independently with probability ``fraction``. The draw is
    a hash of seed and edge keys, so it does not depend on partitioning."""
    edges = common.graph(spark, tables_dir).edges
    kept = edges.where(C.unit_hash(F.lit(seed), "src_key", "dst_key") < F.lit(fraction))
    return kept.select("src", "src_key", "dst", "dst_key", "label")


def build_graph_default_vertices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored nodes as vertices plus a placeholder for every edge end without one."""
    st = common.store(spark, tables_dir)
    vertices = st.nodes.select("id", F.col("id").alias("key"), "ip", "category")
    return build_graph(vertices, st.edges.select("src", "dst")).vertices


# ----------------------------------------------------------- fleet reports

def top_servers_by_clients_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 servers with the most distinct clients."""
    return AN.top_by_distinct(common.links(spark, tables_dir), "ip_d", "ip_s", 20, "server", "clients")


def top_clients_by_servers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 clients using the most distinct servers."""
    return AN.top_by_distinct(common.links(spark, tables_dir), "ip_s", "ip_d", 20, "client", "servers")


def approx_distinct_clients_per_server_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients of every server, from sketches."""
    return AN.approx_distinct_clients_per_server(oriented_links_input(common.lines(spark, tables_dir)))


def port_usage_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients, servers, processes and links per service port."""
    return AN.port_usage_summary(common.links(spark, tables_dir))


def service_catalog_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every server offers: ports, processes on them, clients."""
    return AN.service_catalog(common.links(spark, tables_dir))


def mutual_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address pairs depending on each other both ways."""
    return AN.mutual_dependencies(common.labels(spark, tables_dir))


def subnet_dependencies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dependencies rolled up to /24 networks."""
    return AN.subnet_dependencies(common.links(spark, tables_dir))


def invalid_addresses_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph addresses that are neither IPv4 nor IPv6."""
    return AN.invalid_addresses(common.links(spark, tables_dir))


def blast_radius_query(spark: SparkSession, tables_dir: str, target: str = "10.250.0.11") -> DataFrame:
    """Every address that depends on ``target`` directly or transitively, with hops."""
    return ALG.reverse_reach(address_edges(common.links(spark, tables_dir)), target)


def dependency_components_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Islands of addresses connected by any dependency."""
    return ALG.connected_components(address_edges(common.links(spark, tables_dir)))


def server_criticality_rank_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every address over the dependency graph."""
    return ALG.pagerank(address_edges(common.links(spark, tables_dir)))


def dependency_tiers_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tier of every address from front ends down to back ends."""
    return ALG.dependency_tiers(address_edges(common.links(spark, tables_dir)))

