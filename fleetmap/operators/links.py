"""Service links and the per-pair aggregates that make edge labels.

A link is a distinct (client, server, port, process). Everything here can be
computed per group (for example per collection run) by passing ``by``; the
group columns lead every grouping key, so all of it stays one distributed
aggregation, with map-side partial aggregation before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C

LINK_COLUMNS = ("ip_s", "ip_d", "port", "process")


def service_links(connections: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (ip_s, ip_d, port, process), per ``by`` group, from connections
    whose self-loops are already dropped. Client ports, reporting hosts, line
    numbers and redelivered copies all collapse here."""
    return connections.select(*by, *LINK_COLUMNS).distinct()


def endpoint_pairs(links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct (ip_s, ip_d) pairs."""
    return links.select(*by, "ip_s", "ip_d").distinct()


def ports_by_process(links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (pair, process): its distinct service ports, sorted as text."""
    return links.groupBy(*by, "ip_s", "ip_d", "process").agg(
        F.sort_array(F.collect_list("port")).alias("ports"))


def edge_processes(links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per pair: its processes sorted as text, each with its ports, and the
    connection count (the number of links, i.e. distinct (port, process))."""
    per_process = ports_by_process(links, by)
    return per_process.groupBy(*by, "ip_s", "ip_d").agg(
        F.sort_array(F.collect_list(F.struct("process", "ports"))).alias("processes"),
        F.sum(F.size("ports")).cast("bigint").alias("conn_count"))


def edge_conn_counts(links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per pair: the number of distinct (port, process) links, not of sockets."""
    return links.groupBy(*by, "ip_s", "ip_d").agg(F.count(F.lit(1)).alias("conn_count"))


def edge_labels(links: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per pair: the readable label 'proc(p1,p2),proc2(p3)-N' and N."""
    details = edge_processes(links, by)
    return details.select(*by, "ip_s", "ip_d", C.edge_label("processes", "conn_count").alias("label"),
                          "conn_count")
