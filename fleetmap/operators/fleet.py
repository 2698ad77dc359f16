"""Views of the whole fleet that combine sources: lines with agent records,
addresses with the machines behind them, and both ends of a socket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.links import LINK_COLUMNS, edge_labels


def plain_address(ip: str | Column) -> Column:
    """An address without the prefix of IPv4 addresses written as IPv6."""
    return F.regexp_replace(ip, "(?i)^::ffff:", "")


def with_plain_addresses(links: DataFrame) -> DataFrame:
    """Links between plain addresses, each once."""
    return links.select(plain_address("ip_s").alias("ip_s"), plain_address("ip_d").alias("ip_d"), "port", "process").distinct()


def combined_labels(line_links: DataFrame, agent_links: DataFrame) -> DataFrame:
    """Per pair found in either source: the label of its links from both, and how
    many of them each source holds."""
    links = (line_links.select(*LINK_COLUMNS, F.lit(1).alias("source")).unionByName(agent_links.select(*LINK_COLUMNS, F.lit(2).alias("source")))
             .groupBy(*LINK_COLUMNS).agg(F.bit_or("source").alias("sources")))
    counts = links.groupBy("ip_s", "ip_d").agg(F.count_if(F.col("sources") != 2).alias("line_links"),
                                               F.count_if(F.col("sources") != 1).alias("agent_links"))
    return edge_labels(links).join(counts, ["ip_s", "ip_d"])


def unreported_addresses(links: DataFrame, reporters: DataFrame) -> DataFrame:
    """Addresses in links that no row of ``reporters`` (ip_1) holds, with the number
    of their clients and servers."""
    ends = F.array(F.struct(F.col("ip_d").alias("address"), F.col("ip_s").alias("client"), F.lit(None).cast("string").alias("server")),
                   F.struct(F.col("ip_s").alias("address"), F.lit(None).cast("string").alias("client"), F.col("ip_d").alias("server")))
    seen = with_plain_addresses(links).select(F.explode(ends).alias("end")).select("end.*").distinct()
    known = reporters.select(plain_address("ip_1").alias("address")).distinct()
    return seen.join(known, "address", "left_anti").groupBy("address").agg(
        F.count("client").alias("clients"), F.count("server").alias("servers"))


def host_dependency_map(links: DataFrame, records: DataFrame) -> DataFrame:
    """Which machine depends on which: per pair of host names, the address pairs and
    the services (port and process) behind it.

    An address belongs to the host that reports it on most lines, or stands for
    itself if none does. Loopback links say nothing about other machines and are left out.
    """
    votes = records.groupBy(plain_address("ip_1").alias("ip"), C.short_host_name("hostname").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    names = votes.groupBy("ip").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("name"))
    loopback = lambda ip: F.col(ip).startswith("127.") | (F.col(ip) == "::1")
    named = (with_plain_addresses(links).where(~loopback("ip_s") & ~loopback("ip_d"))
             .join(names.select(F.col("ip").alias("ip_s"), F.col("name").alias("client")), "ip_s", "left")
             .join(names.select(F.col("ip").alias("ip_d"), F.col("name").alias("server")), "ip_d", "left")
             .withColumn("client", F.coalesce("client", "ip_s")).withColumn("server", F.coalesce("server", "ip_d")))
    return named.where(F.col("client") != F.col("server")).groupBy("client", "server").agg(
        F.count_distinct("ip_s", "ip_d").alias("address_pairs"), F.count_distinct("port", "process").alias("services"))


def process_dependencies(records: DataFrame) -> DataFrame:
    """Which client process talks to which server process, over the two reports that
    a socket gets if both of its ends report it (null for an end that doesn't).

    Ports compare as numbers; if they don't decide, the reporter counts as client.
    Repeated lines add nothing.
    """
    swap = C.swap_condition("port_1", "port_2", "numeric")
    client_port = F.when(swap, F.col("port_2")).otherwise(F.col("port_1")).alias("client_port")
    socket = ["run_id", "ip_s", "client_port", "ip_d", "port"]
    ends = records.select("run_id", *C.oriented_columns(swap), client_port, F.when(swap, F.col("process")).alias("as_server"),
                          F.when(~swap, F.col("process")).alias("as_client")).where(F.col("ip_s") != F.col("ip_d"))
    sockets = ends.groupBy(*socket).agg(F.collect_set("as_client").alias("clients"), F.collect_set("as_server").alias("servers"))
    return (sockets.withColumn("client_process", F.explode_outer("clients")).withColumn("server_process", F.explode_outer("servers"))
            .groupBy("ip_s", "ip_d", "port", "client_process", "server_process").agg(F.count(F.lit(1)).alias("sockets")))


def unused_services(agent_records: DataFrame, sockets: DataFrame) -> DataFrame:
    """Services that agents see listening and that no socket joins to another address:
    address, port, processes and last_seen. ``sockets`` has both ends of every known one.

    Services on a wildcard or loopback address can't be told apart by machine and are
    left out.
    """
    address, port, process = plain_address(F.trim("ip_1")), F.trim("port_1"), F.trim("process")
    listening = (agent_records.where(F.col("state") == "LISTEN")
                 .select(address.alias("address"), port.alias("port"), F.when(process != "", process).alias("process"), "observed_at")
                 .where("address not in ('', '0.0.0.0', '::', '*', '::1') and address not like '127.%' and port <> ''"))
    services = listening.groupBy("address", "port").agg(
        F.sort_array(F.collect_set("process")).alias("processes"), F.max("observed_at").alias("last_seen"))
    ends = [F.struct(plain_address(f"ip_{n}").alias("address"), F.col(f"port_{n}").alias("port")) for n in (1, 2)]
    used = sockets.where(plain_address("ip_1") != plain_address("ip_2")).select(F.inline(F.array(*ends))).distinct()
    return services.join(used, ["address", "port"], "left_anti")
