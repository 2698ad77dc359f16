"""Fleet reports over links, parsed lines and collector metadata.

All of these are aggregations with map-side partial aggregation; distinct
counts that share a grouping key are expanded by Spark into one extra
aggregation level, never collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.ingest import one_row_per_line, oriented_with_side, parse_lines


def top_by_distinct(links: DataFrame, group: str, counted: str, k: int = 20,
                    group_name: str = "server", count_name: str = "clients") -> DataFrame:
    """The k values of ``group`` with the most distinct ``counted``, ties by
    text; rank from 1. The top-k is taken per partition and merged, so there
    is no global sort of all groups."""
    counts = (links.select(group, counted).distinct().groupBy(group)
              .agg(F.count(F.lit(1)).alias(count_name)))
    top = counts.orderBy(F.col(count_name).desc(), F.col(group).asc()).limit(k)
    order = Window.orderBy(F.col(count_name).desc(), F.col(group).asc())
    return top.select(F.row_number().over(order).cast("bigint").alias("rank"),
                      F.col(group).alias(group_name), F.col(count_name).cast("bigint"))


def port_usage_summary(links: DataFrame) -> DataFrame:
    """Per service port: distinct clients, servers, processes, and links."""
    return links.groupBy("port").agg(
        F.count_distinct("ip_s").alias("clients"), F.count_distinct("ip_d").alias("servers"),
        F.count_distinct("process").alias("processes"), F.count(F.lit(1)).alias("links"))


def service_catalog(links: DataFrame) -> DataFrame:
    """Per (server, port): the processes seen on it (sorted) and distinct clients."""
    return links.groupBy(F.col("ip_d").alias("server"), "port").agg(
        F.sort_array(F.collect_set("process")).alias("processes"),
        F.count_distinct("ip_s").alias("clients"))


def mutual_dependencies(labels: DataFrame) -> DataFrame:
    """Unordered pairs {a, b}, a < b, depending on each other both ways, with both labels."""
    ab = labels.select(F.col("ip_s").alias("a"), F.col("ip_d").alias("b"), F.col("label").alias("ab_label"))
    ba = labels.select(F.col("ip_d").alias("a"), F.col("ip_s").alias("b"), F.col("label").alias("ba_label"))
    return ab.where(F.col("a") < F.col("b")).join(ba, ["a", "b"]).select("a", "b", "ab_label", "ba_label")


def subnet_dependencies(links: DataFrame) -> DataFrame:
    """Links rolled up to /24 networks: distinct pairs and links per (src_net, dst_net)."""
    nets = links.select(C.ipv4_network_24("ip_s").alias("src_net"), C.ipv4_network_24("ip_d").alias("dst_net"),
                        "ip_s", "ip_d")
    return nets.groupBy("src_net", "dst_net").agg(
        F.count_distinct("ip_s", "ip_d").alias("pairs"), F.count(F.lit(1)).alias("links"))


def invalid_addresses(links: DataFrame) -> DataFrame:
    """Addresses that are neither valid IPv4 nor IPv6, with their link counts
    as client and as server. Validity is checked once per distinct address."""
    roles = (links.select(F.col("ip_s").alias("address"), F.lit(1).alias("c"), F.lit(0).alias("s"))
             .unionByName(links.select(F.col("ip_d").alias("address"), F.lit(0).alias("c"), F.lit(1).alias("s"))))
    per_address = roles.groupBy("address").agg(F.sum("c").cast("bigint").alias("as_client"),
                                               F.sum("s").cast("bigint").alias("as_server"))
    return per_address.where(~C.is_ipv4("address") & ~C.is_ipv6("address"))


def process_inventory(lines: DataFrame, port_order: str = "lexical") -> DataFrame:
    """Per (hostname, process, side): distinct sockets (line_ids) and distinct
    peers (the address on the other side of the reporting host)."""
    parsed = parse_lines(lines, keep=("line_id",))
    sided = oriented_with_side(parsed.withColumnRenamed("ip_2", "peer").withColumn("ip_2", F.col("peer")),
                               port_order, keep=("line_id", "peer"))
    kept = sided.where(F.col("ip_s") != F.col("ip_d"))
    return kept.groupBy("hostname", "process", "side").agg(
        F.count_distinct("line_id").alias("sockets"), F.count_distinct("peer").alias("peers"))


def host_addresses(records: DataFrame) -> DataFrame:
    """Per short host name (lower case, cut at the first '.') and ip_1: parsed lines."""
    return records.groupBy(C.short_host_name("hostname").alias("host_name"), F.col("ip_1").alias("ip")).agg(
        F.count_distinct("line_id").alias("lines"))


def host_name_mismatch(lines: DataFrame) -> DataFrame:
    """Parsed lines whose hostname differs from the collector's agent name,
    ignoring case and domain suffix."""
    # Copies of a line are identical, so only the mismatching lines reach the
    # shuffle that drops copies.
    parsed = parse_lines(lines.select("line_id", "run_id", "host", "value").where(F.col("host").isNotNull()),
                         keep=("line_id", "run_id", "host"))
    return one_row_per_line(parsed.where(C.short_host_name("host") != C.short_host_name("hostname")).select(
        "line_id", "run_id", "host", "hostname"))


def late_lines(lines: DataFrame, collect_runs: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Lines received more than ``max_delay_hours`` after their run started."""
    runs = collect_runs.select("run_id", "started_at")
    joined = lines.select("line_id", "run_id", "host", "received_at").join(runs, "run_id")
    late = joined.where(F.col("received_at") > F.col("started_at") + F.expr(f"INTERVAL {int(max_delay_hours)} HOURS"))
    # Copies are identical, so they are dropped after the filter, among late lines only.
    return one_row_per_line(late.select("line_id", "run_id", "host", "received_at",
                                        C.whole_seconds_between("received_at", "started_at").alias("delay_s")))


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Per run: line_ids delivered more than once, and the extra rows."""
    copies = lines.groupBy("run_id", "line_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return copies.groupBy("run_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum(F.col("n") - 1).cast("bigint").alias("extra_rows"))


def repeated_sockets(records: DataFrame) -> DataFrame:
    """Sockets (run, hostname and the five other fields) reported by more than one line_id."""
    keys = ["run_id", *C.RECORD_FIELDS]
    return (records.groupBy(*keys).agg(F.count_distinct("line_id").alias("copies"))
            .where(F.col("copies") > 1))


def orientation_disagreements(records: DataFrame) -> DataFrame:
    """Parsed lines whose (ip_s, ip_d, port) differ between the text and the
    numeric comparison of ports."""
    lex = C.swap_condition("port_1", "port_2", "lexical")
    num = C.swap_condition("port_1", "port_2", "numeric")
    both = records.select("line_id", "run_id", "process",
                          *[c.alias("lex_" + n) for c, n in zip(C.oriented_columns(lex), ("ip_s", "ip_d", "port"))],
                          *[c.alias("num_" + n) for c, n in zip(C.oriented_columns(num), ("ip_s", "ip_d", "port"))])
    differs = ((F.col("lex_ip_s") != F.col("num_ip_s")) | (F.col("lex_ip_d") != F.col("num_ip_d"))
               | (F.col("lex_port") != F.col("num_port")))
    return both.where(differs)


def approx_distinct_clients_per_server(connections: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct clients per server with HyperLogLog sketches that merge
    map-side, so no per-server client set is ever shuffled or held. A sketch stays
    small while a server has few clients; 2 ** ``log_size`` cells err by about 1%."""
    return connections.groupBy(F.col("ip_d").alias("server")).agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("ip_s", F.lit(log_size))), F.lit(1)).cast("bigint").alias("clients_est"))


def heavy_processes(records: DataFrame, k: int = 10) -> DataFrame:
    """Processes holding more than 1/k of all parsed lines, heaviest first (at
    most k). Counts are exact: per-process counts combine map-side, so even a
    process on a third of all lines costs one small partial row per task."""
    one_per_line = records.select("line_id", "process")
    counts = one_per_line.groupBy("process").agg(F.count(F.lit(1)).alias("lines_est"))
    total = counts.agg(F.sum("lines_est").alias("n")).first()["n"] or 0
    return (counts.where(F.col("lines_est") * F.lit(k) > F.lit(total))
            .orderBy(F.col("lines_est").desc(), F.col("process")).limit(k))
