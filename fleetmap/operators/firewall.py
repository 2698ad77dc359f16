"""Firewall rules from observed connections: per service, the fewest networks that admit
every client seen and nobody else."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.operators.fleet import plain_address
from fleetmap.session import written

_LOOPBACK_NETWORK = 127


def _address_number(ip: Column) -> Column:
    """An IPv4 address as a number; null for other text."""
    parts = F.split(ip, r"\.")
    return F.when(C.is_ipv4(ip), sum((parts[i].try_cast("bigint") * 256 ** (3 - i) for i in range(4)), F.lit(0)))


def _port_number(port: str) -> Column:
    number = F.when(F.col(port).rlike(r"\A[0-9]+\z"), F.col(port).try_cast("bigint"))
    return F.when(number.between(1, 65535), number)


def _dotted(number: Column) -> Column:
    return F.concat_ws(".", *[(F.shiftright(number, 8 * i) % 256).cast("string") for i in (3, 2, 1, 0)])


def checked_sockets(records: DataFrame) -> DataFrame:
    """Parsed records with both ends as numbers (address_1, number_1, address_2, number_2)
    and ``reason``: why no rule can come from the record, or null."""
    # Out of a generator, so that the filters after it don't work the numbers out again.
    ends = [_address_number(plain_address(f"ip_{n}")).alias(f"address_{n}") for n in (1, 2)] + [_port_number(f"port_{n}").alias(f"number_{n}") for n in (1, 2)]
    first, second = F.col("address_1"), F.col("address_2")
    loopback = [F.shiftright(a, 24) == _LOOPBACK_NETWORK for a in (first, second)]
    reason = (F.when(first.isNull() | second.isNull(), "no IPv4 address").when(F.col("number_1").isNull() | F.col("number_2").isNull(), "no port number")
              .when(first == second, "same address").when(loopback[0] | loopback[1], "loopback"))
    return records.select("*", F.inline(F.array(F.struct(*ends)))).withColumn("reason", reason)


def firewall_rules(sockets: DataFrame) -> DataFrame:
    """server, port and clients (a network block) from the sockets of ``checked_sockets``
    that have no reason against them.

    Of a socket's two ends, the service is the one that is joined to more different ends;
    if equal, the one with the smaller port, and both if these are equal too. Two blocks
    that fill the next larger one become that block, size by size, as long as any do.
    """
    ends = [F.struct(F.col(f"address_{n}").alias("ip"), F.col(f"number_{n}").alias("port")) for n in (1, 2)]
    both_ways = F.inline(F.array(F.struct(ends[0].alias("end"), ends[1].alias("other")), F.struct(ends[1].alias("end"), ends[0].alias("other"))))
    joined = sockets.where("reason is null").select(both_ways).distinct().transform(written)
    uses = joined.groupBy("end").agg(F.count(F.lit(1)).alias("uses"))
    used = (joined.join(uses, "end").join(uses.select(F.col("end").alias("other"), F.col("uses").alias("other_uses")), "other")
            .where("uses > other_uses or (uses = other_uses and end.port <= other.port)"))
    blocks = used.select(F.col("end.ip").alias("ip"), F.col("end.port").alias("port"), F.col("other.ip").alias("net")).distinct()
    rules, free_bits = [], 0
    while True:
        merged = (blocks.groupBy("ip", "port", F.shiftright("net", 1).alias("wider")).agg(F.count(F.lit(1)).alias("halves"), F.min("net").alias("net"))
                  .withColumn("free_bits", F.lit(free_bits)).transform(written))
        rules.append(merged.where("halves = 1").select("ip", "port", "net", "free_bits"))
        blocks, free_bits = merged.where("halves = 2").select("ip", "port", F.col("wider").alias("net")), free_bits + 1
        if blocks.isEmpty():
            break
    size = F.pow(F.lit(2), F.col("free_bits")).cast("bigint")
    return reduce(DataFrame.unionByName, rules).select(
        _dotted(F.col("ip")).alias("server"), "port",
        F.concat(_dotted(F.col("net") * size), F.lit("/"), (32 - F.col("free_bits")).cast("string")).alias("clients"))
