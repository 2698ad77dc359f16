"""The newest agent statement about an endpoint at the time of each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmap.operators.agents import valid_agent_records
from fleetmap.session import ensure_checkpoint_dir, shuffle_partitions

_END = ("ip", "port")


def _each_end(*more: str | Column) -> Column:
    """Two rows per socket, one for each end, with its number."""
    return F.inline(F.array(*[F.struct(F.col(f"ip_{n}").alias("ip"), F.col(f"port_{n}").alias("port"), F.lit(n).alias("side"), *more) for n in (1, 2)]))


def newest_before(events: DataFrame, key: tuple[str, ...], ranges: int | None = None) -> DataFrame:
    """For every row with a null ``statement``, the last statement of the same key up to
    ``at``. ``events`` are lines and statements under the columns of ``key``, with ``at``;
    of statements made at the same time the greatest one counts.

    The events are dealt out in order of key and time, so a key with very many of them is
    spread over several ranges of time. Each range fills in what it has seen itself, and
    what came before it is one row per key and range.
    """
    spark = events.sparkSession
    ensure_checkpoint_dir(spark)
    is_line = F.col("statement").isNull()
    # Range bounds are sampled, so the ranges are written down before they are used twice.
    # Lines of one key and time may be parted anywhere, statements only in their order.
    order = [*key, "at", "_line", "statement", F.when(F.col("_line"), F.xxhash64(*events.columns))]
    dealt = (events.withColumn("_line", is_line).repartitionByRange(ranges or shuffle_partitions(spark), *order)
             .withColumn("_range", F.spark_partition_id()).checkpoint())
    last = dealt.where(~F.col("_line")).groupBy(*key, "_range").agg(F.max(F.struct("at", "statement"))["statement"].alias("_last"))
    # Only a key that goes on in a later range needs what earlier ranges knew: one row per range at most.
    spread = dealt.groupBy(*key).agg(F.min("_range").alias("_from"), F.max("_range").alias("_to")).where("_from < _to")
    earlier = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spread.select(*key, F.explode(F.sequence("_from", "_to")).alias("_range")).join(last, [*key, "_range"], "left")
               .select(*key, "_range", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    within = Window.partitionBy("_range", *key).orderBy("at", "_line", "statement")
    filled = dealt.withColumn("_seen", F.last("statement", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    return (filled.where("_line").join(carried, [*key, "_range"], "left")
            .withColumn("statement", F.coalesce("_seen", "_carried")).drop("_line", "_range", "_seen", "_carried"))


def server_side_as_of_line(lines: DataFrame, records: DataFrame, ranges: int | None = None) -> DataFrame:
    """Parsed lines oriented by the newest agent statement about either of their ends
    when the line was received: line_id, ip_s, ip_d, port, and the statement's record_id
    and observed_at. Lines without such a statement are left out.

    ``lines`` has the parsed fields with line_id and received_at. An end is an address with
    its port. It keeps the side that the statement gave it, and the line's other end takes
    the opposite one. Statements come from valid records that state their role; of equally
    new ones, that with the greatest record_id counts.
    """
    stated = valid_agent_records(records).where(F.col("local_role").isin("server", "client") & (F.col("ip_1") != F.col("ip_2")))
    serves = ((F.col("local_role") == "server") == (F.col("side") == 1)).alias("serves")
    statements = stated.select(_each_end("record_id", "observed_at", "local_role")).select(
        *_END, F.col("observed_at").alias("at"), F.struct("observed_at", "record_id", serves).alias("statement"))
    line = F.struct("line_id", "ip_1", "port_1", "ip_2", "port_2").alias("line")
    ends = lines.where("ip_1 <> ip_2").select(_each_end(line, "received_at")).select(*_END, F.col("received_at").alias("at"), "side", "line")
    known = newest_before(ends.unionByName(statements, allowMissingColumns=True), _END, ranges).where("statement is not null")
    newest = known.groupBy("line.line_id").agg(F.max(F.struct("statement.observed_at", "statement.record_id", "statement.serves", "side", "line")).alias("n"))
    first_serves = F.col("n.serves") == (F.col("n.side") == 1)
    pick = lambda yes, no: F.when(first_serves, F.col(f"n.line.{yes}")).otherwise(F.col(f"n.line.{no}"))
    return newest.select("line_id", pick("ip_2", "ip_1").alias("ip_s"), pick("ip_1", "ip_2").alias("ip_d"), pick("port_1", "port_2").alias("port"),
                         F.col("n.record_id").alias("record_id"), F.col("n.observed_at").alias("observed_at"))
