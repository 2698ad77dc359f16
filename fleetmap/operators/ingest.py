"""From raw lines to oriented connections.

lines -> (drop malformed) -> records -> (orient) -> connections -> (drop self-loops)

Parsing, orientation and filtering are narrow projections: they fuse into one
code-generated stage with the scan, and only the columns a later step reads
are ever taken from the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.functions import columns as C
from fleetmap.sources.tables import append_new_rows

LINE_COLUMNS = ("line_id", "run_id", "host", "line_no", "received_at", "value")
RECORD_COLUMNS = ("line_id", "run_id") + C.RECORD_FIELDS
CONNECTION_COLUMNS = ("line_id", "run_id", "hostname", "ip_s", "ip_d", "port", "process")


def drop_malformed(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep the lines that hold a match of the line pattern; null lines never do."""
    return lines.where(C.line_matches(value))


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = (), value: str = "value") -> DataFrame:
    """Parse matching lines into the six record fields, silently dropping the rest.

    ``keep`` names input columns carried through (for example line_id, run_id).
    Lines are not de-duplicated here: aggregates that only need distinct links
    collapse copies for free, so only line-level outputs pay for that shuffle.
    """
    # The parsed array comes out of a generator, so later filters and
    # projections read its elements instead of re-running the regex.
    parts = drop_malformed(lines.select(*keep, value), value).select(
        *[F.col(c) for c in keep], F.explode(F.array(C.line_parts(value))).alias("_parts"))
    return parts.select(*[F.col(c) for c in keep],
                        *[F.col("_parts").getItem(i).alias(name) for i, name in enumerate(C.RECORD_FIELDS)])


def one_row_per_line(lines: DataFrame) -> DataFrame:
    """Redelivered copies repeat a line_id and equal the original in every column."""
    return lines.dropDuplicates(["line_id"])


def parse_records(lines: DataFrame) -> DataFrame:
    """One row per parsed line_id: line_id, run_id and the six fields. Copies are
    dropped after parsing, so a query that needs few fields never shuffles the text."""
    return one_row_per_line(parse_lines(lines, keep=("line_id", "run_id")))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: one row per line_id whose value the line pattern rejects.

    With ``parse_records`` it partitions the distinct line_ids exactly.
    Copies of a line are identical, so the test runs before copies are dropped
    and only rejected lines are shuffled.
    """
    rejected = lines.where(~C.line_matches("value")).select("line_id", "run_id", "host", "line_no", "value")
    return one_row_per_line(rejected)


def write_quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Append the rejected lines that the quarantine table doesn't hold yet and
    return the table; a run may be delivered in parts or again."""
    return append_new_rows(malformed_lines(lines), path, "line_id")


def orient_connections(records: DataFrame, port_order: str = "lexical",
                       keep: tuple[str, ...] = ("line_id", "run_id")) -> DataFrame:
    """Decide the client (ip_s) and server (ip_d) of each record by its ports.

    The side with the smaller port is the server and that port the service
    port; the other port is dropped. ``port_order`` picks the comparison (see
    ``swap_condition``). Self-loops are kept; see ``drop_self_loops``.
    """
    swap = C.swap_condition("port_1", "port_2", port_order)
    return records.select(*[F.col(c) for c in keep], "hostname", *C.oriented_columns(swap), "process")


def oriented_with_side(records: DataFrame, port_order: str = "lexical",
                       keep: tuple[str, ...] = ("line_id", "run_id")) -> DataFrame:
    """As ``orient_connections``, plus ``side``: 'server' when the reporter was
    taken as the server (the ports swapped), else 'client'."""
    swap = C.swap_condition("port_1", "port_2", port_order)
    return records.select(*[F.col(c) for c in keep], "hostname", *C.oriented_columns(swap), "process",
                          F.when(swap, F.lit("server")).otherwise(F.lit("client")).alias("side"))


def drop_self_loops(connections: DataFrame) -> DataFrame:
    """Remove sockets whose two addresses are the same text (byte-exact)."""
    return connections.where(F.col("ip_s") != F.col("ip_d"))


def drop_empty_endpoints(df: DataFrame, first: str = "ip_s", second: str = "ip_d") -> DataFrame:
    """Remove rows with a null or zero-length address on either side.

    A value of spaces only counts as present: this is a caller-supplied table
    guard, not a cleaning step.
    """
    return df.where((F.char_length(first) > 0) & (F.char_length(second) > 0))


def connections_view(connections: DataFrame, name: str = "connections") -> DataFrame:
    """Expose the oriented connections to SQL under ``name``."""
    connections.createOrReplaceTempView(name)
    return connections


def oriented_links_input(lines: DataFrame, port_order: str = "lexical",
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines -> parsed -> oriented -> self-loops dropped, without line-level de-duplication.

    The common head of every graph job: only ``value`` and ``keep`` are read.
    """
    parsed = parse_lines(lines, keep=keep)
    return drop_self_loops(orient_connections(parsed, port_order, keep=keep))
