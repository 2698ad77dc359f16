"""Column expressions shared by the jobs. All of them are built-in Spark
functions, so they run inside whole-stage code generation on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed line pattern: six comma-joined runs of non-whitespace characters
# (hostname, ip_1, port_1, ip_2, port_2, process). Java's \S excludes exactly
# space, tab, LF, CR, vertical tab and form feed.
LINE_PATTERN = r"(\S+),(\S+),(\S+),(\S+),(\S+),(\S+)"
RECORD_FIELDS = ("hostname", "ip_1", "port_1", "ip_2", "port_2", "process")

# Display and key constants of the graph formats: role suffixes of vertex keys,
# role names, Sigma node colours and size, Sigma edge colour, label width and
# the marker appended to a shortened label, and the audit header line.
CLIENT_SUFFIX = "_s"
SERVER_SUFFIX = "_d"
SOURCE = "SOURCE"
TARGET = "TARGET"
SOURCE_COLOR = "rgb(255,51,51)"
TARGET_COLOR = "rgb(1,179,255)"
NODE_SIZE = "55.5"
EDGE_COLOR = "rgb(0,0,0)"
LABEL_WIDTH = 30
ELLIPSIS = "..."
AUDIT_HEADER = "Starting debug "

MS_PER_DAY = 86_400_000

# Whole-string integer text: optional sign and ASCII digits.
_INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

# One IPv4 number 0-255, leading zeros allowed.
_DEC_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"(?:{_DEC_OCTET}\.){{3}}{_DEC_OCTET}"


def _ipv6_pattern() -> str:
    """RFC 4291 text forms (as written in the RFC 3986 grammar), built by rule:
    eight groups, or a '::' with at most seven groups around it; the last 32 bits
    may be an IPv4 tail. No zone index and no brackets."""
    h16 = "[0-9A-Fa-f]{1,4}"
    ls32 = f"(?:{h16}:{h16}|{_IPV4})"
    alternatives = [f"(?:{h16}:){{6}}{ls32}", f"::(?:{h16}:){{5}}{ls32}"]
    tails = [f"(?:{h16}:){{{n}}}{ls32}" for n in (4, 3, 2)] + [f"{h16}:{ls32}", ls32, h16, ""]
    for most, tail in enumerate(tails):
        alternatives.append(f"(?:(?:{h16}:){{0,{most}}}{h16})?::{tail}")
    return "(?:" + "|".join(alternatives) + ")"


IPV4_PATTERN = rf"\A{_IPV4}\z"
IPV6_PATTERN = rf"\A{_ipv6_pattern()}\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- parsing

# The line pattern backtracks heavily (its runs may hold commas, so a search
# tries many ways to place the five commas). Two shortcuts give the same
# answers for far less work:
#
# * A plain line, one whitespace-free token with exactly five commas and six
#   non-empty fields, has exactly one match: its comma-separated fields. Almost
#   every collected line is plain, and a split on a single character runs no
#   regex at all.
# * Match test: a whitespace-free token holds a match exactly when taking, five
#   times, one character and then the next comma leaves one more character
#   before the token ends. Picking the earliest comma each time only leaves more
#   room for the next, so this finds a match whenever any placement exists.
_MATCH_TEST = r"\S[^\s,]*+," * 5 + r"\S"

# The whole line around the leftmost match: a lazy prefix finds the first
# position where the pattern matches, exactly as a regex search does.
_WHOLE_LINE = r"(?s)^.*?" + LINE_PATTERN + r".*$"


def _comma_fields(value: str | Column) -> Column:
    return F.split(col(value), ",", -1)


def _plain_line(value: str | Column) -> Column:
    fields = _comma_fields(value)
    return (F.size(fields) == 6) & ~F.array_contains(fields, "") & ~col(value).rlike(r"\s")


def line_matches(value: str | Column = "value") -> Column:
    """True when the line holds a match of the line pattern; null lines give false."""
    return F.coalesce(_plain_line(value) | col(value).rlike(_MATCH_TEST), F.lit(False))


def line_parts(value: str | Column = "value") -> Column:
    """The six fields of the leftmost match as an array.

    Plain lines are split on their commas. Any other line is rewritten by one
    regex pass to its six groups joined by a space (which no field can hold)
    and split on that. Only meaningful on matching lines.
    """
    rewritten = F.split(F.regexp_replace(col(value), _WHOLE_LINE, "$1 $2 $3 $4 $5 $6"), " ")
    return F.when(_plain_line(value), _comma_fields(value)).otherwise(rewritten)


def line_fields(value: str | Column = "value") -> list[Column]:
    """The six fields of the leftmost match, named as in ``RECORD_FIELDS``."""
    parts = line_parts(value)
    return [parts.getItem(i).alias(name) for i, name in enumerate(RECORD_FIELDS)]


# ------------------------------------------------------------ orientation

def integer_port(port: str | Column) -> Column:
    """A port as a 32-bit integer when its text is an optional sign and ASCII
    digits that fit; null otherwise ('http', '*', overflow)."""
    p = col(port)
    return F.when(p.rlike(_INTEGER_TEXT), p.try_cast("int"))


def swap_condition(port_1: str | Column = "port_1", port_2: str | Column = "port_2",
                   port_order: str = "lexical") -> Column:
    """True when the reporting side (1) owns the service port and is the server.

    ``lexical`` compares the port texts by code point, so '61376' < '80';
    ``numeric`` compares them as integers and never swaps when either is not one.
    Equal ports never swap.
    """
    if port_order == "lexical":
        return F.coalesce(col(port_1) < col(port_2), F.lit(False))
    if port_order == "numeric":
        return F.coalesce(integer_port(port_1) < integer_port(port_2), F.lit(False))
    raise ValueError(f"port_order must be 'lexical' or 'numeric', not {port_order!r}")


def oriented_columns(swap: Column) -> list[Column]:
    """Client address, server address and service port for a swap decision."""
    return [
        F.when(swap, F.col("ip_2")).otherwise(F.col("ip_1")).alias("ip_s"),
        F.when(swap, F.col("ip_1")).otherwise(F.col("ip_2")).alias("ip_d"),
        F.when(swap, F.col("port_1")).otherwise(F.col("port_2")).alias("port"),
    ]


# ---------------------------------------------------------------- vertices

def client_key(ip: str | Column = "ip_s") -> Column:
    return F.concat(col(ip), F.lit(CLIENT_SUFFIX))


def server_key(ip: str | Column = "ip_d") -> Column:
    return F.concat(col(ip), F.lit(SERVER_SUFFIX))


def key_ip(key: str | Column = "key") -> Column:
    """The address of a vertex key: the key without its two-character role suffix."""
    k = col(key)
    return F.substr(k, F.lit(1), F.char_length(k) - 2)


def key_category(key: str | Column = "key") -> Column:
    """TARGET for a server key (ending in '_d'), SOURCE for anything else."""
    return F.when(col(key).endswith(SERVER_SUFFIX), F.lit(TARGET)).otherwise(F.lit(SOURCE))


# ------------------------------------------------------------------ labels

def process_ports_text(processes: str | Column = "processes") -> Column:
    """'proc(p1,p2),proc2(p3)' from a sorted array of (process, ports) structs."""
    return F.array_join(
        F.transform(col(processes),
                    lambda p: F.concat(p["process"], F.lit("("), F.array_join(p["ports"], ","), F.lit(")"))),
        ",")


def edge_label(processes: str | Column = "processes", conn_count: str | Column = "conn_count") -> Column:
    """The full edge label, e.g. 'System(445),ssh(22)-2'."""
    return F.concat(process_ports_text(processes), F.lit("-"), col(conn_count).cast("string"))


def short_label(label: str | Column = "label", width: int = LABEL_WIDTH) -> Column:
    """A label over ``width`` code points becomes its first ``width`` plus '...'."""
    lab = col(label)
    return F.when(F.char_length(lab) > width,
                  F.concat(F.substring(lab, 1, width), F.lit(ELLIPSIS))).otherwise(lab)


def node_color(category: str | Column = "category") -> Column:
    return F.when(col(category) == TARGET, F.lit(TARGET_COLOR)).otherwise(F.lit(SOURCE_COLOR))


def layout_coordinate(key: str | Column, seed: int, axis: str) -> Column:
    """A number in [3, 4) from the key, the seed and the axis name only, so it
    is the same on any partitioning and in every run."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(axis), col(key)))
    return F.lit(3.0) + F.conv(F.substring(digest, 1, 6), 16, 10).cast("double") / F.lit(16777216.0)


def unit_hash(*cols: str | Column) -> Column:
    """A deterministic pseudo-uniform number in [0, 1) from the given columns."""
    h = F.xxhash64(*[col(c) for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


# ------------------------------------------------------------------- dates

def utc_day_text(run_ms: str | Column) -> Column:
    """The UTC calendar day of an epoch-millisecond instant as 'dd-MM-yyyy'."""
    days = F.floor(col(run_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "dd-MM-yyyy")


def whole_seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in whole seconds, rounded down."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


# --------------------------------------------------------------- addresses

def is_ipv4(address: str | Column) -> Column:
    return F.coalesce(col(address).rlike(IPV4_PATTERN), F.lit(False))


def is_ipv6(address: str | Column) -> Column:
    return F.coalesce(col(address).rlike(IPV6_PATTERN), F.lit(False))


def ipv4_network_24(address: str | Column) -> Column:
    """'a.b.c.0/24' for a valid IPv4 address (numbers without leading zeros), else 'other'."""
    parts = F.split(col(address), r"\.")
    norm = [parts.getItem(i).try_cast("int").cast("string") for i in range(3)]
    return F.when(is_ipv4(address), F.concat_ws(".", *norm, F.lit("0/24"))).otherwise(F.lit("other"))


def short_host_name(name: str | Column) -> Column:
    """Host name lower-cased and cut at its first '.'."""
    return F.substring_index(F.lower(col(name)), ".", 1)
