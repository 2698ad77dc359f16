"""Secrets in texts, found with DataFrame functions only.

Strong credentials are reported wherever they stand. Weak candidates (short
secrets, account names, service addresses) are common in ordinary text, so they
are reported only when complementary parts of one login stand close together:
an identifier or an endpoint near a secret. The parts are linked by an interval
join inside each document.

A scope is a stretch of ``reach`` code points. For the join every part lies in
the bin start / reach, and only the first and the last part of a kind in each bin
can be the nearest to a part of a neighbouring bin. The join therefore meets at
most one row per kind and bin, however many parts a document has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmap.session import ensure_checkpoint_dir

# The formats of strong credentials; a shorter match of the same pattern is no credential.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}"
ASSIGN_LEAST, ACCESS_LEAST, WEAK_SECRET_LEAST = 12, 18, 6
# Parts that mean something only together. All need a colon or an equals sign.
IDENTIFIER = r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.+-]{2,}"""
ENDPOINT = r"""(?i)\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.:-]{4,}"""
PASSPHRASE = r"""(?i)\b(?:pwd|pass|passphrase|credentials?)["']?\x20*[:=]\x20*["']?[^\s"']{6,}"""

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
STRONG = KINDS[:3]
_SPAN = "array<struct<start:int,rank:int,end:int>>"


def matches(text: Column, pattern: str, rank: int, keep=None) -> Column:
    """Spans of the non-overlapping matches of a pattern, in code points, with
    the matches that ``keep`` (a condition on the matched string) accepts.

    Splitting at the pattern gives the text between the matches, so the lengths
    of both, added up in turn, are the positions.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(between.alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        at = state["at"] + pair["gap"]
        end = at + F.length(pair["match"])
        fits = pair["match"].isNotNull() if keep is None else F.coalesce(keep(pair["match"]), F.lit(False))
        span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(F.coalesce(end, at).alias("at"),
                        F.when(fits, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(pairs, start, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPAN))


def _spans(text: Column) -> tuple[Column, Column]:
    """The strong spans and the weak parts of a text."""
    none = F.array().cast(_SPAN)
    assigns = F.instr(text, ":") + F.instr(text, "=") > 0
    value = lambda match: F.length(F.regexp_extract(match, ASSIGN, 2))
    strong = F.concat(
        F.when(assigns, matches(text, ASSIGN, 0, lambda m: value(m) >= ASSIGN_LEAST)).otherwise(none),
        F.when(F.instr(text, "AKIA") > 0, matches(text, ACCESS, 1, lambda m: F.length(m) >= ACCESS_LEAST)).otherwise(none),
        matches(text, HEX, 2))
    weak = F.when(assigns, F.concat(
        matches(text, IDENTIFIER, 3),
        matches(text, ASSIGN, 4, lambda m: value(m).between(WEAK_SECRET_LEAST, ASSIGN_LEAST - 1)),
        matches(text, PASSPHRASE, 4), matches(text, ENDPOINT, 5))).otherwise(none)
    return strong, F.array_distinct(weak)


def linked_parts(parts: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """The weak parts (rank 3 and up) that have a complementary part within
    ``reach``: a secret needs an identifier or an endpoint, and these need a secret.

    An interval join: a part looks into its own and the two neighbouring bins of
    the complementary side, of which only the first and last start are kept.
    """
    is_secret = F.col("rank").isin(0, 2, 4)
    placed = parts.withColumn("is_secret", is_secret).withColumn("bin", F.floor(F.col("start") / reach))
    sides = placed.groupBy(*keys, (~F.col("is_secret")).alias("is_secret"), "bin").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    seeking = placed.where("rank >= 3").withColumn(
        "bin", F.explode(F.array(F.col("bin") - 1, F.col("bin"), F.col("bin") + 1)))
    near = seeking.join(sides, [*keys, "is_secret", "bin"]).where(
        (F.col("first") <= F.col("start") + reach) & (F.col("last") >= F.col("start") - reach))
    return near.select(*keys, "start", "rank", "end").distinct()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """One row per input row: id, text_hash and spans, sorted by start and then
    by kind: array of (start, rank, end), rank being the place in KINDS.

    Null and empty texts have no spans. Repeated rows each get the same spans.
    Other columns are ignored. Texts are read once; all later steps move only
    spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    strong, weak = _spans(text)
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), strong.alias("strong"),
                        weak.alias("weak")).checkpoint()
    keyed = found.withColumn("key", F.coalesce(F.col("id").cast("string"), F.lit("")))
    parts = (keyed.where(F.size("weak") > 0).select("key", "text_hash", F.explode(F.concat("strong", "weak")).alias("part"))
             .select("key", "text_hash", "part.*"))
    linked = (linked_parts(parts, ["key", "text_hash"], reach).groupBy("key", "text_hash")
              .agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked")))
    return keyed.join(linked, ["key", "text_hash"], "left").select("id", "text_hash", F.array_sort(
        F.concat("strong", F.coalesce("linked", F.array().cast(_SPAN)))).alias("spans"))


def count_of(kind: str, spans: Column | str = "spans") -> Column:
    """How many of the spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))))


def redact(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with each span, or group of overlapping spans, as one mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))

    def step(state: Column, span: Column) -> Column:
        between = F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["pieces"], F.array(between)))
                        .otherwise(state["pieces"]).alias("pieces"))

    return F.aggregate(spans, start, step, lambda state: F.concat(
        F.array_join(state["pieces"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """The same rows and columns with the secrets in the text column masked.
    Only rows that hold secrets take part in the join."""
    found = find_secrets(docs, id_col, text_col, reach).where(F.size("spans") > 0).dropDuplicates(["id", "text_hash"]) \
        .select(F.col("id").alias("_secret_id"), F.col("text_hash").alias("_secret_hash"), F.col("spans").alias("_secret_spans"))
    text = F.when(F.col("_secret_spans").isNull(), F.col(text_col)).otherwise(redact(F.col(text_col), F.col("_secret_spans")))
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col("_secret_id"))
                       & (F.xxhash64(text_col) == F.col("_secret_hash")), "left")
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
