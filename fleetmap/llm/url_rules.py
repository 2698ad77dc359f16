"""Verdicts on web addresses by many pattern rules.

Running every rule's regular expression on every address costs rules times
addresses. Here each rule is filed under the rarest of the literal tokens that
any address it matches must contain. The tokens of an address fetch its candidate
rules by an equi-join, and only those run their expression.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"
SITE_RANK = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A regular expression over the lower-cased host followed by the path. Of
    all rules that fit, the one of highest rank decides; tokens are literal words
    that every match must hold."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, site: str) -> Rule:
    """A rule for a host with all its subdomains and a path prefix, written like
    ``example.org/en/``. Longer sites rank higher, and above all pattern rules."""
    host, _, path = site.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}\x00{re.escape('/' + path)}"
    # The last token of a path prefix may go on in the address, so it's no literal token of it.
    whole = re.findall(TOKEN, host.lower()) + re.findall(rf"{TOKEN}(?=[^A-Za-z0-9])", "/" + path)
    return Rule(site, verdict, pattern, tuple(t for t in whole if t.islower() or t.isdigit()), SITE_RANK + len(site))


def word_rule(verdict: str, words: str, rank: int = 0) -> Rule:
    """A rule for addresses that hold the words (joined by - _ or .) in this order."""
    tokens = tuple(words.lower().split())
    joined = r"[-_.]".join(map(re.escape, tokens))
    return Rule(words, verdict, rf"(?i)(?<![a-z0-9]){joined}(?![a-z0-9])", tokens, rank)


# Addresses of advertising, adult, gambling and link-farm sites.
UNWANTED = tuple(word_rule("block", w) for w in (
    "casino", "poker", "porn", "xxx", "viagra", "cheap pills", "spam farm", "payday loans", "free download", "click here",
    "adserver", "doubleclick", "torrent", "warez", "escort"))


def host_of(url: Column) -> Column:
    """After the first :// up to / ? # or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """From the end of the host up to ? # or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_index(rules: Sequence[Rule], addresses: DataFrame) -> DataFrame:
    """Each rule (no, pattern) under its rarest token in the given addresses."""
    spark = addresses.sparkSession
    filed = spark.createDataFrame([(i, r.pattern, t) for i, r in enumerate(rules) for t in r.tokens],
                                  "no int, pattern string, token string")
    wanted = sorted({t for r in rules for t in r.tokens})
    counts = addresses.select(F.explode("tokens").alias("token")).where(F.col("token").isin(wanted)) \
        .groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.struct(F.coalesce("n", F.lit(0)), "token")
    return (filed.join(counts, "token", "left").groupBy("no", "pattern")
            .agg(F.min(rarity)["token"].alias("token")))


def judge_addresses(pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """The input's rows and columns with host, path, rule, rule_rank and verdict.

    host and path are empty for a null address or one without ``://``; no rule
    fits those, and they get the default verdict, as do addresses that fit no
    rule. Each distinct host and path is judged once, so repeated addresses
    cost one look-up. Columns named like the new ones are replaced.
    """
    if any(not r.tokens for r in rules):
        raise ValueError("every rule needs a literal token")
    spark = pages.sparkSession
    new = ("host", "path", "rule", "rule_rank", "verdict")
    placed = (pages.withColumn("_host", host_of(F.col(url_col))).withColumn("_path", path_of(F.col(url_col)))
              .drop(*new))
    addresses = placed.where("_host <> ''").select("_host", "_path").distinct() \
        .withColumn("tokens", F.array_distinct(F.regexp_extract_all(F.lower(F.concat_ws("/", "_host", "_path")), F.lit(TOKEN), F.lit(0))))
    candidates = addresses.select("_host", "_path", F.explode("tokens").alias("token")).join(rule_index(rules, addresses), "token")
    table = spark.createDataFrame([(i, r.name, r.verdict, r.rank) for i, r in enumerate(rules)],
                                  "no int, rule string, verdict string, rule_rank int")
    best = (candidates.where(F.expr("concat(_host, char(0), _path) rlike pattern")).join(table, "no")
            .groupBy("_host", "_path").agg(F.max(F.struct("rule_rank", "rule", "verdict")).alias("_best")))
    return placed.join(best, ["_host", "_path"], "left").select(
        *[F.col(f"`{c}`") for c in pages.columns if c not in new], F.col("_host").alias("host"), F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"), F.col("_best.rule_rank").alias("rule_rank"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"))
