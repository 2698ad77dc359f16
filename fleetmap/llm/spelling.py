"""Spelling variants: rare words that differ by one letter from a frequent one.

Candidates come from pivotal grams. The rarest bigrams of a word are its prefix, and
two disjoint ones among them are its pivots. One edit can destroy only one pivot, so
two near words share a pivot of one and a prefix gram of the other, at nearly the same
position. The edit lies on one side of that gram, in one half of that side, so the
rest of the word is unchanged as well and goes into the key. Common bigrams therefore
bring together only words that agree in most of their letters.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.session import ensure_checkpoint_dir

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5
PREFIX_GRAMS = 3


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n: how often each run of letters occurs, with A-Z in lower case.
    Shorter and rarer words are left out; a null text has no words."""
    runs = F.regexp_extract_all(text_col, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("run"))
            .select(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count))


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """All bigrams of the words, ranked from the rarest on. The alphabet has 90
    letters, so there are 8,100 at most."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, F.lit(2)))).alias("gram"))
    counts = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).orderBy("n", "gram").collect()
    return {r["gram"]: rank for rank, r in enumerate(counts)}


def prefix_places(word: str, ranks: dict[str, int]) -> list[int]:
    """Where the word's rarest bigrams begin: three, and more if the third is tied."""
    order = [ranks[word[i:i + 2]] for i in range(len(word) - 1)]
    last = sorted(order)[:PREFIX_GRAMS][-1]
    return [i for i, rank in enumerate(order) if rank <= last]


def pivot_places(word: str, places: list[int], ranks: dict[str, int]) -> tuple[int, int]:
    """The two disjoint bigrams among ``places`` (in ascending order) whose ranks have
    the smallest sum. Going through the word, the rarest gram that ended before the
    current one is its best partner."""
    best, pair, waiting, partner = math.inf, (0, 0), 0, None
    for at in places:
        while places[waiting] + 2 <= at:
            gram = places[waiting]
            if partner is None or ranks[word[gram:gram + 2]] < ranks[word[partner:partner + 2]]:
                partner = gram
            waiting += 1
        if partner is not None:
            cost = ranks[word[at:at + 2]] + ranks[word[partner:partner + 2]]
            if cost < best:
                best, pair = cost, (partner, at)
    return pair


def _side_keys(fixed: str, rest: str, mark: str, slack: int) -> set[str]:
    """Keys for an edit in ``rest``: ``fixed`` with the half of the rest that is
    unchanged. The other word's rest may be ``slack`` letters shorter or longer."""
    keys = set()
    for size in range(max(0, len(rest) - slack), len(rest) + slack + 1):
        first = size // 2
        keys.add(f"{mark}{fixed}+{rest[:first]}")
        keys.add(f"{mark}{fixed}-{rest[len(rest) - (size - first):]}" if size - first <= len(rest) else "")
    return keys - {""}


def gram_keys(word: str, at: int, slack: int) -> set[str]:
    """Keys of the bigram at ``at``, for edits after it and before it."""
    return (_side_keys(word[:at + 2], word[at + 2:], ">", slack)
            | _side_keys(word[at:][::-1], word[:at][::-1], "<", slack))


def _index(batches: Iterator[pa.RecordBatch], ranks: dict[str, int], pivots: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, keys = [], []
        for row, word in enumerate(batch.column("word").to_pylist()):
            places = prefix_places(word, ranks)
            if pivots:
                found = set().union(*(gram_keys(word, at, 0) for at in pivot_places(word, places, ranks)))
            else:
                found = set().union(*(gram_keys(word, at, 1) for at in places))
            keys += found
            rows += [row] * len(found)
        at = pa.array(rows, pa.int64())
        yield pa.record_batch({"key": pa.array(keys, pa.string()), "word": batch.column("word").take(at), "n": batch.column("n").take(at)})


def near_words(words: DataFrame) -> DataFrame:
    """word, other and other_n for every two words that differ by exactly one
    inserted, deleted or replaced letter, in both directions. Words need four letters
    or more."""
    ranks = words.sparkSession.sparkContext.broadcast(gram_ranks(words))
    shape = "key string, word string, n long"
    pivots = words.mapInArrow(lambda b: _index(b, ranks.value, True), shape)
    prefixes = words.mapInArrow(lambda b: _index(b, ranks.value, False), shape)
    close = (pivots.join(prefixes.select("key", F.col("word").alias("other"), F.col("n").alias("other_n")), "key")
             .where("word <> other and abs(length(word) - length(other)) <= 1")
             .where(F.levenshtein("word", "other", 1) == 1))
    ends = F.array(F.struct("word", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return close.select(F.inline(ends)).repartition("word").distinct()


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per word of ``word_counts``: word, n, n_near (words one edit away), form
    (the most frequent of them, if it is ``ratio`` times as frequent as the word or
    more; ties go to the first in code-point order), form_n and root (where following
    forms ends; the word itself if it has none). No words give no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form"))).alias("best"))
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    known = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")).checkpoint()
    # Each form is ``ratio`` times as frequent as the last, which bounds the chain. A round doubles the steps followed.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio)) + 1))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
