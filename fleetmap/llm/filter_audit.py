"""How document filters interact: what each one removes in every possible order.

A document's failures are one bit mask, so a corpus comes down to at most
2 ** filters counted cells per part. From them a Gray-code walk over all subsets of
filters, which switches one filter at a time, gives what survives each subset.
Whatever a filter does at any step of any order is the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r" \t\n\x0B\f\r"
LEAST_WORDS = 50
LEAST_DISTINCT = 65
MOST_CAPITALS = 5
MARKUP = "[#$%&*|]"
COPY = "E"

_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """Which filters a text fails by itself. A null text counts as empty.

    A: too few words, B: too few different words, C: too many capital letters,
    D: markup characters.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": F.size(words) < LEAST_WORDS,
            "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT,
            "C": capitals.cast("long") * 100 > F.length(text).cast("long") * MOST_CAPITALS,
            "D": text.rlike(MARKUP)}


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "source") -> DataFrame:
    """part, mask, n, good and toxic: how many documents of each part fail exactly
    the filters of a mask (bit 0 is filter A), and how many of them are labelled
    good and toxic.

    Filter E fails every document whose text a smaller id has too. Texts are never
    joined with each other: the first document of each text comes from one
    aggregation, and all others of that text are copies. Rows repeated under one id,
    with one text and part, count alike. Rows with a null id come last. A null text is empty, a
    null part is the empty string, and documents without a label are neither good nor
    toxic. Labels repeated under one id count if any of them does.
    """
    own = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())]
    judged = own.select("id", "part", F.unhex(F.sha2("text", 256)).alias("content"), sum(bits, F.lit(0)).alias("mask"))
    marks = labels.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    counted = (judged.join(marks, "id", "left").groupBy("id", "content", "part", "mask")
               .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max("good"), F.lit(0)).alias("good"),
                    F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic")).checkpoint())
    sums = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")]
    copy_bit = 1 << len(bits)
    first = (counted.groupBy("content").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "part", "mask", "n", "good", "toxic")).alias("d"))
             .select("d.*").groupBy("part", "mask").agg(*sums))
    copies = (counted.groupBy("part", "mask").agg(*sums)
              .unionByName(first.select("part", "mask", *[(-F.col(c)).alias(c) for c in ("n", "good", "toxic")]))
              .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
              .withColumn("mask", F.col("mask") + copy_bit))
    return first.unionByName(copies).where("n > 0")


def survivors(masks: np.ndarray, weights: np.ndarray, filters: int) -> np.ndarray:
    """What is left of the cells under every subset of the filters, by subset.
    ``weights`` holds one row per cell."""
    failing = np.zeros(len(masks), np.int64)
    left = np.zeros((1 << filters, weights.shape[1]), np.int64)
    running, subset = weights.sum(0), 0
    left[0] = running
    for step in range(1, 1 << filters):
        switched = step & -step
        subset ^= switched
        hit = (masks & switched) > 0
        if subset & switched:
            running = running - weights[hit & (failing == 0)].sum(0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            running = running + weights[hit & (failing == 0)].sum(0)
        left[subset] = running
    return left


def _all_orders(batches: Iterator[pa.RecordBatch], letters: str) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in _STEPS.split(", ")]
    for batch in batches:
        for part, cells in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            masks = np.array([c["mask"] for c in cells])
            weights = np.array([[c["n"], c["good"], c["toxic"]] for c in cells])
            left = survivors(masks, weights, len(letters))
            fails = [int(weights[(masks >> i) & 1 == 1, 0].sum()) for i in range(len(letters))]
            alone = [int(weights[masks == 1 << i, 0].sum()) for i in range(len(letters))]
            rows, shapley = [], [0] * len(letters)
            for order in permutations(range(len(letters))):
                before = 0
                for step, i in enumerate(order, 1):
                    after = before | 1 << i
                    removed, good, toxic = (left[before] - left[after]).tolist()
                    shapley[i] += removed
                    rows.append([part, "".join(letters[j] for j in order), step, int(left[after][0]), removed,
                                 fails[i] - removed, alone[i], good, toxic, i])
                    before = after
            for row in rows:
                row[-1] = shapley[row[-1]]
            columns = dict(zip(names, zip(*rows, strict=True), strict=True))
            yield pa.record_batch({n: pa.array(v, pa.int32() if n == "step" else None) for n, v in columns.items()})


def audit_filter_orders(cells: DataFrame, letters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step, from the cells of
    ``failure_cells``: kept (left after the step), removed (by it), redundant (fail its
    filter, but went earlier), unique_fails (fail no other filter), good_lost and
    toxic_lost (among those removed), and shapley (the filter's removals summed over
    all orders; divided by the number of orders it is the filter's Shapley value).
    No cells give no rows. The number of orders grows with the factorial of the filters.
    """
    if factorial(len(letters)) > 5040:
        raise ValueError("7 filters at most, as every order of them is reported")
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(lambda b: _all_orders(b, letters), _STEPS)
