"""Passages of benchmarks inside training documents, found by spaced seeds.

A seed is a mask over consecutive words: words under a 0 are ignored, so a seed
still hits where some of them were replaced. The masks are so short that every
passage with up to a fifth of its words replaced holds at least one seed. The hashes of all masked windows of
the documents are joined to those of the passages, and around each hit the passage
is laid on the document word by word.

Few windows of a corpus belong to a benchmark. A Bloom filter of fixed size over
the hashes of the passages goes to all executors and holds back nearly all other
windows before the shuffle. A benchmark of any size gives the same results: a
fuller filter only lets more windows through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.llm.words import Words, mix, split_words, text_blocks
from fleetmap.session import ensure_checkpoint_dir

MASKS = ("1111", "11101", "11011", "10111")
LEAST_WORDS = 5
SIMILARITY = 0.8
BITMAP_BITS = 1 << 25
BITS_PER_SEED = 4


def masked_hashes(hashes: np.ndarray, mask: str, number: int) -> np.ndarray:
    """A value for each window of words that the words under a 0 don't change."""
    n = len(hashes) - len(mask) + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.full(n, number + 1, np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
    return mix(out)


def seeds(words: Words, masks: tuple[str, ...], hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(first word, hash) of all masked windows that lie within one text."""
    owner = words.owner()
    for number, mask in enumerate(masks):
        values = masked_hashes(hashes, mask, len(mask) if "0" not in mask else 100 + number)
        inside = np.flatnonzero(owner[:len(values)] == owner[len(mask) - 1:]) if len(values) else np.empty(0, np.int64)
        yield inside, values[inside]


def _passage_seeds(batches: Iterator[pa.RecordBatch], masks: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            words = split_words(data, offsets)
            hashes, owner = words.hashes(), words.owner()
            at, values = (np.concatenate(x) for x in zip(*seeds(words, masks, hashes), strict=True))
            long = np.diff(words.first)[owner[at]] >= LEAST_WORDS
            at, values = at[long], values[long]
            yield pa.record_batch({"item": batch.column("item").take(pa.array(row + owner[at])), "seed": pa.array(values.view(np.int64)),
                                   "place": pa.array((at - words.first[owner[at]]).astype(np.int32))})


def in_bitmap(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The places of the values whose bits are all set."""
    last, left = np.uint64(BITMAP_BITS - 1), np.arange(len(values))
    for i in range(BITS_PER_SEED):
        slot = ((values[left] & last) + np.uint64(i) * (values[left] >> np.uint64(32))) & last
        left = left[bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 > 0]
    return left


def _hits(batches: Iterator[pa.RecordBatch], masks: tuple[str, ...], bitmap) -> Iterator[pa.RecordBatch]:
    """The documents that hold a window set in the bitmap, with these windows."""
    bits = bitmap.value
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            words = split_words(data, offsets)
            found = []
            for at, values in seeds(words, masks, words.hashes()):
                hit = in_bitmap(values, bits)
                found.append((at[hit], values[hit]))
            at, values = (np.concatenate(x) for x in zip(*found, strict=True))
            if not len(at):
                continue
            owner = words.owner()[at]
            order = np.argsort(owner, kind="stable")
            docs, begin = np.unique(owner[order], return_index=True)
            ends = pa.array(np.append(begin, len(at)).astype(np.int32))
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(row + docs)), "text": batch.column("text").take(pa.array(row + docs)),
                "seeds": pa.ListArray.from_arrays(ends, pa.array(values[order].view(np.int64))),
                "places": pa.ListArray.from_arrays(ends, pa.array((at - words.first[words.owner()[at]])[order].astype(np.int32)))})


def covered(passage: list[bytes], text: list[bytes], shifts: list[int]) -> tuple[float, int, int]:
    """The share of the passage's words found in place on the diagonals given by
    ``shifts`` (text position minus passage position), and the text's words from
    the first to behind the last of them.

    On the diagonal with most matches every matching word counts. The others hold what
    stands behind inserted or deleted words: there the matches count from the first to
    the last one whose neighbours mostly match as well, so that common words elsewhere
    on a diagonal don't add up.
    """
    n = len(passage)
    matches = {s: np.array([0 <= i + s < len(text) and passage[i] == text[i + s] for i in range(n)], bool) for s in shifts}
    order = sorted(shifts, key=lambda s: (-int(matches[s].sum()), s))
    found = np.zeros(n, bool)
    first, last = len(text), 0
    near = np.ones(7)
    for shift in order:
        same = matches[shift].copy()
        if shift != order[0]:
            dense = np.flatnonzero(same & (np.convolve(same, near)[3:3 + n] / np.convolve(np.ones(n), near)[3:3 + n] >= 0.6))
            if not len(dense):
                continue
            same[:dense[0]] = same[dense[-1] + 1:] = False
        if (same & ~found).any():
            found |= same
            own = np.flatnonzero(same)
            first, last = min(first, int(own[0]) + shift), max(last, int(own[-1]) + shift + 1)
    return float(found.mean()), first, last


def _overlaps(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [covered(p.encode().split(), t.encode().split(), s) for p, t, s in
                zip(*(batch.column(c).to_pylist() for c in ("passage", "text", "shifts")), strict=True)]
        keep = [i for i, x in enumerate(rows) if x[0] >= least]
        yield pa.record_batch({"id": batch.column("id").take(pa.array(keep, pa.int64())), "item": batch.column("item").take(pa.array(keep, pa.int64())),
                               "similarity": pa.array([rows[i][0] for i in keep], pa.float64()),
                               "first_word": pa.array([rows[i][1] for i in keep], pa.int64()),
                               "end_word": pa.array([rows[i][2] for i in keep], pa.int64())})


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document and benchmark passage found in it: id, item,
    similarity (share of the passage's words that stand in place) and the words
    of the document from first_word up to end_word.

    Null texts hold nothing. Passages of fewer than LEAST_WORDS words say nothing
    about a document and are not searched. Equal passages are searched once, under their smallest id. Repeated
    rows and rows with a null id count as one document by id and text. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    items = (benchmark.where(F.col(item_text_col).isNotNull()).groupBy(F.col(item_text_col).alias("text"))
             .agg(F.min(F.col(item_id_col).cast("bigint")).alias("item")))
    wanted = items.select("item", "text").mapInArrow(lambda b: _passage_seeds(b, MASKS), "item long, seed long, place int").checkpoint()
    last = BITMAP_BITS - 1
    slot = F.explode(F.array(*[F.expr(f"((seed & {last}) + {i} * shiftrightunsigned(seed, 32)) & {last}") for i in range(BITS_PER_SEED)]))
    bits = np.zeros(BITMAP_BITS // 8, np.uint8)
    rows = (wanted.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 8).alias("byte"))
            .agg(F.bit_or(F.expr("shiftleft(1, int(slot % 8))")).alias("bits")).toArrow())
    bits[np.asarray(rows.column("byte"))] = np.asarray(rows.column("bits"))
    bitmap = spark.sparkContext.broadcast(bits)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    hits = texts.mapInArrow(lambda b: _hits(b, MASKS, bitmap), "id long, text string, seeds array<long>, places array<int>") \
        .withColumn("text_hash", F.xxhash64("text")).checkpoint()
    met = (hits.select("id", "text_hash", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
           .select("id", "text_hash", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at")).join(wanted, "seed")
           .select("id", "text_hash", "item", (F.col("at") - F.col("place")).alias("shift")).distinct()
           .groupBy("id", "text_hash", "item").agg(F.collect_list("shift").alias("shifts")))
    bodies = (hits.select(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("text").alias("body"))
              .dropDuplicates(["_id", "_hash"]))
    laid = (met.join(bodies, (F.col("text_hash") == F.col("_hash")) & F.col("id").eqNullSafe(F.col("_id")))
            .join(items.withColumnRenamed("text", "passage"), "item"))
    return laid.select("id", "item", F.col("body").alias("text"), "passage", "shifts").mapInArrow(
        lambda b: _overlaps(b, similarity), "id long, item long, similarity double, first_word long, end_word long")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of docs without the documents that hold a benchmark passage."""
    found = find_leaks(docs, benchmark, id_col, text_col).select(F.col("id").alias("_leak")).distinct()
    return docs.join(found, docs[id_col] == F.col("_leak"), "left_anti")
