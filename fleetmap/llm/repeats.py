"""Removal of passages that occur more than once anywhere in a corpus.

A window is a run of ``window`` consecutive words. Every word covered by a
window whose word sequence starts at two or more places is removed.

Counting all windows by a plain shuffle would send every word ``window`` times.
Instead consecutive windows that share their minimiser (the smallest hash among
the short word runs inside the window) travel together as one string, about
three times the text in all, to the bucket of that minimiser. Equal windows have
equal minimisers, so each bucket can count its windows by sorting them alone.

Word runs that many texts share are chosen as minimisers only where a window has no
other. So windows at the edge of a common passage go where the words around it send
them, and those inside it are the same strings in all texts, which travel once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.llm.words import Words, mix, split_words, text_blocks, window_hashes
from fleetmap.session import ensure_checkpoint_dir, shuffle_partitions

SEED_WORDS = 4
BUCKETS_PER_PARTITION = 8
COMMON_SAMPLE = 0.02
COMMON_TEXTS = 8

_PACKED = pa.schema([("bucket", pa.int64()), ("strings", pa.binary()), ("sizes", pa.binary()),
                     ("places", pa.binary())])
_SPANS = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("spans", pa.binary())])
_PLACE = np.dtype([("id", np.int64), ("text_hash", np.int64), ("word", np.int32), ("count", np.int32)])


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with every run of white space as one space, so that equal
    word sequences are equal byte strings."""
    words = split_words(data, offsets)
    sizes = words.end - words.start + 1
    ends = np.cumsum(sizes)
    out = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    shift = np.repeat(words.start - (ends - sizes), sizes)
    source = np.arange(len(out)) + shift
    letter = np.ones(len(out), bool)
    letter[ends - 1] = False
    out[letter] = data[source[letter]]
    return out, np.concatenate(([0], ends))[words.first]


def ranked_seeds(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """A value for each short word run. Common runs rank behind all others."""
    seeds = window_hashes(hashes, SEED_WORDS)
    return seeds >> np.uint64(1) | np.isin(seeds, common).astype(np.uint64) << np.uint64(63)


def minimisers(words: Words, hashes: np.ndarray, window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, minimiser) of each run of consecutive
    windows of one text that share their minimiser."""
    owner = words.owner()
    n = len(hashes) - window + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    low = ranked_seeds(hashes, common)
    reach, have = window - SEED_WORDS + 1, 1
    while have * 2 <= reach:
        low = np.minimum(low[:-have], low[have:])
        have *= 2
    low = np.minimum(low[:n], low[reach - have:reach - have + n])
    whole = owner[:n] == owner[window - 1:]
    new = np.ones(n, bool)
    new[1:] = (low[1:] != low[:-1]) | (owner[1:n] != owner[:n - 1]) | ~whole[:-1]
    new &= whole
    first = np.flatnonzero(new)
    stops = np.flatnonzero(np.concatenate((new[1:] | ~whole[1:], [True])) & whole)
    return first, stops, low[first]


def common_seeds(texts: DataFrame, buckets: int) -> np.ndarray:
    """Short word runs found in so many texts of a sample that one alone would fill a good
    part of a bucket; at most twice as many as there are buckets. They only decide how
    windows are routed, never which windows count."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets)
                seeds = window_hashes(words.hashes(), SEED_WORDS)
                owner = words.owner()
                inside = np.flatnonzero(owner[:len(seeds)] == owner[SEED_WORDS - 1:])
                order = inside[np.lexsort((seeds[inside], owner[inside]))]
                new = np.ones(len(order), bool)
                new[1:] = (seeds[order[1:]] != seeds[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
                yield pa.record_batch({"key": pa.array(seeds[order[new]].view(np.int64))})

    counts = (texts.select("text").sample(COMMON_SAMPLE, seed=1).mapInArrow(keys, "key long")
              .groupBy("key").count().where(F.col("count") >= COMMON_TEXTS).checkpoint())
    least = (counts.agg(F.sum("count")).first()[0] or 0) / (2 * buckets)
    return np.array([r["key"] for r in counts.where(F.col("count") >= least).collect()], np.int64).view(np.uint64)


def _merged(places: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Places in text order, with those of one text that touch or overlap as one."""
    ends = places["word"] + places["count"]
    cut = np.flatnonzero((np.diff(owner) != 0) | (places["word"][1:] > ends[:-1])) + 1
    out = places[np.concatenate(([0], cut))].copy()
    out["count"] = ends[np.concatenate((cut - 1, [len(places) - 1]))] - out["word"]
    return out


def _pack(batches: Iterator[pa.RecordBatch], window: int, buckets: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Strings of windows by bucket. Equal strings of one block travel once, as
    a place without an id but with their number; their words are certain to
    repeat, so their spans go straight on, spread over all buckets."""
    for batch in batches:
        ids = np.asarray(batch.column("id").fill_null(0))
        text_hashes = np.asarray(batch.column("text_hash"))
        for row, data, offsets in text_blocks(batch.column("text")):
            data, offsets = single_spaced(data, offsets)
            words = split_words(data, offsets)
            first, last, key = minimisers(words, words.hashes(), window, common)
            if not len(first):
                continue
            owner = words.owner()
            raw = data.tobytes()
            bucket = (mix(key) % np.uint64(buckets)).astype(np.int64)
            begins, stops = words.start[first].tolist(), words.end[last + window - 1].tolist()
            strings: dict[bytes, int] = {}
            which = np.fromiter((strings.setdefault(raw[a:b], len(strings)) for a, b in zip(begins, stops, strict=True)),
                                np.int64, len(first))
            times = np.bincount(which)
            lead = np.empty(len(strings), np.int64)
            lead[which[::-1]] = np.arange(len(first))[::-1]
            place = np.empty(len(first), _PLACE)
            place["id"], place["text_hash"] = ids[row + owner[first]], text_hashes[row + owner[first]]
            place["word"] = first - words.first[owner[first]]
            place["count"] = last - first + window
            again = times[which] > 1
            if again.any():
                yield pa.record_batch([pa.array([int(bucket[np.flatnonzero(again)[0]])]), pa.array([None], pa.binary()),
                                       pa.array([None], pa.binary()), pa.array([_merged(place[again], owner[first[again]]).tobytes()])], schema=_PACKED)
            place["word"][again] = -1
            order = lead[np.argsort(bucket[lead], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[order])) + 1
            groups = np.split(order, cuts)
            yield pa.record_batch([
                pa.array([int(bucket[g[0]]) for g in groups]),
                pa.array([pa.compress(b"".join([raw[begins[i]:stops[i]] for i in g.tolist()]), "zstd", asbytes=True)
                          for g in groups], pa.binary()),
                pa.array([np.array([stops[i] - begins[i] for i in g.tolist()], np.int64).tobytes() for g in groups], pa.binary()),
                pa.array([place[g].tobytes() for g in groups], pa.binary())], schema=_PACKED)


def repeated_windows(words: Words, window: int) -> np.ndarray:
    """Whether each window occurs again among all windows of the bucket. Windows
    are sorted by hash, and equal hashes are then compared byte by byte."""
    n = len(words.start) - window + 1
    found = np.zeros(max(len(words.start), 0), bool)
    if n <= 0:
        return found
    owner = words.owner()
    keys = window_hashes(words.hashes(), window)
    valid = np.flatnonzero(owner[:n] == owner[window - 1:])
    order = valid[np.argsort(keys[valid], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    group = np.cumsum(new) - 1
    size = np.bincount(group)
    found[order] = size[group] > 1
    leader = np.full(n, -1)
    leader[order] = order[np.flatnonzero(new)][group]
    other = np.flatnonzero((leader >= 0) & (leader != np.arange(n)))
    if len(other):
        # Neighbours whose leaders are neighbours too are compared in one go.
        breaks = np.flatnonzero((np.diff(other) != 1) | (np.diff(leader[other]) != 1) | (np.diff(owner[other]) != 0)
                                | (np.diff(owner[leader[other]]) != 0)) + 1
        a, b = other[np.concatenate(([0], breaks))], other[np.concatenate((breaks - 1, [len(other) - 1]))]
        raw = words.data.tobytes()
        spans = zip(words.start[a].tolist(), words.end[b + window - 1].tolist(), words.start[leader[a]].tolist(),
                    words.end[leader[b] + window - 1].tolist(), strict=True)
        if any(raw[s:e] != raw[t:u] for s, e, t, u in spans):
            # Different windows share a hash: count the strings themselves.
            text = [raw[words.start[i]:words.end[i + window - 1]] for i in valid]
            times: dict[bytes, int] = {}
            for t in text:
                times[t] = times.get(t, 0) + 1
            found[valid] = [times[t] > 1 for t in text]
    return found


def _count(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans (first word, end word) of repeated windows, bucket by bucket; the
    rows come sorted by bucket."""

    def spans(places: np.ndarray) -> pa.RecordBatch:
        ends = np.stack((places["word"], places["word"] + places["count"]), 1).astype(np.int32)
        return pa.record_batch([pa.array(places["id"]), pa.array(places["text_hash"]),
                                pa.array([x.tobytes() for x in ends], pa.binary())], schema=_SPANS)

    def finish(rows: list[tuple[bytes, bytes, bytes]]) -> Iterator[pa.RecordBatch]:
        sizes = np.concatenate([np.frombuffer(s, np.int64) for _, s, _ in rows])
        places = np.concatenate([np.frombuffer(p, _PLACE) for _, _, p in rows])
        data = np.frombuffer(b"".join(
            [pa.decompress(strings, int(np.frombuffer(s, np.int64).sum()), "zstd", asbytes=True) for strings, s, _ in rows]), np.uint8)
        words = split_words(data, np.concatenate(([0], np.cumsum(sizes))))
        found = repeated_windows(words, window)
        found &= (places["word"] >= 0)[words.owner()]
        hit = np.flatnonzero(found)
        if not len(hit):
            return
        owner = words.owner()[hit]
        cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(owner) != 0)) + 1
        a, b = np.concatenate(([0], cut)), np.concatenate((cut - 1, [len(hit) - 1]))
        out = places[owner[a]].copy()
        out["word"] += hit[a] - words.first[owner[a]]
        out["count"] = hit[b] - hit[a] + window
        yield spans(out)

    bucket, rows = None, []
    for batch in batches:
        for b, strings, sizes, places in zip(*(batch.column(n).to_pylist() for n in _PACKED.names), strict=True):
            if strings is None:
                yield spans(np.frombuffer(places, _PLACE))
                continue
            if b != bucket and rows:
                yield from finish(rows)
                rows = []
            bucket = b
            rows.append((strings, sizes, places))
    if rows:
        yield from finish(rows)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept, removed = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            words = (text.as_py() or "").encode().split()
            n_words.append(len(words))
            gone: list[list[int]] = []
            if spans.is_valid:
                for a, b in sorted(tuple(np.frombuffer(s.as_py(), np.int32).tolist()) for s in spans.values):
                    if gone and a <= gone[-1][1]:
                        gone[-1][1] = max(gone[-1][1], b)
                    else:
                        gone.append([a, b])
            left, at = [], 0
            for a, b in gone:
                left += words[at:a]
                at = b
            left += words[at:]
            kept.append(b" ".join(left).decode())
            n_removed.append(len(words) - len(left))
            removed.append([{"start": a, "end": b} for a, b in gone])
        yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(n_words, pa.int64()),
                               "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string()),
                               "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """One row per input row: id, n_words, n_removed, kept (the words left,
    joined by one space) and removed (word spans, end exclusive).

    A null text has no words. Texts shorter than a window lose nothing. A row
    that is repeated repeats its windows, so all of its copies lose them; rows
    with a null id are judged like any other. Other columns are ignored.
    """
    if window < SEED_WORDS:
        raise ValueError(f"a window needs {SEED_WORDS} words or more")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.col(text_col).alias("text"))
    buckets = BUCKETS_PER_PARTITION * shuffle_partitions(docs.sparkSession)
    ensure_checkpoint_dir(docs.sparkSession)
    common = common_seeds(texts, buckets)
    packed = texts.mapInArrow(lambda b: _pack(b, window, buckets, common), "bucket long, strings binary, sizes binary, places binary")
    spans = (packed.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(lambda b: _count(b, window), "id long, text_hash long, spans binary")
             .groupBy("id", "text_hash").agg(F.collect_list("spans").alias("spans")))
    keyed = texts.withColumn("key", F.coalesce("id", F.lit(0)))
    found = keyed.join(spans.select(F.col("id").alias("key"), "text_hash", "spans"), ["key", "text_hash"], "left")
    return found.select("id", "text", "spans").mapInArrow(
        _cut, "id long, n_words long, n_removed long, kept string, removed array<struct<start:int,end:int>>")
