"""Near copies of documents by Order MinHash and banded alignment.

Many times over, a text draws the smallest hash among its word runs, each labelled with
its occurrence number. An ordered sketch is two or more of these runs in the order in
which they stand in the text. Two texts share one often if one can be edited into the
other with few changes, and seldom if they only hold the same words in another order.

Exact copies are folded into one class first. Classes that share a sketch are compared
with the one among them that shares most sketches with others, usually the original,
which joins nearly all copies with few comparisons. Then every two classes that drew a
run in common and are not yet in one group are looked at, however many classes hold the
run. Texts with a common passage share dozens of runs, so runs that mostly stand in the same
texts form one family, to which a text is sent once. Lengths and counts of words bound the
edits between two texts from below, which leaves few for the alignment.

A banded alignment of the words decides, and connected components of the accepted
pairs are the groups.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.llm.words import Words, mix, split_words, text_blocks, window_hashes
from fleetmap.operators.components import component_of_nodes
from fleetmap.session import ensure_checkpoint_dir, shuffle_partitions

RUN_WORDS = 5
SHORT_RUN_WORDS = 3
SHORT_TEXT = 60
SIMILARITY = 0.8
DRAWS = 36
SHORT_DRAW = 50
NEARBY_DRAWS = 2
BAG_BINS = 256
BLOCK_PART = 1000
UNNAMED = 1 << 62


def occurrence_labelled(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes of word runs in which the second, third ... equal run of a text
    differs from the first."""
    keys = mix(runs ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    begin = np.flatnonzero(new)
    number = np.empty(len(keys), np.uint64)
    number[order] = np.arange(len(keys)) - np.repeat(begin, np.diff(np.append(begin, len(keys))))
    return mix(runs + number * np.uint64(0xD1B54A32D192ED03))


def word_bags(words: Words, hashes: np.ndarray) -> np.ndarray:
    """How many words of each text fall into each bin, 255 at most. One edit
    changes the counts of a text by 2 in total at most."""
    texts = len(words.first) - 1
    bins = words.owner() * BAG_BINS + (hashes % np.uint64(BAG_BINS)).astype(np.int64)
    return np.minimum(np.bincount(bins, minlength=texts * BAG_BINS), 255).astype(np.uint8).reshape(texts, BAG_BINS)


def drawn_runs(words: Words, hashes: np.ndarray, size: int, draws: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, place of the run's first word) of each draw by text. A text shorter than a
    run counts as one run; a text without words gets zeros."""
    counts = np.diff(words.first)
    runs = np.zeros(len(hashes), np.uint64)
    whole = window_hashes(hashes, size)
    runs[:len(whole)] = whole
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.first[d], words.first[d + 1]
        runs[a] = window_hashes(hashes[a:b], b - a)[0]
    n = np.where(counts > 0, counts - np.minimum(counts, size) + 1, 0)
    begin = np.cumsum(n) - n
    at = np.arange(n.sum()) + np.repeat(words.first[:-1] - begin, n)
    runs = occurrence_labelled(runs[at], np.repeat(np.arange(len(n)), n))
    drawn, places = np.zeros((len(n), draws), np.uint64), np.zeros((len(n), draws), np.int64)
    has = np.flatnonzero(n)
    if len(has):
        for s in range(draws):
            values = (runs ^ np.uint64(s)) * np.uint64((2 * s + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
            hit = np.flatnonzero(values == np.repeat(np.minimum.reduceat(values, begin[has]), n[has]))
            chosen = hit[np.searchsorted(hit, begin[has])]
            drawn[has, s] = mix(runs[chosen] + np.uint64(s + 1))
            places[has, s] = chosen - begin[has]
    return drawn, places


def edit_similarity(a: list, b: list, least: float = SIMILARITY) -> float:
    """1 - edits / length of the longer list, or 0 if that is under ``least``.

    Only the band of diagonals that ``least`` allows is followed. A column of it is kept
    as two numbers, whose bits say where the edits grow and shrink from one word to the
    next (Myers' bit vectors), so a step costs a few operations on whole numbers.
    """
    if len(a) > len(b):
        a, b = b, a
    if not b:
        return 1.0
    most = int(len(b) * (1 - least) + 1e-9)
    if len(b) - sum((Counter(a) & Counter(b)).values()) > most:
        return 0.0
    places: dict[object, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    band = (1 << 2 * most + 1) - 1
    grows, shrinks, edits = band >> most << most, 0, 0
    for j, word in enumerate(b):
        equal = places.get(word, 0)
        equal = (equal >> j - most if j > most else equal << most - j) & band
        free = ((equal & grows) + grows ^ grows | equal | shrinks) & band
        ahead, back = (shrinks | ~(free | grows)) & band, free & grows
        if j < len(a):
            edits += not free >> most & 1
        else:
            row = most + len(a) - 1 - j
            edits += (ahead >> row & 1) - (back >> row & 1)
        if edits > most + len(b) - len(a):
            return 0.0
        grows, shrinks = (back | ~(free >> 1 | ahead)) & band, free >> 1 & ahead
    return 1 - edits / len(b) if edits <= most else 0.0


def _sketch(batches: Iterator[pa.RecordBatch], draws: int) -> Iterator[pa.RecordBatch]:
    """Short texts draw from shorter runs, and those that may be copies of both short and
    longer texts from both. A place holds the draw's number in its last two digits, which is
    SHORT_DRAW or more for shorter runs."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column("text")):
            words = split_words(data, offsets)
            hashes, counts = words.hashes(), np.diff(words.first)
            runs, places = zip(*(drawn_runs(words, hashes, size, draws) for size in (RUN_WORDS, SHORT_RUN_WORDS)), strict=True)
            runs, places = np.concatenate(runs, 1), np.concatenate(places, 1) * 100 + np.concatenate((np.arange(draws), SHORT_DRAW + np.arange(draws)))
            runs[:, draws:] ^= np.uint64(0x5DEECE66D)
            used = np.repeat(np.stack((counts > SHORT_TEXT, (counts > 0) & (counts <= SHORT_TEXT / SIMILARITY)), 1), draws, axis=1)
            ends = np.concatenate(([0], np.cumsum(used.sum(1)))).astype(np.int32)
            yield pa.record_batch({
                "own": batch.column("own").slice(row, len(counts)), "id": batch.column("id").slice(row, len(counts)), "content": batch.column("content").slice(row, len(counts)),
                "n_words": pa.array(counts), "runs": pa.ListArray.from_arrays(ends, pa.array(runs[used].view(np.int64))),
                "places": pa.ListArray.from_arrays(ends, pa.array(places[used])),
                "bag": pa.array([zlib.compress(x.tobytes(), 1) for x in word_bags(words, hashes)], pa.binary()),
                "codes": pa.array([x.tobytes() for x in np.split((hashes >> np.uint64(56)).astype(np.uint8), words.first[1:-1])], pa.binary())})


def family_table(families: pa.ListArray) -> np.ndarray:
    """The families of each text in a row, filled up with -1."""
    counts = families.value_lengths().to_numpy()
    table = np.full((len(counts), int(counts.max(initial=0))), -1, np.int64)
    table[np.arange(table.shape[1]) < counts[:, None]] = families.flatten().to_numpy()
    return table


def close_pairs(block: np.ndarray, part: np.ndarray, whole: np.ndarray, group: np.ndarray, n_words: np.ndarray,
                bags: np.ndarray, family: np.ndarray, families: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The places of all two rows of one block that are in different groups and whose
    lengths and bags allow a similarity of ``least``, and twice the edits that they need at least. Rows of the same part are
    compared in ``whole`` blocks only. The rows of a block stand together and belong to one ``family``. Two texts that
    have several ``families`` in common are given in the smallest one only."""
    left = np.arange(len(block))
    for step in range(1, len(block)):
        left = left[left + step < len(block)]
        left = left[block[left] == block[left + step]]
        if not len(left):
            return
        other = left + step
        longer = np.maximum(n_words[left], n_words[other])
        most = (longer * (1 - least) + 1e-9).astype(np.int64)
        longer_by = longer - np.minimum(n_words[left], n_words[other])
        near = ((group[left] != group[other]) & (whole[left] | (part[left] != part[other]))
                & (longer_by <= most))
        a, b = left[near], other[near]
        # A replaced word moves two counts. An inserted or deleted one moves one, and the lengths demand some of these.
        apart = np.abs(bags[a].astype(np.int16) - bags[b]).sum(1) + longer_by[near]
        close = apart <= 2 * most[near]
        a, b, apart = a[close], b[close], apart[close]
        given = np.zeros(len(a), bool)
        for one in families[a].T:
            given |= (one != -1) & (one < family[a]) & (families[b] == one[:, None]).any(1)
        yield a[~given], b[~given], apart[~given]


def _close(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """The rows come sorted by block. The last block waits for the next batch."""
    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        x = {c: rows.column(c).to_numpy() for c in ("id", "part", "group", "n_words")}
        x["whole"] = rows.column("low").to_numpy() == rows.column("high").to_numpy()
        bags = np.frombuffer(b"".join(map(zlib.decompress, rows.column("bag").to_pylist())), np.uint8).reshape(-1, BAG_BINS)
        families = family_table(rows.column("families").combine_chunks())
        family = rows.column("family").to_numpy()
        for a, b, apart in close_pairs(np.cumsum(_starts(rows)), x["part"], x["whole"], x["group"], x["n_words"], bags, family, families, least):
            if len(a):
                low, high = (np.where((x["id"][a] < x["id"][b]) == first, a, b) for first in (True, False))
                yield pa.record_batch({"a": pa.array(x["id"][low]), "b": pa.array(x["id"][high]), "apart": pa.array(apart.astype(np.int64)),
                                       "group_a": pa.array(x["group"][low]), "group_b": pa.array(x["group"][high])})

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows])
        last = int(np.flatnonzero(_starts(held))[-1]) if len(held) else 0
        if last:
            yield from pairs(held.slice(0, last))
            held = held.slice(last)
    if held is not None and len(held):
        yield from pairs(held)


def _starts(rows: pa.Table) -> np.ndarray:
    """Whether a row is the first one of its block."""
    new = np.ones(len(rows), bool)
    keys = [rows.column(c).to_numpy() for c in ("family", "low", "high")]
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return new


def _verify(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Similarity of the pairs, from their texts or from one byte per word."""
    for batch in batches:
        whole = pa.types.is_string(batch.column("of_a").type)
        words = (lambda x: x.as_py().encode().split()) if whole else (lambda x: x.as_py())
        ends = zip(batch.column("of_a"), batch.column("of_b"), strict=True)
        yield pa.record_batch({"a": batch.column("a"), "b": batch.column("b"), "similarity": pa.array(
            [edit_similarity(words(a), words(b), least) for a, b in ends], pa.float64())})


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, bool]:
    """docs with a _key that belongs to one text only, and whether any key occurs twice.
    The key is the id. Rows without an id, and rows whose id has several texts, get a
    number made from their text, which is above all ids."""
    text_hash = F.xxhash64(text_col)
    unnamed = text_hash.bitwiseAND(UNNAMED - 1) + UNNAMED
    keyed = docs.withColumn("_key", F.coalesce(F.col(id_col).cast("bigint"), unnamed))
    repeats = (keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("n"), F.min(text_hash).alias("a"), F.max(text_hash).alias("b"))
               .where("n > 1").select("_key", (F.col("a") != F.col("b")).alias("_several")).checkpoint())
    if repeats.isEmpty():
        return keyed, False
    return (keyed.join(repeats, "_key", "left").withColumn("_key", F.when(F.col("_several"), unnamed).otherwise(F.col("_key")))
            .drop("_several")), True


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     similarity: float = SIMILARITY, draws: int = DRAWS) -> DataFrame:
    """One row per input row: id, class_id (smallest id with the same text), group_id
    (smallest id reachable over near copies) and kept (id = group_id).

    Two texts are near copies if at most 1 - ``similarity`` of their words have to be
    changed, inserted or deleted. Null texts and texts without words stand alone and are
    kept. A row without an id takes part under a number made from its text, which is
    above all ids; so do texts that share an id with another text. Rows repeated under one
    id are one document. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed, repeats = _keyed(docs, id_col, text_col)
    return _groups(keyed.select(F.col(id_col).cast("bigint").alias("own"), F.col("_key").alias("id"), F.col(text_col).alias("text")),
                   repeats, similarity, draws).select(F.col("own").alias("id"), "class_id", "group_id", "kept")


def _groups(texts: DataFrame, repeats: bool, similarity: float, draws: int) -> DataFrame:
    """own, id, class_id, group_id and kept for texts (own, id, text) in which an id has one text."""
    single = (lambda x: x.dropDuplicates(["id"])) if repeats else (lambda x: x)
    rows = (texts.select("own", "id", F.unhex(F.md5("text")).alias("content"), "text").mapInArrow(
        lambda b: _sketch(b, draws), "own long, id long, content binary, n_words long, runs array<long>, places array<long>, bag binary, codes binary").checkpoint())
    worded = rows.where("n_words > 0")
    classes = worded.groupBy("content").agg(F.min("id").alias("class_id"))
    leaders = single(worded.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi"))

    drawn = leaders.select("id", F.inline(F.arrays_zip(F.col("runs").alias("sketch"), F.col("places").alias("at"))))
    repeated = drawn.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("sketch")
    drawn = drawn.join(repeated, "sketch").select("id", "sketch", "at").checkpoint()
    suspects = drawn.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")
    suspects = leaders.select("id", "n_words", "bag", "codes").join(suspects, "id").checkpoint()
    bodies = single(texts.select("id", "text").join(suspects.select("id"), "id", "left_semi")).checkpoint()

    def aligned(pairs: DataFrame, content: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(content.toDF(end, f"of_{end}"), end)
        # Aligning costs far more than its input's size suggests, so all tasks share it.
        return (pairs.select("a", "b", "of_a", "of_b").repartition(shuffle_partitions(texts.sparkSession), "a", "b").mapInArrow(lambda b: _verify(b, similarity), "a long, b long, similarity double")
                .where(F.col("similarity") >= similarity).select("a", "b").checkpoint())

    # One byte per word can only make texts more alike, so few pairs need their texts.
    likely = lambda pairs: aligned(pairs, suspects.select("id", "codes"))
    verified = lambda pairs: aligned(pairs, bodies)
    compared = _pairs_with_hubs(drawn).checkpoint()
    links = verified(likely(compared))
    members = _members(links)
    rest = _pairs_between_groups(drawn, suspects.drop("codes"), members, similarity).join(compared, ["a", "b"], "left_anti").checkpoint()
    rest = rest.join(likely(rest), ["a", "b"], "left_semi").checkpoint()
    # The nearest pair of each group comes first, since one link makes all others between two groups needless.
    ends = F.explode(F.array("group_a", "group_b")).alias("end")
    nearest = rest.select(ends, "apart", "a", "b").groupBy("end").agg(F.min(F.struct("apart", "a", "b")).alias("p")).select("p.a", "p.b").distinct()
    members = _members(verified(nearest), members)
    for end in ("a", "b"):
        rest = rest.join(members.select(F.col("id").alias(end), F.col("group").alias(f"now_{end}")), end, "left")
    apart = F.coalesce("now_a", "a") != F.coalesce("now_b", "b")
    members = _members(verified(rest.where(apart).select("a", "b").join(nearest, ["a", "b"], "left_anti")), members)
    groups = members.select(F.col("id").alias("class_id"), F.col("group").alias("group_id"))
    known = classes.join(groups, "class_id", "left").withColumn("group_id", F.coalesce("group_id", "class_id"))
    own = rows.select("own", "id", F.when(F.col("n_words") > 0, F.col("content")).alias("content"))
    return (own.join(known, "content", "left")
            .select("own", "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("group_id", "id").alias("group_id"))
            .withColumn("kept", F.col("id") == F.col("group_id")))


def _members(links: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """id and group of every class with a link, or in a group ``before`` these links."""
    if before is not None:
        links = links.unionByName(before.select(F.col("id").alias("a"), F.col("group").alias("b")))
    return component_of_nodes(links).select(F.col("node").alias("id"), F.col("component").alias("group"))


def _ordered_pairs(drawn: DataFrame) -> DataFrame:
    """Ordered sketches of two runs: every run with each one behind it in the same text
    whose draw has a number at most NEARBY_DRAWS away."""
    further = drawn.select("id", F.struct("sketch", "at").alias("second"))
    same_size = (F.col("at") % 100 < SHORT_DRAW) == (F.col("second.at") % 100 < SHORT_DRAW)
    return (drawn.join(further, "id").where(F.col("second.at") > F.col("at"))
            .where(same_size & (F.abs(F.col("second.at") % 100 - F.col("at") % 100) <= NEARBY_DRAWS))
            .select("id", F.xxhash64("sketch", "second.sketch").alias("sketch")))


def _pairs_with_hubs(drawn: DataFrame) -> DataFrame:
    """Every class with the best connected class of each of its sketches. Sketches of
    draws with nearby numbers are enough here."""
    sketches = _ordered_pairs(drawn)
    sizes = sketches.groupBy("sketch").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = sketches.join(sizes, "sketch").checkpoint()
    weights = shared.groupBy("id").agg(F.sum("size").alias("weight"))
    hubs = shared.join(weights, "id").groupBy("sketch").agg(F.max(F.struct("weight", "id"))["id"].alias("hub"))
    return (shared.join(hubs, "sketch").where("id <> hub")
            .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())


def _families(grouped: DataFrame) -> DataFrame:
    """id, group and families of the classes (id, sketch, group) that hold a run found in more than
    one group.

    The leading run of a class is the one that most classes hold. A run belongs to the family of
    the run that leads most of its classes, if that is at least half of them, else to its own. So two
    classes with a common run have a family in common, and a family isn't much larger than its runs.
    """
    size = F.count(F.lit(1)).alias("size")
    several = grouped.groupBy("sketch").agg(size, F.min("group").alias("a"), F.max("group").alias("b")).where("a <> b")
    held = grouped.join(several.select("sketch", "size"), "sketch").checkpoint()
    leading = held.groupBy("id").agg(F.max(F.struct("size", "sketch"))["sketch"].alias("leading"))
    led = held.join(leading, "id").groupBy("sketch", "size", "leading").agg(F.count(F.lit(1)).alias("n"))
    family = (led.groupBy("sketch", "size").agg(F.max(F.struct("n", "leading")).alias("most"))
              .select("sketch", F.when(F.col("most.n") * 2 >= F.col("size"), F.col("most.leading")).otherwise(F.col("sketch")).alias("family")))
    return held.join(family, "sketch").groupBy("id", "group").agg(F.collect_set("family").alias("families"))


def _with_largest_group(members: DataFrame) -> DataFrame:
    """The members of each family with its largest group, that group's size and the number of
    classes outside it."""
    sizes = members.groupBy("family", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("family").agg(F.sum("n").alias("all"), F.max(F.struct("n", "group")).alias("most"))
               .select("family", F.col("most.group").alias("largest"), F.col("most.n").alias("inside"), (F.col("all") - F.col("most.n")).alias("outside")))
    return members.join(largest, "family")


def _pairs_between_groups(drawn: DataFrame, suspects: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """All classes of different groups that drew a run in common and may be near copies, each two
    once. ``suspects`` are the classes that share two runs or more with others."""
    grouped = drawn.join(groups, "id", "left").select("id", "sketch", F.coalesce("group", "id").alias("group")).checkpoint()
    families = _families(grouped).checkpoint()
    blocks = _blocks(_with_largest_group(families.select("id", "group", F.explode("families").alias("family"))).checkpoint())
    return (blocks.join(suspects.join(families.select("id", "families"), "id"), "id")
            .repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
            .mapInArrow(lambda b: _close(b, similarity), "a long, b long, apart long, group_a long, group_b long"))


def _blocks(members: DataFrame) -> DataFrame:
    """The classes of each family in blocks of bounded size. Those of its largest group
    are dealt out and meet the others only; so just the others, which are few, are copied."""
    parts = lambda n: F.ceil(F.col(n) / BLOCK_PART).cast("int")
    dealt = lambda n: F.pmod(F.xxhash64("id"), parts(n)).cast("int")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), parts(n) - 1))
    shape = ["id", "group", "family", "part", "low", "high"]
    others = members.where("group <> largest").withColumn("part", dealt("outside"))
    among = others.withColumn("other", numbers("outside")).withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    # Blocks of the largest group have a negative number, so that they are never taken for whole ones.
    across = others.withColumn("low", F.explode(F.sequence(-parts("inside"), F.lit(-1)))).withColumn("high", F.col("part")).withColumn("part", F.lit(1))
    inside = members.where("group = largest").withColumn("low", -1 - dealt("inside")).withColumn("high", numbers("outside")).withColumn("part", F.lit(0))
    return among.where("outside > 1").select(shape).unionByName(across.select(shape)).unionByName(inside.select(shape))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       similarity: float = SIMILARITY) -> DataFrame:
    """The rows and columns of docs without the documents that are a copy or near copy of
    another one that stays: the one with the smallest id of each group. Of rows repeated
    under one id with one text, one stays. Texts without words all stay, but for such repeats."""
    ensure_checkpoint_dir(docs.sparkSession)
    keyed, repeats = _keyed(docs, id_col, text_col)
    groups = _groups(keyed.select(F.col("_key").alias("own"), F.col("_key").alias("id"), F.col(text_col).alias("text")), repeats, similarity, DRAWS)
    left = keyed.join(groups.where(~F.col("kept")).select(F.col("id").alias("_key")).distinct(), "_key", "left_anti")
    return (left.dropDuplicates(["_key"]) if repeats else left).select(docs.columns)
