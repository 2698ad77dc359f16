"""Near duplicates among embeddings by product quantisation.

Every vector lies in the inverted list of its nearest coarse centroid, and its
residual is coded by one code word per subspace. A query looks into lists near to
it, reads approximate distances off a table of its distances to the code words, and
computes the exact cosine for what remains.

A list is left out only if the hyperplane between it and the query's own list is
farther away than partners reach. If offsets between partners point anywhere, their
part across a given plane is about their length over the root of the dimension, and
MARGIN times that is enough. Offsets that lie in few directions reach farther. So some
vectors are compared with all others first, and the margin is widened until all but
a hundredth of them find every partner. If too few of them have partners to tell, only lists
that cannot hold any are left out. A
coded vector is left out only if its table distance exceeds the threshold by more
than its own coding error, which loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.operators.components import component_of_nodes
from fleetmap.session import ensure_checkpoint_dir

COSINE = 0.9
TRAINING_VECTORS = 20_000
LISTS = 4096
MARGIN = 2.5
MEASURED, LEAST_MEASURED, COMPLETE = 1000, 20, 0.99
SUBSPACES, WORDS = 8, 64
LIST_PART, QUERY_PART = 4_000, 40_000
_CHUNK = 128

_CODED = "id long, n long, size int, list int, probes array<int>, codes binary, error double, unit binary"
_BLOCK = "id long, n long, size int, list int, part int, turn int, role int, codes binary, error double, unit binary"


def _means(points: np.ndarray, k: int, draw: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres."""
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = (-2 * points @ centres.T + (centres ** 2).sum(1)).argmin(1)
        n = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Codebook:
    """Coarse centroids, and for each subspace the code words of the residuals."""

    centres: np.ndarray
    words: np.ndarray

    @classmethod
    def fit(cls, units: np.ndarray, lists: int, seed: int = 5) -> Codebook:
        draw = np.random.default_rng(seed)
        centres = _means(units, lists, draw)
        rest = units - centres[cls._near(units, centres)[0]]
        parts = [_means(p, WORDS, draw) for p in np.split(rest, SUBSPACES, axis=1)]
        words = np.stack([np.concatenate((p, np.repeat(p[:1], WORDS - len(p), 0))) for p in parts])
        return cls(centres, words)

    @staticmethod
    def _near(units: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        squares = (units ** 2).sum(1)[:, None] - 2 * units @ centres.T + (centres ** 2).sum(1)
        return squares.argmin(1), squares

    def probes(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The list of each vector, and which lists lie behind a plane within reach."""
        own, squares = self._near(units, self.centres)
        apart = np.sqrt(np.maximum(0, self._near(self.centres, self.centres)[1]))[own]
        return own, squares - squares[np.arange(len(own)), own][:, None] <= 2 * reach * apart + 1e-9

    def crossings(self, queries: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
        """How far behind the planes around its list each query has partners among
        the units; -1 if it has none."""
        own, squares = self._near(queries, self.centres)
        lists = self._near(units, self.centres)[0]
        apart = np.sqrt(np.maximum(0, self._near(self.centres, self.centres)[1]))
        far = np.full(len(queries), -1.0)
        for first in range(0, len(units), 500):
            alike = queries @ units[first:first + 500].T
            q, e = np.nonzero((alike >= cosine) & (alike < 1 - 1e-12))
            other = lists[first + e]
            across = (squares[q, other] - squares[q, own[q]]) / np.maximum(2 * apart[own[q], other], 1e-12)
            np.maximum.at(far, q, np.where(own[q] == other, 0.0, across))
        return far

    def encode(self, units: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the residuals, and the distance of each vector from its code."""
        rest = np.split(units - self.centres[own], SUBSPACES, axis=1)
        codes = np.stack([self._near(r, w)[0] for r, w in zip(rest, self.words, strict=True)], 1)
        left = sum(((r - w[c]) ** 2).sum(1) for r, w, c in zip(rest, self.words, codes.T, strict=True))
        return codes.astype(np.uint8), np.sqrt(left)

    def distances(self, units: np.ndarray, own: int, codes: np.ndarray) -> np.ndarray:
        """Distances from the vectors to the coded ones of a list, by table look-up."""
        total = np.zeros((len(units), len(codes)))
        for r, w, c in zip(np.split(units - self.centres[own], SUBSPACES, axis=1), self.words, codes.T, strict=True):
            total += self._near(r, w)[1][:, c]
        return np.sqrt(np.maximum(total, 0))


def unit_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1 in double precision, filled up with zeros to ``width``."""
    out = np.zeros((len(column), width))
    sizes = np.diff(np.asarray(column.offsets))
    values = np.asarray(column.flatten()).astype(float)
    out[np.arange(width) < sizes[:, None]] = values
    out /= np.abs(out).max(1, keepdims=True)  # so that squares of extreme values neither overflow nor vanish
    return out / np.sqrt((out ** 2).sum(1, keepdims=True))


class _ListPart:
    """The coded vectors of one part of a list, and what queries found among them."""

    def __init__(self, batch: dict, width: int):
        self.__dict__.update(batch)
        self.codes = np.frombuffer(b"".join(batch["codes"]), np.uint8).reshape(-1, SUBSPACES)
        self.unit = np.frombuffer(b"".join(batch["unit"]), float).reshape(-1, width)
        self.group = np.arange(len(self.id))

    def search(self, book: Codebook, queries: dict, units: np.ndarray, cosine: float, reach: float) -> Iterator[pa.RecordBatch]:
        for first in range(0, len(units), _CHUNK):
            x = slice(first, first + _CHUNK)
            close = book.distances(units[x], int(self.list[0]), self.codes) <= reach + self.error + 1e-9
            q, e = np.nonzero(close)
            exact = np.concatenate([np.einsum("ij,ij->i", units[x][q[i:i + 50_000]], self.unit[e[i:i + 50_000]])
                                    for i in range(0, len(q), 50_000)] or [np.empty(0)])
            linked = (exact >= cosine) & (queries["id"][x][q] != self.id[e]) & (queries["size"][x][q] == self.size[e])
            q, e = q[linked], e[linked]
            if not len(q):
                continue
            found, begin = np.unique(q, return_index=True)
            lead = np.repeat(self.group[e[begin]], np.diff(np.append(begin, len(q))))
            self.unite(np.unique(np.stack((lead, self.group[e])), axis=1))
            yield _links(queries["id"][x][found], np.bincount(q, self.n[e])[found], self.id[e[begin]])

    def unite(self, pairs: np.ndarray) -> None:
        """Join the groups of entries that one query links."""
        parent = {}

        def top(i: int) -> int:
            while i in parent:
                i = parent[i]
            return i

        for a, b in pairs.T.tolist():
            if (a := top(a)) != (b := top(b)):
                parent[max(a, b)] = min(a, b)
        if parent:
            to = np.arange(len(self.group))
            for i in parent:
                to[i] = top(i)
            self.group = to[self.group]

    def joined(self) -> pa.RecordBatch:
        moved = self.group != np.arange(len(self.group))
        return _links(self.id[moved], np.zeros(moved.sum()), self.id[self.group[moved]])


def _links(ids: np.ndarray, n: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": pa.array(ids), "n": pa.array(n.astype(np.int64)), "other": pa.array(other)})


def _columns(batch: pa.RecordBatch) -> dict:
    return {c: batch.column(c).to_pylist() if c in ("codes", "unit") else np.asarray(batch.column(c)) for c in batch.schema.names}


def _search(batches: Iterator[pa.RecordBatch], shared, width: int, cosine: float, reach: float) -> Iterator[pa.RecordBatch]:
    """The rows come sorted by block, the entries of a list part before its queries."""
    part, held, key = None, [], None
    for batch in batches:
        rows = _columns(batch)
        marks = np.stack([rows[c] for c in ("list", "part", "turn", "role")], 1)
        cuts = np.concatenate(([0], np.flatnonzero((marks[1:] != marks[:-1]).any(1)) + 1, [len(marks)]))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            own = {c: v[a:b] for c, v in rows.items()}
            if tuple(marks[a, :3]) != key:
                if part:
                    yield part.joined()
                part, held, key = None, [], tuple(marks[a, :3])
            if marks[a, 3] == 0:
                held.append(own)
                continue
            if part is None and held:
                part = _ListPart({c: sum((h[c] for h in held), []) if c in ("codes", "unit") else np.concatenate([h[c] for h in held])
                                  for c in own}, width)
            if part:
                units = np.frombuffer(b"".join(own["unit"]), float).reshape(-1, width)
                yield from part.search(shared.value, own, units, cosine, reach)
    if part:
        yield part.joined()


def _measured_margin(distinct: DataFrame, shared, asked, width: int, cosine: float, reach: float) -> float:
    """How far behind a plane partners are looked for: as far as the partners of
    nearly all of the asked vectors lie, found by comparing these with all vectors."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        far = np.full(len(asked.value), -1.0)
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                column = pa.array(whole.column("vector").slice(first, 2000).to_pylist(), pa.list_(pa.float64()))
                far = np.maximum(far, shared.value.crossings(asked.value, unit_vectors(column, width), cosine))
        has = np.flatnonzero(far >= 0)
        yield pa.record_batch({"query": pa.array(has), "far": pa.array(far[has])})

    rows = distinct.select("vector").mapInArrow(measure, "query long, far double").groupBy("query").agg(F.max("far").alias("far")).toArrow()
    if len(rows) < LEAST_MEASURED:
        return reach
    return min(reach, max(reach * MARGIN / width ** 0.5, float(np.quantile(np.asarray(rows.column("far")), COMPLETE, method="higher"))))


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE,
                       training_vectors: int = TRAINING_VECTORS) -> DataFrame:
    """One row per input row: id, n_links (other rows whose cosine with this one is
    ``cosine`` or more), component_id (smallest id reachable over links) and kept
    (id = component_id).

    Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing, and vectors of different lengths don't link with each other.
    Equal vectors are searched once and counted as often as they occur. Vectors of
    few dimensions are searched exactly. The codes are fitted on up to ``training_vectors`` distinct vectors; all vectors are indexed
    and searched. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(usable & F.col(id_col).isNotNull(), vector).alias("vector"))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).checkpoint()
    total, longest = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not total:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    width = -(-longest // SUBSPACES) * SUBSPACES
    reach = float(np.sqrt(2 - 2 * cosine)) + 1e-7
    sample = distinct.select("vector").orderBy(F.xxhash64("id")).limit(training_vectors).toArrow().column("vector").combine_chunks()
    known_units = unit_vectors(sample, width)
    shared = spark.sparkContext.broadcast(Codebook.fit(known_units, int(min(LISTS, max(1, 2 * total ** 0.5)))))
    margin = _measured_margin(distinct, shared, spark.sparkContext.broadcast(known_units[:MEASURED]), width, cosine, reach)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = shared.value
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                units = unit_vectors(pa.array(batch.column("vector").to_pylist(), pa.list_(pa.float64())), width)
                own, near = book.probes(units, margin)
                codes, error = book.encode(units, own)
                yield pa.record_batch({
                    "id": batch.column("id"), "n": batch.column("n"), "size": batch.column("size"), "list": pa.array(own.astype(np.int32)),
                    "probes": pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(near.sum(1)))).astype(np.int32),
                                                       pa.array(np.nonzero(near)[1].astype(np.int32))),
                    "codes": pa.array([c.tobytes() for c in codes], pa.binary()), "error": pa.array(error),
                    "unit": pa.array([u.tobytes() for u in units], pa.binary())})

    coded = distinct.select("id", "n", F.size("vector").alias("size"), "vector").mapInArrow(encode, _CODED).checkpoint()
    # Long lists and lists with many queries are split into a grid of blocks.
    asked = coded.select(F.explode("probes").alias("list")).groupBy("list").agg(F.count(F.lit(1)).alias("asked"))
    grid = (coded.groupBy("list").agg(F.count(F.lit(1)).alias("held")).join(asked, "list")
            .select("list", F.ceil(F.col("held") / LIST_PART).cast("int").alias("parts"), F.ceil(F.col("asked") / QUERY_PART).cast("int").alias("turns")))
    drawn = F.xxhash64("id")
    entries = (coded.join(grid, "list").withColumn("part", F.pmod(drawn, "parts").cast("int"))
               .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).withColumn("role", F.lit(0)))
    queries = (coded.drop("list").withColumn("list", F.explode("probes")).join(grid, "list").withColumn("turn", F.pmod(drawn, "turns").cast("int"))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("role", F.lit(1))
               .withColumn("codes", F.lit(None).cast("binary")))
    columns = [c.split()[0] for c in _BLOCK.split(", ")]
    found = (entries.select(columns).unionByName(queries.select(columns)).repartition("list", "part", "turn")
             .sortWithinPartitions("list", "part", "turn", "role")
             .mapInArrow(lambda b: _search(b, shared, width, cosine, reach), "id long, n long, other long").checkpoint())
    linked = found.groupBy("id").agg(F.sum("n").alias("linked"))
    groups = component_of_nodes(found, "id", "other").select(F.col("node").alias("id"), "component")
    known = (distinct.join(linked, "id", "left").join(groups, "id", "left")
             .select("vector", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return rows.join(known, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))
