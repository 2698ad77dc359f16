"""Quality scores of texts from document statistics.

Random Fourier features approximate a Gaussian kernel over a few statistics of a
document, so that kernel ridge regression becomes a linear fit: every partition
adds up its share of the normal equations, and the driver solves one small system.
Isotonic regression on rows kept apart turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmap.llm.words import mix, split_words, text_blocks
from fleetmap.session import ensure_checkpoint_dir

FEATURES = 160
KERNEL_WIDTH = 3.0
RIDGE = 1e-4
CALIBRATION_PART = 4
BINS = 1000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,;:?", "shout": b"!", "bar": b"|<>{}[]",
    "symbol": b"#$%&*@^~=+_\\", "line": b"\n"}


@dataclass(frozen=True)
class QualityModel:
    """score = calibrated(weights . cos(directions x + phases)), x being the
    statistics after (x - mean) / spread."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    chances: np.ndarray

    def fourier(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.spread, -8, 8)
        return np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.fourier(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), self.levels, self.chances), 0, 1)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text of a block; all are 0 for an empty text."""
    words = split_words(data, offsets)
    n = np.diff(words.first)
    size = np.diff(offsets)
    share = lambda mask: np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]) / np.maximum(size, 1)
    columns = [np.log1p(size), np.log1p(n), (size - n) / np.maximum(n, 1)]
    for letters in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(letters)] = True
        columns.append(np.sqrt(share(table[data])))
    hashes, owner = words.hashes(), words.owner()
    again = np.zeros(len(hashes) + 1)
    again[2:] = np.cumsum((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) if len(hashes) > 1 else 0
    columns.append(np.diff(again[words.first]) / np.maximum(n, 1))
    _, first = np.unique(mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    columns.append(np.bincount(owner[first], minlength=len(n)) / np.maximum(n, 1))
    return np.stack(columns, 1)


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and stats (see text_statistics) for every row; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column("text")):
                stats = text_statistics(data, offsets)
                ends = np.arange(len(stats) + 1, dtype=np.int32) * stats.shape[1]
                yield pa.record_batch({"id": batch.column("id").slice(row, len(stats)), "stats": pa.ListArray.from_arrays(
                    ends, pa.array(stats.astype(np.float32).reshape(-1)))})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(measure, "id long, stats array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1).astype(float)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to the values (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, k = blocks.pop()
            u, x, m = blocks[-1]
            blocks[-1] = [(u * x + v * w) / (x + w), x + w, m + k]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train_quality_model(stats: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                        features: int = FEATURES, seed: int = 3) -> QualityModel | None:
    """Fit on the rows of ``stats`` that ``labels`` marks 0 or 1; null labels don't
    count, and an id that is labelled twice counts twice. None without any label.
    One in CALIBRATION_PART + 1 of the rows, drawn by a hash of the id, calibrates."""
    marks = labels.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("double").alias("label")).where("label in (0, 1)")
    known = stats.join(marks, "id").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(CALIBRATION_PART + 1)))
    width = len(_CLASSES) + 5
    sums = known.agg(*[f(F.col("stats")[i].cast("double")) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    if sums[0] is None:
        return None
    draw = np.random.default_rng(seed)
    blank = QualityModel(np.array(sums[0::2]), np.maximum(np.array(sums[1::2]), 1e-3),
                         draw.normal(size=(width, features)) / KERNEL_WIDTH, draw.uniform(0, 2 * np.pi, features),
                         np.zeros(features), np.zeros(1), np.zeros(1))
    upper = np.triu_indices(features + 1)

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 1))
        for batch in batches:
            rows = np.column_stack((blank.fourier(_matrix(batch.column("stats"))), np.asarray(batch.column("label")) - 0.5))
            total += rows.T @ rows
        if total.any():
            yield pa.record_batch({"cell": pa.array(np.arange(len(upper[0]))), "value": pa.array(total[upper])})

    fit = known.where("part > 0") if not known.where("part > 0").isEmpty() else known
    cells = (fit.select("stats", "label").mapInArrow(normal_equations, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas())
    both = np.zeros((features + 1, features + 1))
    cell = cells["cell"].to_numpy()
    both[upper[0][cell], upper[1][cell]] = both[upper[1][cell], upper[0][cell]] = cells["value"]
    rows = max(1.0, np.trace(both[:-1, :-1]))
    weights = np.linalg.solve(both[:-1, :-1] + RIDGE * rows * np.eye(features), both[:-1, -1])
    fitted = QualityModel(**{**blank.__dict__, "weights": weights})

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.clip(fitted.raw(_matrix(batch.column("stats"))), -1, 1)
            yield pa.record_batch({"level": pa.array(np.round(raw * BINS).astype(np.int64)), "label": batch.column("label")})

    apart = known.where("part = 0") if not known.where("part = 0").isEmpty() else known
    bins = (apart.select("stats", "label").mapInArrow(levels, "level long, label double")
            .groupBy("level").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).orderBy("level").toPandas())
    chances = isotonic((bins["good"] / bins["n"]).to_numpy(), bins["n"].to_numpy())
    return QualityModel(**{**fitted.__dict__, "levels": bins["level"].to_numpy() / BINS, "chances": chances})


def score_statistics(stats: DataFrame, model: QualityModel | None) -> DataFrame:
    """id and score, the estimated probability of label 1, for every row of
    document_statistics. Empty texts are scored by their statistics like any other;
    without a model every score is 0.5."""
    if model is None:
        return stats.select("id", F.lit(0.5).alias("score"))
    shared = stats.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": batch.column("id"), "score": pa.array(shared.value.score(_matrix(batch.column("stats"))))})

    return stats.select("id", "stats").mapInArrow(score, "id long, score double")


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """One row per row of docs: id and score. The model is fitted on the documents
    that ``labels`` marks. Repeated rows are scored each; other columns are ignored."""
    ensure_checkpoint_dir(docs.sparkSession)
    stats = document_statistics(docs, id_col, text_col).checkpoint()
    return score_statistics(stats, train_quality_model(stats, labels, label_col, id_col))
