"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training adds up n-gram counts by language across the cluster. The model is one
matrix of log-probabilities, languages by buckets, of a size fixed by the number
of buckets, and goes to all executors. Texts are scored in blocks with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetmap.llm.words import mix, text_blocks

ORDERS = (1, 2, 3)
BUCKETS = 1 << 15
TRAINING_TEXTS = 4000
UNDETERMINED = "und"
FOREIGN = -2.0
CHANCE = 6.0


@dataclass(frozen=True)
class LanguageModel:
    """log_probs[l, b]: log-probability of bucket b in languages[l]."""

    languages: tuple[str, ...]
    priors: np.ndarray
    log_probs: np.ndarray

    def usual_fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Mean and deviation of an n-gram's log-probability in texts of each language."""
        share = np.exp(self.log_probs) / np.exp(self.log_probs).sum(1, keepdims=True)
        mean = (share * self.log_probs).sum(1)
        return mean, np.sqrt((share * self.log_probs ** 2).sum(1) - mean ** 2)


def gram_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all character n-grams of a block of texts, and where those
    of each text begin. Runs of characters other than letters count as one space."""
    text = data.tobytes().decode()
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lead = (data & 0xC0) != 0x80
    starts = np.concatenate(([0], np.cumsum(lead)))[offsets]
    letter = (chars > 127) | ((chars | 32) >= 97) & ((chars | 32) <= 122)
    chars = np.where(letter, chars, 32).astype(np.uint64)
    edge = np.zeros(len(chars) + 1, bool)
    edge[starts] = True
    keep = letter.copy()
    keep[1:] |= letter[:-1] | edge[1:-1]
    keep[:1] = True
    starts = np.concatenate(([0], np.cumsum(keep)))[starts]
    chars = chars[keep]
    owner_end = np.repeat(starts[1:], np.diff(starts))
    grams, places = [], []
    h = np.zeros(len(chars), np.uint64)
    for n in range(1, max(ORDERS) + 1):
        size = len(chars) - n + 1
        if size <= 0:
            break
        h = h[:size] * np.uint64(0x100000001B3) + chars[n - 1:] + np.uint64(1)
        if n in ORDERS:
            inside = np.flatnonzero(np.arange(n, len(chars) + 1) <= owner_end[:size])
            grams.append((mix(h[inside]) % np.uint64(buckets)).astype(np.int32))
            places.append(np.searchsorted(inside, starts))
    return grams, places


def _counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    texts: dict[str, int] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for row, data, offsets in text_blocks(batch.column("text")):
            grams, places = gram_buckets(data, offsets, buckets)
            own = langs[row:row + len(offsets) - 1]
            for lang in set(own):
                of = own == lang
                counts = total.setdefault(lang, np.zeros(buckets, np.int64))
                texts[lang] = texts.get(lang, 0) + int(of.sum())
                for g, at in zip(grams, places, strict=True):
                    counts += np.bincount(g[np.repeat(of, np.diff(at))], minlength=buckets)
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.record_batch({"lang": pa.array([lang] * (len(used) + 1)),
                               "bucket": pa.array(np.concatenate((used, [-1]))),
                               "n": pa.array(np.concatenate((counts[used], [texts[lang]])))})


def train_language_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                         per_language: int = TRAINING_TEXTS, buckets: int = BUCKETS) -> LanguageModel:
    """Fit on the rows whose language and text are known: about ``per_language``
    texts of each language, chosen by a hash of their id, or all if there are fewer."""
    known = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw")) \
        .where("lang is not null and text is not null")
    shares = {r["lang"]: min(1.0, per_language / r["n"]) for r in
              docs.select(F.col(lang_col).alias("lang")).where("lang is not null").groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not shares:
        return LanguageModel((), np.zeros(0), np.zeros((0, buckets)))
    least = F.lit(0.0)
    for lang, share in shares.items():
        least = F.when(F.col("lang") == lang, F.lit(share)).otherwise(least)
    drawn = known.where(F.pmod("draw", F.lit(1_000_003)) < least * 1_000_003).select("lang", "text")
    rows = (drawn.mapInArrow(lambda b: _counts(b, buckets), "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(rows["lang"].unique()))
    counts = np.full((len(languages), buckets), 0.5)
    texts = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        own = rows[rows["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[i, grams["bucket"]] += grams["n"]
        texts[i] = own.loc[own["bucket"] < 0, "n"].sum()
    return LanguageModel(languages, np.log(texts / texts.sum()), np.log(counts / counts.sum(1, keepdims=True)))


def score_block(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-posteriors up to a constant, texts by languages, and the n-grams of each text."""
    scores = np.tile(model.priors, (len(offsets) - 1, 1))
    grams, places = gram_buckets(data, offsets, model.log_probs.shape[1])
    counts = np.zeros(len(offsets) - 1, np.int64)
    for g, at in zip(grams, places, strict=True):
        counts += np.diff(at)
        for i, table in enumerate(model.log_probs):
            sums = np.concatenate(([0.0], np.cumsum(table[g])))
            scores[:, i] += sums[at[1:]] - sums[at[:-1]]
    return scores, counts


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, lang_pred, score (the posterior probability of that
    language) and fit: how far the text's mean log-probability by n-gram is above what
    the language has, after CHANCE deviations are allowed for, which matter in short
    texts. Under FOREIGN, the text is in none of the known languages. fit is null where
    there is no language. Null texts and texts without any letter are ``und`` with
    score 0, as is everything if the model knows no language. Repeated rows are
    scored each, ties go to the first language by name, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], object)
    mean, deviation = model.usual_fit()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            sure, fit = np.zeros(batch.num_rows), np.full(batch.num_rows, np.nan)
            for row, data, offsets in text_blocks(batch.column("text")):
                if not own.languages:
                    break
                scores, grams = score_block(own, data, offsets)
                top = scores.argmax(1)
                rows = slice(row, row + len(top))
                best[rows] = top
                own_fit = (scores[np.arange(len(top)), top] - own.priors[top]) / np.maximum(grams, 1) - mean[top]
                fit[rows] = own_fit + CHANCE * deviation[top] / np.sqrt(np.maximum(grams, 1))
                sure[rows] = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
            readable = np.asarray(batch.column("readable"))
            best[~readable], sure[~readable], fit[~readable] = len(names) - 1, 0.0, np.nan
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(names[best].tolist(), pa.string()),
                                   "score": pa.array(sure), "fit": pa.array(fit, from_pandas=True)})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.lower(text_col).alias("text"), has_letter(F.col(text_col)).alias("readable"))
    return rows.mapInArrow(score, "id long, lang_pred string, score double, fit double")


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def drop_foreign(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows and columns of docs whose text is in a language that the model knows.

    Null texts and texts without a letter go. If the model knows no language, all other
    texts stay. Each row is judged by its own text, whatever its id; repeated rows stay
    repeated.
    """
    judged = docs.withColumn("_text_hash", F.xxhash64(text_col))
    found = identify_language(judged, model, "_text_hash", text_col)
    known = found.where(F.col("fit").isNull() | (F.col("fit") >= FOREIGN)).select(F.col("id").alias("_text_hash")).distinct()
    readable = judged.where(has_letter(F.col(text_col)))
    return readable.join(known, "_text_hash", "left_semi").drop("_text_hash")
