"""Named queries over the corpus tables of one folder: each applies an operator of
this package to its whole table and adds the columns that sum up the outcome."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmap.llm import (
    captures,
    filter_audit,
    language,
    leaks,
    near_copies,
    quality,
    repeats,
    secrets,
    segmentation,
    token_counts,
    url_rules,
    vectors,
)

TOKEN_LIMIT = 4096
GOOD_QUALITY = 0.3
PIECE_MODEL = "piece_bpe_32k.model"
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in a folder of tokenizers (by default the one that TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def id_part(column: str, parts: int) -> Column:
    """A fixed part (0 up to parts - 1) for each id, to hold rows out of training."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, by kind, and a digest of the strong ones."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["rank"] < len(secrets.STRONG))
    return found.select(F.col("id").alias("doc_id"), *[secrets.count_of(k).alias(f"n_{k}") for k in secrets.STRONG],
                        F.sha2(secrets.describe(strong), 256).alias("base_sha256"), secrets.describe(F.col("spans")).alias("spans"),
                        (F.size("spans") - F.size(strong)).cast("bigint").alias("n_linked"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(table(spark, tables_dir, "documents"), piece_model())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its address: by site where a site rule fits, else by unwanted words."""
    sites = tuple(url_rules.site_rule(verdict, site) for verdict, site in SITE_RULES)
    judged = url_rules.judge_addresses(table(spark, tables_dir, "pages"), sites + url_rules.UNWANTED)
    by_site = F.col("rule_rank") >= url_rules.SITE_RANK
    return judged.select("page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~by_site, F.col("rule")).alias("unwanted_words"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat a passage found elsewhere, and a digest of the rest."""
    cut = repeats.remove_repeated_passages(table(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out quarter."""
    docs = table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(id_part("doc_id", 4) != 2))
    return language.identify_language(docs, model).select(
        F.col("id").alias("doc_id"), (id_part("id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids, with its next best segmentations."""
    return segmentation.encode_pieces(table(spark, tables_dir, "documents"), piece_model()).withColumnRenamed("id", "doc_id")


def near_copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of copies and near copies that every document belongs to."""
    return near_copies.near_copy_groups(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, by a model that has not seen the held-out fifth."""
    labels = table(spark, tables_dir, "labels").where(id_part("doc_id", 5) != 0)
    scores = quality.score_quality(table(spark, tables_dir, "documents"), labels)
    return scores.select(F.col("id").alias("doc_id"), (id_part("id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark passages, with the passage and its place."""
    found = leaks.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id").withColumnRenamed("item", "item_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate embeddings that every vector belongs to."""
    return vectors.near_vector_groups(table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of all pages written as web archives, by site and time. Pages state no capture time."""
    index = captures.archive_captures(table(spark, tables_dir, "pages"))
    return index.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at", "archive", "offset", "length")


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes from each source, at every step of every order."""
    return filter_audit.audit_filter_orders(filter_audit.failure_cells(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")))
