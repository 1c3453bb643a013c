"""Jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.llm import (
    bpe,
    exact_dedup,
    html_text,
    packing,
    pii,
    quality_model,
    quality_rules,
    repeated_passages,
    simhash,
    toxicity,
    warc,
    whitening,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(doc_id: str = "doc_id") -> Column:
    """A third of all ids, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the documents that are not held out."""
    return _table(spark, tables_dir, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.learn(docs, training_labels(spark, tables_dir))
    return toxicity.with_score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= toxicity.MIN_SCORE).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return pii.find_personal_data(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into token sequences."""
    return packing.pack(_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of each document and whether the quality rules keep it."""
    return quality_rules.apply_rules(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels that are not held out."""
    scored = quality_model.quality_scores(_table(spark, tables_dir, "documents"), training_labels(spark, tables_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.with_digests(bpe.encode_documents(_table(spark, tables_dir, "documents"), path))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page as its archived record tells it."""
    return warc.archive_and_read_back(_table(spark, tables_dir, "pages")).drop("url")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    cut = repeated_passages.remove_repeats(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["n"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.coalesce(F.sha2("kept", 256), "text_sha256").alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its leading whitened components."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
