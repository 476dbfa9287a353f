"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination and tokenization.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
Empty tables, null IDs and extra columns (including their null values) pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from quayside.llm import bpe
from quayside.llm.decontamination import drop_contaminated
from quayside.llm.jobs import BYTE_TOKENIZER, QUALITY, get_tokenizer_path
from quayside.llm.line_templates import strip_template_lines
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.quality import drop_low_quality, fit_quality_model
from quayside.llm.text import empty_if_null
from quayside.sources.tables import read_table
from quayside.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all documents with no words."""
    model = fit_quality_model(docs, QUALITY.training_labels(spark, sf_dir))
    return drop_low_quality(docs, model, QUALITY.threshold)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each recurring line template only in its first document, and drop documents that lose all their words.

    ``n_chars`` is recomputed. Null and empty texts are left unchanged.
    """
    return strip_template_lines(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on five-word shingles), keeping the smallest ID in each cluster.

    Rows with the same ID and text are deduplicated. Texts with no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag.

    Null text is encoded as an empty string.
    """
    return bpe.round_trip(docs, get_tokenizer_path(BYTE_TOKENIZER)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded_text") == empty_if_null("text")).alias("lossless"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
