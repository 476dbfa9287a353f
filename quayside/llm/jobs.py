"""Predefined jobs that each apply one corpus operator to a full table in a data directory."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    octet_length,
    sha2,
    size,
    sort_array,
)

from quayside.llm import bpe
from quayside.llm.decontamination import find_contamination
from quayside.llm.host_rules import (
    DOCUMENT_METRICS,
    apply_host_rules,
    add_document_metrics,
)
from quayside.llm.line_templates import drop_template_lines
from quayside.llm.minmax_hash import MinMaxHash
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import fit_quality_model, score_quality
from quayside.llm.repeated_spans import remove_repeated_spans
from quayside.llm.text import empty_if_null, split_into_words
from quayside.llm.token_counts import count_tokens
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity
from quayside.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from quayside.sources.tables import read_table
from quayside.workspace import materialize

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Terms that flag a hostname as adult, gambling, drug or advertising spam.
BLOCKED_HOST_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


@dataclass(frozen=True)
class ClassificationTask:
    """Binary classification settings: the target column in ``labels``, the held-out fold and the decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether a row's ``doc_id`` is in the held-out fold. Null ids are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read ``doc_id`` and ``label`` for all rows outside the held-out fold."""
        labels = read_table(spark, data_dir, "labels").where(~self.held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def predictions(self, scored_docs: DataFrame, score_col: str) -> DataFrame:
        """Apply the decision threshold and return ``doc_id``, ``held_out``, ``score`` and ``predicted``."""
        predicted = (col(score_col) >= self.threshold).cast("int").alias("predicted")
        return scored_docs.select(
            "doc_id",
            self.held_out().alias("held_out"),
            col(score_col).alias("score"),
            predicted,
        )


QUALITY = ClassificationTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = ClassificationTask("toxic", folds=3, held_out_fold=1, threshold=0.7)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Count UTF-8 bytes and SentencePiece tokens per document, and flag documents over the context length ``limit``."""
    return count_tokens(
        _read_texts(spark, data_dir), get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(empty_if_null("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans found in earlier documents, and return word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_spans(_read_texts(spark, data_dir)).withColumn(
        "kept", split_into_words("text")
    )
    n_words = (size("kept") + col("n_removed")).alias("n_words")
    return deduplicated.select(
        "doc_id",
        n_words,
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by ten-word benchmark windows, and hash the ids of the matching items."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    digest = sha2(
        array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
    )
    n_items = size("item_ids").cast("bigint").alias("n_items")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on four of the five label folds."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, QUALITY.training_labels(spark, data_dir))
    return QUALITY.predictions(score_quality(docs, model), "quality_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity after deobfuscation, with a model trained on two of the three label folds."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.predictions(score_toxicity(docs, model), "toxicity_score")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check whether it and its ``source`` pass the rules."""
    doc_metrics = add_document_metrics(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", *DOCUMENT_METRICS
    )
    result_columns = ("base_failed", "kept", "host_failure_rate", "host_blocked")
    return apply_host_rules(materialize(doc_metrics), "source").select(
        "doc_id", *DOCUMENT_METRICS, *result_columns
    )


def template_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and return the cleaned text with line counts."""
    return drop_template_lines(_read_texts(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped_lines", "text"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return its token count and hashes of both results."""
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(
        _read_texts(spark, data_dir), tokenizer_path, packed=True
    ).select(
        "doc_id",
        expr("octet_length(token_ids) div 4 AS n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to its host's reputation."""
    classified_pages = filter_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, BLOCKED_HOST_TERMS
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Group documents with shingle Jaccard similarity of at least 0.8, and mark each group's smallest id as kept."""
    grouped_docs = find_near_duplicates(
        _read_texts(spark, data_dir), MinMaxHash(shingle_words)
    )
    return grouped_docs.select("doc_id", "n_shingles", "component_id", "kept")


JOBS = (
    token_counts,
    repeated_span_removal,
    benchmark_overlap,
    quality_scores,
    toxicity_scores,
    host_quality,
    template_line_dedup,
    bpe_round_trip,
    url_verdicts,
    near_duplicate_groups,
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
