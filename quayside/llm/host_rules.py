"""Quality rules evaluated per document and aggregated per host. Everything runs in the JVM."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from quayside.functions.evaluation import let
from quayside.llm.steps import with_lookup, with_derived_columns
from quayside.llm.text import (
    has_words,
    split_into_lines,
    empty_if_null,
    window_starts,
    split_into_words,
)
from quayside.workspace import materialize

DOCUMENT_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8


@dataclass(frozen=True)
class HostRules:
    """Quality thresholds for documents and hosts.

    The first two are the base rules: failing either one drops the document. The next two are too
    imprecise to filter on directly, and only count toward the host's failure rate.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_lines_per_100_words: int = 5
    #: A host is blocked if the smoothed fraction of its documents that fail any rule exceeds this.
    max_host_failure_rate: float = 0.5
    #: Minimum and maximum prior strength, as a pseudo-count of documents.
    prior_strength_range: tuple[float, float] = (2.0, 1000.0)


def add_document_metrics(docs: DataFrame) -> DataFrame:
    """Add the :data:`DOCUMENT_METRICS` of the full ``text``, with no shuffle. All are 0 for null or empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the matches of :data:`SYMBOL_PATTERN`.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by any eight-word window that occurs more than once in the text.
    """
    text = empty_if_null("text")
    lines = F.filter(split_into_lines(text), has_words)

    def compute_metrics(words: Column) -> Column:
        return struct(
            F.size(words).alias("n_words"),
            length(concat_ws("", words)).alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
            let(lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    metrics = let(split_into_words(text), compute_metrics)
    return with_derived_columns(
        docs,
        metrics,
        lambda value: {name: value[name].cast("bigint") for name in DOCUMENT_METRICS},
    )


def score_hosts(
    doc_metrics: DataFrame, host_col: str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Aggregate document metrics per ``host`` into ``n_docs``, ``n_failed``, ``failure_rate`` and ``blocked``.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a few bad documents
    don't get a small host blocked. Documents with a null host are excluded, and duplicate rows all count.
    """
    is_failed = _fails_base_rules(rules) | _is_noisy(rules)
    by_host = (
        doc_metrics.select(col(host_col).alias("host"), is_failed.alias("failed"))
        .dropna(subset="host")
        .groupBy("host")
    )
    host_counts = materialize(
        by_host.agg(F.count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    prior_mean, prior_strength = fit_beta_prior(
        host_counts, *rules.prior_strength_range
    )
    rate = (col("n_failed") + prior_mean * prior_strength) / (
        col("n_docs") + prior_strength
    )
    return host_counts.withColumns(
        {"failure_rate": rate, "blocked": rate > rules.max_host_failure_rate}
    )


def apply_host_rules(
    doc_metrics: DataFrame, host_col: str = "source", rules: HostRules = HostRules()
) -> DataFrame:
    """Add ``base_failed``, ``host_failure_rate``, ``host_blocked`` and ``kept`` to ``doc_metrics``.

    A document is kept if it passes the base rules and :func:`score_hosts` doesn't block its host. A value
    exactly at a threshold passes. A null host has a null rate and isn't blocked. ``doc_metrics`` is read twice, so
    materialize it first.
    """

    def build_result_columns(host_score: Column) -> dict[str, Column]:
        is_blocked = coalesce(host_score["blocked"], lit(False))
        return {
            "base_failed": _fails_base_rules(rules),
            "kept": ~(_fails_base_rules(rules) | is_blocked),
            "host_failure_rate": host_score["failure_rate"],
            "host_blocked": is_blocked,
        }

    return with_lookup(
        doc_metrics,
        col(host_col),
        score_hosts(doc_metrics, host_col, rules),
        "host",
        build_result_columns,
    )


def fit_beta_prior(
    host_counts: DataFrame, min_strength: float, max_strength: float
) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments, returning its mean and strength (alpha + beta).

    Between-host variance in excess of binomial variance (overdispersion) estimates the within-host correlation,
    which is ``1 / (strength + 1)``.
    """
    size = col("n_docs").cast("double")
    failures = col("n_failed").cast("double")
    sums = [
        F.sum(term)
        for term in (size, failures, size * size, failures * failures / size)
    ]
    n_hosts, n_docs, n_failed, squared_sizes, weighted_squares = host_counts.agg(
        F.count("*"), *sums
    ).first()
    if not n_hosts:
        return 0.0, min_strength
    mean = n_failed / n_docs
    bernoulli_variance = mean * (1 - mean)
    overdispersion = (
        weighted_squares - n_docs * mean**2 - bernoulli_variance * (n_hosts - 1)
    )
    max_overdispersion = bernoulli_variance * (
        n_docs - squared_sizes / n_docs - (n_hosts - 1)
    )
    if overdispersion <= 0 or max_overdispersion <= 0:
        return mean, max_strength
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_strength), max_strength
    )


def _fails_base_rules(rules: HostRules) -> Column:
    n_words = col("n_words")
    return (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _is_noisy(rules: HostRules) -> Column:
    too_many_symbols = 100 * col("n_symbols") > rules.max_symbol_percent * col(
        "word_chars"
    )
    return too_many_symbols | (
        100 * col("n_dup_lines") > rules.max_dup_lines_per_100_words * col("n_words")
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most texts. For the rest, windows are sorted by text to find exact duplicates.
    """

    def make_window_entry(start: Column) -> Column:
        window = concat_ws(" ", F.slice(words, start, REPEAT_WINDOW_WORDS))
        return struct(window.alias("words"), start.alias("start"))

    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["words"].isin(
                get(sorted_entries, index - 1)["words"],
                get(sorted_entries, index + 1)["words"],
            )

        duplicate_starts = F.filter(sorted_entries, is_duplicate)["start"]
        positions = transform(
            duplicate_starts,
            lambda start: sequence(start, start + REPEAT_WINDOW_WORDS - 1),
        )
        return F.size(array_distinct(flatten(positions)))

    entries = transform(window_starts(words, REPEAT_WINDOW_WORDS), make_window_entry)
    return when(
        let(_window_hashes(words), _count_duplicates) > 0,
        let(sort_array(entries), count_covered_words),
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window. Words are hashed once, then hashes are combined to double the width at each step."""

    def combine_hashes(hashes: Column, step: int) -> Column:
        count = greatest(F.size(hashes) - step, lit(0))
        left = F.slice(hashes, 1, count)
        right = F.slice(hashes, step + 1, count)
        return zip_with(
            left,
            right,
            lambda left_hash, right_hash: shiftleft(left_hash, step).bitwiseXOR(
                right_hash
            ),
        )

    hashes, width = transform(words, lambda word: xxhash64(word.cast("binary"))), 1
    while step := min(width, REPEAT_WINDOW_WORDS - width):
        hashes, width = let(hashes, partial(combine_hashes, step=step)), width + step
    return hashes
