"""Detect and remove benchmark contamination in training documents. Everything runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from quayside.llm.steps import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    join_document_findings,
)
from quayside.llm.text import (
    SPANS_SCHEMA,
    ascii_lower,
    covered_spans,
    window_starts,
    remove_spans,
    split_into_words,
)
from quayside.workspace import materialize

WINDOW_WORDS = 10
#: Maximum number of 8-byte window hashes to broadcast. Larger benchmarks use a shuffle join with no prefilter.
MAX_BROADCAST_WINDOWS = 10_000_000

# Every non-alphanumeric ASCII character separates words. JVM regexes match an explicit list faster than ranges.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate each document with its n-gram overlap with ``benchmark`` (columns ``item_id`` and ``text``).

    Matching ignores ASCII case and punctuation. A window is ``window_words`` consecutive words of a
    benchmark item, or the whole item if it is shorter. Every word in a matching window counts as a
    hit. Adds ``n_words``, ``n_hit``, ``hit_spans`` (1-based ``first`` and ``last`` word positions),
    the sorted ``item_ids`` of the matching items, and ``contaminated``.

    Null and empty texts never match, on either side. Duplicate items are listed once; items with a null id
    produce hits but aren't listed. Documents with a null or duplicate id are matched on their own text.
    """
    empty_item_ids = array().cast(
        ArrayType(benchmark.select("item_id").schema[0].dataType)
    )
    return join_document_findings(
        docs.withColumn(
            "n_words", size(split_into_words("text", _SEPARATORS)).cast("bigint")
        ),
        _find_benchmark_hits(docs, benchmark, window_words),
        lambda hit: {
            "n_hit": coalesce(hit["n_hit"], lit(0)).cast("bigint"),
            "hit_spans": coalesce(hit["spans"], array().cast(SPANS_SCHEMA)),
            "item_ids": coalesce(hit["item_ids"], empty_item_ids),
            "contaminated": hit.isNotNull(),
        },
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination` and return the rest unchanged."""
    return join_document_findings(
        docs, _find_benchmark_hits(docs, benchmark, window_words), where=isnull
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by :func:`find_contamination`, and their trailing separators, from ``text``.

    All other characters are preserved, and null text stays null.
    """

    def remove_hit_spans(hit: Column) -> dict[str, Column]:
        text = col("text")
        return {
            "text": when(hit.isNull(), text).otherwise(
                remove_spans(text, hit["spans"], _SEPARATORS)
            )
        }

    return join_document_findings(
        docs, _find_benchmark_hits(docs, benchmark, window_words), remove_hit_spans
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct ``window`` of normalized words with the ``item_ids`` that contain it."""
    items = benchmark.select("item_id", _normalized_words().alias("words"))
    width = greatest(least(size("words"), lit(window_words)), lit(1))
    windows = _explode_windows(items.withColumn("width", width))
    return windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _normalized_words() -> Column:
    return split_into_words(ascii_lower("text"), _SEPARATORS)


def _explode_windows(rows: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per sliding window of size ``width``, adding ``start`` and ``window``."""
    starts = rows.withColumn(
        "start", explode(window_starts(col("words"), col("width")))
    )
    return starts.withColumn(
        "window", F.slice("words", col("start"), col("width"))
    ).drop("words")


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Return one row per contaminated document. Broadcast hashes, if they fit, prefilter windows before the shuffle."""
    item_windows = materialize(benchmark_windows(benchmark, window_words))
    n_windows, widths = item_windows.agg(
        count("*"), collect_set(size("window"))
    ).first()

    doc_words = docs.select(*document_key(), _normalized_words().alias("words"))
    valid_widths = F.filter(
        lit(widths).cast("array<int>"), lambda width: width <= size("words")
    )
    candidates = _explode_windows(doc_words.withColumn("width", explode(valid_widths)))
    if n_windows <= MAX_BROADCAST_WINDOWS:
        hashes = item_windows.select(xxhash64("window").alias("hash"))
        candidates = candidates.join(
            broadcast(hashes), xxhash64("window") == col("hash"), "left_semi"
        )
    matches = candidates.join(item_windows, "window")

    hit_positions = sequence("start", col("start") + col("width") - 1)
    doc_hits = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        _array_union_agg(hit_positions).alias("hit"),
        _array_union_agg(col("item_ids")).alias("item_ids"),
    )
    spans = covered_spans(col("hit"), 1)
    return doc_hits.select(
        *DOCUMENT_KEY_COLUMNS,
        size("hit").alias("n_hit"),
        spans.alias("spans"),
        "item_ids",
    )


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate arrays into one sorted array of their distinct elements."""
    return sort_array(array_distinct(flatten(collect_set(arrays))))
