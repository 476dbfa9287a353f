"""Column expressions for text and word processing. All run in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from quayside.functions.evaluation import let

#: ASCII whitespace (U+0020 and U+0009 to U+000D), for use inside a Java regex character class.
WHITE_SPACE = r"\s"
#: Sorted, disjoint ranges of 1-based word positions.
SPANS_SCHEMA = "array<struct<first: int, last: int>>"


def empty_if_null(text: Column | str) -> Column:
    """Return ``text``, or the empty string if it is null."""
    return coalesce(text, lit(""))


def split_into_words(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    """Split ``text`` on ``separators`` into non-empty words. Null yields an empty array.

    Splitting is twice as fast as extracting the words with a regex.
    """
    return array_remove(split(empty_if_null(text), f"[{separators}]"), "")


def has_words(text: Column) -> Column:
    """Return whether ``text`` contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def split_into_lines(text: Column | str) -> Column:
    """Split ``text`` on line feeds. Null yields one empty line."""
    return split(empty_if_null(text), "\n")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the 1-based start of each sliding window of ``width`` items, or null if there are too few items."""
    return when(size(items) >= width, sequence(lit(1), size(items) - width + 1))


def covered_spans(starts: Column, width: int) -> Column:
    """Merge windows of ``width`` words into spans (:data:`SPANS_SCHEMA`). ``starts`` must be sorted and distinct."""

    def has_gap(offset: int) -> Callable[[Column, Column], Column]:
        return lambda start, index: coalesce(
            F.abs(get(starts, index + offset) - start) > width, lit(True)
        )

    span_ends = transform(F.filter(starts, has_gap(1)), lambda start: start + width - 1)
    return arrays_zip(F.filter(starts, has_gap(-1)), span_ends).cast(SPANS_SCHEMA)


def remove_spans(text: Column, spans: Column, separators: str = WHITE_SPACE) -> Column:
    """Remove the words in ``spans`` from ``text``, along with their trailing separators."""

    def join_remaining(words: Column) -> Column:
        starts = array_prepend(transform(spans, lambda span: span["last"] + 1), 1)
        ends = array_append(spans["first"], size(words) + 1)
        return array_join(
            flatten(
                zip_with(
                    starts, ends, lambda start, end: F.slice(words, start, end - start)
                )
            ),
            "",
        )

    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    words = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return concat(leading_separators, let(words, join_remaining))
