"""Shared helpers for Arrow UDFs: size-bounded batching, word hashing and per-worker caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 1 << 20

Built = TypeVar("Built")


def make_batched_udf(
    func: Callable[..., pa.Array], return_type: str, block_size: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each block of rows, with one Arrow array per argument.

    Each block contains about ``block_size`` bytes or list elements of the first argument, so a task's
    working memory is bounded by that size or by its largest row.
    """

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[block] for column in columns))
            for block in iter_block_slices(columns[0], block_size)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(process_batch, return_type)


def iter_block_slices(
    values: pa.Array, block_size: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of a string or list array, each with a total element length of about ``block_size``."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    row_offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    block_starts = np.unique(row_offsets // block_size, return_index=True)[1].tolist()
    return map(slice, block_starts, [*block_starts[1:], len(values)])


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that tasks call for ``factory(*args)``.

    The result is cached in the broadcast value, so later tasks on the same Python worker reuse it.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into a list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a block of texts, split on ASCII whitespace.

    The words of text ``i`` are ``distinct[indices[offsets[i]:offsets[i + 1]]]``.
    """

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words. Null texts produce no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def word_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return a 64-bit hash for each word, in order."""
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).view(
        np.int64
    )[words.indices]


def random_odd_numbers(count: int, salt: str) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers that are deterministic across machines and runs."""
    numbers = [
        xxhash.xxh3_64_intdigest(salt.encode(), seed) | 1 for seed in range(count)
    ]
    return np.array(numbers, np.uint64).view(np.int64)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` words starting at each position. Callers must skip windows that span texts."""
    padded = np.concatenate([hashes, np.zeros(window_size, np.int64)])
    return np.correlate(padded, random_odd_numbers(window_size, "window"))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities using a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))
