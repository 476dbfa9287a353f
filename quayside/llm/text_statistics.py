"""Language-agnostic text statistics that separate prose from low-quality text, scaled to be roughly normal."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    as_bytes,
    to_list_array,
    lengths_to_offsets,
    split_words,
)

STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "capital_words",
    "letterless_words",
    "echoed_words",
    "repeated_words",
    "repeated_pairs",
    "symbols",
    "exclamations",
    "stops",
    "lines",
)

# Smoothing term added to each text's word count, so that very short texts don't get extreme rates.
_PRIOR_WORDS = 3
_STOPS = ".,;:"
_EXCLAMATIONS = "!?"
_OTHER_PROSE_MARKS = "'\"()-"
_SYMBOLS = "".join(
    char
    for char in string.punctuation
    if char not in _STOPS + _EXCLAMATIONS + _OTHER_PROSE_MARKS
)


def text_statistics(texts: pa.Array) -> pa.ListArray:
    """Compute the :data:`STATISTICS` for each text, treating null as empty.

    Sizes are log-transformed and per-word rates are square-root-transformed.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(
                vocab_values.to_numpy(zero_copy_only=False)[words.indices]
            )[words.offsets]
        )

    def count_duplicates(items: np.ndarray, item_text_ids: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(items * len(texts) + item_text_ids)
        return np.bincount(
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] % len(texts),
            minlength=len(texts),
        )

    def count_characters(characters: str) -> np.ndarray:
        return byte_counts[:, list(characters.encode())].sum(axis=1)

    lengths = pc.utf8_length(words.distinct)
    ids = words.indices.astype(np.int64)
    bigram_ends = np.flatnonzero(text_ids[1:] == text_ids[:-1]) + 1
    counts = {
        "short_words": sum_per_text(pc.less_equal(lengths, 3)),
        "capital_words": sum_per_text(
            pc.and_(pc.ascii_is_upper(words.distinct), pc.greater(lengths, 1))
        ),
        "letterless_words": sum_per_text(
            pc.equal(pc.ascii_trim(words.distinct, string.punctuation), "")
        ),
        "echoed_words": np.bincount(
            text_ids[bigram_ends[ids[bigram_ends] == ids[bigram_ends - 1]]],
            minlength=len(texts),
        ),
        "repeated_words": count_duplicates(ids, text_ids),
        "repeated_pairs": count_duplicates(
            ids[bigram_ends - 1] * len(words.distinct) + ids[bigram_ends],
            text_ids[bigram_ends],
        ),
        "symbols": count_characters(_SYMBOLS),
        "exclamations": count_characters(_EXCLAMATIONS),
        "stops": count_characters(_STOPS),
        "lines": count_characters("\n"),
    }
    features = {
        name: np.sqrt(count / (n_words + _PRIOR_WORDS))
        for name, count in counts.items()
    }
    features |= {
        "words": np.log1p(n_words),
        "word_length": np.log1p(sum_per_text(lengths) / np.maximum(n_words, 1)),
    }
    feature_matrix = np.column_stack([features[name] for name in STATISTICS])
    return to_list_array(
        np.arange(len(texts) + 1) * len(STATISTICS), feature_matrix.ravel()
    )
