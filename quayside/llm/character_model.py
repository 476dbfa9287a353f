"""A within-word character n-gram language model, fitted on a full corpus."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import as_bytes, iter_block_slices

#: Each symbol is conditioned on the previous three symbols in the same word.
NGRAM_ORDER = 4
#: The word boundary (0), a to z, and five buckets shared by all non-ASCII characters.
NUM_SYMBOLS = 32
NUM_NGRAMS = NUM_SYMBOLS**NGRAM_ORDER
#: Cap on the cost per symbol, in nats, so an out-of-vocabulary word can still be decoded unchanged.
MAX_COST = 12.0

_LETTER_TO_SYMBOL = {
    ord(letter): symbol for symbol, letter in enumerate(string.ascii_lowercase, 1)
}
_BYTE_TO_SYMBOL = bytes(
    _LETTER_TO_SYMBOL.get(byte, 0) if byte < 0x80 else 27 + byte % 5
    for byte in range(256)
)
_LEADING_BYTES = bytes(range(0xC0, 0x100))


def encode_symbols(lowercase_text: bytes) -> bytes:
    """Encode lowercase UTF-8 text as model symbols. Every non-letter ASCII character is a word boundary."""
    return lowercase_text.translate(_BYTE_TO_SYMBOL, _LEADING_BYTES)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Return the cost, in nats, of each symbol given its history, indexed by ``history * NUM_SYMBOLS + symbol``.

    All texts are counted. Counts are pre-aggregated per task, so the alphabet size bounds the data shuffled
    and collected. Orders are interpolated with Witten-Bell smoothing, so an empty corpus gives uniform costs.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_ngrams, "gram int, count bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count")).toArrow()
    counts = np.zeros(NUM_NGRAMS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()

    probabilities = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        order_counts = counts.reshape(-1, *[NUM_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(order_counts, axis=-1, keepdims=True), 1
        )
        probabilities = (order_counts + n_distinct * probabilities) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    costs = np.minimum(-np.log(probabilities.ravel()), MAX_COST).astype(np.float32)
    costs[0] = 0  # Consecutive word boundaries count as one.
    return costs


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(NUM_NGRAMS, np.int64)
    for batch in batches:
        for row_slice in iter_block_slices(batch["text"]):
            joined = b" ".join(
                [
                    b" " * NGRAM_ORDER,
                    *as_bytes(pc.utf8_lower(batch["text"][row_slice])),
                    b"",
                ]
            )
            symbols = np.frombuffer(encode_symbols(joined), np.uint8).astype(np.int32)
            ngram_ids, in_word = symbols.copy(), True
            for lag in range(1, NGRAM_ORDER):
                lagged_symbols = np.roll(symbols, lag) * in_word
                ngram_ids += lagged_symbols * NUM_SYMBOLS**lag
                in_word = lagged_symbols > 0
            counts += np.bincount(ngram_ids, minlength=NUM_NGRAMS)
    observed_ids = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {"gram": observed_ids.astype(np.int32), "count": counts[observed_ids]}
    )
