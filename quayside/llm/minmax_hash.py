"""Compute shingle sets and min-max hash signatures for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    random_odd_numbers,
    concat_ranges,
    split_words,
    to_struct_array,
    window_hashes,
    word_hashes,
)

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, fingerprint: binary, buckets: array<bigint>>"
)


@dataclass(frozen=True)
class MinMaxHash:
    """Shingling, similarity threshold and LSH banding for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter
    text yields a single shingle. Two sets with Jaccard similarity ``s`` share no band with probability
    ``(1 - s ** band_rows) ** bands``, which by default is 5 in a million at 0.8 and 3 in ten million at 0.83.
    """

    shingle_words: int = 5
    #: Minimum Jaccard similarity (intersection over union), as a percentage.
    similarity_percent: int = 80
    bands: int = 40
    band_rows: int = 6

    def __post_init__(self) -> None:
        if self.bands % 2 or not 0 < self.similarity_percent <= 100:
            raise ValueError(
                "The number of bands must be even, and the similarity from 1 to 100 percent"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's full shingle set as sorted 64-bit hashes."""
        words = split_words(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        # Zero-pad each text so shingles don't cross into the next text and short texts still fill one shingle.
        offsets = lengths_to_offsets(lengths + self.shingle_words)
        padded_hashes = np.zeros(offsets[-1], np.int64)
        padded_hashes[concat_ranges(offsets[:-1], lengths)] = word_hashes(words)
        shingles = window_hashes(padded_hashes, self.shingle_words)
        shingle_counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        return [
            _sorted_unique(shingles[start : start + count])
            for start, count in zip(offsets, shingle_counts)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per non-empty set: its minimum under each permutation, followed by its maximum under each.

        Each value matches between two sets with probability equal to their Jaccard similarity, so one pass over the
        shingles yields two unbiased values. A permutation's minimum and maximum never fall in the same band.
        """
        multipliers = random_odd_numbers(
            self.bands * self.band_rows // 2, "permutation"
        ).astype(np.uint32)
        extrema = np.empty((2, len(multipliers), len(shingle_sets)), np.uint32)
        if shingle_sets:
            shingles = (np.concatenate(shingle_sets) >> 32).astype(np.uint32)
            offsets = lengths_to_offsets(
                [len(shingle_set) for shingle_set in shingle_sets]
            )[:-1]
            for index, multiplier in enumerate(multipliers):
                permuted = shingles * multiplier
                extrema[:, index] = np.minimum.reduceat(
                    permuted, offsets
                ), np.maximum.reduceat(permuted, offsets)
        return extrema.reshape(2 * len(multipliers), len(shingle_sets)).T

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a :data:`SKETCH_SCHEMA` struct per text: shingle count, 128-bit set fingerprint and one bucket per band."""
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        weights = random_odd_numbers(self.bands * self.band_rows, "band")
        weighted = (
            self.signatures(
                [shingle_set for shingle_set in shingle_sets if len(shingle_set)]
            )
            * weights
        )
        return to_struct_array(
            n_shingles=sizes,
            fingerprint=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            buckets=to_list_array(
                lengths_to_offsets((sizes > 0) * self.bands),
                weighted.reshape(-1, self.band_rows).sum(axis=1),
            ),
        )

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return :meth:`shingle_sets` as an Arrow list array."""
        return pa.array(self.shingle_sets(texts), pa.list_(pa.int64()))

    def similar(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        """Return whether each pair of texts meets the Jaccard threshold, using their full shingle sets."""
        pairs = list(zip(self.shingle_sets(left), self.shingle_sets(right)))
        intersection_sizes = np.array(
            [
                len(np.intersect1d(left_set, right_set, assume_unique=True))
                for left_set, right_set in pairs
            ]
        )
        union_sizes = (
            np.array([len(left_set) + len(right_set) for left_set, right_set in pairs])
            - intersection_sizes
        )
        return pa.array(
            (intersection_sizes > 0)
            & (100 * intersection_sizes >= self.similarity_percent * union_sizes)
        )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
