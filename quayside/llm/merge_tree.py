"""Apply BPE merges using a segment tree over the ranks of adjacent pairs.

Leaf ``p`` stores ``rank * width + p`` for the pair starting at position ``p``, and each internal node stores the
minimum of its two children. The root therefore identifies the lowest-ranked pair, with ties going to the leftmost.
A merge updates three leaves, each in logarithmic time, and merging stops when the root holds no pair.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from quayside.llm.batches import concat_ranges

#: Sentinel that pads both ends of a word and replaces a symbol that was merged into its left neighbour.
GAP = -1

_NO_PAIR = 1 << 62
_MAX_VECTORIZED_WIDTH = 64
_LEAVES_PER_BATCH = 1 << 16


class MergeTable:
    """BPE merge rules, given as (left id, right id, merged id) rows ordered by rank."""

    def __init__(self, rules: np.ndarray) -> None:
        pairs = _pack_pair(rules[:, 0], rules[:, 1])
        self._ranks = pd.Index(pairs)
        self._rank_of = {pair: rank for rank, pair in enumerate(pairs.tolist())}
        self._merged = rules[:, 2]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply the merges to each word ``symbols[offsets[i]:offsets[i + 1]]``, filling vacated positions with ``GAP``."""
        merged = np.empty_like(symbols)
        lengths = np.diff(offsets)
        widths = 1 << np.frexp(lengths + 1)[1]
        for width in np.unique(widths).tolist():
            word_indices = np.flatnonzero(widths == width)
            batch_size = (
                _LEAVES_PER_BATCH // width if width <= _MAX_VECTORIZED_WIDTH else 1
            )
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                symbol_indices = concat_ranges(offsets[batch], lengths[batch])
                leaf_indices = concat_ranges(
                    np.arange(len(batch)) * width + 1, lengths[batch]
                )
                padded_symbols = np.full(len(batch) * width, GAP)
                padded_symbols[leaf_indices] = symbols[symbol_indices]
                merge = self._merge_many if batch_size > 1 else self._merge_one
                merged[symbol_indices] = merge(padded_symbols, width)[leaf_indices]
        return merged

    def _merge_many(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge a batch of short words padded to ``width``, using one tree per word and vectorizing across words."""
        indices = np.arange(len(symbols))
        prev_index = indices - 1
        next_index = np.minimum(indices + 1, indices[-1])

        def compute_leaf_values(index: np.ndarray) -> np.ndarray:
            rank = self._ranks.get_indexer(
                _pack_pair(symbols[index], symbols[next_index[index]])
            )
            return np.where(rank < 0, _NO_PAIR, rank * width + (index & width - 1))

        levels = [compute_leaf_values(indices).reshape(-1, width)]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        trees = np.hstack([levels[0], *levels]).ravel()

        word_starts = indices[::width]
        while len(word_starts := word_starts[trees[2 * word_starts + 1] < _NO_PAIR]):
            tree_offsets = 2 * word_starts
            rank, position = np.divmod(trees[tree_offsets + 1], width)
            left = word_starts + position
            right = next_index[left]
            symbols[left], symbols[right] = self._merged[rank], GAP
            next_index[left] = next_index[right]
            prev_index[next_index[right]] = left
            for index in (prev_index[left], left, right):
                node = index - word_starts + width
                min_value = compute_leaf_values(index)
                for _ in levels[1:]:
                    flat_index = tree_offsets + node
                    trees[flat_index] = min_value
                    min_value = np.minimum(min_value, trees[flat_index ^ 1])
                    node >>= 1
                trees[tree_offsets + 1] = min_value
        return symbols

    def _merge_one(self, padded_symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge a single long word. Its merges are sequential, so NumPy arrays would only add overhead."""
        symbols = [*padded_symbols.tolist(), GAP]
        prev_index = list(range(-1, width))
        next_index = list(range(1, width + 1))

        def compute_leaf_value(index: int) -> int:
            rank = self._rank_of.get(
                _pack_pair(symbols[index], symbols[next_index[index]])
            )
            return _NO_PAIR if rank is None else rank * width + index

        tree = [_NO_PAIR] * width + [
            compute_leaf_value(index) for index in range(width)
        ]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < _NO_PAIR:
            rank, left = divmod(tree[1], width)
            right = next_index[left]
            symbols[left], symbols[right] = int(self._merged[rank]), GAP
            next_index[left] = next_index[right]
            prev_index[next_index[right]] = left
            for index in (prev_index[left], left, right):
                node = index + width
                min_value = compute_leaf_value(index)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    min_value = min(min_value, tree[node ^ 1])
                    node >>= 1
        return np.array(symbols)


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    """Pack two ids into one integer key. The key is negative if either id is ``GAP``."""
    return left << 32 | right
