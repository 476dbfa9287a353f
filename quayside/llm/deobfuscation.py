"""Restore obfuscated words with a noisy-channel model.

Each token is expanded into a lattice: a sequence of slots, each holding candidate replacements and their channel
costs. Viterbi decoding finds the path with the lowest combined channel and character model cost.
"""

from __future__ import annotations

import re
import string
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm.batches import (
    make_batched_udf,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    concat_ranges,
    split_words,
)
from quayside.llm.character_model import NUM_NGRAMS, NUM_SYMBOLS, encode_symbols

# Candidate letters for each leetspeak digit or symbol.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "li",
    "*": "aeiou",
}

# Channel cost of each type of obfuscation, in nats.
LEET_COST = 1.5
NOISE_DIGIT_COST = 4.0
REPEATED_LETTER_COST = 6.0
SPELLING_OUT_COST = 0.2
SPLITTING_COST = 4.0

#: Minimum number of consecutive single characters to treat as a possible spelled-out word.
MIN_SPELLED_OUT_LENGTH = 3

_OUTER_PUNCTUATION = ".,;:?\"'()[]#%&"
_DOUBLE_LETTER = "|".join(letter * 2 for letter in string.ascii_lowercase)
_AMBIGUOUS_RUN = re.compile(r"([a-z])\1+|([\W\d_])\2*")
_SPELLED_OUT = re.compile(
    rf"\S(?:([\W_])\S)(?:\1\S){{{MIN_SPELLED_OUT_LENGTH - 2},}}\W*"
)


class LatticeCandidate(NamedTuple):
    """A candidate replacement for one lattice slot."""

    text: str
    symbols: bytes
    cost: float


def restore_text(docs: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add ``restored_text``: all words of ``text``, lowercased, deobfuscated and joined by single spaces.

    Leetspeak, spelled-out or split words and repeated letters are normalized where the character model finds
    the result more likely. Punctuation and numbers are dropped, and null text produces an empty string.
    """
    get_decoder = cache_per_worker(docs.sparkSession, LatticeDecoder, character_costs)
    return docs.withColumn(
        "restored_text",
        make_batched_udf(lambda texts: get_decoder().restore(texts), "string")("text"),
    )


def build_lattice(token: str) -> list[tuple[LatticeCandidate, ...]]:
    """Build the lattice slots for a lowercase token. The final slot ends with a word boundary."""
    joining_cost = (
        SPELLING_OUT_COST if _SPELLED_OUT.fullmatch(token) else SPLITTING_COST
    )
    slots, end = [], 0
    for run in _AMBIGUOUS_RUN.finditer(token):
        slots += [
            (_make_candidate(token[end : run.start()]),),
            _get_run_candidates(run[0][:4], joining_cost),
        ]
        end = run.end()
    return [*slots, (_make_candidate(token[end:] + " "),)]


def _make_candidate(text: str, cost: float = 0.0) -> LatticeCandidate:
    return LatticeCandidate(text, encode_symbols(text.encode()), cost)


def _get_run_candidates(run: str, joining_cost: float) -> tuple[LatticeCandidate, ...]:
    character = run[0]
    if character.isalpha():
        if len(run) == 2:
            return _make_candidate(run), _make_candidate(
                character, REPEATED_LETTER_COST
            )
        return tuple(
            _make_candidate(character * copies)
            for copies in (1, 2, 3)[: 3 if len(run) == 3 else 2]
        )
    replacements = [
        letter * copies
        for letter in LEETSPEAK.get(character, "")
        for copies in (1, 2)[: len(run)]
    ]
    noise_cost = NOISE_DIGIT_COST * character.isdigit()
    return (
        _make_candidate(" ", noise_cost),
        _make_candidate("", noise_cost + joining_cost),
        *(_make_candidate(text, LEET_COST) for text in replacements),
    )


class LatticeDecoder:
    """Deobfuscates batches of text. Unambiguous tokens pass through unchanged, and decoded tokens are cached."""

    def __init__(self, character_costs: np.ndarray) -> None:
        self._costs = memoryview(character_costs)
        self._restored = lru_cache(maxsize=1 << 18)(self.decode)

    def decode(self, token: str) -> str:
        """Return the lowest-cost decoding of a token. Paths that end in the same n-gram history are merged."""
        if not any(map(str.isalpha, token)):
            return ""
        costs = self._costs
        best_paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for slot in build_lattice(token):
            prev_paths, best_paths = best_paths, {}
            for prev_history, (path_cost, backpointer) in prev_paths.items():
                for text, symbols, cost in slot:
                    history = prev_history
                    for symbol in symbols:
                        cost += costs[history + symbol]
                        history = (
                            symbol and (history + symbol) * NUM_SYMBOLS % NUM_NGRAMS
                        )
                    if (
                        history not in best_paths
                        or path_cost + cost < best_paths[history][0]
                    ):
                        best_paths[history] = (path_cost + cost, (backpointer, text))
        backpointer, reversed_parts = best_paths[0][1], []
        while backpointer:
            backpointer, text = backpointer
            reversed_parts.append(text)
        return " ".join("".join(reversed(reversed_parts)).split())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate each text in a batch."""
        words = split_words(pc.utf8_lower(texts))
        tokens = pc.utf8_trim(words.distinct, _OUTER_PUNCTUATION)
        tokens, indices = _merge_spelled_out_words(tokens, words.indices, words.offsets)

        is_ambiguous = pc.or_(
            pc.invert(pc.utf8_is_alpha(tokens)),
            pc.match_substring_regex(tokens, _DOUBLE_LETTER),
        )
        decoded = pa.array(
            map(
                self._restored,
                tokens.filter(is_ambiguous).to_numpy(zero_copy_only=False),
            ),
            tokens.type,
        )
        restored = pc.replace_with_mask(tokens, is_ambiguous, decoded)

        is_word = (pc.binary_length(restored).to_numpy() > 0)[indices]
        return pc.binary_join(
            to_list_array(
                lengths_to_offsets(is_word)[words.offsets],
                restored.take(indices[is_word]),
            ),
            " ",
        )


def _merge_spelled_out_words(
    tokens: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge each long run of single characters into one token, padding with empty tokens to preserve offsets."""
    is_single_char = (pc.utf8_length(tokens).to_numpy() == 1)[indices]
    continues_run = np.zeros(len(indices) + 1, bool)
    continues_run[1:-1] = is_single_char[:-1] & is_single_char[1:]
    continues_run[offsets] = False
    run_starts, run_ends = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).T
    is_long_enough = run_ends - run_starts + 1 >= MIN_SPELLED_OUT_LENGTH
    run_starts, run_lengths = (
        run_starts[is_long_enough],
        (run_ends - run_starts + 1)[is_long_enough],
    )

    positions = concat_ranges(run_starts, run_lengths)
    merged_tokens = pc.binary_join(
        to_list_array(lengths_to_offsets(run_lengths), tokens.take(indices[positions])),
        " ",
    )
    indices = indices.copy()
    indices[positions] = len(tokens)
    indices[run_starts] = len(tokens) + 1 + np.arange(len(run_starts))
    return (
        pa.concat_arrays([tokens, pa.array([""], tokens.type), merged_tokens]),
        indices,
    )
