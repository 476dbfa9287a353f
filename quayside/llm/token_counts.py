"""Count SentencePiece BPE tokens with a finite-state transducer, without materializing the tokens."""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from quayside.llm.batches import (
    as_strings,
    make_batched_udf,
    code_points,
    lengths_to_offsets,
    cache_per_worker,
)

#: Characters per chunk. Prime, so that the chunks of a periodic text quickly cover every phase as an entry state.
CHUNK_SIZE = 127
#: Number of preceding characters used to predict a chunk's entry state.
LOOK_BACK = 16

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_END_OF_TEXT = 0x110000
_SYMBOL_BITS = 21
_COUNT_BITS = 16
_STATE_BITS = 32
_TABLE_BITS = 22
_MAX_STATES = 500_000
_MAX_LANES = 1 << 15
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_PROBE_TEXT = "  Tokenizers\tdisagree on  \N{LATIN SMALL LIGATURE FI}ddly, unsegmentablewords\n1234 \N{DESERT ISLAND} "


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count of the full ``text``, excluding BOS and EOS tokens.

    Null and empty texts have zero tokens, and strings such as ``<s>`` are treated as plain text. Rows are
    processed independently with no shuffle, so ids and duplicates don't matter. Only the driver reads the
    model; its vocabulary is broadcast to the executors.
    """
    get_transducer = cache_per_worker(
        docs.sparkSession, CountingTransducer, read_piece_scores(model_path)
    )
    count_udf = make_batched_udf(
        lambda texts: pa.array(get_transducer().count(as_strings(texts))),
        "bigint",
        2 << 20,
    )
    return docs.withColumn("n_tokens", count_udf("text"))


def read_piece_scores(model_path: str) -> dict[str, float]:
    """Load the model's non-reserved pieces and their merge priorities.

    The model must be BPE with byte fallback and identity normalization, apart from one added leading space.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    piece_ids = [
        index
        for index in range(len(model))
        if not any(check(index) for check in reserved_checks)
    ]
    scores = {model.id_to_piece(index): model.get_score(index) for index in piece_ids}
    if (
        model.normalize(_PROBE_TEXT) != _normalize_text(_PROBE_TEXT)
        or not scores.keys() >= set("".join(scores))
        or CountingTransducer(scores).count([_PROBE_TEXT])[0]
        != len(model.encode(_PROBE_TEXT))
    ):
        raise ValueError(
            f"{model_path} is not a BPE model with byte fallback and identity normalization"
        )
    return scores


def _normalize_text(text: str) -> str:
    return _SPACE + text.replace(" ", _SPACE) if text else ""


class CountingTransducer:
    """A deterministic character-level transducer whose transitions emit the number of finalized tokens.

    A state is the suffix of the input so far whose tokenization could still change. The state space is
    finite but too large to enumerate, so transitions are compiled lazily and cached in a fixed-size
    hash table.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._unfinished = {
            piece[:length] for piece in scores for length in range(1, len(piece))
        }
        self._token_ends = lru_cache(maxsize=1 << 17)(self._merge)
        self._keys = np.empty(1 << _TABLE_BITS, np.int64)
        self._moves = np.empty(1 << _TABLE_BITS, np.int64)
        self._forget_states()

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text.

        Texts are split into chunks, which are processed in lockstep. Each chunk's state map gives the exit state
        and token count for an entry state. A scan composes the maps by pointer doubling.
        """
        if len(self._pending) > _MAX_STATES:
            self._forget_states()
        chunks, chunk_offsets = _chunk_texts(texts)
        successor, counts = self._state_maps(chunks)
        for _ in range(len(chunks).bit_length()):
            successor, counts = successor[successor], counts + counts[successor]
        return -np.diff(counts[chunk_offsets], append=0)

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build each chunk's state map, returning every entry's successor in the next map and its token count.

        Entry ``i`` is the predicted entry state of chunk ``i``, which is exact at the start of a text. The last
        entry is an end sentinel. Each map is extended until it covers every exit state of the previous map, so a
        misprediction cannot affect the result.
        """
        chunk_ids = np.arange(len(chunks))
        predicted_states, _ = self._run(
            np.zeros_like(chunk_ids), np.roll(chunks[:, -LOOK_BACK:], 1, axis=0)
        )
        entries = successors = counts = np.empty(0, np.int64)
        frontier = chunk_ids << _STATE_BITS | predicted_states
        sentinel = len(chunks) << _STATE_BITS
        while len(frontier):
            chunk_ids, states = np.divmod(frontier, 1 << _STATE_BITS)
            exit_states, emitted = self._run(states, chunks[chunk_ids])
            reached = (chunk_ids + 1) << _STATE_BITS | exit_states
            entries = np.append(entries, frontier)
            successors = np.append(successors, reached)
            counts = np.append(counts, emitted)
            frontier = np.setdiff1d(reached[reached != sentinel], entries)
        entries = np.append(entries, sentinel)
        successors = np.append(successors, sentinel)
        order = np.argsort(entries)
        return order[np.searchsorted(entries, successors, sorter=order)], np.append(
            counts, 0
        )

    def _run(
        self, states: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each row of symbols from its own initial state, returning the final states and token counts."""
        states, emitted = states.copy(), np.zeros_like(states)
        for start in range(0, len(rows), _MAX_LANES):
            lanes = slice(start, start + _MAX_LANES)
            for symbols in np.ascontiguousarray(rows[lanes].T):
                transitions = self._look_up(states[lanes] << _SYMBOL_BITS | symbols)
                states[lanes] = transitions >> _COUNT_BITS
                emitted[lanes] += transitions & ((1 << _COUNT_BITS) - 1)
        return states, emitted

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up the transition for each (state, symbol) key by linear probing, compiling it on a cache miss."""
        if 2 * self._compiled > len(self._keys):
            self._forget_transitions()
        slot_mask = len(self._keys) - 1
        slots = (keys * _HASH_MULTIPLIER >> (64 - _TABLE_BITS)) & slot_mask
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            misses = unresolved[self._keys[slots[unresolved]] == _EMPTY_SLOT]
            self._keys[slots[misses]] = keys[misses]
            for slot in set(slots[misses].tolist()):
                self._moves[slot] = self._compile(
                    *divmod(int(self._keys[slot]), 1 << _SYMBOL_BITS)
                )
            unresolved = unresolved[self._keys[slots[unresolved]] != keys[unresolved]]
            slots[unresolved] = (slots[unresolved] + 1) & slot_mask
        return self._moves[slots]

    def _compile(self, state: int, symbol: int) -> int:
        """Compile one transition, packing the next state and the number of finalized tokens into an integer."""
        self._compiled += 1
        text = self._pending[state]
        character = "" if symbol == _END_OF_TEXT else chr(symbol)
        if character not in self._scores:
            return self._token_ends(text).bit_count() + len(character.encode())
        # Any continuation has a token boundary at the end of this text or at the start of a partial piece, and the
        # prefix up to there tokenizes as it would on its own. Boundaries shared by all such prefixes are final.
        text += character
        boundary_mask = self._token_ends(text)
        for start in range(len(text)):
            if text[start:] in self._unfinished:
                boundary_mask &= self._token_ends(text[:start])
        suffix = text[boundary_mask.bit_length() :]
        if self._states.setdefault(suffix, len(self._pending)) == len(self._pending):
            self._pending.append(suffix)
        return self._states[suffix] << _COUNT_BITS | boundary_mask.bit_count()

    def _merge(self, text: str) -> int:
        """Run standard BPE on a short string. Bit ``i`` of the result is set if a token ends at character ``i``."""
        pieces, get_score = list(text), self._scores.get
        scores = [
            get_score(left + right, -math.inf) for left, right in zip(text, text[1:])
        ]
        while (best_score := max(scores, default=-math.inf)) > -math.inf:
            merge_index = scores.index(best_score)
            pieces[merge_index] += pieces.pop(merge_index + 1)
            del scores[merge_index]
            for pair_index in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(scores))
            ):
                scores[pair_index] = get_score(
                    pieces[pair_index] + pieces[pair_index + 1], -math.inf
                )
        return sum(1 << end - 1 for end in accumulate(map(len, pieces)))

    def _forget_transitions(self) -> None:
        self._keys.fill(_EMPTY_SLOT)
        self._compiled = 0

    def _forget_states(self) -> None:
        self._pending, self._states = [""], {"": 0}
        self._forget_transitions()


def _chunk_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into fixed-size chunks of symbols, returning the chunks and each text's first chunk index.

    End-of-text symbols terminate each text and pad its last chunk.
    """
    symbols = [code_points(_normalize_text(text)) for text in texts]
    chunk_offsets = lengths_to_offsets(
        [len(text) // CHUNK_SIZE + 1 for text in symbols]
    )
    stream = np.full(chunk_offsets[-1] * CHUNK_SIZE, _END_OF_TEXT, np.int32)
    for start, text in zip(chunk_offsets * CHUNK_SIZE, symbols):
        stream[start : start + len(text)] = text
    return stream.reshape(-1, CHUNK_SIZE), chunk_offsets[:-1]
