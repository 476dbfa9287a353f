"""Byte-level BPE encoding and decoding that give the same results as the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import pre_tokenizers

from quayside.functions.evaluation import with_pushdown_barrier
from quayside.llm.batches import (
    as_strings,
    make_batched_udf,
    code_points,
    to_list_array,
    lengths_to_offsets,
    cache_per_worker,
    to_struct_array,
)
from quayside.llm.merge_tree import GAP, MergeTable
from quayside.llm.steps import with_derived_columns

# Contraction suffixes that byte-level pre-tokenizers split off together with the leading apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _WHITE = range(5)
_BLOCK_BYTES = 4 << 20
_REMEMBERED_WORDS = 600_000
_REMEMBERED_IDS = 4_000_000


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``token_ids`` by encoding the full ``text`` without truncation, padding or BOS/EOS tokens.

    Null and empty texts produce an empty array. Special tokens in the text are encoded as their ids. Rows are
    encoded independently with no shuffle, so document ids and duplicate rows don't affect the result.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)
    encode_udf = make_batched_udf(
        lambda texts: get_codec().encode(texts), "array<int>", _BLOCK_BYTES
    )
    return docs.withColumn("token_ids", with_pushdown_barrier(encode_udf("text")))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded_text`` by decoding ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _broadcast_codec(df.sparkSession, tokenizer_path)
    return df.withColumn(
        "decoded_text",
        make_batched_udf(lambda ids: get_codec().decode(ids), "string")("token_ids"),
    )


def round_trip(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF.

    With ``packed``, ``token_ids`` holds little-endian unsigned 32-bit integers, matching the training shard format.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return to_struct_array(
            token_ids=_pack_token_ids(ids) if packed else ids,
            decoded_text=get_codec().decode(ids),
        )

    return_type = f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded_text: string>"
    results = make_batched_udf(encode_and_decode, return_type, _BLOCK_BYTES)("text")
    return with_derived_columns(
        docs,
        results,
        lambda value: {name: value[name] for name in ("token_ids", "decoded_text")},
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    return _to_binary_array(
        ids.values.to_numpy().astype("<u4"), 4 * ids.offsets.to_numpy()
    )


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _broadcast_codec(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], ByteCodec]:
    return cache_per_worker(spark, ByteCodec, *read_tokenizer(tokenizer_path))


def read_tokenizer(path: str) -> tuple[list[bytes], np.ndarray, dict[str, int]]:
    """Read a tokenizer JSON file and return the token bytes by id, the merge rules and the special token ids."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    char_to_byte = _byte_alphabet()
    unsupported = [
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True),
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported) or not char_to_byte.keys() <= model["vocab"].keys():
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    vocab = model["vocab"]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    token_bytes = [b""] * (max([*vocab.values(), *special_tokens.values()]) + 1)
    for token, token_id in (vocab | special_tokens).items():
        token_bytes[token_id] = (
            token.encode()
            if token in special_tokens
            else bytes(map(char_to_byte.get, token))
        )
    pairs = (
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    )
    merge_rules = np.array(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        np.int64,
    )
    return token_bytes, merge_rules.reshape(-1, 3), special_tokens


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


class ByteCodec:
    """Batch encoder and decoder with a bounded cache of token ids per word."""

    def __init__(
        self,
        token_bytes: list[bytes],
        merge_rules: np.ndarray,
        special_tokens: dict[str, int],
    ) -> None:
        self._spellings = pa.array([*token_bytes, b""], pa.binary())
        self._byte_ids = np.array(
            [token_bytes.index(bytes([byte])) for byte in range(256)], np.int32
        )
        self._merges = MergeTable(merge_rules)
        self._specials = special_tokens
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            "({})".format("|".join(map(re.escape, longest_first)) or "(?!)")
        )
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = []
        first_segment_indices = []
        special_ids = {}
        for text in as_strings(texts):
            parts = self._special.split(text)
            special_ids.update(
                enumerate(map(self._specials.get, parts[1::2]), len(segments) + 1)
            )
            first_segment_indices.append(len(segments))
            segments += parts[::2]
        ids, offsets = self._encode_ordinary(segments)
        bounds = np.array([*first_segment_indices, len(segments)])
        n_specials_before = bounds - np.arange(len(bounds))
        ids = np.insert(ids, offsets[list(special_ids)], list(special_ids.values()))
        return to_list_array(offsets[bounds] + n_specials_before, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            as_strings(pc.binary_join(to_list_array(offsets, token_bytes), b"")),
            pa.string(),
        )

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts that contain no special tokens, returning the flattened ids and each text's offset."""
        joined = "".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = self._word_offsets(code_points(joined), text_offsets)
        words = _split_utf8(joined, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, applying BPE merges only on cache misses."""
        word_indices = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )

        byte_offsets = lengths_to_offsets(pc.binary_length(new_words).to_numpy())
        new_bytes = np.frombuffer(
            new_words.buffers()[2] or b"", np.uint8, byte_offsets[-1]
        )
        merged = self._merges.apply(self._byte_ids[new_bytes], byte_offsets)
        ids = pa.concat_arrays(
            [
                self._known_ids,
                to_list_array(
                    lengths_to_offsets(merged != GAP)[byte_offsets],
                    merged[merged != GAP],
                ),
            ]
        )
        if len(ids) <= _REMEMBERED_WORDS and len(ids.values) <= _REMEMBERED_IDS:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _word_offsets(
        self, characters: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return each word's start offset and the last word's end offset. Merges never cross these boundaries.

        A word is a contraction, a run of whitespace, or a run of letters, numbers or other characters
        with an optional leading space.
        """
        char_classes = self._kinds_of(characters)
        is_text_start = np.zeros(len(characters) + 1, bool)
        is_text_start[text_offsets] = True
        is_word_start = is_text_start.copy()
        is_last_whitespace = (
            (char_classes[:-1] == _WHITE)
            & (char_classes[1:] != _WHITE)
            & ~is_text_start[1:-1]
        )
        is_word_start[1:-1] |= (char_classes[:-1] != char_classes[1:]) & (
            characters[:-1] != ord(" ")
        )
        is_word_start[:-2] |= is_last_whitespace

        apostrophes = np.flatnonzero((characters == ord("'")) & is_word_start[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + distance]]
                matches = matches[characters[matches + distance] == ord(letter)]
            is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
                False,
                True,
            )
        return np.flatnonzero(is_word_start)

    def _kinds_of(self, characters: np.ndarray) -> np.ndarray:
        """Classify characters by probing ``tokenizers`` once per code point, as its Unicode version may differ."""
        char_classes = self._kinds.take(characters)
        is_unseen = char_classes == _UNSEEN
        pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
        for character in np.unique(characters[is_unseen]).tolist():
            probes = {"a": _LETTER, "1": _NUMBER, "!": _OTHER}
            matches = [
                char_class
                for probe, char_class in probes.items()
                if len(pre_tokenize(probe + chr(character))) == 1
            ]
            self._kinds[character] = matches[0] if matches else _WHITE
        char_classes[is_unseen] = self._kinds[characters[is_unseen]]
        return char_classes


def _split_utf8(text: str, char_offsets: np.ndarray) -> pa.Array:
    """Split the UTF-8 bytes of ``text`` at the given character offsets."""
    data = text.encode()
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    n_chars_before = continuations - np.arange(len(continuations))
    extra_bytes = np.bincount(
        np.searchsorted(char_offsets, n_chars_before), minlength=len(char_offsets)
    ).cumsum()
    return _to_binary_array(data, char_offsets + extra_bytes)
