"""Test byte-level BPE against the tokenizers library, and merge trees against a naive implementation."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quayside.llm.batches import lengths_to_offsets
from quayside.llm.bpe import ByteCodec, decode, encode, read_tokenizer
from quayside.llm.jobs import BYTE_TOKENIZER, get_tokenizer_path
from quayside.llm.merge_tree import GAP, MergeTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path) -> ByteCodec:
    return ByteCodec(*read_tokenizer(path))


def expected_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_encode_matches_library_and_round_trips(spark, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(30_000, 1),
        "a" * 20_001,
        " " * 300,
        "same",
        "same",
    ]
    round_trip_df = decode(encode(make_documents_df(spark, texts), path), path)
    assert collect_by_doc_id(round_trip_df, "token_ids", "decoded_text") == list(
        zip(expected_token_ids(library, texts), [text or "" for text in texts])
    )


fragments = (
    st.sampled_from(
        ["'", "s", "ll", "re", " ", "  ", "\n", "the", "1", "!", "<|endoftext|>"]
    )
    | st.text()
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(fragments, max_size=12).map("".join), min_size=1, max_size=6
    )
)
def test_encode_matches_library_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == expected_token_ids(
        library, texts
    )


def test_decode_matches_library_for_invalid_token_sequences(spark, path, library):
    rng = random.Random(1)
    id_lists = [[rng.randrange(400) for _ in range(30)] for _ in range(50)] + [
        [],
        [64, 99_999, 65],
    ]
    tokens_df = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        enumerate([*id_lists, None, [64, None, -1]]),
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_by_doc_id(decode(tokens_df, path), "decoded_text") == [
        *expected,
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_merges_leftmost_lowest_rank_pair_first():
    rules = [(0, 0, 2), (2, 1, 3), (0, 1, 4), (2, 2, 5), (4, 4, 6), (1, 5, 7)]
    ranks = {rule[:2]: rank for rank, rule in enumerate(rules)}

    def merge_naively(word: list[int]) -> list[int]:
        while pairs := [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in ranks
        ]:
            rank, pos = min(pairs)
            word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
        return word

    rng = random.Random(2)
    words = [
        rng.choices([0, 1], [3, 1], k=length)
        for length in range(1, 140)
        for _ in range(3)
    ]
    merged = MergeTable(np.array(rules)).apply(
        np.concatenate(words), lengths_to_offsets([len(word) for word in words])
    )
    assert merged[merged != GAP].tolist() == [
        symbol for word in words for symbol in merge_naively(word)
    ]
