"""Tests that the counting transducer matches SentencePiece token counts."""

from __future__ import annotations

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import token_counts
from quayside.llm.jobs import PIECE_MODEL, get_tokenizer_path
from quayside.llm.token_counts import (
    CHUNK_SIZE,
    CountingTransducer,
    count_tokens,
    read_piece_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def transducer() -> CountingTransducer:
    return CountingTransducer(read_piece_scores(get_tokenizer_path(PIECE_MODEL)))


def expected_token_counts(tokenizer, texts) -> list[int]:
    return [len(tokenizer.encode(text or "")) for text in texts]


def test_count_tokens_matches_sentencepiece(spark, library):
    texts = [*EDGE_CASE_TEXTS, generate_prose(30_000, 1), "same", "same"]
    assert collect_by_doc_id(
        count_tokens(make_documents_df(spark, texts), get_tokenizer_path(PIECE_MODEL)),
        "n_tokens",
    ) == expected_token_counts(library, texts)


fragments = (
    st.sampled_from(
        ["the", "re", "in", "ter", "n", "ation", " ", "   ", "\n", "=", "-", "é"]
    )
    | st.text()
)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(fragments, max_size=90).map("".join), min_size=1, max_size=4
    )
)
def test_transducer_matches_sentencepiece_on_arbitrary_text(transducer, library, texts):
    assert transducer.count(texts).tolist() == expected_token_counts(library, texts)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=", "-", "the", "\r"])
def test_transducer_counts_prefix_dependent_runs_across_chunk_boundaries(
    transducer, library, unit
):
    texts = [
        prefix + unit * length
        for prefix in ("", "x")
        for length in (CHUNK_SIZE - 2, CHUNK_SIZE - 1, CHUNK_SIZE, 20 * CHUNK_SIZE + 3)
    ]
    assert transducer.count(texts).tolist() == expected_token_counts(library, texts)


def test_transducer_matches_sentencepiece_when_compiled_tables_overflow(
    monkeypatch, library
):
    for name, value in {"_TABLE_BITS": 8, "_MAX_LANES": 16, "_MAX_STATES": 50}.items():
        monkeypatch.setattr(token_counts, name, value)
    small_transducer = CountingTransducer(
        read_piece_scores(get_tokenizer_path(PIECE_MODEL))
    )
    for seed in range(3):
        texts = [generate_prose(600, seed), generate_prose(5, seed)]
        assert small_transducer.count(texts).tolist() == expected_token_counts(
            library, texts
        )
