"""Tests for repeated span removal against a brute-force sliding-window reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quayside.llm import repeated_spans
from quayside.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, sort_rows, collect_sorted_rows


def remove_spans_by_brute_force(rows: list[tuple], k: int) -> list[tuple]:
    tokenized = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]
    first_doc_by_ngram: dict[tuple, int] = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - k + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + k]), doc_id)
    results = []
    for doc_id, words in tokenized:
        starts = [] if doc_id is None else range(len(words) - k + 1)
        repeated_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + k])] < doc_id
        ]
        removed_indices = {
            i for start in repeated_starts for i in range(start, start + k)
        }
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                len(removed_indices),
            )
        )
    return sort_rows(results)


def assert_matches_brute_force(spark, rows: list[tuple], k: int) -> None:
    deduplicated_df = remove_repeated_spans(
        make_df(spark, "doc_id bigint, text string", rows), k
    )
    actual = [
        (doc_id, [word.decode() for word in (text or "").encode().split()], n_removed)
        for doc_id, text, n_removed in collect_sorted_rows(
            deduplicated_df.select("doc_id", "text", "n_removed")
        )
    ]
    assert sort_rows(actual) == remove_spans_by_brute_force(rows, k)


def test_matches_brute_force_on_duplicates_edits_and_shared_passages(spark):
    base = generate_words(400, "base")
    rng = random.Random(1)
    texts = [
        base,
        base,
        generate_words(20_000, "long") + base[100:300],
        ["echo"] * 500,
        ["echo"] * 70,
        ["a", "b", "c"] * 60,
    ]
    texts += [
        generate_words(30, length) + base[17 : 17 + length] + generate_words(9, -length)
        for length in (49, 50, 51, 99, 100, 101)
    ]
    texts += [
        [word if rng.random() > 0.015 else "edit" for word in base] for _ in range(40)
    ] + [["b", "c", "a"] * 40]
    rows = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]))
    null_or_duplicate_id_rows = [
        (None, rows[0][1]),
        (1, rows[0][1]),
        (1, rows[2][1]),
        (None, " ".join(generate_words(60, 5))),
    ]
    assert_matches_brute_force(
        spark,
        [*rows, *null_or_duplicate_id_rows, (999, " ".join(generate_words(60, 5)))],
        50,
    )


@pytest.mark.parametrize("k", [1, 9])
def test_matches_brute_force_on_highly_branching_graph(spark, k):
    rng = random.Random(k)
    vocabulary = "ab" if k > 1 else range(300)
    texts = [
        " ".join(map(str, rng.choices(vocabulary, k=rng.randrange(40))))
        for _ in range(30)
    ]
    assert_matches_brute_force(
        spark, list(zip(rng.sample(range(-50, 50), len(texts)), texts)), k
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    deduplicated_df = remove_repeated_spans(
        make_documents_df(spark, ["a b c d", " x\t\ty a\nb  c\nz b c d \n"]), 3
    )
    assert collect_by_doc_id(deduplicated_df, "text", "removed_spans") == [
        ("a b c d", []),
        (" x\t\ty z ", [{"first": 3, "last": 5}, {"first": 7, "last": 9}]),
    ]


def test_hash_collisions_do_not_remove_distinct_spans(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_spans,
        "word_hashes",
        lambda tokenized: np.ones(len(tokenized.indices), np.int64),
    )
    deduplicated_df = remove_repeated_spans(
        make_documents_df(spark, ["a b c", "d e f", "a b c"]), 3
    )
    assert collect_by_doc_id(deduplicated_df, "n_removed") == [0, 0, 3]
