"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import near_duplicates
from quayside.llm.minmax_hash import MinMaxHash
from quayside.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, collect_sorted_rows


def groups_by_brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(text[pos : pos + shingle_size])
            for pos in range(max(len(text) - shingle_size + 1, bool(text)))
        }
        for text in tokenized
    ]
    component_ids = list(range(len(texts)))
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(left_shingles & right_shingles)
        if overlap and 100 * overlap >= 80 * (
            len(left_shingles) + len(right_shingles) - overlap
        ):
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.randrange(10**9)}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def mixed_corpus() -> list[str | None]:
    rng = random.Random(1)
    base = generate_words(150, "base")
    passage = generate_words(80, "passage")
    long_doc = generate_words(20_000, "long")
    numbers = [str(number) for number in range(400)]
    texts = [apply_random_edits(base, rng.randrange(8), rng) for _ in range(80)]
    texts += [
        passage + generate_words(rng.randrange(2, 40), seed) for seed in range(60)
    ]
    texts += [numbers[start : start + 100] for start in range(0, 200, 9)]
    texts += [
        numbers[300:307],
        numbers[300:308],
        numbers[310:316],
        numbers[310:317],
        long_doc,
        apply_random_edits(long_doc, 200, rng),
    ]
    corpus = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "É",
        "é",
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "centres_tried",
    [near_duplicates.CENTRES_TRIED, 0],
    ids=["as usual", "prefix filter alone"],
)
def test_groups_match_brute_force_for_chains_ties_and_shared_passages(
    spark, monkeypatch, centres_tried
):
    monkeypatch.setattr(near_duplicates, "CENTRES_TRIED", centres_tried)
    texts = mixed_corpus()
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), MinMaxHash(shingle_words=4)
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == groups_by_brute_force(texts, 4)


def test_large_groups_require_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    rng = random.Random(2)
    base = generate_words(200, "base")
    passage = generate_words(100, "passage")
    near_duplicate_docs = [
        base,
        *(apply_random_edits(base, 2, rng) for _ in range(999)),
    ]
    shared_passage_docs = [
        passage + [f"own{seed}.{pos}" for pos in range(20)] for seed in range(1000)
    ]
    result_df = find_near_duplicates(
        make_documents_df(
            spark,
            [" ".join(text) for text in near_duplicate_docs + shared_passage_docs],
        )
    )
    assert collect_by_doc_id(result_df, "component_id") == [0] * 1000 + list(
        range(1000, 2000)
    )
    assert sum(pair_counts) <= 2 * 2000


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A B"),
        (7, "c"),
        (8, "c"),
        (None, "a b"),
        (9, None),
        (10, None),
    ]
    deduped_df = drop_near_duplicates(
        make_df(spark, "doc_id bigint, text string", rows)
    )
    assert collect_sorted_rows(deduped_df) == [
        (None, "a b"),
        (5, "a b"),
        (9, None),
        (10, None),
    ]


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}.{word}" for word in range(start, start + 60))
        for pair in range(200)
        for start in (0, 20)
    ]
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    minhash_estimates, maxhash_estimates = (
        half.mean(axis=1)
        for half in np.split(signatures[::2] == signatures[1::2], 2, axis=1)
    )
    assert [minhash_estimates.mean(), maxhash_estimates.mean()] == pytest.approx(
        [0.5, 0.5], abs=0.015
    )
    assert np.var((minhash_estimates + maxhash_estimates) / 2) < 0.7 * np.var(
        minhash_estimates
    )
