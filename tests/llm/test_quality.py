"""Tests that the QDA quality model matches its formulas and separates prose from corrupted text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.examples import get_labelled_examples
from quayside.llm.quality import drop_low_quality, fit_quality_model, score_quality
from quayside.llm.text_statistics import text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_labels_df,
    generate_prose,
    generate_words,
)
from tests.support import make_df, collect_sorted_rows

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = (
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: "### ".join(words),
    lambda words: " ".join(word for word in words[:5] for _ in range(20)),
)


def labelled_corpus(seeds: range) -> tuple[list[str], list[int]]:
    good_texts = [generate_prose(30 + 7 * seed % 300, seed) for seed in seeds]
    poor_texts = [
        TEXT_CORRUPTIONS[seed % 4](generate_words(30 + 7 * seed % 300, seed))
        for seed in seeds[::3]
    ]
    return good_texts + poor_texts, [1] * len(good_texts) + [0] * len(poor_texts)


def compute_text_statistics(texts) -> np.ndarray:
    return np.array(text_statistics(pa.array(texts, pa.string())).to_pylist())


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = labelled_corpus(range(150))
    return fit_quality_model(
        make_documents_df(spark, texts), make_labels_df(spark, labels)
    )


def test_drop_low_quality_keeps_only_prose_on_held_out_data(spark, model):
    texts, labels = labelled_corpus(range(1000, 1100))
    filtered_df = drop_low_quality(
        make_documents_df(spark, [*texts, None, " "]), model, 0.3
    )
    assert collect_by_doc_id(filtered_df, "text") == texts[: sum(labels)]


def test_class_log_densities_match_gaussians_with_covariance_shrinkage(model):
    texts, labels = labelled_corpus(range(150))
    features, labels = compute_text_statistics(texts), np.array(labels)
    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled = np.average(covariances, axis=0, weights=np.bincount(labels))
    for label, class_model in enumerate((model.poor, model.good)):
        covariance = 0.98 * (0.9 * covariances[label] + 0.1 * pooled) + np.diag(
            0.02 * features.var(axis=0) + 1e-4
        )
        centred = features - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = (
            np.log(class_model.prior)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
        assert class_model.log_density(features) == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "echo echo", "echo echo", generate_prose(500, 1)]
    assert compute_text_statistics(texts) == pytest.approx(
        np.concatenate([compute_text_statistics([text]) for text in texts])
    )


def test_score_quality_handles_edge_cases_and_does_not_truncate_long_texts(
    spark, model
):
    long_text = generate_prose(3000, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {TEXT_CORRUPTIONS[0](generate_words(12_000, 2))}",
    ]
    scores = collect_by_doc_id(
        score_quality(make_documents_df(spark, texts), model), "quality_score"
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[:4] == [0, 0, 0, 0]
    assert scores[-1] < 0.3 <= scores[-2]


@pytest.mark.parametrize(
    ("marks", "score"), [([], 0.5), ([1, 1], 0.75), ([0, None], 1 / 3)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents_df(spark, ["some text", "ANOTHER!! TEXT!!"])
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, make_labels_df(spark, marks))
    )
    assert collect_by_doc_id(scored_df, "quality_score") == pytest.approx(
        [score, score]
    )


def test_labelled_examples_skip_invalid_labels_and_cap_sample_size(spark):
    docs_df = make_documents_df(spark, [str(i) for i in range(500)])
    rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, 7), (3, None), (None, 1), (4, 0)]
    dirty_labels_df = make_df(spark, "doc_id bigint, label int", rows)
    assert collect_sorted_rows(get_labelled_examples(docs_df, dirty_labels_df)) == [
        ("0", 1),
        ("4", 0),
    ]
    all_labels_df = make_labels_df(spark, [1] * 500)
    sample = collect_sorted_rows(
        get_labelled_examples(docs_df, all_labels_df, max_examples=100)
    )
    assert len(sample) == 100
    assert (
        collect_sorted_rows(
            get_labelled_examples(
                docs_df, all_labels_df.repartition(3), max_examples=100
            )
        )
        == sample
    )
