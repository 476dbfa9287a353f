"""Test document metrics against a pure-Python reference, and host blocking based on failure counts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from quayside.llm.host_rules import (
    DOCUMENT_METRICS,
    apply_host_rules,
    fit_beta_prior,
    add_document_metrics,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)
from tests.support import make_df

MEASURES_SCHEMA = "doc_id bigint, source string, " + ", ".join(
    f"{name} bigint" for name in DOCUMENT_METRICS
)
SOUND = (100, 500, 0, 0, 0)
SHORT = (19, 90, 0, 0, 0)
NOISY = (100, 500, 51, 0, 0)


def measures_by_counting(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + offset
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map(data.count, b"#*$%&|<>"))
    return (
        len(words),
        len(b"".join(words).decode()),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_document_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n\n \nx\nx \nx\r\n \n",
        "#a* $%&|<> +",
        generate_prose(10_000, 1) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
        for _ in range(100)
    ]
    assert collect_by_doc_id(
        add_document_metrics(make_documents_df(spark, texts)), *DOCUMENT_METRICS
    ) == list(map(measures_by_counting, texts))


def run_host_rules(spark, rows):
    return apply_host_rules(
        make_df(
            spark,
            MEASURES_SCHEMA,
            [(doc_id, host, *row) for doc_id, (host, row) in enumerate(rows)],
        )
    )


def test_document_exactly_at_threshold_passes(spark):
    rows = [(20, 90, 0, 0, 6), (20, 90, 0, 0, 7), SHORT, NOISY, *[SOUND] * 20]
    verdicts = collect_by_doc_id(
        run_host_rules(spark, [("host", row) for row in rows]), "base_failed", "kept"
    )
    assert verdicts[:4] == [(False, True), (True, False), (True, False), (False, True)]


def test_blocks_host_only_with_sufficient_sample_size(spark, any_size):
    rows = [("farm", SOUND), ("tiny", SOUND), (None, SOUND), ("site0", SOUND)]
    rows += (
        [("farm", row) for row in [SHORT, NOISY, SOUND] * 70]
        + [("tiny", SHORT)] * 2
        + [(None, SHORT)] * 50
    )
    rows += [
        (f"site{site}", SHORT if page < 5 else SOUND)
        for site in range(30)
        for page in range(50)
    ]
    assert collect_by_doc_id(run_host_rules(spark, rows), "kept")[:4] == [
        False,
        True,
        True,
        True,
    ]


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    host_sizes = rng.integers(1, 200, 4000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(3, 12, len(host_sizes))).tolist(),
    )
    prior = fit_beta_prior(
        make_df(spark, "n_docs bigint, n_failed bigint", counts), 2, 1000
    )
    assert prior == pytest.approx((0.2, 15), rel=0.1)
