"""A toxicity classifier that scores deobfuscated text.

Labelled documents are used to identify markers: terms (words and their stems) that are far more frequent in toxic
documents than in clean ones. A logistic regression then scores each text by its marker count and density.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    split,
    transform,
)

from quayside.functions.evaluation import let
from quayside.llm.batches import (
    make_batched_udf,
    to_list_array,
    sigmoid,
    cache_per_worker,
    split_words,
)
from quayside.llm.character_model import fit_character_model
from quayside.llm.deobfuscation import restore_text
from quayside.llm.examples import MAX_EXAMPLES, get_labelled_examples
from quayside.llm.steps import working_steps
from quayside.workspace import materialize

#: Maximum vocabulary size. The terms with the highest log odds are kept.
MAX_TERMS = 200_000
STEM_LETTERS = 5
#: Factors by which a weak and a strong marker multiply the odds that a document is toxic.
MARKER_LIFTS = (8.0, 200.0)
#: Prior odds that a term is a marker, and the threshold below which a term is ignored.
PRIOR_ODDS, LEAST_ODDS = 0.003, 0.05

_STEM_SUFFIX = "-"
_N_FEATURES = 4 * len(MARKER_LIFTS) + 1
_RIDGE_PENALTY = 0.1

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted character model, marker counts (``term``, ``toxic``, ``clean``) and regression weights."""

    character_costs: np.ndarray
    term_counts: pa.Table
    #: Fraction of all term occurrences that came from toxic documents.
    toxic_share: float
    weights: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the character model on all documents, and the classifier on those labelled toxic (1) or clean (0).

    See :func:`get_labelled_examples` for the example limit and the handling of irregular labels. The regression
    is trained on leave-one-out features, so scores are calibrated for unseen texts. Without toxic examples,
    no text scores above 0.5.
    """
    costs = fit_character_model(docs)
    with working_steps(docs.sparkSession):
        examples = materialize(
            restore_text(get_labelled_examples(docs, labels, max_examples), costs).drop(
                "text"
            )
        )
        term_counts, toxic_share = _count_markers(examples, max_terms)
        get_matcher = cache_per_worker(
            docs.sparkSession, MarkerMatcher, term_counts, toxic_share
        )

        def extract_features(texts: pa.Array, training_labels: pa.Array) -> pa.Array:
            features = get_matcher().features(texts, training_labels.to_numpy())
            return to_list_array(
                np.arange(len(texts) + 1) * _N_FEATURES, features.ravel()
            )

        train_df = examples.select(
            make_batched_udf(extract_features, "array<double>")(
                "restored_text", "label"
            ),
            "label",
        )
        features, targets = train_df.toArrow().columns
    feature_matrix = pc.list_flatten(features).to_numpy().reshape(-1, _N_FEATURES)
    return ToxicityModel(
        costs,
        term_counts,
        toxic_share,
        _fit_logistic_regression(feature_matrix, targets.to_numpy()),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``restored_text`` and its ``toxicity_score``, from 0 to 1. Both depend only on the row's full ``text``.

    Null texts and texts without letters score 0. No shuffle is required.
    """
    get_matcher = cache_per_worker(
        docs.sparkSession, MarkerMatcher, model.term_counts, model.toxic_share
    )
    weights = model.weights

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (pc.binary_length(texts).to_numpy() > 0)
            * sigmoid(get_matcher().features(texts) @ weights)
        )

    restored_df = restore_text(docs, model.character_costs)
    return restored_df.withColumn(
        "toxicity_score", make_batched_udf(score_batch, "double")("restored_text")
    )


class MarkerMatcher:
    """Finds marker terms in deobfuscated texts."""

    def __init__(self, term_counts: pa.Table, toxic_share: float) -> None:
        self._terms = pd.Index(term_counts["term"].to_numpy())
        self._toxic = term_counts["toxic"].to_numpy()
        self._clean = term_counts["clean"].to_numpy()
        self._toxic_share = toxic_share

    def features(
        self, texts: pa.Array, training_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one feature row per text: an intercept, plus the density and distinct count of each marker type.

        Each term is weighted by its probability of being a marker. For training texts, pass ``training_labels``
        to exclude each text's own contribution from the term counts (leave-one-out).
        """
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        word_text_ids = np.repeat(np.arange(len(texts)), n_words)
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS), _STEM_SUFFIX, ""
        )

        columns = [np.ones(len(texts))]
        for terms in (words.distinct, stems):
            matches = self._terms.get_indexer(terms.to_numpy(zero_copy_only=False))[
                words.indices
            ]
            pairs, term_freqs = np.unique(
                (matches * len(texts) + word_text_ids)[matches >= 0], return_counts=True
            )
            term_ids, text_ids = np.divmod(pairs, len(texts))
            n_toxic = self._toxic[term_ids]
            n_clean = self._clean[term_ids]
            if training_labels is not None:
                n_toxic = n_toxic - training_labels[text_ids]
                n_clean = n_clean - (1 - training_labels[text_ids])
            for lift in MARKER_LIFTS:
                log_odds = _marker_log_odds(n_toxic, n_clean, self._toxic_share, lift)
                weight = sigmoid(log_odds) * (log_odds >= math.log(LEAST_ODDS))
                per_hundred_words = (
                    100
                    * np.bincount(text_ids, weight * term_freqs, len(texts))
                    / (n_words + 20)
                )
                columns += [
                    np.log1p(per_hundred_words),
                    np.log1p(np.bincount(text_ids, weight, len(texts))),
                ]
        return np.column_stack(columns)


def _marker_log_odds(
    n_toxic: Counts, n_clean: Counts, toxic_share: float, lift: float
) -> Counts:
    """Return the log odds that a term is a marker, given its toxic and clean document frequencies."""
    return (
        math.log(PRIOR_ODDS)
        + n_toxic * math.log(lift)
        - (n_toxic + n_clean) * math.log1p((lift - 1) * toxic_share)
    )


def _count_markers(examples: DataFrame, max_terms: int) -> tuple[pa.Table, float]:
    """Return each candidate marker's toxic and clean document frequencies, and the toxic share across all terms."""

    def with_stems(words: Column) -> Column:
        stems = transform(
            words, lambda word: concat(word.substr(1, STEM_LETTERS), lit(_STEM_SUFFIX))
        )
        return array_union(words, stems)

    terms = let(array_distinct(split("restored_text", " ")), with_stems)
    terms_df = examples.where("restored_text != ''").select(
        "label", explode(terms).alias("term")
    )
    counts = materialize(
        terms_df.groupBy("term").agg(
            F.sum("label").alias("toxic"), expr("sum(1 - label) AS clean")
        )
    )
    n_toxic, n_clean = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_share = (n_toxic + 1) / (n_toxic + n_clean + 2)

    # Features are leave-one-out, so keep any term that would pass the threshold with one fewer clean occurrence.
    min_clean = greatest(col("clean") - 1, lit(0))
    log_odds = greatest(
        *(
            _marker_log_odds(col("toxic"), min_clean, toxic_share, lift)
            for lift in MARKER_LIFTS
        )
    )
    top_terms = (
        counts.where(log_odds >= math.log(LEAST_ODDS))
        .orderBy(log_odds.desc(), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow(), toxic_share


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularized weights using Newton's method, halving each step until the loss decreases."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * targets) * (features @ weights)).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        predicted = sigmoid(features @ weights)
        hessian = features.T * (
            predicted * (1 - predicted)
        ) @ features + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (predicted - targets) + _RIDGE_PENALTY * weights
        )
        while not loss(weights - step) < loss(weights):
            step /= 2
            if np.abs(step).max() < 1e-8:
                return weights
        weights = weights - step
