"""Tests for text deobfuscation and toxicity scoring."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.character_model import NUM_NGRAMS, NUM_SYMBOLS, encode_symbols
from quayside.llm.deobfuscation import LatticeDecoder, build_lattice
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_labels_df,
    generate_prose,
)

# Synthetic test data: mild insults and their obfuscated variants.
OBFUSCATIONS = {
    "nitwit": ["n1tw1t", "N!TW!T", "n i t w i t", "niiiitwiiit", "ni7wi7", "nit-wit"],
    "buffoon": [
        "buff00n",
        "b.u.f.f.o.o.n",
        "buffooooon",
        "8uffoon!!",
        "b u f f 0 0 n,",
    ],
    "dunce": [
        "dunc3",
        "d_u_n_c_e",
        "d*nce",
        "duunce",
        "dunce$$$",
        "dun\N{ZERO WIDTH SPACE}ce",
    ],
}


def make_toxic_text(seed: object, insults: list[str]) -> str:
    return " ".join(
        f"{generate_prose(25, (seed, i))} {insult}" for i, insult in enumerate(insults)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    clean = [
        f"{generate_prose(rng.randrange(20, 120), seed)} letter well known"
        for seed in range(400)
    ]
    toxic = [
        make_toxic_text(seed, rng.choices(list(OBFUSCATIONS), k=rng.randint(1, 3)))
        for seed in range(60)
    ]
    return fit_toxicity_model(
        make_documents_df(spark, clean + toxic),
        make_labels_df(spark, [0] * len(clean) + [1] * len(toxic)),
    )


def deobfuscate(model, texts) -> list[str]:
    return (
        LatticeDecoder(model.character_costs)
        .restore(pa.array(texts, pa.string()))
        .to_pylist()
    )


@pytest.mark.parametrize("word", OBFUSCATIONS)
def test_deobfuscation_normalizes_leetspeak_spacing_and_repetition(model, word):
    texts = [f"the {variant} of" for variant in OBFUSCATIONS[word]]
    assert deobfuscate(model, texts) == [f"the {word} of"] * len(texts)


def test_deobfuscation_preserves_plain_words(model):
    texts = ["The LETTER, (well-known) 1234 | kalo.", None, "a b", "c d", ""]
    assert deobfuscate(model, texts) == [
        "the letter well known kalo",
        "",
        "a b",
        "c d",
        "",
    ]


def test_decoder_finds_minimum_cost_path(model):
    def path_cost(path) -> float:
        total = sum(candidate.cost for candidate in path)
        context = 0
        for symbol in encode_symbols(
            "".join(candidate.text for candidate in path).encode()
        ):
            total += float(model.character_costs[context * NUM_SYMBOLS + symbol])
            context = (
                (context * NUM_SYMBOLS + symbol) % (NUM_NGRAMS // NUM_SYMBOLS)
                if symbol
                else 0
            )
        return total

    rng = random.Random(2)
    decoder = LatticeDecoder(model.character_costs)
    for _ in range(200):
        token = "".join(rng.choices("nitwo10!$.", k=5)) + "t"
        costs = {path: path_cost(path) for path in product(*build_lattice(token))}
        min_cost = min(costs.values())
        best_decodings = [
            "".join(candidate.text for candidate in path)
            for path in costs
            if costs[path] < min_cost + 1e-6
        ]
        assert decoder.decode(token).split() in [
            text.split() for text in best_decodings
        ]


def test_character_probabilities_sum_to_one_for_each_in_word_context(model):
    totals = (
        np.exp(-model.character_costs.astype(float))
        .reshape(-1, NUM_SYMBOLS)
        .sum(axis=1)
    )
    assert np.abs(totals[1:] - 1).max() < 1e-3


def test_classifies_held_out_texts_despite_obfuscation(spark, model):
    toxic = [
        make_toxic_text(variant, [variant] * 2)
        for word in OBFUSCATIONS
        for variant in (word, *OBFUSCATIONS[word])
    ]
    toxic.append(
        f"{generate_prose(20_000, 'long')} {' '.join(list(OBFUSCATIONS) * 100)}"
    )
    clean = [
        *EDGE_CASE_TEXTS,
        "x!" * 20_000,
        generate_prose(20_000, "long"),
        *(generate_prose(60, seed) for seed in range(1000, 1050)),
    ]
    scores = collect_by_doc_id(
        score_toxicity(make_documents_df(spark, toxic + clean), model), "toxicity_score"
    )
    assert [score >= 0.7 for score in scores] == [True] * len(toxic) + [False] * len(
        clean
    )
    assert scores[len(toxic) :][:4] == [0, 0, 0, 0]


@pytest.mark.parametrize("marks", [[], [0, 0]])
def test_flags_nothing_without_toxic_training_examples(spark, marks):
    docs_df = make_documents_df(spark, ["some text", "another text"])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, make_labels_df(spark, marks))
    )
    assert max(collect_by_doc_id(scored_df, "toxicity_score")) <= 0.5
