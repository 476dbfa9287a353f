"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import re

import pytest

from quayside.llm import decontamination
from quayside.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
    generate_words,
)
from tests.support import executed_plan, make_df


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def hits_by_brute_force(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in items if tokenize(item)
    ):
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
        }
        for pos in (
            pos
            for pos in range(len(doc_words))
            if tuple(doc_words[pos : pos + ngram_size]) in ngrams
        ):
            hit_positions.update(range(pos, pos + ngram_size))
            matched_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_ngram_matching_ignores_case_and_punctuation(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    question = generate_words(30, "question")
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:17])),
        (2, "Two, words!"),
        (2, "two words"),
        (3, "É"),
    ]
    items += [(4, None), (5, "?!"), (None, "nameless item")]
    texts = [
        " ".join(question[:9]),
        "-".join(question[:10]).replace("a", "A"),
        "é",
        "É",
        "a nameless item",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"{generate_prose(20_000, 1)} {' '.join(question)} x {' '.join(question[6:16])}",
        "two words " * 3000,
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert ("LeftSemi" in executed_plan(result_df)) == bool(broadcast_limit)
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [hits_by_brute_force(text, items) for text in texts]


def test_removes_contaminated_spans_or_documents(spark):
    texts = [
        "“So”: ONE two,\nthree. Then (one two three four) ends.",
        "one two",
        None,
        "- one two three",
    ]
    docs_df = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, [(1, "one two three four")])
    assert collect_by_doc_id(
        remove_contaminated_spans(docs_df, benchmark_df, 3), "text"
    ) == ["“So”: Then (ends.", "one two", None, "- "]
    assert collect_by_doc_id(drop_contaminated(docs_df, benchmark_df, 3), "text") == [
        "one two",
        None,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["some text"]), make_benchmark_df(spark, [])
    )
    assert collect_by_doc_id(
        result_df, "n_words", "n_hit", "hit_spans", "item_ids", "contaminated"
    ) == [(2, 0, [], [], False)]
