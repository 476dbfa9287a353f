"""Recurring line templates go, and everything else stays."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from quayside.llm.line_templates import (
    TemplateTreeConfig,
    drop_template_lines,
    strip_template_lines,
)
from tests.llm.corpus import collect_by_doc_id, make_documents_df, generate_words
from tests.support import make_df, collect_sorted_rows


def make_unique_line(seed: object) -> str:
    return " ".join(generate_words(12, seed))


def test_drops_lines_differing_only_in_variable_fields(spark):
    notice = generate_words(80, "notice")

    def make_boilerplate(doc_id: int) -> list[str]:
        name = "".join(generate_words(2, doc_id))
        return [
            "All  rights reserved." if doc_id % 2 else "All rights reserved.\r",
            f"Page {doc_id} of {doc_id + 7}",
            f"Posted by {'Popular' if doc_id < 6 else name} in the open forum",
            " ".join([*notice[:40], name, *notice[41:]]),
        ]

    unique_texts = [
        f"{make_unique_line(doc_id)}\n\n{doc_id} {doc_id * 31}" for doc_id in range(20)
    ]
    texts = [
        "\n".join([*make_boilerplate(doc_id)[:2], text, *make_boilerplate(doc_id)[2:]])
        for doc_id, text in enumerate(unique_texts)
    ]
    docs_df = make_documents_df(spark, [*texts, None, ""])
    assert collect_by_doc_id(
        drop_template_lines(docs_df), "text", "n_lines", "n_dropped_lines"
    ) == [
        (texts[0], 7, 0),
        *[(text, 7, 4) for text in unique_texts[1:]],
        (None, 0, 0),
        ("", 0, 0),
    ]


def test_template_requires_minimum_distinct_documents(spark):
    rows = [
        (doc_id, f"four times\nfive times\n{make_unique_line(doc_id)}")
        for doc_id in range(4)
    ]
    rows += [(None, "five times"), (7, "echo\n" * 20_000), *[(8, "the same row")] * 6]
    stripped_df = strip_template_lines(
        make_df(spark, "doc_id bigint, text string", rows), keep_first=False
    )
    assert collect_sorted_rows(stripped_df) == [
        (doc_id, text.replace("five times\n", ""))
        for doc_id, text in rows[:4] + rows[5:]
    ]


def test_dense_leaves_match_reference_parser(spark):
    rng = random.Random(1)
    config = TemplateTreeConfig(leading_tokens=1, constant_percent=60, min_documents=3)
    letters = "abcdefghijklmnop"
    weights = [2**-rank for rank in range(16)]
    texts = [
        [rng.choices(letters, weights, k=rng.randint(1, 5)) for _ in range(6)]
        for _ in range(80)
    ]

    def extract_fields(line: list[str]) -> list[tuple]:
        return [(len(line), line[0], pos, token) for pos, token in enumerate(line)]

    support = Counter(
        field for text in texts for line in text for field in extract_fields(line)
    )

    def infer_template(line: list[str]) -> frozenset | None:
        quantile_support = sorted(map(support.get, extract_fields(line)), reverse=True)[
            -(-len(line) * 60 // 100) - 1
        ]
        constants = frozenset(
            field
            for field in extract_fields(line)
            if support[field] >= max(3, quantile_support / 2)
        )
        return constants if quantile_support >= 3 else None

    doc_ids_by_template = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for line in filter(infer_template, text):
            doc_ids_by_template[infer_template(line)].add(doc_id)

    def join_lines(lines) -> str:
        return "\n".join(map(" ".join, lines))

    expected = [
        join_lines(
            line
            for line in text
            if len(doc_ids_by_template[infer_template(line)]) < 3
            or min(doc_ids_by_template[infer_template(line)]) == doc_id
        )
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_by_doc_id(
            drop_template_lines(
                make_documents_df(spark, list(map(join_lines, texts))), config
            ),
            "text",
        )
        == expected
    )
