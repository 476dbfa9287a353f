"""Test every operator and pipeline stage with edge-case rows, column name collisions and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

import corpus_pipeline
from quayside.llm import bpe
from quayside.llm.decontamination import find_contamination
from quayside.llm.host_rules import apply_host_rules, add_document_metrics
from quayside.llm.jobs import BYTE_TOKENIZER, PIECE_MODEL, URL_RULES, get_tokenizer_path
from quayside.llm.line_templates import drop_template_lines
from quayside.llm.near_duplicates import find_near_duplicates
from quayside.llm.quality import fit_quality_model, score_quality
from quayside.llm.repeated_spans import remove_repeated_spans
from quayside.llm.token_counts import count_tokens
from quayside.llm.toxicity import fit_toxicity_model, score_toxicity
from quayside.llm.url_filter import filter_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import executed_plan, make_df, written_plans

OPERATORS = {
    "token counts": lambda df: count_tokens(df, get_tokenizer_path(PIECE_MODEL)),
    "repeated spans": remove_repeated_spans,
    "contamination": lambda df: find_contamination(
        df, df.withColumn("item_id", col("doc_id"))
    ),
    "quality": lambda df: score_quality(df, fit_quality_model(df, labels_for(df))),
    "toxicity": lambda df: score_toxicity(df, fit_toxicity_model(df, labels_for(df))),
    "host rules": lambda df: apply_host_rules(add_document_metrics(df)),
    "line templates": drop_template_lines,
    "bpe": lambda df: bpe.decode(
        bpe.encode(df, get_tokenizer_path(BYTE_TOKENIZER)),
        get_tokenizer_path(BYTE_TOKENIZER),
    ),
    "url filter": lambda df: filter_urls(df, URL_RULES),
    "near duplicates": find_near_duplicates,
}
JVM_ONLY_OPERATORS = ("contamination", "host rules", "line templates", "url filter")
STAGES = dict(corpus_pipeline.STAGES)

# Names of the operators' intermediate and output columns.
INTERNAL_COLUMNS = (
    *(
        "_value",
        "_found",
        "_key",
        "_document",
        "_salt",
        "_origin",
        "text_hash",
        "words",
        "window",
        "start",
        "count",
    ),
    *(
        "line",
        "leaf",
        "label",
        "bucket",
        "first",
        "failed",
        "target",
        "x",
        "with.dot",
        "With Space",
    ),
)
RESULT_COLUMNS = (
    "n_tokens",
    "n_words",
    "kept",
    "n_removed",
    "host",
    "verdict",
    "token_ids",
    "quality_score",
    "n_lines",
)
SCHEMA = "row_no int, doc_id bigint, text string, lang string, source string, n_chars bigint, url string, html string"


def labels_for(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("doc_id", (col("doc_id") % 2).alias("label"))


def make_edge_case_df(spark, populated: bool = True) -> DataFrame:
    texts = [
        generate_prose(80, "twin"),
        *EDGE_CASE_TEXTS,
        generate_prose(5_000, "long"),
        *(generate_prose(90, seed) for seed in range(20)),
    ]
    rows = [
        (index, text, "en", "site", 1, "http://example.net/", text)
        for index, text in enumerate(texts)
    ]
    rows = [rows[0], *rows, (None, *rows[-1][1:]), (3, *rows[-2][1:]), (None,) * 7]
    df = make_df(
        spark, SCHEMA, [(index, *row) for index, row in enumerate(rows) if populated]
    )
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMNS + RESULT_COLUMNS, lit("mine")))


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run each operator and stage on edge-case and empty input, concurrently since each mostly waits on Spark."""
    stages = {
        name: lambda df, stage=stage: stage(spark, df, data_dir)
        for name, stage in STAGES.items()
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            (name, populated): pool.submit(
                lambda transform, df: transform(df).toArrow(),
                transform,
                make_edge_case_df(spark, populated),
            )
            for name, transform in (OPERATORS | stages).items()
            for populated in (True, False)
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, results, name):
    table = results[name, True].result().sort_by("row_no")
    rows = table.drop_columns("row_no").to_pylist()
    assert table["row_no"].to_pylist() == list(range(make_edge_case_df(spark).count()))
    assert len(set(table.column_names)) == len(table.column_names)
    assert {row[column] for row in rows for column in INTERNAL_COLUMNS} == {"mine"}
    assert rows[0] == rows[1]


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_preserves_input_columns(spark, results, name):
    table = results[name, True].result()
    assert table.column_names == make_edge_case_df(spark).columns
    assert {
        row[column]
        for row in table.to_pylist()
        for column in INTERNAL_COLUMNS + RESULT_COLUMNS
    } == {"mine"}


def test_bpe_stage_encodes_every_row_losslessly(spark, results):
    assert (
        results["bpe_encoding", True].result()["lossless"].to_pylist()
        == [True] * make_edge_case_df(spark).count()
    )


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    empty = results[name, False].result()
    populated = results[name, True].result()
    assert empty.num_rows == 0
    assert (empty.column_names, empty.schema.types) == (
        populated.column_names,
        populated.schema.types,
    )


@pytest.mark.parametrize("name", JVM_ONLY_OPERATORS)
def test_plan_has_no_python_udfs_or_cross_joins(spark, name):
    with written_plans() as plans:
        plans.append(executed_plan(OPERATORS[name](make_edge_case_df(spark))))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
