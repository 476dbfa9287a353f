"""Integration tests for the built-in corpus jobs and the pipeline, using the sample tables."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from quayside.llm import jobs, jobs_sql
from quayside.llm.__main__ import main
from quayside.llm.host_rules import DOCUMENT_METRICS
from quayside.workspace import materialize
from tests.llm.corpus import collect_by_doc_id
from tests.llm.test_decontamination import hits_by_brute_force
from tests.llm.test_host_rules import measures_by_counting
from tests.llm.test_near_duplicates import groups_by_brute_force
from tests.support import assert_same_table, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts(data_dir) -> list[str]:
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def read_labels(data_dir: str, column: str) -> dict[int, int]:
    return dict(
        collect_sorted_rows(
            pq.read_table(f"{data_dir}/labels.parquet", columns=["doc_id", column])
        )
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.repeated_span_removal, jobs_sql.REPEATED_SPAN_REMOVAL_SQL),
        (jobs.benchmark_overlap, jobs_sql.BENCHMARK_OVERLAP_SQL),
        (jobs.near_duplicate_groups, jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["spans", "benchmark", "near duplicates"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_same_table(job(spark, data_dir).toArrow(), run_sql(data_dir, statement))


def test_token_counts_match_sentencepiece(spark, data_dir, texts):
    counts = map(
        len,
        sentencepiece.SentencePieceProcessor(
            jobs.get_tokenizer_path(jobs.PIECE_MODEL)
        ).encode(texts),
    )
    expected = [
        (len(text.encode()), count, count > 4096) for text, count in zip(texts, counts)
    ]
    assert (
        collect_by_doc_id(
            jobs.token_counts(spark, data_dir), "n_bytes", "n_tokens", "over_limit"
        )
        == expected
    )


def test_bpe_round_trip_matches_library(spark, data_dir, texts):
    encodings = Tokenizer.from_file(
        jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER)
    ).encode_batch(texts)
    packed_ids = [
        struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
    ]
    assert collect_by_doc_id(
        jobs.bpe_round_trip(spark, data_dir), "n_tokens", "ids_sha256", "decoded_sha256"
    ) == [
        (
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for ids, text in zip(packed_ids, texts)
    ]


def test_host_quality_computes_metrics_for_every_document(spark, data_dir, texts):
    assert collect_by_doc_id(
        jobs.host_quality(spark, data_dir), *DOCUMENT_METRICS
    ) == list(map(measures_by_counting, texts))


def test_template_line_dedup_removes_frequent_lines_and_preserves_most_others(
    spark, data_dir, texts
):
    deduped_texts = collect_by_doc_id(jobs.template_line_dedup(spark, data_dir), "text")
    lines_before, lines_after = (
        pa.array(line for text in corpus for line in set(text.splitlines()))
        for corpus in (texts, deduped_texts)
    )
    assert max(lines_after.value_counts().field("counts").to_pylist()) < 5
    assert len(lines_after.unique()) > 0.99 * len(lines_before.unique())


def test_cli_writes_verdict_for_every_page(spark, data_dir, tmp_path):
    main(["url_verdicts", data_dir, "--output", str(tmp_path / "verdicts")])
    verdicts = collect_sorted_rows(
        pq.read_table(tmp_path / "verdicts", columns=["rule", "verdict"])
    )
    assert len(verdicts) == pq.read_table(f"{data_dir}/pages.parquet").num_rows
    assert {row for row in verdicts if row[0]} == {
        (rule.name, rule.verdict) for rule in jobs.URL_RULES
    }


@pytest.mark.parametrize(
    ("job", "task", "accuracy"),
    [
        (jobs.quality_scores, jobs.QUALITY, 0.98),
        (jobs.toxicity_scores, jobs.TOXICITY, 0.94),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_meets_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, job, task, accuracy
):
    true_labels = read_labels(data_dir, task.label)
    held_out_ids = {
        doc_id
        for doc_id in true_labels
        if zlib.crc32(str(doc_id).encode()) % task.folds == task.held_out_fold
    }
    corrupted_labels = [
        1 - label if doc_id in held_out_ids else label
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), task.label: corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pq.read_table(f"{data_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )

    predictions = {row.doc_id: row for row in job(spark, str(tmp_path)).collect()}
    assert {
        doc_id for doc_id in true_labels if predictions[doc_id].held_out
    } == held_out_ids
    assert sum(
        predictions[doc_id].predicted == true_labels[doc_id] for doc_id in held_out_ids
    ) >= accuracy * len(held_out_ids)
    assert collect_by_doc_id(job(spark, data_dir), "score") == pytest.approx(
        [predictions[doc_id].score for doc_id in sorted(predictions)]
    )


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, data_dir, monkeypatch
):
    stage_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, data_dir)
    high_quality, stripped, deduped, decontaminated = (
        dict(collect_sorted_rows(docs_df.select("doc_id", "text")))
        for docs_df in stage_dfs[:4]
    )

    quality_labels = read_labels(data_dir, "quality")
    assert sum(
        (doc_id in high_quality) == label for doc_id, label in quality_labels.items()
    ) >= 0.99 * len(quality_labels)
    assert all(
        set(text.split("\n")) <= set(high_quality[doc_id].split("\n"))
        for doc_id, text in stripped.items()
    )
    assert (
        sum(map(len, stripped.values()))
        == sum(collect_by_doc_id(stage_dfs[1], "n_chars"))
        < sum(map(len, high_quality.values()))
    )
    groups = groups_by_brute_force(list(stripped.values()), 5)
    assert (
        list(deduped)
        == [doc_id for doc_id, (_, _, is_kept) in zip(stripped, groups) if is_kept]
        != list(stripped)
    )
    items = collect_sorted_rows(pq.read_table(f"{data_dir}/benchmark.parquet"))
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduped.items()
        if not hits_by_brute_force(text, items)[-1]
    }
    tokenizer = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER))
    assert collect_by_doc_id(encoded_df, "token_ids") == [
        tokenizer.encode(text).ids for text in decontaminated.values()
    ]
