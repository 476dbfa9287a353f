"""Tests for uploading, listing and reading staged files."""

from __future__ import annotations

import codecs
import gzip
import re
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from quayside.declarations import ColumnSpec, Table
from quayside.locations import Folder
from quayside.session import changed_settings, get_target_parallelism
from quayside.sources import stage as stage_module
from quayside.sources.delimited import COMMA_FORMAT, DelimitedFormat, LandedFiles
from quayside.sources.stage import ScratchStage, Stage
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    executed_plan,
    make_df,
    largest_partition_share,
    collect_sorted_rows,
    write_files,
)

PAIRS = Table("pairs", (ColumnSpec("number", "int"), ColumnSpec("letter")))
ARCHIVE_SCHEMA = "file_path string, modified_at timestamp_ntz, file_text string"
# This local time falls in the daylight saving gap in America/New_York, the time zone the tests switch to.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 1, 250_000)


def collect_numbered_lines(batches):
    return collect_sorted_rows(
        LandedFiles(batches, COMMA_FORMAT)
        .numbered_lines()
        .select("file_path", "line_no", "line")
    )


def test_round_trip_preserves_paths_timestamps_and_content(spark, tmp_path):
    paths = ["a b/c+d %41.csv", "day=1/[x]{y}*.csv", "deep/er/ünï.csv.gz"]
    ignored_files = [
        ("_DONE", "x"),
        ("d/.hidden", "x"),
        ("empty.csv", ""),
        ("empty.csv.gz", ""),
    ]
    files = [
        (path, DST_GAP_TIMESTAMP, text)
        for path, text in [*((path, "ß\r\n") for path in paths), *ignored_files]
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        stage = Stage(spark, f"file://{tmp_path}/my stäge/").put(
            make_df(spark, ARCHIVE_SCHEMA, files)
        )
        assert collect_sorted_rows(stage.texts()) == [
            (path, DST_GAP_TIMESTAMP, "ß\r\n") for path in paths
        ]
        assert collect_sorted_rows(stage.files(r".*\.csv")) == [
            (path, DST_GAP_TIMESTAMP, 4) for path in paths[:2]
        ]
    assert (
        gzip.decompress((tmp_path / "my stäge" / paths[2]).read_bytes())
        == "ß\r\n".encode()
    )


def test_scratch_stage_supports_paths_spark_ignores_or_rejects(spark):
    paths = [
        "_a",
        "_b/.c",
        "../d",
        "10:30.csv",
        "%5Fe+f",
        "g.bz2",
        "h.ZST",
        "i._COPYING_",
        "_j.gz",
        "k_l.m",
        "n.GZ",
    ]
    stage = ScratchStage(spark).put(
        make_df(
            spark, ARCHIVE_SCHEMA, [(path, DST_GAP_TIMESTAMP, path) for path in paths]
        )
    )
    assert collect_sorted_rows(stage.texts().drop("modified_at")) == sorted(
        zip(paths, paths)
    )
    assert collect_sorted_rows(stage.files("_.").select("file_path")) == [("_a",)]


def test_small_files_are_coalesced_to_target_parallelism(spark, tmp_path):
    stage = Stage(
        spark,
        write_files(
            tmp_path, {str(i): "x" for i in range(4 * get_target_parallelism(spark))}
        ),
    )
    with changed_settings(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        assert stage.lines().rdd.getNumPartitions() == get_target_parallelism(spark)
        assert stage.lines().select(
            "row"
        ).distinct().count() == 4 * get_target_parallelism(spark)


def test_large_file_among_small_files_is_split_across_partitions(spark, tmp_path):
    stage = Stage(
        spark,
        write_files(
            tmp_path, {"large": "x\n" * 400_000, **{str(i): "x" for i in range(400)}}
        ),
    )
    with changed_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "64k",
            "spark.sql.files.minPartitionNum": 8,
        },
    ):
        assert largest_partition_share(stage.lines(), of=400_400) < 0.2


def test_put_rejects_path_outside_stage(spark, tmp_path):
    with pytest.raises(PySparkException, match="outside the stage"):
        Stage(spark, str(tmp_path / "stage")).put(
            make_df(spark, ARCHIVE_SCHEMA, [("../x", datetime(2025, 1, 1), "x")])
        )
    assert not (tmp_path / "x").exists()


def test_upload_times_override_file_modification_times(spark, tmp_path):
    modified_at = datetime(2025, 5, 1)
    uploaded_at = datetime(2025, 1, 1, 0, 0, 0, 7)
    location = write_files(tmp_path, {"a": "x", "b": "y"}, modified_at)
    stage = Stage(
        spark,
        location,
        upload_times=make_df(spark, ARCHIVE_SCHEMA, [("a", uploaded_at, "x")]),
    )
    assert collect_sorted_rows(stage.files()) == [
        ("a", uploaded_at, 1),
        ("b", modified_at, 1),
    ]


def test_only_lf_and_crlf_terminate_lines(spark, tmp_path):
    stage = Stage(spark, write_files(tmp_path, {"f": '\na\r\n"b\rc \x00\r\r\n\nlast'}))
    assert [row[1:] for row in collect_numbered_lines(stage.line_batches())] == [
        (1, ""),
        (2, "a"),
        (3, '"b\rc \x00\r'),
        (4, ""),
        (5, "last"),
    ]


def test_read_tolerates_invalid_utf8(spark, tmp_path):
    # Synthetic test data: a Latin-1 encoded file.
    (tmp_path / "f").write_bytes("café\r\nß".encode("latin-1"))
    lines_df = Stage(spark, str(tmp_path)).lines()
    assert collect_sorted_rows(lines_df.selectExpr("binary(line)")) == [
        (b"caf\xe9",),
        (b"\xdf",),
    ]


def test_line_numbers_stay_in_order_across_input_splits(spark, tmp_path):
    lines = [
        f"{line_no}{'x' * (3000 if line_no == 50 else line_no % 40)}"
        for line_no in range(1, 1000)
    ]
    stage = Stage(
        spark,
        write_files(
            tmp_path, {"long": "\r\n".join(lines), "packed.gz": "\n".join(lines)}
        ),
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": 1024}):
        assert stage.lines("long").select("split_start").distinct().count() > 20
        assert collect_numbered_lines(stage.line_batches()) == [
            (path, line_no, line)
            for path in ("long", "packed.gz")
            for line_no, line in enumerate(lines, start=1)
        ]


def test_unmatched_and_skipped_files_are_not_opened(spark, tmp_path):
    stage = Stage(spark, write_files(tmp_path, {"new.csv": "a", "NEW.CSV": "b"}))
    # Deliberately invalid gzip file: opening it would fail the job.
    (tmp_path / "old.csv.gz").write_text("not compressed")
    assert collect_numbered_lines(stage.line_batches(r".*\.csv")) == [
        ("new.csv", 1, "a")
    ]
    skip_df = make_df(spark, "file_path string", [("old.csv.gz",), ("new.csv",)])
    assert collect_numbered_lines(stage.line_batches(skip=skip_df)) == [
        ("NEW.CSV", 1, "b")
    ]


def test_skipped_file_is_not_opened_with_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stage_module, "FILES_PER_BATCH", 1)
    stage = Stage(spark, write_files(tmp_path, {"a": "1\n2", "c": "4"}))
    # Deliberately invalid gzip file: opening it would fail the job.
    (tmp_path / "b.gz").write_text("not compressed")
    skip_df = make_df(spark, "file_path string", [("b.gz",)])
    assert list(stage.pending(skip=skip_df)) == [["a"], ["c"]]
    assert collect_numbered_lines(stage.line_batches(skip=skip_df)) == [
        ("a", 1, "1"),
        ("a", 2, "2"),
        ("c", 1, "4"),
    ]


@pytest.mark.parametrize(
    "through", [lambda stage: stage, Stage.mounted], ids=["file", "viewfs"]
)
def test_hidden_files_are_read_if_pattern_matches_and_logged_otherwise(
    spark, tmp_path, caplog, through
):
    paths = ["_late/a.csv", "b c/_D+%41.csv.gz", ".e.csv", "~f.csv"]
    in_progress_paths = ["_temporary/0/g.csv", "h.csv._COPYING_"]
    stage = through(
        Stage(
            spark,
            write_files(
                tmp_path, {path: path for path in [*paths, *in_progress_paths, "_DONE"]}
            ),
        )
    )
    assert collect_sorted_rows(stage.texts(r".*\.csv.*").drop("modified_at")) == sorted(
        zip(paths, paths)
    )
    assert collect_sorted_rows(stage.texts().select("text")) == [("~f.csv",)]
    assert "4 marker files" in caplog.text


def test_sub_path_limits_listing_to_matching_prefix(spark, tmp_path, monkeypatch):
    paths = ["in/02-28/a", "in/03-01/a", "in/03-01/b", "in/03-02/deep/a", "other/a"]
    stage = Stage(spark, write_files(tmp_path, dict.fromkeys(paths, "x")))
    listed_paths = []
    original_files_under = Folder.files_under
    monkeypatch.setattr(
        Folder,
        "files_under",
        lambda folder, name: listed_paths.append(name)
        or original_files_under(folder, name),
    )
    pending_batches = [
        list(stage.pending(sub_path=prefix))
        for prefix in ("in/03", "in/03-01/b", "other/", "missing/a")
    ]
    assert pending_batches == [[paths[1:4]], [paths[2:3]], [paths[4:]], [[]]]
    assert sorted(listed_paths) == ["in/03-01", "in/03-01/b", "in/03-02", "other"]


def test_valid_records_load_without_shuffle_or_reparsing(spark, tmp_path):
    stage = Stage(spark, write_files(tmp_path, {"f": "head\n1,a\nx,b"}))
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        landed_files = LandedFiles(stage.line_batches(), COMMA_FORMAT, PAIRS)
        assert not re.search(
            r"Exchange hash|split\(", executed_plan(landed_files.good_records())
        )
    assert collect_sorted_rows(
        landed_files.numbered_lines().select("line_no", "line")
    ) == [(1, "head"), (2, None), (3, "x,b")]


def test_only_exact_null_markers_parse_as_null(spark, tmp_path):
    stage = Stage(
        spark, write_files(tmp_path, {"f": "head\nNULL,null,Null, NULL, ,\n \t"})
    )
    records_df = LandedFiles(stage.line_batches(), COMMA_FORMAT).records()
    fields_df = records_df.select(
        *[COMMA_FORMAT.field(i).alias(f"f{i}") for i in range(7)]
    )
    assert collect_sorted_rows(fields_df) == [
        (None, None, "Null", " NULL", " ", None, None)
    ]


@pytest.mark.parametrize("split_bytes", [5, 1000])
@pytest.mark.parametrize("header_lines", [0, 2, 5])
def test_format_applies_delimiter_and_skips_header_lines(
    spark, tmp_path, header_lines, split_bytes
):
    lines = ["1.a", "", "x.bad", "4.b", "x.bad", "1.a", "", "x.bad"]
    stage = Stage(
        spark, write_files(tmp_path, {"long": "\n".join(lines), "short": "x.bad"})
    )
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        typed_files = LandedFiles(
            stage.line_batches(), DelimitedFormat(".", header_lines), PAIRS
        )
        untyped_files = LandedFiles(
            stage.line_batches(), DelimitedFormat(".", header_lines)
        )
    long_file_records = [line for line in lines[header_lines:] if line]
    short_file_record_count = int(header_lines == 0)
    assert collect_sorted_rows(
        untyped_files.records().where("file_path = 'long'").select("fields")
    ) == sorted((line.split("."),) for line in long_file_records)
    assert collect_sorted_rows(typed_files.file_counts()) == [
        ("long", len(long_file_records), long_file_records.count("x.bad")),
        ("short", short_file_record_count, short_file_record_count),
    ]
    assert collect_sorted_rows(
        typed_files.bad_records().where("file_path = 'long'").select("line_no")
    ) == [(line_no,) for line_no in (3, 5, 8) if line_no > header_lines]


def test_small_uncompressed_files_use_binary_reader_and_match_text_reader(
    spark, tmp_path
):
    # Synthetic test data: unusual line endings, byte order marks and invalid UTF-8.
    samples = [
        b"a",
        b"a\n",
        b"\n",
        b"\n\na\n\n",
        b"a\r\nb\r",
        b"\xe9\x85\n\xff\x00",
        "ß ü\n".encode(),
    ]
    contents = [
        *samples,
        codecs.BOM_UTF8,
        *((codecs.BOM_UTF8 + sample) * 2 for sample in samples),
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i:02}.csv").write_bytes(content)
        (tmp_path / f"{i:02}.csv.gz").write_bytes(gzip.compress(content))
    stage = Stage(spark, str(tmp_path))

    def collect_lines_and_texts(pattern):
        lines_df = LandedFiles(
            stage.line_batches(pattern), COMMA_FORMAT
        ).numbered_lines()
        texts_df = stage.texts(pattern).selectExpr("left(file_path, 2)", "binary(text)")
        return collect_sorted_rows(
            lines_df.selectExpr("left(file_path, 2)", "line_no", "binary(line)")
        ), collect_sorted_rows(texts_df)

    assert re.search(
        rf"FileScan binaryFile .*\({len(contents)} paths\)",
        executed_plan(stage.lines()),
    )
    assert collect_lines_and_texts(r".*\.csv") == collect_lines_and_texts(r".*\.gz")
