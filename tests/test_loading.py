"""Tests for loading delimited and JSON files under each error policy. The malformed files are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from quayside.declarations import ColumnSpec, Table
from quayside.functions.text import try_parse
from quayside.operators.loading import (
    FileFeed,
    OnError,
    dry_run,
    reset_load_history,
    get_load_errors,
    load_files,
    load_json_files,
    get_load_report,
)
from quayside.sources.delimited import PIPE_FORMAT
from quayside.sources.stage import Stage
from tests.support import make_df, collect_sorted_rows, write_files

PLACES = FileFeed(
    Table("places", (ColumnSpec("id", "bigint"), ColumnSpec("code"))),
    PIPE_FORMAT,
    r".*\.csv.*",
    OnError.SKIP_FILE,
)

FILES = {
    "1.csv": 'id|code\n1|007\n\n+02|"NULL\r\n|\n',
    "2.csv.gz": "id|code\n3|NULL\n3|NULL",
    "3.csv": "id|code\n4|ok\n5|a|\n6\n 7|b\n 7|b\n",
    "4.csv": "id|code\n",
    "notes.txt": "id|code\nnot|for|loading",
}
VALID_FILE_ROWS = [
    ("1.csv", None, None),
    ("1.csv", 1, "007"),
    ("1.csv", 2, '"NULL'),
    *[("2.csv.gz", 3, "NULL")] * 2,
]


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(spark, write_files(tmp_path / "stage", FILES))


def test_dry_run_summarizes_bad_records_by_reason(stage):
    assert collect_sorted_rows(dry_run(stage, PLACES)) == [
        ("places", "BAD_VALUE", "id", 2, 1, "3.csv", 5, " 7|b"),
        ("places", "TOO_FEW_FIELDS", None, 1, 1, "3.csv", 4, "6"),
        ("places", "TOO_MANY_FIELDS", None, 1, 1, "3.csv", 3, "5|a|"),
    ]


@pytest.mark.parametrize(
    ("data_type", "converted", "refused"),
    [
        (
            "bigint",
            {"+007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), " 1", "1\r", "1.0", "١", "-"],
        ),
        (
            "decimal(10,2)",
            {
                "-0.005": Decimal("-0.01"),
                "99999999.994": Decimal("99999999.99"),
                "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
            },
            ["99999999.995", ".5", "5.", "1e2", "9" * 50],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-5", "2024-01-05 00:00", "0000-01-01"],
        ),
    ],
)
def test_try_parse_accepts_only_strict_formats(spark, data_type, converted, refused):
    input_df = make_df(
        spark, "text string", [(text,) for text in [*converted, *refused]]
    )
    parsed_rows = collect_sorted_rows(
        input_df.withColumn("value", try_parse(col("text"), data_type))
    )
    assert dict(parsed_rows) == converted | dict.fromkeys(refused)
