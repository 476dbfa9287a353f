"""Specs for jobs expressible in SQL: the reference query and any column excluded from the comparison."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    changes,
    files,
    tables,
)
from tests.support import assert_same_table, executed_plan, run_sql, written_plans

# Matches row-at-a-time Python UDFs, joins without a join key, and unpartitioned windows.
_UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"BatchEvalPython|CartesianProduct|NestedLoopJoin|Window .*\n.*Sort.*\n.*SinglePartition"
)


class JobSpec(NamedTuple):
    job: Callable[[SparkSession, str], DataFrame]
    statement: str
    open_column: str | None = None

    def check(self, spark: SparkSession, data_dir: str) -> None:
        with written_plans() as plans:
            result_df = self.job(spark, data_dir)
        unscalable_match = _UNSCALABLE_OPERATOR_PATTERN.search(
            "".join([*plans, executed_plan(result_df)])
        )
        actual = result_df.toArrow()
        # Empty tables are exempt because they have no rows to derive range partition boundaries from.
        assert not unscalable_match or actual.num_rows == 0
        if self.open_column:
            assert actual[self.open_column].null_count == 0
            actual = actual.drop_columns(self.open_column)
        assert_same_table(actual, run_sql(data_dir, self.statement))
