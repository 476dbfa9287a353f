"""Tests that sliced scans match standard window functions without sending a hot key to a single task."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, struct

from quayside.operators.ordered import (
    SlicedOrder,
    next_row,
    add_row_numbers,
    previous_row,
    running_max,
    running_sum,
)
from quayside.session import changed_settings
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    make_df,
    largest_partition_share,
    collect_sorted_rows,
)

SCHEMA = "name string, time timestamp_ntz, id int, amount bigint"


@pytest.fixture(scope="module")
def readings(spark):
    rng = random.Random(3)
    timestamps = [
        None,
        *(
            datetime(2025, 1, 1) + timedelta(microseconds=offset)
            for offset in range(40)
        ),
    ]
    names = ["hot"] * 6 + [None] * 3 + ["", 'quo"te', "é", "a\\b"]
    amounts = [None, None, -5, 1, 7, 20]
    return make_df(
        spark,
        SCHEMA,
        [
            (rng.choice(names), rng.choice(timestamps), i, rng.choice(amounts))
            for i in range(400)
        ],
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    "sampled", ["true", "id < 5", "false"], ids=["many cuts", "few cuts", "no cuts"]
)
def test_sliced_scan_matches_window_functions(readings, sampled):
    amount = col("amount")
    input_df = readings.where("id % 4 != 0")
    actual_df = SlicedOrder(readings.where(sampled), ["name"], ["time", "id"]).scan(
        input_df,
        {
            "total": running_sum(amount),
            "earlier_peak": running_max(amount, include_current=False),
            "before": previous_row("amount"),
            "after": next_row("amount"),
        },
        {"peak_total": running_max(col("total"))},
    )
    window = Window.partitionBy("name").orderBy("time", "id")
    expected_df = input_df.withColumns(
        {
            "total": F.sum(amount).over(window),
            "earlier_peak": F.max(amount).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "before": lag(struct(amount)).over(window),
            "after": lead(struct(amount)).over(window),
        }
    ).withColumn("peak_total", F.max("total").over(window))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = spark.range(500).selectExpr("id * 7 % 500 AS rank").repartition(partitions)
    assert collect_sorted_rows(add_row_numbers(df, "number", ["rank"], after=10)) == [
        (rank, rank + 11) for rank in range(500)
    ]


@pytest.mark.parametrize("by", [[], ["name"]], ids=["no key", "one hot key"])
def test_sliced_scan_splits_large_group_across_partitions(spark, by):
    df = spark.range(50_000).selectExpr("'hot' AS name", "id")
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        scanned_df = SlicedOrder(df, by, ["id"]).scan(
            df, {"count": running_sum(lit(1))}
        )
        assert (
            largest_partition_share(scanned_df.where("count = id + 1"), of=50_000) < 0.3
        )


@pytest.mark.parametrize("partitions", [2, 4, 6])
def test_row_numbering_avoids_skew_regardless_of_input_partitioning(spark, partitions):
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        numbered_df = add_row_numbers(
            spark.range(50_000, numPartitions=partitions), "number", ["id"]
        )
        assert (
            largest_partition_share(numbered_df.where("number = id + 1"), of=50_000)
            < 0.3
        )
