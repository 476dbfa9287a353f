"""Tests that the join operators match plain joins and mitigate hot-key skew."""

from __future__ import annotations

import pytest

from quayside.operators import joins
from quayside.operators.joins import (
    left_join_small_to_large,
    lookup_join,
    join_many_to_many,
    reduce_hot_keys,
    with_source_row_id,
)
from quayside.session import changed_settings
from tests.support import (
    LARGE_CLUSTER_SETTINGS,
    executed_plan,
    largest_partition_share,
    collect_sorted_rows,
)

FACT_ROW_COUNT = 240_000


@pytest.fixture(scope="module")
def facts(spark):
    """Build a skewed fact table: half the rows are duplicates of one row, and a quarter have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL ELSE id % 1000 END"
    )
    return spark.range(FACT_ROW_COUNT, numPartitions=32).selectExpr(
        f"{key_expr} AS key"
    )


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.range(500).selectExpr("CAST(id AS int) AS key", "id * 2 AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, facts, dimension, how):
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        salted_df = lookup_join(facts, dimension, "key", how)
        expected_df = facts.join(dimension, "key", how)
        assert "_salt" in executed_plan(salted_df)
        assert collect_sorted_rows(
            salted_df.groupBy(*salted_df.columns).count()
        ) == collect_sorted_rows(expected_df.groupBy(*expected_df.columns).count())


def test_lookup_join_distributes_hot_keys_and_duplicates_across_partitions(
    spark, facts, dimension
):
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        assert (
            largest_partition_share(
                facts.join(dimension, "key", "left"), of=FACT_ROW_COUNT
            )
            >= 0.5
        )
        assert (
            largest_partition_share(
                lookup_join(facts, dimension, "key", "left"), of=FACT_ROW_COUNT
            )
            < 0.3
        )


def test_chained_lookup_joins_avoid_hot_key_skew(spark, facts, dimension):
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        joined_df = with_source_row_id(facts)
        for _ in range(4):
            joined_df = lookup_join(
                joined_df, dimension.select("key"), "key", "left", keys_like=facts
            )
        assert largest_partition_share(joined_df, of=FACT_ROW_COUNT) < 0.3


def test_dimension_is_broadcast_only_within_threshold(spark, facts, dimension):
    assert "BroadcastHashJoin" in executed_plan(lookup_join(facts, dimension, "key"))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in executed_plan(lookup_join(facts, dimension, "key"))


@pytest.mark.parametrize(("wanted", "is_cut_down"), [(10, True), (100_000, False)])
def test_left_join_prefilters_large_table_only_when_left_side_is_small(
    spark, wanted, is_cut_down
):
    large_df = spark.range(0, 200_000, 2).selectExpr("id", "id * 2 AS label")
    left_df = spark.range(200_000).where(f"id < {wanted}")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        joined_df = left_join_small_to_large(left_df, large_df, "id")
        assert ("LeftSemi" in executed_plan(joined_df)) == is_cut_down
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(large_df, "id", "left")
        )


@pytest.mark.parametrize(("arriving", "leaving"), [(200, 200), (1, 4000)])
def test_many_to_many_join_matches_plain_join_and_avoids_skew(
    spark, monkeypatch, arriving, leaving
):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    left_df = spark.range(-5, arriving).selectExpr(
        "least(id, 0) AS key", "id AS source"
    )
    right_df = spark.range(-9, leaving).selectExpr(
        "least(id, 0) AS key", "id AS target"
    )
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        joined_df = join_many_to_many(left_df, right_df, "key")
        assert largest_partition_share(joined_df, of=arriving * leaving + 5) < 0.3
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            left_df.join(right_df, "key")
        )


def test_reduces_only_hot_keys_including_null(facts):
    reduced_df = reduce_hot_keys(
        facts, "key", lambda df: df.distinct(), keys_like=facts
    )
    expected = dict(facts.groupBy("key").count().collect()) | {7: 1, None: 1}
    assert dict(reduced_df.groupBy("key").count().collect()) == expected
