"""Tests that reports use physical plans that scale to large datasets."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from quayside.plans import changes, directory, operations, rules, sales
from quayside.session import build_session, get_setting_bytes, changed_settings
from quayside.sizes import fits_broadcast, with_size_statistics
from tests.support import LARGE_CLUSTER_SETTINGS, executed_plan, written_plans


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


def get_large_cluster_plans(spark, data_dir, job) -> str:
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS), written_plans() as plans:
        return executed_plan(job(spark, data_dir)) + "".join(plans)


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (operations.slowest_queries, "EqualTo(execution_status,SUCCESS)"),
        (operations.query_shape_costs, "EqualTo(execution_status,SUCCESS)"),
        (changes.orders_as_of, "LessThanOrEqual(changed_at,"),
        (changes.orders_customer_at_placement, "EqualTo(change_action,INSERT)"),
        (changes.customer_net_changes, "GreaterThan(changed_at,2025-02-01"),
        (changes.order_status_daily_counts, "LessThanOrEqual(changed_at,2025-03-31"),
        (changes.customers_update_feed, "GreaterThan(commit_version,0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, job, pushed):
    assert pushed in get_large_cluster_plans(spark, data_dir, job)


@pytest.mark.parametrize(
    "job", [changes.orders_update_look_back, changes.orders_clone_diverge]
)
def test_snapshot_is_scanned_once_for_both_table_states(spark, data_dir, job):
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        assert executed_plan(job(spark, data_dir)).count("retail_orders.parquet") == 1


def test_uptime_scans_query_history_once(spark, data_dir):
    assert (
        get_large_cluster_plans(
            spark, data_dir, operations.warehouse_uptime_spells
        ).count("query_history.parquet")
        == 1
    )


def test_unused_columns_are_pruned(spark, data_dir):
    plan = executed_plan(sales.order_totals(spark, data_dir))
    assert sorted(
        re.findall(r"(\w+):", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ) == [
        ["customer_id", "first_name", "last_name"],
        ["order_id", "customer_id", "order_date"],
        ["order_id", "quantity", "unit_price"],
    ]


@pytest.mark.parametrize(
    "job", [directory.api_users_customer_match, directory.json_path_profile]
)
def test_api_responses_are_parsed_once_without_python_udfs(spark, data_dir, job):
    plan = executed_plan(job(spark, data_dir))
    assert plan.count("from_json(ArrayType") == 1
    assert not re.search("Python|Arrow", plan)


@pytest.mark.parametrize("job", [operations.recent_queries, operations.slowest_queries])
def test_top_n_avoids_shuffle(spark, data_dir, job):
    plan = executed_plan(job(spark, data_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "job", [sales.top_products_per_category, rules.rejects_review_sample]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, data_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, Partial", executed_plan(job(spark, data_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        sales.order_details,
        sales.order_totals,
        sales.revenue_by_nation,
        sales.category_revenue_rollup,
        changes.orders_as_of,
        changes.customers_merge_changes,
        operations.query_credit_shares,
    ],
)
def test_tables_above_threshold_are_not_broadcast(spark, data_dir, job):
    with changed_settings(spark, LARGE_CLUSTER_SETTINGS):
        assert "Broadcast" not in executed_plan(job(spark, data_dir))


def test_size_statistics_make_small_aggregate_of_large_input_broadcastable(spark):
    large_df = spark.range(200_000)
    counts_df = large_df.selectExpr("id % 3 AS key").groupBy("key").count()
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert [
            fits_broadcast(df)
            for df in (
                counts_df,
                with_size_statistics(counts_df),
                with_size_statistics(large_df),
            )
        ] == [False, True, False]


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("7", 7), ("7b", 7), ("2k", 2048), ("10MB", 10 * 2**20)],
)
def test_get_setting_bytes_parses_size_units(spark, text, size):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold") == size


def test_cluster_setting_overrides_session_default(spark):
    with changed_settings(spark, {"spark.sql.files.openCostInBytes": "9m"}):
        assert build_session().conf.get("spark.sql.files.openCostInBytes") == "9m"
