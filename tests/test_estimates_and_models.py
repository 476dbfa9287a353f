"""Tests that approximate jobs stay within their error bounds and models match a simple baseline."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from quayside.operators.clustering import assign_clusters
from quayside.operators.profiling import profile_columns
from quayside.plans import (
    operations,
    rules,
    rules_sql,
    sales,
    sales_sql,
    tables,
    tables_sql,
)
from quayside.reports.orders import RISK_FEATURES, predict_cancel_risk
from quayside.schemas import RETAIL_TABLES
from tests.support import assert_same_table, make_df, collect_sorted_rows, run_sql


def assert_estimates(estimates, exact_values):
    for estimate, exact in zip(estimates, exact_values, strict=True):
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_buyer_estimates_are_within_five_percent(spark, data_dir):
    estimated = collect_sorted_rows(sales.category_buyers_approx(spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, sales_sql.EXACT_CATEGORY_BUYERS))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert_estimates(estimated_row[3:], exact_row[3:])


def test_column_profile_is_exact_except_for_distinct_counts(spark, data_dir):
    profile = collect_sorted_rows(tables.retail_column_profile(spark, data_dir))
    exact = collect_sorted_rows(run_sql(data_dir, tables_sql.EXACT_COLUMN_PROFILE))
    assert [row[:-1] for row in profile] == [row[:-1] for row in exact]
    assert_estimates([row[-1] for row in profile], [row[-1] for row in exact])


def test_column_profile_handles_empty_strings_and_all_null_columns(spark):
    df = make_df(
        spark,
        "a string, b string, c int",
        [("", None, 1), (" x", None, 1), ("\ty", None, None)],
    )
    assert collect_sorted_rows(profile_columns("t", df)) == [
        ("t", "a", 3, 0, 1, 1, 2, 3),
        ("t", "b", 3, 3, 0, 0, None, 0),
        ("t", "c", 3, 1, None, None, None, 1),
    ]


def assert_frequent_items(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        product
        for product, line_count in exact_counts.items()
        if line_count >= 0.005 * total
    } <= {row[0] for row in actual}
    for product, estimate, total_lines in actual:
        assert total_lines == total
        assert exact_counts[product] >= 0.004 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_frequent_products_are_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        collect_sorted_rows(
            run_sql(
                data_dir, "SELECT product_id, count(*) FROM order_items GROUP BY ALL"
            )
        )
    )
    assert_frequent_items(
        collect_sorted_rows(sales.frequent_products_approx(spark, data_dir)),
        exact_counts,
    )


def test_percentiles_are_within_rank_error_bounds(spark, data_dir):
    query = """SELECT warehouse_name, list(total_elapsed_time) FROM query_history WHERE execution_status = 'SUCCESS'
                   AND warehouse_name IS NOT NULL AND total_elapsed_time IS NOT NULL GROUP BY ALL"""
    times_by_warehouse = dict(collect_sorted_rows(run_sql(data_dir, query)))
    actual = collect_sorted_rows(operations.query_time_percentiles(spark, data_dir))
    assert [row[0] for row in actual] == list(times_by_warehouse)
    for warehouse, count, max_time, *estimates in actual:
        times = np.array(times_by_warehouse[warehouse])
        assert (count, max_time) == (len(times), times.max())
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in times
            assert (times < estimate).mean() <= quantile + 0.005
            assert (times <= estimate).mean() >= quantile - 0.005


def spelled(values):
    """Serialize values as JSON and strip the quotes, since JSON can represent NaN and Infinity only as strings."""
    return tuple(json.dumps(value).strip('"') for value in values)


def test_preview_shows_rows_of_each_table(spark, data_dir):
    preview_rows = collect_sorted_rows(tables.table_preview(spark, data_dir))
    table_names = ("customer", "lineitem", "orders")
    source_tables = {name: run_sql(data_dir, f"FROM {name}") for name in table_names}
    assert [row[:2] for row in preview_rows] == [
        (name, i + 1)
        for name in table_names
        for i in range(min(5, len(source_tables[name])))
    ]
    for name, table in source_tables.items():
        records = [
            json.loads(text)
            for table_name, _, text in preview_rows
            if table_name == name
        ]
        assert all(list(record) == table.column_names for record in records)
        leading_columns = table.column_names[:3]
        preview_counts = Counter(
            spelled(record[column] for column in leading_columns) for record in records
        )
        assert preview_counts <= Counter(
            map(spelled, collect_sorted_rows(table.select(leading_columns)))
        )


def test_review_sample_returns_distinct_rejected_rows_deterministically(
    spark, data_dir
):
    status_query = f"SELECT validation_status, customer_id, email FROM ({rules_sql.CUSTOMERS_VALIDATE_QUARANTINE})"
    rejected = {
        row
        for row in collect_sorted_rows(run_sql(data_dir, status_query))
        if row[0] != "PASS"
    }
    totals = Counter(row[0] for row in rejected)
    sample = collect_sorted_rows(rules.rejects_review_sample(spark, data_dir))
    assert [row[:3] for row in sample] == [
        (status, i + 1, total)
        for status, total in sorted(totals.items())
        for i in range(min(total, 10))
    ]
    assert len({(row[0], *row[3:]) for row in sample} & rejected) == len(sample)
    assert collect_sorted_rows(rules.rejects_review_sample(spark, data_dir)) == sample
    assert (
        collect_sorted_rows(rules.rejects_review_sample(spark, data_dir, seed=1))
        != sample
    )


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def best_reference_kmeans(points, k, num_runs=10):
    rng = np.random.default_rng(1)
    distinct_points = np.unique(points, axis=0)
    inertias = []
    for _ in range(num_runs):
        centroids, labels = rng.choice(distinct_points, k, replace=False), None
        while not np.array_equal(
            labels, nearest := ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        ):
            labels = nearest
            centroids = np.array(
                [points[labels == label].mean(0) for label in sorted(set(labels))]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


@pytest.mark.parametrize(
    ("values", "clusters"),
    [
        ([], 0),
        ([5.0, 5.0], 1),
        ([0.1, 0.1, 0.1, 0.7, 0.7, 0.7, 9.0], 3),
        ([0.0, 1e-4, 2e-4, 2e-4, 1000.0], 4),
    ],
)
def test_clusters_are_non_empty_and_duplicate_points_share_a_cluster(
    spark, values, clusters
):
    df = make_df(spark, "x double", [(value,) for value in values])
    assignments = collect_sorted_rows(
        assign_clusters(df, [col("x"), lit(1.0)], 4, "cluster")
    )
    assert {cluster for _, cluster in assignments} == set(range(1, clusters + 1))
    assert len(set(assignments)) == len(set(values))


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (
        (ranks[labels].sum() - num_positives * (num_positives + 1) / 2)
        / num_positives
        / (~labels).sum()
    )


def test_cancel_risk_holdout_auc_matches_logistic_regression_baseline(spark, data_dir):
    holdout_query = f"SELECT * EXCLUDE (order_date) FROM ({sales_sql.CANCEL_RISK_FEATURES}) WHERE order_date >= '2024-10-01'"
    actual = sales.order_cancel_risk(spark, data_dir).toArrow()
    assert_same_table(actual.drop_columns("risk"), run_sql(data_dir, holdout_query))

    def build_design_matrix(orders_pdf):
        return np.column_stack(
            [orders_pdf[list(RISK_FEATURES)].to_numpy(float), np.ones(len(orders_pdf))]
        )

    train_pdf = run_sql(
        data_dir,
        f"FROM ({sales_sql.CANCEL_RISK_FEATURES}) WHERE order_date < '2024-10-01'",
    ).to_pandas()
    x = build_design_matrix(train_pdf)
    y = train_pdf["was_cancelled"].to_numpy(float)
    weights = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.pinv(x.T * (p * (1 - p)) @ x) @ x.T @ (y - p)

    scored_pdf = actual.to_pandas()
    labels = scored_pdf["was_cancelled"].to_numpy()
    assert scored_pdf["risk"].between(0, 1).all()
    assert (
        area_under_curve(scored_pdf["risk"], labels)
        >= area_under_curve(build_design_matrix(scored_pdf) @ weights, labels) - 0.005
    )
