"""K-means clustering for low-dimensional features, using few passes over the data.

A single k-means run often converges to a poor local optimum, and each restart adds more passes.
Spark therefore first aggregates the points into a fixed-size grid. The restarts run on the grid
cells, and the best result is then refined on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, desc, expr, lit, stddev_pop

MAX_CELLS = 32_768
RESTARTS = 20
TOLERANCE = 1e-3
_ROUNDING_EPSILON = 1e-24


def assign_clusters(
    df: DataFrame, features: Sequence[Column], k: int, output_col: str, seed: int = 0
) -> DataFrame:
    """Add a cluster label from 1 to ``k``, fitted on the features standardized to mean 0 and variance 1.

    No cluster is empty unless there are fewer than ``k`` distinct points. ``df`` is read several times.
    """
    feature_stats = [
        array(avg(feature), stddev_pop(feature), F.min(feature), F.max(feature))
        for feature in features
    ]
    scaled_features, grid_bins = [], []
    grid_steps = round(MAX_CELLS ** (1 / len(features))) - 1
    for feature, (mean, stddev, min_value, max_value) in zip(
        features, df.agg(*feature_stats).first()
    ):
        if mean is not None and not np.isfinite(mean):
            raise ValueError(
                "Points with an infinite or undefined feature can't be clustered"
            )
        if min_value != max_value:
            scaled_features.append((feature - mean) / stddev)
            grid_bins.append(
                F.round((feature - min_value) / (max_value - min_value) * grid_steps)
            )
    if not scaled_features:
        return df.withColumn(output_col, lit(1))

    feature_cols = [f"_axis_{i}" for i in range(len(scaled_features))]
    points = df.withColumns(dict(zip(feature_cols, scaled_features)))
    grid = points.groupBy(*grid_bins).agg(
        array(count("*"), *map(avg, feature_cols)).alias("cell")
    )
    cells = np.array(sorted(row["cell"] for row in grid.select("cell").collect()))
    centroids = _refine_centroids(
        points,
        feature_cols,
        _select_initial_centroids(cells[:, 1:], cells[:, 0], k, seed),
        k,
    )
    return _assign_nearest_centroid(points, feature_cols, centroids).select(
        *df.columns, F.col("_cluster").alias(output_col)
    )


def _assign_nearest_centroid(
    points: DataFrame, feature_cols: list[str], centroids: np.ndarray
) -> DataFrame:
    """Add ``_cluster``, the 1-based index of the nearest centroid, and ``_cost``, the squared distance to it."""
    distance_exprs = [
        " + ".join(
            f"({col} - ({coord!r}D)) * ({col} - ({coord!r}D))"
            for col, coord in zip(feature_cols, centroid)
        )
        for centroid in centroids.tolist()
    ]
    return points.withColumn(
        "_costs", expr(f"array({', '.join(distance_exprs)})")
    ).selectExpr(
        "*",
        "array_min(_costs) AS _cost",
        "CAST(array_position(_costs, array_min(_costs)) AS int) AS _cluster",
    )


def _refine_centroids(
    points: DataFrame, feature_cols: list[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points until no cluster is empty and the cost reduction is within tolerance.

    Every iteration but the last reduces the cost by a fixed fraction, so the loop terminates.
    """
    while True:
        by_cluster = _assign_nearest_centroid(points, feature_cols, centroids).groupBy(
            "_cluster"
        )
        clusters = sorted(
            by_cluster.agg(
                count("*").alias("size"),
                array(*map(avg, feature_cols)).alias("mean"),
                F.sum("_cost").alias("cost"),
                F.max("_cost").alias("worst"),
            ).collect()
        )
        means = np.array([cluster["mean"] for cluster in clusters])
        if len(clusters) < k and any(cluster["worst"] > 0 for cluster in clusters):
            farthest = (
                _assign_nearest_centroid(points, feature_cols, means)
                .orderBy(desc("_cost"), *feature_cols)
                .first()
            )
            if farthest["_cost"] > _ROUNDING_EPSILON:
                centroids = np.vstack([means, [farthest[col] for col in feature_cols]])
                continue
        if len(clusters) == len(centroids):
            gain = sum(
                cluster["size"] * shift
                for cluster, shift in zip(clusters, ((means - centroids) ** 2).sum(1))
            )
            if gain <= sum(
                TOLERANCE * cluster["cost"] + _ROUNDING_EPSILON * cluster["size"]
                for cluster in clusters
            ):
                return centroids
        centroids = means


def _select_initial_centroids(
    cells: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means++ runs on the weighted grid cells."""
    rng = np.random.default_rng(seed)
    runs = [
        _run_weighted_kmeans(
            cells, weights, _init_kmeans_plus_plus(cells, weights, k, rng)
        )
        for _ in range(RESTARTS)
    ]
    best = min(
        runs,
        key=lambda centroids: weights @ _squared_distances(cells, centroids).min(1),
    )
    return best[np.lexsort(best.T)]


def _squared_distances(cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(2)


def _init_kmeans_plus_plus(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroid_indices, sampling_weights = [], weights
    while len(centroid_indices) < k and sampling_weights.any():
        centroid_indices.append(
            rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            cells, cells[centroid_indices]
        ).min(1)
    return cells[centroid_indices]


def _run_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    while True:
        labels = _squared_distances(cells, centroids).argmin(1)
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        new_centroids = member_weights @ cells / member_weights.sum(1, keepdims=True)
        if new_centroids.shape == centroids.shape and np.allclose(
            new_centroids, centroids, atol=TOLERANCE
        ):
            return centroids
        centroids = new_centroids
