"""Segment buyers by recency, frequency and monetary value (RFM) using k-means.

Standard k-means needs dozens of passes over the data and can still converge to a poor local optimum. Instead, one pass
aggregates buyers onto a fixed-size grid, where multiple initialisations are cheap to run. The best result is then
refined on the full dataset, which takes one or two passes.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    atan,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")
SCALED_COLUMNS = tuple(f"{name}_scaled" for name in RFM_COLUMNS)

# Number of grid cells per axis. Cells are narrower near the mean, where most buyers lie.
GRID_CELLS = 48
NUM_INITS = 8
# K-means has converged once no centroid moves more than this many standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 200


def segment_buyers(
    buyers: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a zero-based `segment` column. `buyers` is scanned several times, so it should be materialized."""
    features = _with_scaled_features(buyers)
    cell_indices = [
        floor(atan(col(name) / 2) / np.pi * GRID_CELLS) for name in SCALED_COLUMNS
    ]
    # Safe to collect: one row per non-empty cell, regardless of the number of buyers.
    grid = np.array(
        features.groupBy(*cell_indices)
        .agg(count("*"), *map(avg, SCALED_COLUMNS))
        .collect()
    )
    if not len(grid):
        return buyers.withColumn("segment", lit(0))
    grid = np.unique(grid, axis=0)[:, len(SCALED_COLUMNS) :]
    rng = np.random.default_rng(seed)
    runs = [
        _fit_grid_kmeans(grid[:, 1:], grid[:, 0], num_segments, rng)
        for _ in range(NUM_INITS)
    ]
    centroids = _refine_centroids(
        features, min(runs, key=lambda run: run[0])[1], num_segments
    )
    return features.select(
        *buyers.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _with_scaled_features(buyers: DataFrame) -> DataFrame:
    """Add log-transformed RFM features scaled to zero mean and unit variance. Constant features become 0."""
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_COLUMNS]
    stats = buyers.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in log_features]
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(log_features, stats)
    ]
    return buyers.withColumns(dict(zip(SCALED_COLUMNS, scaled)))


def _fit_grid_kmeans(
    points: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ on the grid and return the inertia (sum of squared distances) and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = rng.choice(points, 1, p=weights / weights.sum())
    while len(centroids) < min(num_segments, len(points)):
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(MAX_ITERATIONS):
        assignments = squared_distances(centroids).argmin(axis=1)
        member_weights = (assignments == np.unique(assignments)[:, None]) * weights
        previous, centroids = centroids, member_weights @ points / member_weights.sum(
            axis=1, keepdims=True
        )
        if _has_converged(previous, centroids):
            break
    return weights @ squared_distances(centroids).min(axis=1), centroids


def _refine_centroids(
    features: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all buyers until convergence, reseeding empty clusters at the farthest point."""
    for _ in range(MAX_ITERATIONS):
        clusters = (
            features.select(
                *SCALED_COLUMNS, _nearest_centroid(centroids).alias("nearest")
            )
            .groupBy("nearest.segment")
            .agg(
                array(*map(avg, SCALED_COLUMNS)).alias("mean"),
                F.max(array("nearest.distance", *SCALED_COLUMNS)).alias("remotest"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in sorted(clusters)]
        distance, *farthest_point = max(cluster.remotest for cluster in clusters)
        new_centroids = np.array(
            [*means, farthest_point]
            if len(means) < num_segments and distance > 1e-18
            else means
        )
        if _has_converged(centroids, new_centroids):
            return centroids
        centroids = new_centroids
    raise ArithmeticError(f"The segments did not settle in {MAX_ITERATIONS} passes.")


def _has_converged(previous: np.ndarray, current: np.ndarray) -> bool:
    return (
        previous.shape == current.shape and np.abs(current - previous).max() < TOLERANCE
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and that centroid's `segment`."""
    candidates = [
        struct(
            reduce(
                add,
                [
                    (col(name) - coord) * (col(name) - coord)
                    for name, coord in zip(SCALED_COLUMNS, centroid)
                ],
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids.tolist())
    ]
    return array_min(array(*candidates))
