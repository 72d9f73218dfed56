"""Cluster carrier routes into demographic segments using k-means on their scaled demographics.

Full scans of the routes are expensive, so the initial centroids are fitted on a fixed-size grid
summary. Lloyd's algorithm then needs few iterations on the full data to converge.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from doordrop.functions.sql import (
    Sql,
    array,
    with_columns,
    literal,
    struct,
    aggregate_by,
    total,
)
from doordrop.operators.groups import GroupStrategy, apply_by_group_size
from doordrop.operators.scaling import scale
from doordrop.schema import DEMOGRAPHICS
from doordrop.sources.scratch import materialize

CLUSTER_FEATURES = tuple(f"{column}_norm" for column in DEMOGRAPHICS)
DEFAULT_NUM_SEGMENTS = 8
# The grid summary has at most GRID_STEPS ** 4 cells, regardless of the number of routes.
GRID_STEPS = 12
NUM_RESTARTS = 12
MAX_ITERATIONS = 100
# Clustering has converged when at most this fraction of the routes would be reassigned.
CONVERGENCE_THRESHOLD = 0.01


def scale_demographics(catalog: DataFrame) -> DataFrame:
    """Drop routes with missing demographics, then clip and scale the rest to [0, 1] as a single group."""
    complete_routes = materialize(
        catalog.dropna(subset=list(DEMOGRAPHICS)).selectExpr(
            "geocode", *DEMOGRAPHICS, "0 AS pool"
        )
    )

    def scale_features(rows: DataFrame, per_group: GroupStrategy) -> DataFrame:
        return scale(rows, per_group, DEMOGRAPHICS).select("geocode", *CLUSTER_FEATURES)

    return materialize(apply_by_group_size(complete_routes, "pool", scale_features))


def with_segments(
    points: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add a zero-based ``segment`` label. Uses ``num_segments`` clusters unless there are fewer distinct points."""
    grid_stats = _tally(
        points,
        array(
            f"int(least({feature} * {GRID_STEPS}, {GRID_STEPS - 1}))"
            for feature in CLUSTER_FEATURES
        ),
    )
    if not len(grid_stats.sizes):
        return with_columns(points, segment="0")
    rng = np.random.default_rng(seed)
    fits = (
        _weighted_k_means(grid_stats.means, grid_stats.sizes, num_segments, rng)
        for _ in range(NUM_RESTARTS)
    )
    centroids, _ = min(fits, key=lambda fit: fit[1])
    stats = _tally(points, _nearest_centroid(centroids))
    for _ in range(MAX_ITERATIONS):
        next_centroids = stats.next_centres(num_segments)
        next_stats = _tally(
            points,
            _nearest_centroid(next_centroids),
            previous=_nearest_centroid(centroids),
        )
        is_cluster_count_stable = (
            len(centroids) == len(stats.sizes) == len(next_centroids)
        )
        if (
            is_cluster_count_stable
            and next_stats.changed <= CONVERGENCE_THRESHOLD * stats.sizes.sum()
        ):
            return with_columns(points, segment=_nearest_centroid(centroids))
        centroids, stats = next_centroids, next_stats
    raise RuntimeError(f"The segments haven't settled after {MAX_ITERATIONS} passes.")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return the route count and feature means for each segment."""
    return aggregate_by(
        segmented,
        ["segment"],
        route_count="count(*)",
        **{feature: f"avg({feature})" for feature in CLUSTER_FEATURES},
    )


@dataclass(frozen=True)
class _ClusterStats:
    """Sizes, means and feature ranges for a bounded number of clusters, plus the count of reassigned points."""

    sizes: np.ndarray
    means: np.ndarray
    extents: np.ndarray
    changed: int

    def next_centres(self, num_segments: int) -> np.ndarray:
        """Return the cluster means as the next centroids, splitting the widest cluster if there are too few."""
        if len(self.means) >= num_segments or self.extents.max() == 0:
            return self.means
        cluster, axis = np.unravel_index(self.extents.argmax(), self.extents.shape)
        offset = (
            np.eye(len(CLUSTER_FEATURES))[axis] * self.extents[cluster, axis] / 1000
        )
        split_centroids = [self.means[cluster] - offset, self.means[cluster] + offset]
        return np.vstack([np.delete(self.means, cluster, axis=0), *split_centroids])


def _tally(
    points: DataFrame, group_expr: Sql, previous: Sql = "_group"
) -> _ClusterStats:
    group_stats = aggregate_by(
        with_columns(points, _group=group_expr),
        ["_group"],
        size="count(*)",
        mean=array(f"avg({feature})" for feature in CLUSTER_FEATURES),
        extent=array(
            f"max({feature}) - min({feature})" for feature in CLUSTER_FEATURES
        ),
        changed=f"count_if(_group != {previous})",
    )
    rows = sorted(group_stats.collect(), key=lambda row: row["_group"])
    columns = (
        np.array([row[name] for row in rows], dtype=float)
        for name in ("size", "mean", "extent")
    )
    return _ClusterStats(*columns, changed=sum(row["changed"] for row in rows))


def _nearest_centroid(centroids: np.ndarray) -> Sql:
    def squared_distance(centroid: np.ndarray) -> Sql:
        diffs = (
            f"({feature} - {literal(float(value))})"
            for feature, value in zip(CLUSTER_FEATURES, centroid, strict=True)
        )
        return total(f"{diff} * {diff}" for diff in diffs)

    candidates = (
        struct(distance=squared_distance(centroid), at=literal(index))
        for index, centroid in enumerate(centroids)
    )
    return f"array_min({array(candidates)}).at"


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, float]:
    """Run weighted k-means with k-means++ initialization on the grid summary. Return the centroids and their cost."""
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    while len(centroids) < min(k, len(points)):
        sampling_weights = weights * _squared_distances(points, centroids).min(axis=0)
        centroids = np.vstack(
            [
                centroids,
                points[
                    rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
                ],
            ]
        )
    for _ in range(MAX_ITERATIONS):
        membership_weights = (
            _squared_distances(points, centroids).argmin(axis=0)
            == np.c_[: len(centroids)]
        ) * weights
        membership_weights = membership_weights[membership_weights.any(axis=1)]
        means = (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids, float(weights @ _squared_distances(points, centroids).min(axis=0))


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (centroids[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
    )
