"""Cluster symbols by activity and volatility with k-means.

A single k-means run often converges to a poor local optimum, and each restart would cost many
distributed passes. Restarts therefore run on a fixed-size histogram of the symbols, and only the
best is refined on the full data. If too few clusters remain, the farthest points seed new ones.
"""

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    struct,
    transform,
)

from tapeline.functions.prices import clip_pct, is_spike, pct_below
from tapeline.storage import materialize

FEATURES = ("log_ticks", "avg_range_pct", "move_share")

# Each feature has twice this many histogram bins, narrow near the mean and wider further out.
_BINS_PER_SIDE = 12
_NUM_RESTARTS = 30
_MAX_ITERATIONS = 200
# Refinement has converged when at most this fraction of symbols is reassigned in an iteration.
_CONVERGENCE_TOLERANCE = 0.002
_SCALE_EPSILON = 1e-12


def symbol_clusters(
    bars: DataFrame, num_clusters: int = 4, min_bars: int = 10
) -> DataFrame:
    """Return the `FEATURES` and `cluster_id` of each symbol with at least `min_bars` bars."""
    symbols = materialize(
        bars.groupBy("symbol")
        .agg(
            count("*").alias("windows"),
            log(F.sum("tick_count")).alias("log_ticks"),
            avg(clip_pct(pct_below("high_price", "low_price"))).alias("avg_range_pct"),
            avg(is_spike("change_pct").cast("double")).alias("move_share"),
        )
        .filter(col("windows") >= min_bars)
        .drop("windows")
    )
    points = symbols.withColumn("point", _standardize_features(symbols))
    bin_means, bin_sizes = _means_by(points, transform("point", _bin_index))
    if not len(bin_sizes):
        return symbols.withColumn("cluster_id", lit(0))
    centroids = _refine_centroids(
        points, _initialize_centroids(bin_means, bin_sizes, num_clusters)
    )
    for _ in range(num_clusters):
        if (
            len(centroids) == num_clusters
            or (farthest := _find_farthest_point(points, centroids)) is None
        ):
            break
        centroids = _refine_centroids(points, np.vstack([centroids, farthest]))
    return points.select(
        *symbols.columns, _nearest_cluster(centroids).alias("cluster_id")
    )


def _standardize_features(symbols: DataFrame) -> Column:
    """Scale the features to zero mean and unit variance. Constant features become 0."""
    moments = symbols.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = (
        (col(name) - mean) / stddev if (stddev or 0) > _SCALE_EPSILON else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    )
    return array(*scaled)


def _bin_index(value: Column) -> Column:
    index = floor(asinh(value) * 4)
    return greatest(least(index, lit(_BINS_PER_SIDE - 1)), lit(-_BINS_PER_SIDE))


def _means_by(points: DataFrame, group_key: Column) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and size of each group, sorted by group key."""
    rows = sorted(points.groupBy(group_key).agg(_mean_point(), count("*")).collect())
    return np.array([mean for _, mean, _ in rows]), np.array(
        [size for _, _, size in rows]
    )


def _mean_point() -> Column:
    return array(*(avg(col("point")[axis]) for axis in range(len(FEATURES))))


def _squared_distances(centroids: np.ndarray) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow(point[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(f"array({distances})")


def _nearest_cluster(centroids: np.ndarray) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _find_farthest_point(
    points: DataFrame, centroids: np.ndarray
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if all lie on a centroid."""
    distances = points.select(
        array_min(_squared_distances(centroids)).alias("gap"), "point"
    )
    squared_distance, point = distances.orderBy(desc("gap"), "point").first()
    return point if squared_distance > _SCALE_EPSILON**2 else None


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all symbols until almost none are reassigned. Drop empty clusters."""
    means, _ = _means_by(points, _nearest_cluster(centroids))
    for _ in range(_MAX_ITERATIONS):
        rows = sorted(
            points.groupBy(_nearest_cluster(means))
            .agg(
                _mean_point(),
                count("*"),
                count_if(_nearest_cluster(centroids) != _nearest_cluster(means)),
            )
            .collect()
        )
        _, next_means, sizes, reassigned = zip(*rows, strict=True)
        if sum(reassigned) <= _CONVERGENCE_TOLERANCE * sum(sizes) and len(means) == len(
            centroids
        ):
            return centroids
        centroids, means = means, np.array(next_means)
    warnings.warn(
        f"the clusters have not settled in {_MAX_ITERATIONS} steps", stacklevel=3
    )
    return centroids


def _initialize_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the centroids with the lowest squared error across weighted k-means++ restarts."""
    rng = np.random.default_rng(0)
    runs = (
        _weighted_k_means(points, weights, num_clusters, rng)
        for _ in range(_NUM_RESTARTS)
    )
    return min(
        runs,
        key=lambda centroids: weights
        @ _pairwise_squared_distances(points, centroids).min(axis=1),
    )


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = np.empty((0, points.shape[1]))
    seed_weights = weights
    for _ in range(min(num_clusters, len(points))):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=seed_weights / seed_weights.sum())]
        )
        seed_weights = weights * _pairwise_squared_distances(points, centroids).min(
            axis=1
        )
    for _ in range(_MAX_ITERATIONS):
        assignments = _pairwise_squared_distances(points, centroids).argmin(axis=1)
        membership = (assignments == np.unique(assignments)[:, None]) * weights
        means = membership @ points / membership.sum(axis=1, keepdims=True)
        if np.array_equal(means, centroids):
            break
        centroids = means
    return centroids


def _pairwise_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    return ((points[:, None, :] - centroids) ** 2).sum(axis=2)
