"""Size-bounded sampling for model fitting, and k-means clustering of those samples."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, coalesce, col, lit, when

from claimtally.llm.columns import deterministic_uniform

MAX_LABELS = 500

_OVERSAMPLING_FACTOR = 1.25
_SCORES_PER_BATCH = 1 << 21


def sample_per_label(
    df: DataFrame, max_rows: int, max_bytes: int, row_size: Column
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` distinct rows per ``label``. Labels must not be null.

    A label's sample also ends with the row at which the cumulative ``row_size`` reaches ``max_bytes``. Rows are
    selected by hash and downsampled before the shuffle, so that a frequent label does not overload one task.
    """
    sample_key = deterministic_uniform(*df.columns)
    counts = (
        df.groupBy("label")
        .agg(approx_count_distinct(sample_key))
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(f"There are more than {MAX_LABELS} different labels")
    rates = [
        when(col("label") == label, _OVERSAMPLING_FACTOR * max_rows / max(count, 1))
        for label, count in counts
    ]
    window = (
        Window.partitionBy("label")
        .orderBy(sample_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_limits = (F.count("*").over(window) < max_rows) & (
        coalesce(F.sum(row_size).over(window), lit(0)) < max_bytes
    )
    downsampled = df.filter(sample_key < coalesce(*rates, lit(0.0))).distinct()
    return (
        downsampled.withColumn("has_room", within_limits)
        .filter("has_room")
        .drop("has_room")
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    distances = points @ (-2 * centroids.T)
    distances += np.square(centroids).sum(axis=1)
    distances += np.square(points).sum(axis=1, keepdims=True)
    return distances


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    batches = np.array_split(
        points, len(points) * len(centroids) // _SCORES_PER_BATCH + 1
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def k_means(
    points: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
    iterations: int = 10,
) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids in a fixed number of Lloyd iterations, dropping empty clusters."""
    centroids = points[
        rng.choice(len(points), min(num_clusters, len(points)), replace=False)
    ]
    for _ in range(iterations):
        labels = nearest(points, centroids)
        order = np.argsort(labels, kind="stable")
        _, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids = (np.add.reduceat(points[order], starts) / sizes[:, None]).astype(
            points.dtype
        )
    return centroids
