"""Cluster storm tracks by their start and end positions using k-means.

MLlib samples its initial centroids per partition, so its clusters vary with the input partitioning.
Here initialization depends only on the data, so the same storms always produce the same clusters.
"""

import json

import numpy as np
from pyspark.sql import DataFrame

from stormlake.functions import named_columns
from stormlake.functions.geo import unit_vector
from stormlake.sources.storage import materialize

_FEATURE_COLUMNS = tuple(
    f"{endpoint}_{axis}" for endpoint in ("start", "end") for axis in "xyz"
)
_NUM_INIT_TRIALS = 4


def cluster_tracks(
    fixes: DataFrame, num_clusters: int = 8, tolerance: float = 0.005
) -> DataFrame:
    """Return the cluster and squared distance to the cluster mean for each storm with at least two positions.

    A storm's feature vector is the six coordinates of its first and last positions on the unit sphere.
    Spark samples initial centroids from all storms and runs Lloyd's algorithm until the fraction of storms
    closer to another cluster's mean is at most ``tolerance``. Only centroids are collected to the driver.
    """
    vectors = materialize(_build_track_vectors(fixes), "vectors")
    centroids = _init_centroids(vectors, num_clusters)
    if not len(centroids):
        return vectors.selectExpr(
            "storm_id", "0 AS cluster_no", "0D AS squared_distance"
        )

    means, _ = _lloyd_step(vectors, centroids, centroids)
    while True:
        next_means, reassigned_fraction = _lloyd_step(vectors, centroids, means)
        if reassigned_fraction <= tolerance:
            break
        if np.isnan(next_means).any():
            centroids = _reseed_empty_clusters(vectors, means, next_means)
            means, _ = _lloyd_step(vectors, centroids, centroids)
        else:
            centroids, means = means, next_means
    assignments = vectors.selectExpr(
        "*", f"{_nearest_centroid_sql(centroids)} AS cluster_no"
    )
    return assignments.selectExpr(
        "storm_id",
        "cluster_no",
        f"{_centroid_distances_sql(means)}[cluster_no] AS squared_distance",
    )


def _build_track_vectors(fixes: DataFrame) -> DataFrame:
    endpoints = (
        fixes.filter("lat IS NOT NULL")
        .groupBy("storm_id")
        .agg(
            *named_columns(
                positions="count(*)",
                **{
                    f"start_{coord}": f"min_by({coord}, observed_at)"
                    for coord in ("lat", "lon")
                },
                **{
                    f"end_{coord}": f"max_by({coord}, observed_at)"
                    for coord in ("lat", "lon")
                },
            )
        )
    )
    components = (
        *unit_vector("start_lat", "start_lon"),
        *unit_vector("end_lat", "end_lon"),
    )
    # Round so that a pole maps to the same vector regardless of its longitude.
    rounded = {
        column: f"round({component}, 12)"
        for column, component in zip(_FEATURE_COLUMNS, components)
    }
    return endpoints.filter("positions > 1").select(
        "storm_id", *named_columns(**rounded)
    )


def _lloyd_step(
    vectors: DataFrame, previous_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the mean of each cluster (NaN if empty) and the fraction of storms that were reassigned."""
    assignments = vectors.selectExpr(
        "*",
        f"{_nearest_centroid_sql(previous_centroids)} AS was",
        f"{_nearest_centroid_sql(centroids)} AS family",
    )
    aggregations = named_columns(
        storms="count(*)",
        moved="count_if(was != family)",
        **{c: f"avg({c})" for c in _FEATURE_COLUMNS},
    )
    cluster_stats = assignments.groupBy("family").agg(*aggregations).collect()
    means = np.full_like(centroids, np.nan)
    for row in cluster_stats:
        means[row.family] = [row[column] for column in _FEATURE_COLUMNS]
    return means, sum(row.moved for row in cluster_stats) / sum(
        row.storms for row in cluster_stats
    )


def _reseed_empty_clusters(
    vectors: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Move the centroid of each empty cluster to the storm farthest from all active centroids."""
    centroids = centroids.copy()
    is_active = ~np.isnan(means).any(axis=1)
    for empty_index in np.flatnonzero(~is_active):
        farthest_expr = f"max(struct(array_min({_centroid_distances_sql(centroids[is_active])}), {', '.join(_FEATURE_COLUMNS)}))"
        centroids[empty_index], is_active[empty_index] = (
            vectors.selectExpr(farthest_expr).first()[0][1:],
            True,
        )
    return centroids


def _centroid_distances_sql(centroids: np.ndarray) -> str:
    """Return SQL for the array of squared distances to each centroid.

    The centroids are passed as a single constant, so Spark does not recompile code when they change.
    """
    centroids_expr = (
        f"from_json('{json.dumps(centroids.tolist())}', 'array<array<double>>')"
    )
    squared_distance = " + ".join(
        f"pow({column} - centre[{i}], 2)" for i, column in enumerate(_FEATURE_COLUMNS)
    )
    return f"transform({centroids_expr}, centre -> {squared_distance})"


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    return f"int(array_position({_centroid_distances_sql(centroids)}, array_min({_centroid_distances_sql(centroids)})) - 1)"


def _init_centroids(vectors: DataFrame, num_clusters: int) -> np.ndarray:
    """Return the best of several k-means++ initializations. Each pass over the data adds one centroid to every trial.

    Weighted sampling picks the storm that minimizes an exponential variate divided by its weight. The
    variates are derived from hashes of the storm id, so the sample does not depend on partitioning.
    """
    trials = np.empty((_NUM_INIT_TRIALS, 0, len(_FEATURE_COLUMNS)))

    def weight_sql(centroids: np.ndarray) -> str:
        return (
            f"array_min({_centroid_distances_sql(centroids)})"
            if len(centroids)
            else "1D"
        )

    for step in range(num_clusters):
        sample_exprs = []
        for trial, centroids in enumerate(trials):
            uniform = f"((xxhash64(storm_id, {step}, {trial}) & 4294967295) + 0.5D) / 4294967296D"
            sample_exprs.append(
                f"min_by(array({', '.join(_FEATURE_COLUMNS)}), try_divide(-ln({uniform}), {weight_sql(centroids)}))"
            )
        new_centroids = list(vectors.selectExpr(*sample_exprs).first())
        if None in new_centroids:
            break
        trials = np.concatenate([trials, np.array(new_centroids)[:, None]], axis=1)
    # Sum as integers so the result does not depend on summation order.
    costs = vectors.selectExpr(
        *(f"sum(bigint({weight_sql(centroids)} * 1e6))" for centroids in trials)
    ).first()
    return trials[np.argmin([cost or 0 for cost in costs])]
