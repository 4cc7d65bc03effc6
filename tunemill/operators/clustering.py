"""K-means clustering that is robust to poor initialization.

The data is first summarized as a few hundred weighted microclusters. Random restarts on this summary
are cheap, and the best result is then refined on the full dataset until convergence.

Refinement can take hundreds of iterations, in which only boundary points change cluster. All other
points are pre-aggregated and skipped until a centre drifts beyond a threshold.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tunemill.operators.factors import standardize
from tunemill.runtime import materialize

_MICROCLUSTERS_PER_CLUSTER = 32
_NUM_RESTARTS = 100

# The microclusters only need to approximate the data, so a few iterations are enough.
_SUMMARY_PASSES = 5

# Convergence threshold on the largest centre movement. Matches the default of Spark's KMeans.
_TOLERANCE = 1e-4

# Maximum centre drift before all points are rescanned. Does not affect the result.
_REACH = 0.03


def assign_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> DataFrame:
    """Run k-means on the standardized ``features`` and replace them with ``cluster_no``.

    Features must be finite. All ``k`` clusters are non-empty if there are at least ``k`` distinct
    points. ``df`` is scanned many times.
    """
    points = (
        standardize(df, features)
        .withColumn("_point", F.array(*features))
        .drop(*features)
    )
    centres = np.zeros((1, len(features)))
    if not df.isEmpty():
        centres = _run_lloyd_iterations(
            points, _select_initial_centres(*_summary(points, k, seed), k, seed), k
        )
    return _assign_nearest_centre(points, centres).drop("_point", "_distance")


def _summary(points: DataFrame, k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the points into microclusters and return the centres and sizes of non-empty ones."""
    vectors = points.select(array_to_vector(F.col("_point")).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=k * _MICROCLUSTERS_PER_CLUSTER, maxIter=_SUMMARY_PASSES, solver="row"
    )
    model = estimator.setSeed(seed).fit(vectors)
    sizes = np.array(model.summary.clusterSizes, float)
    non_empty = np.flatnonzero(sizes)
    return np.array(model.clusterCenters())[non_empty], sizes[non_empty]


def _select_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    fits = (_fit_weighted_kmeans(points, weights, k, rng) for _ in range(_NUM_RESTARTS))
    return min(fits, key=lambda fit: fit[0])[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Fit weighted k-means with k-means++ initialization and return the final cost and centres."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    centres = rng.choice(points, 1, p=weights / weights.sum())
    while (
        len(centres) < k
        and (costs := weights * squared_distances(centres).min(axis=1)).any()
    ):
        centres = np.vstack([centres, rng.choice(points, p=costs / costs.sum())])

    cost = np.inf
    while (new_cost := weights @ squared_distances(centres).min(axis=1)) < cost:
        labels = squared_distances(centres).argmin(axis=1)
        memberships = (np.unique(labels)[:, None] == labels) * weights
        cost, centres = new_cost, memberships @ points / memberships.sum(
            axis=1, keepdims=True
        )
    return cost, centres


def _run_lloyd_iterations(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Update each centre to the mean of its assigned points until convergence."""
    blocks = materialize(_pack_blocks(points, centres.shape[1]))
    reference_centres = centres
    boundary_blocks = _prune_stable_points(blocks, centres)
    while True:
        if not _centres_within_distance(_REACH, centres, reference_centres):
            reference_centres = centres
            boundary_blocks = _prune_stable_points(blocks, centres)
        means = _compute_centroids(boundary_blocks, centres)
        # Reseed a missing cluster with the point farthest from its nearest centre.
        if len(means) < k:
            farthest = F.max(F.struct("_distance", "_point"))
            distance, point = (
                _assign_nearest_centre(points, centres).agg(farthest).first()[0]
            )
            if distance > 0 and points.select("_point").distinct().count() > len(means):
                centres = np.vstack([means, point])
                continue
        if _centres_within_distance(_TOLERANCE, means, centres):
            return centres
        centres = means


def _centres_within_distance(
    distance: float, centres: np.ndarray, previous: np.ndarray
) -> bool:
    return (
        len(centres) == len(previous)
        and max(map(math.dist, centres, previous)) <= distance
    )


def _pack_blocks(points: DataFrame, num_dims: int) -> DataFrame:
    """Pack each Arrow batch into a block: a matrix with one row per dimension, and empty totals."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = np.array([column.to_numpy() for column in batch.columns])
            yield pa.record_batch({"points": [coords.tobytes()], "totals": [b""]})

    coords = points.selectExpr(
        *(f"_point[{dim}] AS axis_{dim}" for dim in range(num_dims))
    )
    return coords.mapInArrow(pack, "points BINARY, totals BINARY")


def _prune_stable_points(blocks: DataFrame, centres: np.ndarray) -> DataFrame:
    """Pre-aggregate and drop points that cannot change cluster while drift is within ``_REACH``."""
    boundary_blocks = materialize(
        _aggregate_stable_points(blocks, centres, 2 * _REACH).toDF(blocks.schema)
    )
    return boundary_blocks.coalesce(blocks.sparkSession.sparkContext.defaultParallelism)


def _compute_centroids(blocks: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the mean of the points assigned to each centre, omitting empty clusters."""
    totals = (
        _aggregate_stable_points(blocks, centres, 0)
        .values()
        .map(np.frombuffer)
        .sum()
        .reshape(-1, len(centres))
    )
    non_empty = totals[:, totals[0] > 0]
    return (non_empty[1:] / non_empty[0]).T


def _aggregate_stable_points(
    blocks: DataFrame, centres: np.ndarray, margin: float
) -> RDD:
    """Remove the stable points from each block and add them to its totals.

    A point is stable if its nearest centre is at least ``margin`` closer than the second nearest.
    The totals hold the per-cluster counts, followed by the per-cluster sums for each dimension.
    """
    num_centres, num_dims = centres.shape

    def aggregate_block(block: Row) -> tuple[bytes, bytes]:
        coords = np.frombuffer(block.points).reshape(num_dims, -1)
        squared_distances = np.zeros((num_centres, coords.shape[1]))
        for point_coords, centre_coords in zip(coords, centres.T, strict=True):
            squared_distances += (point_coords - centre_coords[:, None]) ** 2
        distances = np.sqrt(squared_distances)
        is_stable = (distances < distances.min(axis=0) + margin).sum(axis=0) <= 1
        labels = squared_distances.argmin(axis=0)
        totals = np.concatenate(
            [np.bincount(labels, is_stable * x, num_centres) for x in (1.0, *coords)]
        )
        previous_totals = np.frombuffer(block.totals) if block.totals else 0.0
        return coords[:, ~is_stable].tobytes(), (totals + previous_totals).tobytes()

    return blocks.rdd.map(aggregate_block)


def _assign_nearest_centre(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add each point's ``cluster_no`` and its squared ``_distance`` from that centre."""
    num_centres, num_dims = centres.shape
    distance_exprs = (
        " + ".join(
            f"pow(_point[{i}] - _centres[{row * num_dims + i}], 2)"
            for i in range(num_dims)
        )
        for row in range(num_centres)
    )
    # explode keeps the centres from being inlined as constants, so iterations reuse generated code.
    centre_literals = ", ".join(f"{value!r}D" for value in centres.ravel().tolist())
    return (
        points.selectExpr("*", f"explode(array(array({centre_literals}))) AS _centres")
        .selectExpr(
            "* EXCEPT (_centres)", f"array({', '.join(distance_exprs)}) AS _distances"
        )
        .selectExpr(
            "* EXCEPT (_distances)",
            "int(array_position(_distances, array_min(_distances)) - 1) AS cluster_no",
            "array_min(_distances) AS _distance",
        )
    )
