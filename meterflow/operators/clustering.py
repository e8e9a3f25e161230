"""K-means with multiple random restarts.

A few outliers can trap a single run in a poor local optimum, and MLlib's estimator performs only
one run. Here many runs are initialized and iterated together on the full dataset. Each pass over
the points updates all runs, and each task shuffles only partial sums per run and cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_STARTS = 48

# A run has converged once a pass lowers its sum of squared distances by less than this fraction.
TOLERANCE = 1e-4


def squared_distance(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two arrays."""
    squared_diffs = f"zip_with({left}, {right}, (x, y) -> (x - y) * (x - y))"
    return f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"


def mean_vector(n_dims: int) -> Column:
    """Return an aggregate expression for the element-wise mean of the ``vector`` column."""
    return F.expr(f"array({', '.join(f'avg(vector[{i}])' for i in range(n_dims))})")


def k_means(points: DataFrame, k: int, n_starts: int = N_STARTS) -> DataFrame:
    """Add ``cluster``, from 0 to ``k - 1``, to points with an ``id`` and a ``vector``.

    ``points`` is scanned once per pass. Identical vectors are always assigned to the same cluster.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    centroids = _sample_next_centroids(points, [[]] * n_starts)[:, None]
    while centroids.shape[1] < k:
        centroids = np.hstack(
            [centroids, _sample_next_centroids(points, centroids)[:, None]]
        )

    costs = np.full(n_starts, np.inf)
    active_runs = np.arange(n_starts)
    while len(active_runs):
        prev_costs = costs[active_runs]
        centroids[active_runs], costs[active_runs] = _update_centroids(
            points, centroids[active_runs]
        )
        active_runs = active_runs[costs[active_runs] < (1 - TOLERANCE) * prev_costs]
    return _assign_clusters(points, centroids[costs.argmin()])


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_sql = f"from_json('{centroids.tolist()}', 'array<array<double>>')"
    distance = squared_distance("vector", "centre")
    indexed_distances = (
        f"transform({centroids_sql}, (centre, at) -> struct({distance}, at))"
    )
    return points.withColumn("cluster", F.expr(f"array_min({indexed_distances}).at"))


def _sample_next_centroids(
    points: DataFrame, centroids: np.ndarray | list
) -> np.ndarray:
    """Sample one more centroid per run, weighted by squared distance to the nearest (k-means++).

    Taking the point with the largest ratio of weight to an exponential variate gives such a sample.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            rng = np.random.default_rng(
                [batch["id"][0].as_py() % 2**63, len(centroids[0])]
            )
            priorities = 1 / rng.exponential(size=(len(centroids), len(batch)))
            for run, run_centroids in enumerate(centroids):
                if len(run_centroids):
                    priorities[run] *= (
                        ((vectors[:, None] - run_centroids) ** 2)
                        .sum(axis=2)
                        .min(axis=1)
                    )
            batch_best = {
                "bid": priorities.max(axis=1),
                "vector": list(vectors[priorities.argmax(axis=1)]),
            }
            yield pa.record_batch({"start": range(len(centroids)), **batch_best})

    schema = "start bigint, bid double, vector array<double>"
    candidates = points.select("id", "vector").mapInArrow(sample_candidates, schema)
    sampled = (
        candidates.groupBy("start")
        .agg(F.expr("max(struct(bid, vector)).vector"))
        .collect()
    )
    return np.array([vector for _, vector in sorted(sampled)])


def _update_centroids(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Perform one Lloyd iteration per run, returning the new centroids and pre-update costs."""
    n_starts, k, n_dims = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_starts, k, n_dims + 2))
        for batch in batches:
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
            for run, run_centroids in enumerate(centroids):
                sq_distances = ((vectors[:, None] - run_centroids) ** 2).sum(axis=2)
                point_stats = np.column_stack(
                    [np.ones(len(batch)), sq_distances.min(axis=1), vectors]
                )
                totals[run] += np.eye(k)[sq_distances.argmin(axis=1)].T @ point_stats
        yield pa.record_batch({"place": range(totals.size), "total": totals.ravel()})

    partial_sums = points.select("vector").mapInArrow(
        sum_partition, "place bigint, total double"
    )
    global_sums = partial_sums.groupBy("place").sum("total").toArrow().sort_by("place")
    totals = global_sums.column(1).to_numpy().reshape(n_starts, k, -1)
    sizes, costs, sums = np.split(totals, [1, 2], axis=2)
    return np.where(sizes > 0, sums / sizes.clip(1), centroids), costs.sum(axis=(1, 2))
