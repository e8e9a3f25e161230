"""Similarity search and clustering of meters by normalized daily load shape."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import inside_interval
from meterflow.operators.clustering import k_means, mean_vector, squared_distance
from meterflow.operators.neighbours import find_nearest_neighbours
from meterflow.operators.slots import build_import_series
from meterflow.sinks.scratch import materialize, store

HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Segmentation:
    """Each meter's cluster and distance to its centroid, and each cluster's size and centroid."""

    meters: DataFrame
    clusters: DataFrame


def compute_load_shapes(readings: DataFrame) -> DataFrame:
    """Compute each meter's ``shape``: mean slot values by hour of day, normalized to sum to one.

    Meters with a missing hour or a non-positive sum of hourly means are excluded.
    """
    hourly_means = (
        "transform(sort_array(collect_list(struct(hour, kwh))), entry -> entry.kwh)"
    )
    return (
        build_import_series(readings)
        .groupBy("meter_id", F.hour(inside_interval("slot")).alias("hour"))
        .agg(F.expr("double(sum(kwh)) / count(*) AS kwh"))
        .groupBy("meter_id")
        .agg(F.expr(f"{hourly_means} AS means"))
        .withColumn(
            "total", F.expr("aggregate(means, 0D, (total, kwh) -> total + kwh)")
        )
        .filter(f"size(means) = {HOURS_PER_DAY} AND total > 0")
        .selectExpr("meter_id", "transform(means, kwh -> kwh / total) AS shape")
    )


def _build_shape_vectors(readings: DataFrame) -> DataFrame:
    return materialize(compute_load_shapes(readings).toDF("id", "vector"))


def find_similar_load_shapes(readings: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find the approximate nearest neighbours of each meter that has a load shape."""
    neighbours = find_nearest_neighbours(_build_shape_vectors(readings), n_peers)
    return neighbours.toDF("meter_id", "place", "peer_id", "distance")


def cluster_load_shapes(
    readings: DataFrame, path: str, n_clusters: int = 5
) -> Segmentation:
    """Cluster the meters that have a load shape, and write the cluster centroids to ``path``."""
    assignments = k_means(_build_shape_vectors(readings), n_clusters)
    agg_exprs = [
        F.count("*").alias("n_meters"),
        mean_vector(HOURS_PER_DAY).alias("mean_shape"),
    ]
    clusters = store(assignments.groupBy("cluster").agg(*agg_exprs), path)
    distance = f"sqrt({squared_distance('vector', 'mean_shape')}) AS distance"
    # One row per cluster, so this is safe to broadcast.
    meters = assignments.join(F.broadcast(clusters), "cluster", "left")
    return Segmentation(
        meters.selectExpr("id AS meter_id", "cluster", distance), clusters
    )
