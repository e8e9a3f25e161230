"""Approximate nearest neighbour search using an inverted file (IVF) index.

Sampled pivots partition the space into cells of similar size. Each point is indexed as a member of
its nearest cell and, as a query, searches its nearest cells exhaustively. The number of probes
grows with the number of cells. The broadcast pivots grow only as the square root of the point
count, reaching 17 MB for a billion points in 24 dimensions. Each task emits only the top few
candidates per point.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.skew import salted_join
from meterflow.sinks.scratch import materialize

# Approximate limit on the members, and separately the queries, in one shard of a cell.
_SHARD_SIZE = 2**15

# Maximum number of distances that a task holds in memory at a time.
_BLOCK = 2**22


def sample_points(points: DataFrame, n_points: int, size: int) -> DataFrame:
    """Deterministically sample at most ``size`` of the ``n_points`` points by hashing their id."""
    hash_bucket = F.pmod(F.xxhash64("id"), F.lit(max(1, n_points)))
    # Without this filter, every task would emit its own top `size` points.
    return (
        points.where(hash_bucket < 2 * size + 100)
        .orderBy(hash_bucket, "id")
        .limit(size)
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, min_probes: int = 8, min_cell_size: int = 64
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each point (``id``, ``vector``), excluding itself.

    Returns ``id``, ``place`` (rank), ``peer`` (neighbour id) and Euclidean ``distance``. Ties are
    broken by id. ``points`` is scanned twice.
    """
    # Among duplicate vectors, only the first k + 1 can be in any point's top k.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    indexed_df = materialize(
        points.withColumn("copy", duplicate_rank).where(F.col("copy") <= k + 1)
    )

    n_points = indexed_df.count()
    n_pivots = min(
        math.ceil(n_points / min_cell_size), math.isqrt(n_points * min_probes)
    )
    n_probes = max(min_probes, k + 1) + math.floor(n_pivots ** (1 / 3))
    sample = sample_points(indexed_df, n_points, n_pivots).collect()
    pivots = np.unique([point.vector for point in sample], axis=0)
    candidates_df = _search_cells(
        _shard_cells(materialize(_assign_probe_cells(indexed_df, pivots, n_probes))), k
    )

    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "peer"))
    ranked_df = candidates_df.select("id", rank.alias("place"), "peer", "distance")
    unindexed_df = points.join(indexed_df, "id", "left_anti")
    peers_df = indexed_df.withColumnRenamed("id", "peer")
    duplicate_matches_df = salted_join(
        unindexed_df, peers_df, "inner", ["vector"]
    ).selectExpr("id", "copy AS place", "peer", "0D AS distance")
    return ranked_df.union(duplicate_matches_df).where(F.col("place") <= k)


def _assign_probe_cells(
    points: DataFrame, pivots: np.ndarray, max_probes: int
) -> DataFrame:
    """Return one row per point and probed cell, with ``member`` true for the nearest cell."""
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    n_probes = min(max_probes, len(pivots))
    rows_per_block = max(1, _BLOCK // max(1, len(pivots)))

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), rows_per_block):
                block = batch.iloc[start : start + rows_per_block]
                centres = broadcast_pivots.value
                scores = (centres**2).sum(axis=1) - 2 * np.stack(
                    block["vector"]
                ) @ centres.T
                cells = np.argpartition(scores, [0, n_probes - 1], axis=1)[:, :n_probes]
                yield block.loc[block.index.repeat(n_probes)].assign(
                    cell=cells.ravel(),
                    member=np.tile(np.arange(n_probes) == 0, len(block)),
                )

    schema = "id bigint, vector array<double>, cell bigint, member boolean"
    return points.select("id", "vector").mapInPandas(assign_cells, schema)


def _shard_cells(probes_df: DataFrame) -> DataFrame:
    """Shard large cells so that each query-member pair lands in exactly one bounded-size group."""
    # One row per pivot, so this is small enough to broadcast.
    shard_grid_df = probes_df.groupBy("cell").agg(
        F.expr(f"int(count_if(member) div {_SHARD_SIZE}) AS last_column"),
        F.expr(f"int(count(*) div {_SHARD_SIZE}) AS last_row"),
    )
    joined_df = probes_df.join(F.broadcast(shard_grid_df), "cell")

    def replicate_to_shards(
        df: DataFrame, is_member: bool, hash_axis: str, replica_axis: str
    ) -> DataFrame:
        return df.selectExpr(
            "id",
            "vector",
            "cell",
            f"{is_member} AS member",
            f"pmod(hash(id), last_{hash_axis} + 1) AS {hash_axis}",
            f"explode(sequence(0, last_{replica_axis})) AS {replica_axis}",
        )

    members_df = replicate_to_shards(joined_df.where("member"), True, "column", "row")
    return members_df.unionByName(
        replicate_to_shards(joined_df, False, "row", "column")
    )


def _search_cells(shards_df: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k + 1`` nearest members within each shard, then drop self-matches."""
    block_size = _BLOCK

    def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("id")
        ids = shard["id"].to_numpy()
        vectors = np.stack(shard["vector"])
        member_idx = np.flatnonzero(shard["member"])
        query_idx = np.flatnonzero(~shard["member"])
        n_candidates = min(k + 1, len(member_idx))
        candidate_idx = np.empty((len(query_idx), n_candidates), dtype=np.int64)
        if n_candidates:
            centred = vectors - vectors[member_idx].mean(axis=0)
            squared_norms = (centred[member_idx] ** 2).sum(axis=1)
            step = max(1, block_size // len(member_idx))
            for start in range(0, len(query_idx), step):
                scores = (
                    squared_norms
                    - 2
                    * centred[query_idx[start : start + step]]
                    @ centred[member_idx].T
                )
                nearest = np.argpartition(scores, n_candidates - 1, axis=1)[
                    :, :n_candidates
                ]
                candidate_idx[start : start + step] = member_idx[nearest]
        distances = np.linalg.norm(
            vectors[query_idx, None] - vectors[candidate_idx], axis=2
        ).ravel()
        pairs = pd.DataFrame(
            {
                "id": ids[query_idx].repeat(n_candidates),
                "peer": ids[candidate_idx].ravel(),
                "distance": distances,
            }
        )
        return pairs[pairs["id"] != pairs["peer"]]

    groups = shards_df.groupBy("cell", "row", "column")
    return groups.applyInPandas(search_shard, "id bigint, peer bigint, distance double")
