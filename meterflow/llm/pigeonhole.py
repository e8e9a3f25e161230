"""Hamming-distance self-join of 64-bit fingerprints, using the generalised pigeonhole principle.

Split the bits into ``m`` partitions and assign each a threshold of at least -1, such that the
thresholds sum to ``distance - m + 1``. Any two fingerprints within the distance are then within the
threshold in some partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every
such allocation is correct, so each fingerprint uses the one with the lowest estimated cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.skew import salted_join

N_BITS = 64

# Each probe is a shuffled row, which costs as much as verifying this many candidates.
_PROBE_COST = 8
_MAX_COUNTED_BUCKETS = 2**18
_MIN_COUNTED_SIZE = 4
_MAX_COUNTED_RADIUS = 2
_SLICE_ROWS = 1024


class BitPartition(NamedTuple):
    """A set of bit positions, with its hot buckets, their sizes and the mean bucket size."""

    bits: tuple[int, ...]
    crowded: np.ndarray
    sizes: np.ndarray
    mean_size: float

    def cost(self, fingerprints: np.ndarray, threshold: int) -> np.ndarray:
        """Estimate the cost of probing all buckets within ``threshold`` bits of each fingerprint."""
        n_probes = _hamming_ball_size(len(self.bits), threshold)
        cost = np.full(len(fingerprints), n_probes * (_PROBE_COST + self.mean_size))
        if n_probes and len(self.crowded):
            keys = _enumerate_neighbour_buckets(
                fingerprints, self.bits, min(threshold, _MAX_COUNTED_RADIUS)
            )
            idx = np.searchsorted(self.crowded, keys) % len(self.crowded)
            cost += (self.sizes[idx] * (self.crowded[idx] == keys)).sum(axis=1)
        return cost


def find_near_pairs(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return distinct (``node``, ``other``) pairs within ``max_distance`` bits, ``other < node``.

    ``node`` and ``fingerprint`` must each be unique in ``nodes``, which is scanned several times. A
    fingerprint whose buckets are all hot looks up each of its possible neighbours directly instead,
    so the cost of a cluster of near-duplicates is linear in its size rather than quadratic.
    """
    n_nodes = nodes.count()
    # Use partitions of about log2(n_nodes) bits, wide enough to distinguish the fingerprints.
    n_parts = min(max(2, N_BITS // max(1, n_nodes.bit_length())), max_distance + 1)
    layout = [
        *partition_bits(_compute_bit_correlations(nodes, n_nodes), n_parts),
        tuple(range(N_BITS)),
    ]
    buckets = F.array(
        *(F.col("fingerprint").bitwiseAND(F.lit(_bit_mask(bits))) for bits in layout)
    )
    index = nodes.select("node", "fingerprint", F.posexplode(buckets))
    index = index.toDF("other", "other_fingerprint", "part", "bucket")
    parts = _compute_partition_stats(index, layout[:-1], n_nodes)

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                yield from _generate_probes(
                    batch[start : start + _SLICE_ROWS], parts, max_distance
                )

    schema = "node bigint, fingerprint bigint, part int, bucket bigint"
    probes = nodes.select("node", "fingerprint").mapInArrow(emit_probes, schema)
    candidates = salted_join(index, probes, "inner", ["part", "bucket"])
    is_near_pair = (
        f"other < node AND bit_count(fingerprint ^ other_fingerprint) <= {max_distance}"
    )
    return candidates.filter(is_near_pair).select("node", "other").distinct()


def partition_bits(correlations: np.ndarray, n_parts: int) -> list[tuple[int, ...]]:
    """Split the bits into near-equal partitions, greedily grouping the most correlated bits.

    This concentrates the skew in a few partitions, which threshold allocation can then avoid.
    """
    abs_correlations = np.abs(correlations) * (1 - np.eye(len(correlations)))
    unassigned = list(range(len(correlations)))
    parts = []
    for remaining in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining):
            scores = abs_correlations[np.ix_(unassigned, part or unassigned)].sum(
                axis=1
            )
            part.append(unassigned.pop(int(scores.argmax())))
        parts.append(tuple(sorted(part)))
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by partition and row.

    Uses dynamic programming over ``costs[part, threshold + 1, row]``, where thresholds range from
    -1 to the maximum distance.
    """
    n_parts, n_steps, n_rows = costs.shape
    min_costs = np.full((n_steps, n_rows), np.inf)
    min_costs[0] = 0
    backpointers = []
    for part_costs in costs:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_steps)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    thresholds = np.empty((n_parts, n_rows), int)
    remaining = np.full(n_rows, n_steps - 1)
    for part in reversed(range(n_parts)):
        steps = backpointers[part][remaining, np.arange(n_rows)]
        thresholds[part], remaining = steps - 1, remaining - steps
    return thresholds


def _generate_probes(
    nodes: pa.RecordBatch, parts: list[BitPartition], distance: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = nodes["fingerprint"].to_numpy()
    costs = [
        [part.cost(fingerprints, t) for t in range(-1, distance + 1)] for part in parts
    ]
    # The full fingerprint is an extra partition that gets either the whole distance budget or none.
    full_width_costs = [
        0,
        *[np.inf] * distance,
        _PROBE_COST * _hamming_ball_size(N_BITS, distance),
    ]
    costs.append([np.full(len(nodes), float(cost)) for cost in full_width_costs])
    layout = [*(part.bits for part in parts), tuple(range(N_BITS))]
    for part_id, (bits, thresholds) in enumerate(
        zip(layout, allocate_thresholds(np.array(costs)))
    ):
        for threshold in np.unique(thresholds[thresholds >= 0]):
            rows = np.flatnonzero(thresholds == threshold)
            keys = _enumerate_neighbour_buckets(fingerprints[rows], bits, threshold)
            yield (
                nodes.take(np.repeat(rows, keys.shape[1]))
                .append_column("part", pa.array(np.full(keys.size, part_id, np.int32)))
                .append_column("bucket", pa.array(keys.ravel()))
            )


def _compute_bit_correlations(nodes: DataFrame, n_nodes: int) -> np.ndarray:
    """Compute the correlation matrix of the bit positions across all fingerprints."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((N_BITS, N_BITS))
        for batch in batches:
            bits = (
                batch["fingerprint"].to_numpy()[:, None] >> np.arange(N_BITS) & 1
            ).astype(float)
            cooccurrences += bits.T @ bits
        yield pa.record_batch({"bit": np.arange(N_BITS), "both": list(cooccurrences)})

    partial_counts = nodes.select("fingerprint").mapInArrow(
        count_cooccurrences, "bit bigint, both array<double>"
    )
    sums = F.expr(f"array({', '.join(f'sum(both[{bit}])' for bit in range(N_BITS))})")
    joint_probs = np.zeros((N_BITS, N_BITS))
    for bit, counts in partial_counts.groupBy("bit").agg(sums).collect():
        joint_probs[bit] = np.array(counts) / max(n_nodes, 1)
    marginals = np.diag(joint_probs)
    stddev = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    return (joint_probs - np.outer(marginals, marginals)) / np.outer(stddev, stddev)


def _compute_partition_stats(
    index: DataFrame, layout: list[tuple[int, ...]], n_nodes: int
) -> list[BitPartition]:
    """Collect hot bucket sizes, with a cutoff that keeps at most ``_MAX_COUNTED_BUCKETS`` per part."""
    min_size = max(_MIN_COUNTED_SIZE, math.ceil(n_nodes / _MAX_COUNTED_BUCKETS))
    counts = index.filter(F.col("part") < len(layout)).groupBy("part", "bucket").count()
    hot_buckets = counts.filter(F.col("count") >= min_size).toArrow().sort_by("bucket")
    part_ids, buckets, sizes = (column.to_numpy() for column in hot_buckets.columns)
    return [
        BitPartition(
            bits,
            buckets[part_ids == part_id],
            sizes[part_ids == part_id],
            n_nodes / 2 ** len(bits),
        )
        for part_id, bits in enumerate(layout)
    ]


def _bit_mask(bits: tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == N_BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, r) for r in range(radius + 1))


def _enumerate_neighbour_buckets(
    fingerprints: np.ndarray, bits: tuple[int, ...], radius: int
) -> np.ndarray:
    """Return one row per fingerprint with all bucket keys on ``bits`` within ``radius`` flips."""
    flip_masks = [
        _bit_mask(flipped)
        for r in range(radius + 1)
        for flipped in combinations(bits, r)
    ]
    return (fingerprints & _bit_mask(bits))[:, None] ^ np.array(flip_masks, np.int64)
