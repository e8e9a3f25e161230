from __future__ import annotations

import re
from itertools import product
from random import Random

import numpy as np
import pytest
import xxhash

from meterflow.llm import pigeonhole, queries
from meterflow.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    def compute_simhash(text: str) -> int:
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
        )
        shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
        hashes = [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ]
        return sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )

    hashed_rows = [(doc_id, compute_simhash(text or "")) for doc_id, text in rows]
    rows_with_id = sorted(row for row in hashed_rows if row[0] is not None)
    cluster_ids = {}
    for doc_id, start in rows_with_id:
        queue = [start]
        for fingerprint in queue:
            if fingerprint not in cluster_ids:
                cluster_ids[fingerprint] = doc_id
                queue += [
                    other
                    for _, other in rows_with_id
                    if (fingerprint ^ other).bit_count() <= 2
                ]
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", cluster_ids.get(fingerprint))
        for doc_id, fingerprint in hashed_rows
    )


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprints clustered around random centres, with chains of near neighbours.

    The cluster sizes are skewed: one cluster holds about a third of the fingerprints.
    """
    rng, fingerprints = Random(0), set()
    for size in (600, *[30] * 40):
        centre = rng.getrandbits(64)
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randrange(4))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    return sorted(fingerprints)


@pytest.mark.parametrize(
    ("distance", "probe_cost"), [(0, 8), (2, 8), (2, 0.05), (3, 0.5)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, distance, probe_cost
):
    monkeypatch.setattr(pigeonhole, "_PROBE_COST", probe_cost)
    fingerprints = make_clustered_fingerprints()
    nodes = table(
        spark,
        "node bigint, fingerprint bigint",
        enumerate(v - 2**63 for v in fingerprints),
    )
    expected = [
        (a, b)
        for a, left in enumerate(fingerprints)
        for b, right in enumerate(fingerprints[:a])
        if (left ^ right).bit_count() <= distance
    ]
    assert collect_sorted(pigeonhole.find_near_pairs(nodes, distance)) == expected


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).exponential(size=(4, 4, 200)).cumsum(axis=1)
    valid_allocations = [
        thresholds
        for thresholds in product(range(-1, 3), repeat=4)
        if sum(thresholds) == 2 - 4 + 1
    ]
    for row, chosen in enumerate(pigeonhole.allocate_thresholds(costs).T):
        total_costs = {
            thresholds: costs[range(4), np.add(thresholds, 1), row].sum()
            for thresholds in valid_allocations
        }
        assert tuple(chosen) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    correlations = np.array(
        [[float(a % 3 == b % 3) for a in range(9)] for b in range(9)]
    )
    assert pigeonhole.partition_bits(correlations, 3) == [
        (0, 3, 6),
        (1, 4, 7),
        (2, 5, 8),
    ]


def test_groups_edge_cases_exact_duplicates_and_near_duplicates(spark, large_fleet):
    near_duplicates = [(n, f"{prose(9, 900)} {prose(n, n % 8)}") for n in range(40)]
    rows = [
        *make_edge_case_rows(40_000),
        *near_duplicates,
        *((n, "The  SAME\ttext É") for n in range(100, 160)),
    ]
    groups = collect_sorted(group_near_duplicates(documents(spark, rows)))
    expected = brute_force_clusters(rows)
    assert (
        sort_rows(
            (n, f"{fingerprint % 2**64:016x}", root) for n, fingerprint, root in groups
        )
        == expected
    )
    assert len({fingerprint for _, fingerprint, root in expected if root == 0}) > 3


def test_deduplication_keeps_one_document_per_group(spark):
    rows = [
        (3, "a b c"),
        (1, "A b  c"),
        (1, "A b  c"),
        (4, None),
        (5, ""),
        (6, "y"),
        (6, "x"),
    ]
    docs = documents(spark, [*rows, (None, "u"), (None, "u"), (None, "v")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(None, "u"), (None, "v"), (1, "A b  c"), (4, None), (6, "x")]
    assert collect_sorted(deduplicated_df, "doc_id", "text") == expected


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        read_stored_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.simhash_groups(spark, sample_dir)) == expected
