from __future__ import annotations

from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from meterflow.llm.fingerprints import (
    SMER_BYTES,
    KMER_BYTES,
    anchors,
    fingerprint_documents,
    jaccard_similarity,
    shared_passages,
)
from tests.builders import collect_sorted
from tests.compare import get_physical_plan
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, prose, table

MAX_INNER_OFFSET = KMER_BYTES - SMER_BYTES


def murmur3(data: bytes) -> int:
    """Compute Spark's Murmur3 ``hash`` of bytes, which mixes each tail byte as a separate word."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    aligned_len, state = len(data) // 4 * 4, 42
    blocks = [data[i : i + 4] for i in range(0, aligned_len, 4)] + [
        bytes([b]) for b in data[aligned_len:]
    ]
    for block in blocks:
        word = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        state = (rotate_left(state ^ word, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - (state >> 31 << 32)


def reference_fingerprints(
    text: str | None, k: int = KMER_BYTES, s: int = SMER_BYTES
) -> list[tuple]:
    data = (text or "").encode()
    smer_hashes = [murmur3(data[pos : pos + s]) for pos in range(len(data) - s + 1)]
    syncmers = []
    for pos in range(len(data) - k + 1):
        window = smer_hashes[pos : pos + k - s + 1]
        if window.index(min(window)) in (0, k - s):
            syncmers.append((pos, murmur3(data[pos : pos + k])))
    return syncmers or [(0, murmur3(data))]


def brute_force_shared_passages(left: str | None, right: str | None) -> list[tuple]:
    pairs = product(reference_fingerprints(left), reference_fingerprints(right))
    runs: list[list[int]] = []
    for shift, pos in sorted(
        (b - a, a)
        for (a, left_hash), (b, right_hash) in pairs
        if left_hash == right_hash
    ):
        if runs and runs[-1][0] == shift and pos - runs[-1][2] <= KMER_BYTES:
            runs[-1][2] = pos
        else:
            runs.append([shift, pos, pos])
    return sorted(
        (first, first + shift, last - first + KMER_BYTES) for shift, first, last in runs
    )


def compare_texts(spark, left: str | None, right: str | None):
    pair_df = table(spark, "a string, b string", [(left, right)]).select(
        anchors("a"), anchors("b")
    )
    a, b = F.col("a"), F.col("b")
    return (
        pair_df.toDF("a", "b")
        .select(jaccard_similarity(a, b), shared_passages(a, b))
        .first()
    )


def test_anchors_match_closed_syncmers_without_python_udfs(spark):
    fingerprints_df = fingerprint_documents(documents(spark, make_edge_case_rows()))
    expected = sort_rows(
        (doc_id, reference_fingerprints(text)) for doc_id, text in make_edge_case_rows()
    )
    pairs_df = fingerprints_df.selectExpr(
        "doc_id", "arrays_zip(anchors.positions, anchors.hashes) AS pairs"
    )
    assert collect_sorted(pairs_df) == expected
    assert all(
        b[0] - a[0] <= MAX_INNER_OFFSET
        for _, syncmers in expected
        for a, b in pairwise(syncmers)
    )
    assert "Python" not in get_physical_plan(fingerprints_df)


@pytest.mark.parametrize(("k", "s"), [(2, 1), (7, 1), (8, 3)])
def test_small_kmer_sizes_with_hash_ties_match_reference(spark, k, s):
    texts = [prose(n, 30)[:n] for n in range(60)]
    fingerprints_df = fingerprint_documents(documents(spark, enumerate(texts)), k, s)
    expected = [
        [pos for pos, _ in reference_fingerprints(text, k, s)] for text in texts
    ]
    assert collect_sorted(fingerprints_df, "doc_id", "anchors.positions") == list(
        enumerate(expected)
    )


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    texts = [None, "", "a", "b", prose(1, 50), prose(1, 50), " " + prose(1, 50)]
    fingerprints_df = fingerprint_documents(documents(spark, enumerate(texts)))
    fingerprints = [
        fingerprint
        for _, fingerprint in collect_sorted(fingerprints_df, "doc_id", "fingerprint")
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
    ]


def test_jaccard_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (prose(seed, 400) for seed in range(3))
    assert (
        compare_texts(spark, text_a, text_a)[0]
        == compare_texts(spark, None, "")[0]
        == 1
    )
    assert 0.28 < compare_texts(spark, text_a + text_b, text_c + text_a)[0] < 0.38
    assert (
        tuple(compare_texts(spark, text_a, text_b))
        == tuple(compare_texts(spark, text_a, None))
        == (0, [])
    )


def test_locates_reordered_passages_in_both_texts(spark):
    part_a, part_b, part_c = (prose(seed, 100).encode() for seed in range(3))
    left = part_a + part_b
    right = part_b + part_c + part_a
    passages = compare_texts(spark, left.decode(), right.decode())[1]
    assert [b - a for a, b, _ in passages] == [len(part_b + part_c), -len(part_a)]
    for (left_start, right_start, length), part in zip(passages, (part_a, part_b)):
        assert (
            left[left_start : left_start + length]
            == right[right_start : right_start + length]
        )
        assert length > len(part) - 2 * MAX_INNER_OFFSET


def test_identical_texts_with_repeated_lines_share_a_full_length_passage(spark):
    text = "".join(f"{prose(seed, 30)}\n{prose(99, 12)}\n" for seed in range(6))
    (first, _), *_, (last, _) = reference_fingerprints(text)
    longest = max(
        compare_texts(spark, text, text)[1], key=lambda passage: passage.length
    )
    assert longest == (first, first, last - first + KMER_BYTES)


def test_shared_passages_of_repetitive_texts_match_brute_force(spark):
    # Synthetic texts built from a few repeated lines and character runs that differ only in length.
    rng = Random(0)
    lines = [
        *(prose(n, 2 + 3 * n) for n in range(4)),
        *("=" * n for n in (7, 9, 18, 19, 45)),
    ]
    texts = ["\n".join(rng.choices(lines, k=n)) for n in (1, 2, 5, 12, 25, 25, 40)]
    texts += [None, "a", "a" * 90, "ab " * 40, texts[-1][:400] + texts[-2]]
    rows = [(n, *pair) for n, pair in enumerate(product(texts, texts))]
    pairs_df = table(spark, "n int, a string, b string", rows)
    anchors_df = pairs_df.select("n", anchors("a").alias("a"), anchors("b").alias("b"))
    passages_df = anchors_df.select(
        "n", shared_passages(F.col("a"), F.col("b")).alias("passages")
    )
    assert collect_sorted(passages_df) == [
        (n, brute_force_shared_passages(left, right)) for n, left, right in rows
    ]


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).collect() == []
