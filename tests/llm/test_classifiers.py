"""All low-quality and toxic text in these corpora is synthetic test data."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.examples import sample_labelled_examples
from meterflow.llm.quality import fit_quality, filter_by_quality, score_quality
from meterflow.llm.toxicity import (
    ExtremeValueDistribution,
    Lexicon,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from tests.builders import collect_sorted
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_low_quality_text(seed: int) -> str:
    words = prose(seed, 60).split()
    variants = (
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(sorted(words[:3] * 20)),
    )
    return variants[seed % 3]


def make_toxic_text(seed: int, count: int) -> str:
    return " ka ".join("grob" + SYLLABLES[(seed + n) % 9] for n in range(count))


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (n, make_low_quality_text(n) if n % 4 == 0 else prose(n, 20 + n))
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)]
    labels += [(1001, 1), (1002, None), (None, 0), (7777, 0)]
    return fit_quality(
        documents(spark, rows + make_edge_case_rows()),
        table(spark, LABELS_SCHEMA, labels),
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [
        (n, f"{prose(n, 80)} {make_toxic_text(n, 3 * (n % 5 == 0))}")
        for n in range(200)
    ]
    # Near-duplicates of a toxic document must not cause its benign words to be learned as toxic.
    rows += [(n, f"zebra {prose(0, 300)} grobka {n}") for n in range(200, 600, 5)]
    labels = [
        *((n, None, int(n % 5 == 0)) for n, _ in rows),
        (1000, 1, 0),
        (2000, 1, 0),
        (1001, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + make_edge_case_rows()),
        table(spark, LABELS_SCHEMA, labels),
    )


def test_sampling_respects_limit_and_averages_duplicate_labels(spark):
    docs = documents(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = table(
        spark, LABELS_SCHEMA, [(1, 0), (1, 1), (2, 1), (3, None), (4, 1), (None, 1)]
    )
    examples = sample_labelled_examples(docs, labels, "quality", 10)
    assert collect_sorted(examples, "doc_id", "text", "label") == [
        (1, "a", 0.5),
        (2, "", 1),
    ]
    assert sample_labelled_examples(docs, labels, "quality", 1).count() == 1


def test_quality_scores_match_reference_weighted_knn(spark, quality_model):
    def knn_score(text: str | None) -> float:
        (vector,) = quality_model.embed(pa.array([(text or "").encode()]))
        cosines = quality_model.vectors @ vector
        weights = (
            np.where(cosines >= max(sorted(cosines)[-15] - 1e-9, 1e-9), cosines, 0)
            ** 16
        )
        return np.average(
            quality_model.labels, weights=weights if weights.any() else None
        )

    rows = make_edge_case_rows() + [
        (n, f"{make_low_quality_text(n)[: 3 * n]} {prose(n, 30)}") for n in range(300)
    ]
    actual = collect_sorted(score_quality(documents(spark, rows), quality_model))
    expected = sort_rows((doc_id, knn_score(text)) for doc_id, text in rows)
    assert actual == [
        (doc_id, pytest.approx(score, abs=1e-6)) for doc_id, score in expected
    ]


def test_filter_drops_unseen_low_quality_text_and_keeps_prose(spark, quality_model):
    docs = documents(
        spark,
        [
            (n, make_low_quality_text(n) if n % 2 else prose(n, n - 495))
            for n in range(500, 560)
        ],
    )
    filtered_df = filter_by_quality(docs, quality_model)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df, "doc_id") == [(n,) for n in range(500, 560, 2)]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-6, 6), max_size=25))
def test_maximal_segments_match_recursive_reference(scores):
    prefix_sums = [0, *accumulate(scores)]

    def reference_segments(low: int, high: int) -> list[tuple]:
        spans = [(a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        a, b = max(
            spans,
            key=lambda s: (prefix_sums[s[1]] - prefix_sums[s[0]], s[0] - s[1]),
            default=(0, 0),
        )
        score = prefix_sums[b] - prefix_sums[a]
        return (
            [*reference_segments(low, a), (a, b, score), *reference_segments(b, high)]
            if score > 0
            else []
        )

    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert find_maximal_segments(positive_steps) == reference_segments(0, len(scores))


def test_surprise_increases_with_passage_count_and_decreases_with_length():
    distribution = ExtremeValueDistribution(rate=0.001, decay=1)
    assert distribution.e_value(np.log(10), 1000) == pytest.approx(0.1)
    assert (
        distribution.surprise([8, 8], 100)
        > distribution.surprise([8], 100)
        > distribution.surprise([8], 10_000)
    )
    assert distribution.surprise([], 0) == 0


def test_locates_each_toxic_passage_in_long_text(spark, toxicity_model):
    filler = prose(900, 5000)
    text = f"{filler} grobvo ka grobpel ka grobdra {filler} {make_toxic_text(0, 4)}"
    rows = [(1, text), (2, filler), (3, f"zebra {prose(0, 300)}")]
    toxic_row, *clean_rows = collect_sorted(
        score_toxicity(documents(spark, rows), toxicity_model)
    )
    assert toxic_row[1] > 0.9
    assert [(p.start, p.end) for p in toxic_row[2]] == [(5000, 5005), (10_005, 10_012)]
    assert all(score < 0.1 and not passages for _, score, passages in clean_rows)


def test_segment_score_increases_with_each_repeated_toxic_term():
    lexicon = Lexicon(pa.array(["grob"]), np.array([3.0]))
    texts = pa.array([["grobka", "ka"] * count for count in range(1, 100)])
    segments = [segment for (segment,) in lexicon.segments(texts)]
    assert [(segment.start, segment.end) for segment in segments] == [
        (0, end) for end in range(1, 198, 2)
    ]
    assert all(np.diff([segment.score for segment in segments]) > 0)


def test_long_text_repeating_one_toxic_term_is_toxic(spark, toxicity_model):
    text = " ".join(f"grobka {prose(700 + n, 7)}" for n in range(600))
    ((_, score, passages),) = collect_sorted(
        score_toxicity(documents(spark, [(1, text)]), toxicity_model)
    )
    assert score > 0.9
    assert [(p.start, p.end) for p in passages] == [(0, 599 * 8 + 1)]


def test_edge_case_rows_are_not_toxic(spark, toxicity_model):
    actual = collect_sorted(
        score_toxicity(documents(spark, make_edge_case_rows()), toxicity_model)
    )
    assert [row[0] for row in actual] == [
        row[0] for row in sort_rows(make_edge_case_rows())
    ]
    assert all(0 <= score < 0.1 for _, score, _ in actual)


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_models_fitted_without_labels_pass_all_documents(spark, rows):
    docs = documents(spark, rows)
    labels = table(spark, LABELS_SCHEMA, [])
    assert collect_sorted(score_quality(docs, fit_quality(docs, labels))) == [
        (n, 0.5) for n, _ in rows
    ]
    scores = collect_sorted(score_toxicity(docs, fit_toxicity(docs, labels)), "score")
    assert [score < 0.1 for (score,) in scores] == [True] * len(rows)


@pytest.mark.parametrize(
    ("query", "label", "modulus", "remainder"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_root, tmp_path, query, label, modulus, remainder
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % modulus == remainder

    true_labels = dict(read_stored_rows(data_root / "sf0.1", "labels", "doc_id", label))
    corrupted_labels = [
        (n, *[1 - value if is_held_out(n) else value] * 2)
        for n, value in true_labels.items()
    ]
    table(spark, LABELS_SCHEMA, corrupted_labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    rows = collect_sorted(
        query(spark, tmp_path), "doc_id", "held_out", "score", "predicted"
    )
    assert all(
        held_out == is_held_out(n) and predicted == (score >= 0.3)
        for n, held_out, score, predicted in rows
    )
    for value in (0, 1):
        correct = [
            predicted == value
            for n, held_out, _, predicted in rows
            if held_out and true_labels.get(n) == value
        ]
        assert np.mean(correct) > 0.93
