from __future__ import annotations

import re
from hashlib import sha256
from itertools import compress
from random import Random

import pytest

from meterflow.llm import key_sort, queries
from meterflow.llm.suffix_dedup import remove_repeated_spans
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for pos in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[pos : pos + length], doc_id)
    results = []
    for doc_id, data in texts:
        keep_mask = bytearray(b"\1" * len(data))
        for pos in range(len(data) - length + 1) if doc_id is not None else ():
            if first_doc_ids[data[pos : pos + length]] < doc_id:
                keep_mask[pos : pos + length] = bytes(length)
        spans = [run.span() for run in re.finditer(b"\0+", keep_mask)]
        results.append((doc_id, len(data), spans, bytes(compress(data, keep_mask))))
    return sort_rows(results)


def test_handles_edge_cases_and_repeats_near_length_threshold_across_blocks(spark):
    shared_text = prose(10, 400).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(long_words=12_000),
        (5, shared_text),
        *(
            (size, f"<{shared_text[9 * size : 10 * size]}>")
            for size in (49, 50, 51, 99, 100)
        ),
        (6, f"{shared_text[:50]}{shared_text[200:250]}|{shared_text[300:350]}"),
        *((doc_id, shared_text[:300]) for doc_id in range(200, 260)),
        (3000, "a" * 60),
        (3001, prose(3, 40) + prose(5, 40) + prose(2, 700)),
        (3002, "x" + "é" * 30),
        (3003, "è" + "é" * 30 + "è"),
    ]
    actual = collect_sorted(
        remove_repeated_spans(documents(spark, rows), block_bytes=2**11)
    )
    assert actual == brute_force_dedup(rows, 50)
    removed_spans = {doc_id: spans for doc_id, _, spans, _ in actual}
    assert [removed_spans[n] for n in (5, 49, 50, 6)] == [
        [],
        [],
        [(1, 51)],
        [(0, 100), (101, 151)],
    ]


@pytest.mark.parametrize(("length", "fan_out"), [(3, 1024), (12, 2), (15, 4)])
def test_small_alphabet_texts_match_brute_force_across_fan_outs(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(key_sort, "FAN_OUT", fan_out)
    rng = Random(length)
    alphabet = "ab" if length > 3 else "abcdefghijk\0"
    rows = [(n, "".join(rng.choices(alphabet, k=rng.randrange(70)))) for n in range(60)]
    deduplicated_df = remove_repeated_spans(
        documents(spark, rows), length, block_bytes=128
    )
    assert collect_sorted(deduplicated_df) == brute_force_dedup(rows, length)


@pytest.mark.parametrize("rows", [[], [(1, prose(1, 30)), (2, None)]])
def test_handles_input_without_repeated_spans(spark, rows):
    assert collect_sorted(
        remove_repeated_spans(documents(spark, rows), 20)
    ) == brute_force_dedup(rows, 20)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_dedup(
            read_stored_rows(sample_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert collect_sorted(queries.repeated_text(spark, sample_dir)) == expected
