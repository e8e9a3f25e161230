from __future__ import annotations

import pyarrow.parquet as pq
import pytest
import regex

from meterflow.llm import decontamination, queries
from meterflow.llm.decontamination import drop_leaks, find_leaks, tune_minhash
from tests.builders import collect_sorted
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def shingles(text: str | None, *lengths: int) -> set[tuple]:
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        starts = {n: range(max(len(words) - n + 1, bool(words))) for n in lengths}
        return {tuple(words[i : i + n]) for n in lengths for i in starts[n]}

    shingled_items = [
        (item_id, item_ngrams)
        for item_id, text in items
        if (item_ngrams := shingles(text, 5))
    ]
    return sort_rows(
        {
            (
                doc_id,
                item_id,
                len(item_ngrams),
                len(item_ngrams & doc_ngrams),
                len(item_ngrams & doc_ngrams) / len(item_ngrams),
            )
            for doc_id, doc_ngrams in (
                (doc_id, shingles(text, 1, 2, 3, 4, 5)) for doc_id, text in rows
            )
            for item_id, item_ngrams in shingled_items
            if len(item_ngrams & doc_ngrams) / len(item_ngrams) >= 0.8
        }
    )


@pytest.fixture(scope="module")
def corpus() -> tuple[list[tuple], list[tuple]]:
    sized_items = [
        (size, prose(100 + size, size)) for size in (5, 6, 9, 14, 24, 54, 104, 600)
    ]
    items = [
        *sized_items,
        sized_items[3],
        (None, prose(3, 12)),
        (1, None),
        (2, "?!"),
        (3, "One, two."),
    ]
    words = dict(sized_items)[104].split()
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"{prose(n, 3000)} {text.replace('k', 'K')}! {prose(0, 9)}")
            for n, text in sized_items
        ),
        (201, " ".join(words[:84])),
        (202, " ".join(words[:83])),
        (
            203,
            f" {prose(7, 200)} ".join(
                " ".join(words[i : i + 20]) for i in range(0, 100, 16)
            ),
        ),
        (204, " ".join(text for _, text in sized_items)),
        (None, prose(8, 30)),
    ]
    return rows, items


def test_leaks_of_all_sizes_match_brute_force_without_python_udfs(
    spark, corpus, monkeypatch
):
    def check_plan_and_materialize(df):
        assert not regex.search(
            "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
        )
        return original_materialize(df)

    original_materialize = decontamination.materialize
    monkeypatch.setattr(decontamination, "materialize", check_plan_and_materialize)
    rows, items = corpus
    docs = documents(spark, rows)
    leaks = find_leaks(docs, table(spark, ITEMS_SCHEMA, items))
    actual = collect_sorted(leaks.drop("text_hash"))
    assert actual == brute_force_overlaps(rows, items)
    assert [doc_id for doc_id, item_id, *_ in actual if item_id == 104] == [
        104,
        201,
        203,
        204,
    ]

    clean_df = drop_leaks(docs, leaks)
    assert clean_df.columns == docs.columns
    expected_clean = sort_rows(
        row for row in rows if not brute_force_overlaps([row], items)
    )
    assert collect_sorted(clean_df, "doc_id", "text") == expected_clean


def test_handles_skewed_item_when_benchmark_is_too_large_to_broadcast(
    spark, large_fleet
):
    items = [(n, prose(n, 30)) for n in range(10)]
    rows = [
        (n, f"{prose(50 + n, 20)} {items[0][1] if n % 3 else ''}") for n in range(90)
    ]
    leaks = find_leaks(documents(spark, rows), table(spark, ITEMS_SCHEMA, items))
    assert collect_sorted(leaks.drop("text_hash")) == brute_force_overlaps(rows, items)


@pytest.mark.parametrize("broadcast", [True, False])
def test_finds_items_shorter_than_a_shingle_in_long_texts(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("large_fleet")
    items = list(
        enumerate(["Zebra", "red fox", "one, two, three", "a b c d", prose(1, 20), "?"])
    )
    filler = prose(2, 200)
    texts = [
        f"zebra {filler}",
        f"{filler} RED fox! {filler}",
        f"{filler} one two three",
        "a b c d",
    ]
    texts += [
        f"{filler} a b c d {prose(1, 20)}",
        f"zebras fox red one two {filler} a b c",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    benchmark = table(spark, ITEMS_SCHEMA, items)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    pq.write_table(benchmark.toArrow(), tmp_path / "benchmark.parquet")
    leaks = find_leaks(docs, benchmark).drop("text_hash")
    assert collect_sorted(leaks, "doc_id", "item_id") == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
        (4, 4),
    ]
    assert_same_rows(leaks, run_sql(queries.BENCHMARK_LEAKS_SQL, str(tmp_path)))


def test_minhash_tuning_uses_more_hashes_for_small_items_and_more_hits_for_large():
    configs = [tune_minhash(size, 0.8, 1e-6) for size in (1, 4, 16, 256)]
    assert [config.n_hashes for config in configs] == [270, 75, 48, 48]
    assert configs[0].min_hits == 1 < configs[2].min_hits < configs[3].min_hits


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_input(spark, rows, items):
    assert (
        find_leaks(documents(spark, rows), table(spark, ITEMS_SCHEMA, items)).collect()
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = brute_force_overlaps(
        rows, read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    )
    leaks = queries.benchmark_leaks(spark, sample_dir)
    assert expected and collect_sorted(leaks) == expected
    assert_same_rows(leaks, run_sql(queries.BENCHMARK_LEAKS_SQL, sample_dir))
