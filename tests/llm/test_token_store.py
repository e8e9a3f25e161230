from __future__ import annotations

import struct
import zlib
from itertools import accumulate, chain

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from meterflow.llm import queries
from meterflow.llm.token_store import TokenStore, write_tokens
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)


def reference_tokenize(
    rows: list[tuple], tokenizer_path: str, eos_id: int
) -> list[tuple]:
    encode = Tokenizer.from_file(tokenizer_path).encode
    return sort_rows(
        (n, [*encode(t or "", add_special_tokens=False).ids, eos_id]) for n, t in rows
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, large_fleet, name
):
    rows = make_edge_case_rows() + [(n, prose(n, n)) for n in range(60)]
    tokenizer_path = queries.resolve_tokenizer_path(name)
    by_word = name.startswith("word")
    write_tokens(
        documents(spark, rows),
        tmp_path,
        tokenizer_path,
        2,
        by_word=by_word,
        block_ids=100,
    )
    store = TokenStore(spark, tmp_path)
    starts, doc_ids, token_ids = zip(
        *collect_sorted(store.documents(), "start", "doc_id", "ids")
    )
    expected = reference_tokenize(rows, tokenizer_path, 2)
    assert sort_rows(zip(doc_ids, token_ids)) == expected
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert [*starts, store.n_ids] == [0, *accumulate(map(len, token_ids))]


def test_small_vocabulary_uses_minimal_bit_width_and_supports_random_access(
    spark, tmp_path, large_fleet
):
    tokenizer = Tokenizer(
        models.WordLevel({word: n for n, word in enumerate("?abcd")}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(tokenizer_path := str(tmp_path / "letters.json"))
    rows = [(n, " ".join("abcdx"[n * i % 5] for i in range(n))) for n in range(40)]
    store = write_tokens(
        documents(spark, rows), tmp_path / "ids", tokenizer_path, 5, block_ids=32
    )

    assert store.bits == 3
    assert all(
        len(packed) == -(-3 * n // 8)
        for n, packed in collect_sorted(store.blocks, "n_ids", "packed")
    )
    expected = reference_tokenize(rows, tokenizer_path, 5)
    assert collect_sorted(store.documents([7, 31, 99]), "doc_id", "ids") == [
        expected[7],
        expected[31],
    ]
    all_token_ids = list(chain.from_iterable(ids for _, ids in expected))
    for start, stop in ((0, 1), (101, 555), (800, 9000), (9000, 9001)):
        chunks = collect_sorted(store.between(start, stop))
        assert [n for _, ids in chunks for n in ids] == all_token_ids[start:stop]
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, rows), tmp_path / "ids", tokenizer_path, 5)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_and_all_null_input(spark, tmp_path, rows):
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    store = write_tokens(
        documents(spark, rows), tmp_path, tokenizer_path, 2, by_word=True
    )
    assert collect_sorted(store.documents()) == [(None, 0, [2])] * len(rows)


def test_sample_corpus_matches_reference_tokenizer(spark, sample_dir):
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    encoded = reference_tokenize(
        rows, queries.resolve_tokenizer_path(queries.WORD_TOKENIZER), 2
    )
    expected = [
        (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), start in zip(
            encoded, accumulate([0, *(len(i) for _, i in encoded)])
        )
    ]
    assert collect_sorted(queries.packed_tokens(spark, sample_dir)) == expected
