from __future__ import annotations

from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.llm import bpe, queries
from tests.builders import collect_sorted
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_stored_rows,
    table,
)

RANK_FILES = (queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken")
FRAGMENTS = ("aa", "the", "ing", "  ", "'s", "00", *"a \n'l0=.é語")
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(
    st.characters(exclude_categories=("Cs", "Cn"))
)


@cache
def coders(name: str = queries.BYTE_RANKS):
    vocabulary = bpe.load_vocabulary(queries.resolve_tokenizer_path(name))
    tiktoken_encoding = tiktoken.Encoding(
        name,
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return vocabulary, bpe.BpeCodec(vocabulary), tiktoken_encoding.encode_ordinary


@pytest.mark.parametrize("name", RANK_FILES)
@settings(deadline=None, max_examples=300)
@given(text=TEXTS)
def test_encode_matches_tiktoken_and_round_trips(name, text):
    _, codec, reference_encode = coders(name)
    ids = codec.encode(pa.array([text.encode()]))
    assert ids.to_pylist() == [reference_encode(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


def test_prefix_table_matches_tiktoken_after_each_update():
    vocabulary, _, reference_encode = coders()
    prefix_table = bpe.PrefixTable(vocabulary)
    word = "aaaaaaainternationalisationaaaaa"
    for length, letter in enumerate(word, 1):
        prefix_table.append(letter.encode())
        assert prefix_table.ids() == reference_encode(word[:length])
    for new_word in ("aaaaaaainterest", "aaa", "", "zebra"):
        prefix_table.change_to(new_word.encode())
        assert prefix_table.ids() == reference_encode(new_word)


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencode(prefix, old, suffix, new):
    _, codec, reference_encode = coders()
    ids = pa.array(reference_encode(prefix + old + suffix), pa.int32())
    edited = codec.edit(ids, len(prefix), len(prefix + old), new)
    assert edited.tolist() == reference_encode(prefix + new + suffix)


def test_build_vocabulary_rejects_invalid_ranks():
    with pytest.raises(ValueError, match="every byte"):
        bpe.build_vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="no merge"):
        bpe.build_vocabulary({bytes([n]): n for n in range(256)} | {b"abc": 256})


@pytest.mark.parametrize("rows", [[], [*make_edge_case_rows(), (1, "x" * 20_000)]])
def test_encode_documents_handles_edge_cases_and_empty_input(spark, rows):
    vocabulary, _, reference_encode = coders()
    encoded_df = bpe.encode_documents(documents(spark, rows), vocabulary)
    actual_df = encoded_df.select(
        "doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("bytes")
    )
    assert collect_sorted(actual_df) == sort_rows(
        (n, reference_encode(t or ""), (t or "").encode()) for n, t in rows
    )


def test_edit_with_null_arguments_appends_inserts_and_deletes(spark):
    vocabulary, _, reference_encode = coders()
    cases = {
        ("we work", None, None, "ed"): "we worked",
        ("a cat sat", 2, None, "bob"): "a bobcat sat",
        ("a cat sat", 1, 6, None): "asat",
        ("a cat", -5, 99, "dog"): "dog",
        (None, 3, 4, "new"): "new",
    }
    edits_df = table(spark, "text string, start int, end int, new string", cases)
    ids = bpe.edit(
        bpe.encode("text", vocabulary), *map(F.col, edits_df.columns[1:]), vocabulary
    )
    assert [row[0] for row in edits_df.select(ids).collect()] == list(
        map(reference_encode, cases.values())
    )


def test_sample_corpus_matches_tiktoken(spark, sample_dir):
    def compute_count_and_hashes(text: str) -> tuple:
        ids = coders()[2](text)
        joined_ids = " ".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = sort_rows(
        (doc_id, *compute_count_and_hashes(text)) for doc_id, text in rows
    )
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == expected
