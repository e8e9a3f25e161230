"""Byte-level BPE using dynamic programming over prefixes, producing the same ids as tiktoken.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding
of its own bytes. Every prefix of a text therefore has exactly one valid last token, which can be
derived from the last tokens of shorter prefixes. Storing these in a table gives linear-time
encoding and exact appends, and an edit does not invalidate the entries before it.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import (
    binary_array,
    flat_bytes,
    get_lengths,
    list_array,
    map_slices,
    lengths_to_offsets,
)
from meterflow.llm.columns import null_to_empty, utf8_bytes

# Pre-tokenization pattern of the public byte-level vocabularies. Pieces are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# There is always a piece boundary between these two characters, regardless of context.
_SAFE_SPLIT_PATTERN = r"\S "

_SLICE_BYTES = 2**22
_PIECE_CACHE_SIZE = 400_000
_PAIR_CACHE_SIZE = 2**17


class Vocabulary(NamedTuple):
    """Mappings from bytes to token id, id to bytes, and multi-byte token to its merge pair."""

    ranks: dict[bytes, int]
    tokens: dict[int, bytes]
    halves: dict[int, tuple[int, int]]

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether two adjacent tokens stay separate under merges below ``rank_limit``.

        Undoes each token's merges in reverse order to check whether a merge across the token
        boundary would have been applied first.
        """
        ranks, tokens, merges = self
        while ranks.get(tokens[left] + tokens[right], math.inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Build a vocabulary by recovering the merges from a rank table produced by BPE training."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every byte")
    vocabulary = Vocabulary(ranks, {rank: token for token, rank in ranks.items()}, {})
    for rank, token in sorted(vocabulary.tokens.items()):
        if len(token) > 1:
            vocabulary.halves[rank] = _find_last_merge(vocabulary, token, rank)
    return vocabulary


def _find_last_merge(
    vocabulary: Vocabulary, token: bytes, rank: int
) -> tuple[int, int]:
    ranks = vocabulary.ranks
    for split_idx in range(1, len(token)):
        left, right = token[:split_idx], token[split_idx:]
        parts_exist = all(
            len(part) == 1 or ranks.get(part, rank) < rank for part in (left, right)
        )
        if parts_exist and vocabulary.stay_apart(ranks[left], ranks[right], rank):
            return ranks[left], ranks[right]
    raise ValueError(f"token {rank} is no merge of earlier tokens")


def load_vocabulary(path: str) -> Vocabulary:
    """Load a driver-local ``.tiktoken`` file with one base64 token and its rank per line."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return build_vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


class PrefixTable:
    """A byte string and the last token in the encoding of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(vocabulary.stay_apart)
        self._data = b""
        self._last: list[int] = []

    def append(self, suffix: bytes) -> None:
        """Append bytes without recomputing existing entries."""
        ranks = self._vocabulary.ranks
        last_tokens = self._last
        stay_apart = self._stay_apart
        self._data = data = self._data + suffix
        for end in range(len(last_tokens) + 1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = ranks.get(data[start:end])
                if token is not None and (
                    not start or stay_apart(last_tokens[start - 1], token)
                ):
                    last_tokens.append(token)
                    break

    def change_to(self, data: bytes) -> None:
        """Replace the contents with ``data``, reusing the entries for the common prefix."""
        prefix_len = 0
        for old, new in zip(self._data, data):
            if old != new:
                break
            prefix_len += 1
        self._data = data[:prefix_len]
        del self._last[prefix_len:]
        self.append(data[prefix_len:])

    def ids(self) -> list[int]:
        """Return the token ids of the current bytes by backtracking through the table."""
        tokens = self._vocabulary.tokens
        reversed_ids = []
        end = len(self._last)
        while end:
            reversed_ids.append(self._last[end - 1])
            end -= len(tokens[reversed_ids[-1]])
        return reversed_ids[::-1]


class BpeCodec:
    """Per-task BPE encoder, decoder and editor with a bounded cache of encoded pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        tokens = vocabulary.tokens
        self._tokens = pa.array(
            [tokens.get(i) for i in range(max(tokens) + 1)], pa.binary()
        )
        self._table = PrefixTable(vocabulary)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each UTF-8 text.

        A space next to a visible character always starts a piece, regardless of context. Texts are
        split at those spaces so that each distinct segment is encoded only once.
        """
        data = flat_bytes(texts)
        offsets = lengths_to_offsets(get_lengths(texts))
        is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
        is_boundary = np.append(
            (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = binary_array(data, bounds).dictionary_encode()
        ids = self._encode_each(segments.dictionary).take(segments.indices)
        return list_array(
            ids.flatten(),
            lengths_to_offsets(get_lengths(ids))[bounds.searchsorted(offsets)],
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_numpy(zero_copy_only=False)
        pieces_by_text = [
            tuple(self._split(data.decode(errors="replace"))) for data in raw_texts
        ]
        if len(self._known) > _PIECE_CACHE_SIZE:
            self._known.clear()
        # Sort so that consecutive pieces share prefixes and reuse table entries.
        for piece in sorted(
            set(chain.from_iterable(pieces_by_text)).difference(self._known)
        ):
            self._table.change_to(piece.encode())
            self._known[piece] = array("i", self._table.ids()).tobytes()
        encoded = [
            b"".join(map(self._known.__getitem__, pieces)) for pieces in pieces_by_text
        ]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return list_array(
            ids, lengths_to_offsets([len(buf) // ids.itemsize for buf in encoded])
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        token_bytes = list_array(
            self._tokens.take(ids.flatten()), lengths_to_offsets(get_lengths(ids))
        )
        return pc.binary_join(token_bytes, b"")

    def edit(
        self, ids: pa.Array, start: int | None, end: int | None, new_text: str
    ) -> np.ndarray:
        """Return the ids after an edit, re-encoding only between the nearest safe split points."""
        token_bytes = self._tokens.take(ids)
        text = b"".join(token_bytes.to_pylist()).decode()
        start = len(text) if start is None else min(max(start, 0), len(text))
        end = start if end is None else max(start, end)
        prev_split = regex.search(
            _SAFE_SPLIT_PATTERN, text, regex.REVERSE, endpos=start
        )
        next_split = regex.search(_SAFE_SPLIT_PATTERN, text, pos=min(end, len(text)))
        low = prev_split.start() + 1 if prev_split else 0
        high = next_split.start() + 1 if next_split else len(text)
        reencoded = self.encode(
            pa.array([(text[low:start] + new_text + text[end:high]).encode()])
        )
        byte_offsets = [len(text[:pos].encode()) for pos in (low, high)]
        head_end, tail_start = np.searchsorted(
            lengths_to_offsets(get_lengths(token_bytes)), byte_offsets
        )
        return np.concatenate([ids[:head_end], reencoded.flatten(), ids[tail_start:]])


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text to token ids without special tokens. Null or empty text gives an empty array."""
    return map_slices(
        utf8_bytes(text),
        "array<int>",
        lambda: BpeCodec(vocabulary).encode,
        _SLICE_BYTES,
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Null gives empty bytes, and an unknown id raises an error."""
    return map_slices(ids, "binary", lambda: BpeCodec(vocabulary).decode)


def edit(
    ids: Column, start: Column, end: Column, new_text: Column, vocabulary: Vocabulary
) -> Column:
    """Return the token ids after replacing code points ``[start, end)`` with ``new_text``.

    A null ``start`` appends, a null ``end`` inserts and a null ``new_text`` deletes. Out-of-range
    positions are clamped to the text, and null ids are treated as an empty text.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = BpeCodec(vocabulary)
        for batch in batches:
            encoded, *edit_columns = batch.flatten()
            rows = zip(
                (row_ids.values for row_ids in encoded),
                *(col.to_pylist() for col in edit_columns),
            )
            yield pa.array([codec.edit(*row) for row in rows], pa.list_(pa.int32()))

    non_null_ids = F.coalesce(ids, F.array().cast("array<int>"))
    fields = {
        "ids": non_null_ids,
        "start": start,
        "end": end,
        "new": null_to_empty(new_text),
    }
    return F.arrow_udf(apply, "array<int>")(
        F.struct(*(c.alias(n) for n, c in fields.items()))
    )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` for every row, without a shuffle."""
    encoded = docs.select("doc_id", encode("text", vocabulary).alias("ids"))
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


def encode_and_verify(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Like ``encode_documents``, plus ``round_trip``: whether the ids decode to the input bytes.

    Both steps run in one Python worker, using less memory than chaining ``encode`` and ``decode``.
    """

    def round_trip(codec: BpeCodec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        fields = {"ids": ids, "round_trip": pc.equal(codec.decode(ids), texts)}
        return pa.record_batch(fields).to_struct_array()

    schema = "ids array<int>, round_trip boolean"
    encoded = map_slices(
        utf8_bytes(),
        schema,
        lambda: partial(round_trip, BpeCodec(vocabulary)),
        _SLICE_BYTES,
    )
    return docs.select("doc_id", encoded.alias("coded")).selectExpr(
        "doc_id", "coded.ids", "bigint(size(coded.ids)) AS n_tokens", "coded.round_trip"
    )
