"""Find the chunks of a corpus that may contain a fixed-length window shared by two documents.

Identical windows have the same minimizer (the minimum hash of their k-mers). A window whose
minimizer appears in no other document is therefore unique, and its suffix need not be sorted.
Adjacent windows usually share a minimizer, so this costs about one key per ten bytes. This is only
a prefilter: it has no false negatives, and hash collisions just retain extra text.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import binary_array, lengths_to_offsets, expand_ranges
from meterflow.llm.blocks import (
    MAX_CHUNK_BYTES,
    Block,
    StagedDataFrame,
    pack_blocks,
    spans_multiple_documents,
    may_be_shared,
    find_run_starts,
)
from meterflow.llm.columns import index_range, text_hash, utf8_bytes
from meterflow.llm.key_sort import KeyRequest, sort_keys
from meterflow.llm.packing import sliding_uint64_words

_KMER_WINDOW_RATIO = 0.64
_KEY_BITS = 48
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TILE_SIZE = 2**14

# Content-defined chunking: one in this many minimizers starts a new chunk, so every copy of a text
# is split at the same positions.
_CUT_RATE = 64


class _MinimizerRuns(NamedTuple):
    """Runs of consecutive windows in a block that share a minimizer, reduced to ``key``."""

    start: np.ndarray
    stop: np.ndarray
    key: np.ndarray


def find_candidate_chunks(
    docs: DataFrame, window: int, block_bytes: int
) -> StagedDataFrame:
    """Return text chunks that together cover every window shared by two documents.

    The columns are ``doc_id``, ``text_hash``, ``start``, ``data`` and ``family``, a
    locality-sensitive hash that is likely to be equal for similar chunks.
    """
    corpus = StagedDataFrame(
        pack_blocks(_split_into_chunks(docs, window, block_bytes), block_bytes)
    )
    n_bytes = corpus.rows.selectExpr(
        "sum(aggregate(lengths, 0L, (a, b) -> a + b))"
    ).first()[0]
    keys_per_byte = 2 / (window - _kmer_bytes(window) + 2)
    n_ranges = 1 + int((n_bytes or 0) * keys_per_byte / block_bytes)

    def build_request(row: pa.RecordBatch) -> KeyRequest:
        block = Block.read(row)
        runs = _find_minimizer_runs(block, window)
        order = np.argsort(runs.key)
        starts = find_run_starts(runs.key[order])
        keys = runs.key[order[starts]]
        is_multi_doc = spans_multiple_documents(
            block.locate(runs.start)["doc_id"][order], starts
        )
        range_bounds = np.arange(1, n_ranges) * (2**_KEY_BITS // n_ranges)
        return KeyRequest.cut([keys, is_multi_doc], np.searchsorted(keys, range_bounds))

    def flag_shared_keys(keys: np.ndarray, is_multi_doc: np.ndarray) -> np.ndarray:
        return may_be_shared(np.unique(keys, return_inverse=True)[1], is_multi_doc)

    def extract_chunks(row: pa.Table, shared_flags: np.ndarray) -> pa.RecordBatch:
        block = Block.read(row)
        runs = _find_minimizer_runs(block, window)
        is_candidate = shared_flags[np.unique(runs.key, return_inverse=True)[1]] > 0
        start, stop, key = (column[is_candidate] for column in runs)
        first_runs = np.flatnonzero(
            (start != np.roll(stop, 1)) | (key % _CUT_RATE == 0)
        )
        lengths = np.maximum.reduceat(stop, first_runs) - start[first_runs] + window - 1
        data = np.frombuffer(block.content, np.uint8)[
            expand_ranges(start[first_runs], lengths)
        ]
        chunk_columns = {
            "data": binary_array(data, lengths_to_offsets(lengths)),
            "family": np.minimum.reduceat(key, first_runs),
        }
        return pa.record_batch(block.locate(start[first_runs]) | chunk_columns)

    schema = "doc_id bigint, text_hash bigint, start bigint, data binary, family bigint"
    return sort_keys(
        corpus, n_ranges, build_request, flag_shared_keys, extract_chunks, schema
    )


def _split_into_chunks(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Split each text into overlapping chunks so that every window falls in exactly one chunk."""
    step = min(block_bytes, MAX_CHUNK_BYTES - window)
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text_hash().alias("text_hash"),
        utf8_bytes().alias("data"),
    )
    starts = index_range(F.length("data") - window + 1, step)

    def build_chunk(start: Column) -> Column:
        data = F.substring("data", start + 1, F.lit(step + window - 1))
        return F.struct(start.cast("bigint").alias("start"), data.alias("data"))

    chunks = F.inline(F.transform(starts, build_chunk))
    return texts.filter("doc_id IS NOT NULL").select("doc_id", "text_hash", chunks)


def _kmer_bytes(window: int) -> int:
    return math.ceil(window * _KMER_WINDOW_RATIO)


def _find_minimizer_runs(block: Block, window: int) -> _MinimizerRuns:
    words = sliding_uint64_words(block.content)
    # Process in tiles so that the repeated passes over the data stay in the CPU cache.
    tiles = (
        words[i : i + _TILE_SIZE + window - 1]
        for i in range(0, len(words) - window + 1, _TILE_SIZE)
    )
    minimizers = np.concatenate([_compute_minimizers(tile, window) for tile in tiles])

    offsets = block.offsets()[:-1]
    limits = offsets + block.lengths - window + 1
    is_boundary = np.append(True, minimizers[1:] != minimizers[:-1])
    is_boundary[offsets] = is_boundary[limits] = True
    bounds = np.flatnonzero(is_boundary)
    start, stop = bounds[:-1], bounds[1:]
    in_bounds = start < limits[np.searchsorted(offsets, start, "right") - 1]
    hashes = minimizers[start[in_bounds]]
    keys = (hashes ^ hashes >> 32).view(np.int64) & (2**_KEY_BITS - 1)
    return _MinimizerRuns(start[in_bounds], stop[in_bounds], keys)


def _compute_minimizers(words: np.ndarray, window: int) -> np.ndarray:
    """Return the minimizer of each complete window, given the 64-bit word at each byte offset."""
    k = _kmer_bytes(window)
    length = min(8, k)
    hashes = words << 64 - 8 * length
    while length < k:
        step = min(length, k - length)
        extended = hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 2**64))
        hashes = np.add(extended, hashes[step:], out=extended)
        length = length + step
    hashes *= np.uint64(_HASH_MULTIPLIER)
    while length < window:
        step = min(length - k + 1, window - length)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        length = length + step
    return hashes[: len(words) - window + 1]
