"""Remove substrings that appear in an earlier document, using a prefix-doubling suffix sort.

A suffix's initial rank is its first seven bytes. Each pass pairs the rank at every position with
the rank at a fixed offset, sorts the pairs across the cluster and re-ranks them, doubling the prefix
length that a rank represents (Manber and Myers, 1993): 7, 14, 28 and finally 50 bytes. A suffix is
pruned as soon as no other document shares its rank. At the threshold length, suffixes of equal rank
form a suffix array interval, and all but those from the interval's earliest document are duplicates.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import binary_array, list_array
from meterflow.llm.blocks import (
    BLOCK_BYTES,
    BLOCK_SCHEMA,
    MAX_CHUNK_BYTES,
    POSITION_BITS,
    Block,
    StagedDataFrame,
    pack_blocks,
    spans_multiple_documents,
    may_be_shared,
    find_run_starts,
)
from meterflow.llm.columns import let, text_hash, utf8_bytes
from meterflow.llm.key_sort import KeyRequest, sort_keys
from meterflow.llm.packing import (
    DELTAS_SCHEMA,
    pack_deltas,
    unpack_deltas,
    sliding_uint64_words,
)
from meterflow.llm.repeat_candidates import find_candidate_chunks

MIN_LENGTH = 50

_INITIAL_PREFIX_BYTES = 7
_BLOCKS_PER_RANGE = 3
_SAMPLES_PER_RANGE = 48
_POSITION_MASK = 2**POSITION_BITS - 1

_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, end bigint"
_SAMPLED_SCHEMA = f"{BLOCK_SCHEMA}, firsts array<bigint>, seconds array<bigint>"
_UNRANKED_SCHEMA = f"{_SAMPLED_SCHEMA}, copies array<struct<{_SPAN_SCHEMA}>>"
_RANKED_SCHEMA = f"{_SAMPLED_SCHEMA}, ranks {DELTAS_SCHEMA}"


class _DoublingPass(NamedTuple):
    """A pass that pairs ranks ``offset`` apart. The first uses ``raw_bytes`` text bytes as ranks."""

    offset: int
    raw_bytes: int = 0


class _RankPairs(NamedTuple):
    """A block's active (unpruned) positions, sorted by rank pair.

    Ranks are dictionary-encoded: ``ranks`` lists the block's distinct ranks in ascending order, and
    the block content holds each position's index into that list, or 0 for a pruned suffix. ``keys``
    are the distinct index pairs, and ``starts`` are their offsets into the sorted ``positions``.
    """

    block: Block
    ranks: np.ndarray | None
    positions: np.ndarray
    starts: np.ndarray
    keys: np.ndarray

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table, step: _DoublingPass) -> _RankPairs:
        block, ranks = Block.read(row), None
        if step.raw_bytes:
            ranks, rank_indices = np.unique(
                _encode_prefixes(block, step.raw_bytes), return_inverse=True
            )
        else:
            rank_indices = np.frombuffer(block.content, np.int32)
            if "ranks" in row.column_names:
                ranks, _ = unpack_deltas(row["ranks"])
        first = rank_indices[: len(rank_indices) - step.offset]
        second = rank_indices[step.offset :]
        entries = first.astype(np.int64)
        for lower_bits in (second, np.arange(len(entries), dtype=np.int32)):
            entries <<= POSITION_BITS
            entries |= lower_bits
        entries = entries[(first > 0) & (second > 0)]
        entries.sort()
        pairs = entries >> POSITION_BITS
        starts = find_run_starts(pairs)
        return cls(block, ranks, entries & _POSITION_MASK, starts, pairs[starts])

    def doc_ids(self) -> np.ndarray:
        return np.repeat(self.block.doc_ids, self.block.lengths + 1)[self.positions]

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per key to one value per sorted position."""
        return np.repeat(values, np.diff(self.starts, append=len(self.positions)))

    def request(self, range_bounds: np.ndarray, payload: np.ndarray) -> KeyRequest:
        first, second = np.searchsorted(self.ranks, range_bounds)
        has_first = self.ranks[first % len(self.ranks)] == range_bounds[0]
        split_indices = np.searchsorted(
            self.keys, first << POSITION_BITS | second * has_first
        )
        key_parts = self.keys >> POSITION_BITS, self.keys & _POSITION_MASK
        return KeyRequest.cut(
            [*(self.ranks[part] for part in key_parts), payload], split_indices
        )


def find_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find spans covered by ``min_length``-byte substrings that occur in a document with a lower ID.

    Each row has ``doc_id``, ``text_hash``, and the ``start`` and ``end`` of a run of such substrings.
    Runs may overlap. Each pass is staged in shared storage until the next one completes.
    """
    if not (0 < min_length < MAX_CHUNK_BYTES and 0 < block_bytes <= BLOCK_BYTES):
        raise ValueError("min_length or block_bytes is out of range")
    passes = _plan_passes(min_length)
    stride = max(1, _BLOCKS_PER_RANGE * block_bytes // _SAMPLES_PER_RANGE)

    def prepare_block(raw_block: Block) -> pa.RecordBatch:
        block, duplicates = _deduplicate_chunks(raw_block)
        prefixes = _encode_prefixes(block, passes[0].raw_bytes)
        return block.row(
            **_sample_pairs(prefixes, passes[0].offset, stride), copies=duplicates
        )

    # Co-locate similar chunks so that most duplicate pairs are combined within a block, not shuffled.
    candidates = find_candidate_chunks(docs, min_length, block_bytes)
    sorted_chunks = candidates.rows.orderBy(
        "family", F.length("data"), "doc_id", "start"
    )
    ranked = StagedDataFrame(
        pack_blocks(sorted_chunks, block_bytes, prepare_block, _UNRANKED_SCHEMA)
    )
    candidates.drop()
    duplicates = StagedDataFrame(ranked.rows.select(F.inline("copies")))
    for step, next_step in pairwise(passes):
        ranked = _rerank(ranked, step, next_step.offset, stride)
    return _find_repeats(ranked, passes[-1], min_length).rows.union(duplicates.rows)


def remove_repeated_spans(
    docs: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes per row.

    Substrings are matched against the original input and never cross document boundaries. ``kept``
    may not be valid UTF-8. Repeats within a document, or among rows with the same ID, are preserved.
    Null text is treated as empty. Rows with a null ID are left intact and do not affect other rows.
    """
    runs = find_repeated_spans(docs, min_length, block_bytes).groupBy(
        "doc_id", "text_hash"
    )
    sorted_runs = F.sort_array(F.collect_set(F.struct("start", "end")))
    spans = runs.agg(let(sorted_runs, _merge_overlapping_runs).alias("spans"))
    texts = docs.select(
        "doc_id", text_hash().alias("text_hash"), utf8_bytes().alias("data")
    )
    removed = F.coalesce("spans", F.array())
    kept_segments = F.zip_with(
        F.array_prepend(removed["end"], 0),
        F.array_append(removed["start"], F.length("data").cast("bigint")),
        lambda start, end: F.substring("data", start + 1, end - start).cast("string"),
    )
    return texts.join(spans, ["doc_id", "text_hash"], "left").select(
        "doc_id",
        F.length("data").cast("bigint").alias("n_bytes"),
        removed.alias("removed"),
        F.array_join(kept_segments, "").cast("binary").alias("kept"),
    )


def _plan_passes(min_length: int) -> list[_DoublingPass]:
    """Plan passes that extend ranks to exactly ``min_length`` bytes; the last may pair overlapping prefixes."""
    length = min(_INITIAL_PREFIX_BYTES, min_length)
    passes = [_DoublingPass(min(length, min_length - length), length)]
    while (length := length + passes[-1].offset) < min_length:
        passes.append(_DoublingPass(min(length, min_length - length)))
    return passes


def _encode_prefixes(block: Block, n_bytes: int) -> np.ndarray:
    """Encode each suffix's first ``n_bytes`` as a positive integer, or 0 if its chunk ends sooner."""
    prefixes = (sliding_uint64_words(block.content, ">") >> 64 - 8 * n_bytes).view(
        np.int64
    ) + 1
    prefixes[block.offsets()[1:, None] - np.arange(1, n_bytes + 1)] = 0
    return prefixes


def _deduplicate_chunks(block: Block) -> tuple[Block, pa.ListScalar]:
    """Remove chunks identical to an earlier document's chunk in this block, and return them as spans.

    They would get the same ranks as the earlier chunk, so they are duplicates in their entirety.
    """
    data = np.frombuffer(block.content, np.uint8)
    codes = binary_array(data, block.offsets()).dictionary_encode().indices.to_numpy()
    is_duplicate = _has_earlier_document(codes, block.doc_ids)
    chunk_columns = block.doc_ids, block.text_hashes, block.starts, block.lengths
    doc_ids, text_hashes, starts, lengths = (
        column[is_duplicate] for column in chunk_columns
    )
    spans = {
        "doc_id": doc_ids,
        "text_hash": text_hashes,
        "start": starts,
        "end": starts + lengths,
    }
    content = data[np.repeat(~is_duplicate, block.lengths + 1)].tobytes()
    deduplicated = Block(
        block.block, *(column[~is_duplicate] for column in chunk_columns), content
    )
    return (
        deduplicated,
        list_array(
            pa.record_batch(spans).to_struct_array(), np.array([0, len(starts)])
        )[0],
    )


def _rerank(
    ranked: StagedDataFrame, step: _DoublingPass, next_offset: int, stride: int
) -> StagedDataFrame:
    """Run one doubling pass: rank the pairs and prune suffixes that no other document shares."""
    range_bounds = _compute_range_bounds(ranked.rows)

    def build_request(row: pa.RecordBatch) -> KeyRequest:
        pairs = _RankPairs.read(row, step)
        return pairs.request(
            range_bounds, spans_multiple_documents(pairs.doc_ids(), pairs.starts)
        )

    def rank_keys(
        first: np.ndarray, second: np.ndarray, is_multi_doc: np.ndarray
    ) -> np.ndarray:
        ranks = _rank_pairs(first, second)
        return ranks << 1 | may_be_shared(ranks, is_multi_doc)

    def update_ranks(row: pa.Table, responses: np.ndarray) -> pa.RecordBatch:
        pairs = _RankPairs.read(row, step)
        is_shared = responses & 1 > 0
        rank_indices = np.zeros(pairs.block.offsets()[-1], np.int32)
        rank_indices[pairs.positions] = pairs.spread(
            np.cumsum(is_shared, dtype=np.int32) * is_shared
        )
        ranks = np.append(0, (responses[is_shared] >> 1) + 1)
        sample = {
            name: ranks[idx]
            for name, idx in _sample_pairs(rank_indices, next_offset, stride).items()
        }
        packed = pack_deltas(ranks, np.array([0, len(ranks)]))
        return pairs.block._replace(content=rank_indices.tobytes()).row(
            **sample, ranks=packed[0]
        )

    return sort_keys(
        ranked,
        range_bounds.shape[1] + 1,
        build_request,
        rank_keys,
        update_ranks,
        _RANKED_SCHEMA,
        running=True,
    )


def _find_repeats(
    ranked: StagedDataFrame, step: _DoublingPass, min_length: int
) -> StagedDataFrame:
    """Run the final pass: rank the pairs and return spans of those also found in an earlier document."""
    range_bounds = _compute_range_bounds(ranked.rows)

    def build_request(row: pa.RecordBatch) -> KeyRequest:
        pairs = _RankPairs.read(row, step)
        return pairs.request(
            range_bounds, np.minimum.reduceat(pairs.doc_ids(), pairs.starts)
        )

    def flag_repeats(
        first: np.ndarray, second: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        return _has_earlier_document(_rank_pairs(first, second), doc_ids)

    def build_spans(row: pa.Table, seen_in_other_block: np.ndarray) -> pa.RecordBatch:
        pairs = _RankPairs.read(row, step)
        doc_ids = pairs.doc_ids()
        seen_in_block = (
            pairs.spread(np.minimum.reduceat(doc_ids, pairs.starts)) < doc_ids
        )
        is_repeat = np.zeros(pairs.block.offsets()[-1], bool)
        is_repeat[pairs.positions] = seen_in_block | pairs.spread(
            seen_in_other_block > 0
        )
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
        )
        spans = pairs.block.locate(run_starts)
        return pa.record_batch(
            spans | {"end": spans["start"] + run_stops - run_starts + min_length - 1}
        )

    return sort_keys(
        ranked,
        range_bounds.shape[1] + 1,
        build_request,
        flag_repeats,
        build_spans,
        _SPAN_SCHEMA,
    )


def _sample_pairs(ranks: np.ndarray, offset: int, stride: int) -> dict[str, np.ndarray]:
    """Sample every ``stride``-th pair that a pass with this offset will sort."""
    active = np.flatnonzero((ranks[: len(ranks) - offset] > 0) & (ranks[offset:] > 0))
    sampled = active[len(active) % stride // 2 :: stride]
    return {"firsts": ranks[sampled], "seconds": ranks[sampled + offset]}


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return whether each entry's group contains an entry with a lower document ID."""
    min_doc_ids = np.full(len(group_ids), doc_ids.max())
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids] < doc_ids


def _compute_range_bounds(ranked: DataFrame) -> np.ndarray:
    """Return the first and second ranks that bound range partitions of a few blocks each."""
    sample = ranked.select(F.inline(F.arrays_zip("firsts", "seconds"))).orderBy(
        "firsts", "seconds"
    )
    bounds = sample.filter(
        F.monotonically_increasing_id() % _SAMPLES_PER_RANGE == 0
    ).toArrow()
    return np.unique([column.to_numpy() for column in bounds.columns], axis=1)


def _rank_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each pair."""

    def dense_rank(values: np.ndarray) -> np.ndarray:
        return np.unique(values, return_inverse=True)[1]

    def to_31_bits(values: np.ndarray) -> np.ndarray:
        return values - values.min() if np.ptp(values) < 2**31 else dense_rank(values)

    return dense_rank(to_31_bits(first) << 31 | to_31_bits(second))


def _merge_overlapping_runs(runs: Column) -> Column:
    """Merge overlapping or adjacent runs. Both their starts and their ends must be ascending."""
    last_index = F.size(runs) - 1
    first_runs = F.filter(
        runs, lambda run, i: (i == 0) | (run["start"] > F.get(runs, i - 1)["end"])
    )
    last_runs = F.filter(
        runs,
        lambda run, i: (i == last_index) | (run["end"] < F.get(runs, i + 1)["start"]),
    )
    return F.zip_with(
        first_runs,
        last_runs,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )
