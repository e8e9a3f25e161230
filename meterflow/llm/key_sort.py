"""Distributed sort of keys computed from text blocks, returning a result per key to its block.

One row per byte would be twenty times the size of the corpus. Instead, each task sorts and
deduplicates a block's keys and range-partitions them into packed runs using shared splitters. Spark
shuffles the runs by key range, a task merges each range, and the results are shuffled back to the
blocks. A key therefore costs a few bytes per block that contains it, regardless of its frequency.

A block sends at most ``FAN_OUT`` runs; otherwise runs would shrink to single keys as the corpus
grows. When there are more ranges than that, runs are routed through *relays*, each of which
combines the runs of many blocks for a group of adjacent ranges and forwards them in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import list_array, lengths_to_offsets, enable_memory_reuse
from meterflow.llm.blocks import Block, StagedDataFrame, find_run_starts
from meterflow.llm.packing import DELTAS_SCHEMA, pack_deltas, unpack_deltas

FAN_OUT = 1024

_RUNS = f"block bigint, key_range bigint, run array<{DELTAS_SCHEMA}>"
_REPLIES = f"block bigint, key_range bigint, answers {DELTAS_SCHEMA}, top bigint"


class KeyRequest(NamedTuple):
    """Keys in columnar form, sorted by ascending ``key_ranges``."""

    columns: Sequence[np.ndarray]
    key_ranges: np.ndarray

    @classmethod
    def cut(cls, columns: Sequence[np.ndarray], split_points: np.ndarray) -> KeyRequest:
        """Build a request from sorted keys and the start index of each range after the first."""
        sizes = np.diff(split_points, prepend=0, append=len(columns[0]))
        return cls(columns, np.repeat(np.arange(len(sizes)), sizes))


def sort_keys(
    blocks: StagedDataFrame,
    n_ranges: int,
    request_fn: Callable[[pa.RecordBatch], KeyRequest],
    merge_fn: Callable[..., np.ndarray],
    update_fn: Callable[[pa.Table, np.ndarray], pa.RecordBatch],
    schema: str,
    running: bool = False,
) -> StagedDataFrame:
    """Replace each block with ``update_fn(block, results)``, given one result per requested key.

    ``merge_fn`` receives the columns of all runs in a key range and returns one result per row. If
    ``running`` is set, results hold ranks in their upper bits, and ranks accumulate across ranges.
    """

    def merge_range(runs: pa.Table) -> pa.Table:
        columns, offsets = _unpack_runs(runs)
        results = merge_fn(*columns)
        return _build_responses(
            runs, results, offsets, running * ((int(results.max()) | 1) + 1)
        )

    def route_runs(runs: DataFrame, width: int) -> StagedDataFrame:
        """Return the responses to runs that each span ``width`` key ranges, relaying if needed."""
        if width == 1:
            return StagedDataFrame(
                runs.groupBy("key_range").applyInArrow(merge_range, _REPLIES)
            )
        relay_id = F.expr(f"key_range * {width} + pmod(hash(block), {width})")
        grouped_df = runs.groupBy(relay_id).agg(F.collect_list(F.struct(*runs.columns)))
        relays = StagedDataFrame(grouped_df.toDF("block", "runs"))
        responses = route_runs(
            _send_requests(relays.rows, _relay_requests, width // FAN_OUT),
            width // FAN_OUT,
        )
        return _apply_responses(
            relays, relays.rows.columns, responses, _relay_responses, _REPLIES
        )

    width = 1
    while width * FAN_OUT < n_ranges:
        width *= FAN_OUT
    responses = route_runs(_send_requests(blocks.rows, request_fn, width), width)
    return _apply_responses(blocks, Block._fields, responses, update_fn, schema)


def _send_requests(
    senders: DataFrame, request_fn: Callable[[pa.RecordBatch], KeyRequest], width: int
) -> DataFrame:
    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            columns, key_ranges = request_fn(row)
            if width > 1:
                columns, key_ranges = [*columns, key_ranges], key_ranges // width
            starts = find_run_starts(key_ranges)
            offsets = np.append(starts, len(key_ranges))
            packed = pa.concat_arrays(
                [pack_deltas(column, offsets) for column in columns]
            )
            by_range = packed.take(
                np.arange(len(packed)).reshape(len(columns), -1).T.ravel()
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(starts)),
                    "key_range": key_ranges[starts],
                    "run": list_array(by_range, np.arange(len(offsets)) * len(columns)),
                }
            )

    return senders.mapInArrow(pack_runs, _RUNS)


def _apply_responses(
    senders: StagedDataFrame,
    columns: Sequence[str],
    responses: StagedDataFrame,
    update_fn: Callable,
    schema: str,
) -> StagedDataFrame:
    key_ranges, rank_spans = (
        responses.rows.groupBy("key_range").max("top").toArrow().columns
    )
    rank_offsets = lengths_to_offsets(
        np.bincount(key_ranges.to_numpy(), rank_spans.to_numpy())
    )

    def update_sender(sender: pa.Table, sender_responses: pa.Table) -> pa.Table:
        enable_memory_reuse()
        sender_responses = sender_responses.sort_by("key_range")
        results, offsets = unpack_deltas(sender_responses["answers"].combine_chunks())
        results += np.repeat(
            rank_offsets[sender_responses["key_range"].to_numpy()], np.diff(offsets)
        )
        return pa.table(update_fn(sender, results))

    cogrouped = (
        senders.rows.select(*columns)
        .groupBy("block")
        .cogroup(responses.rows.groupBy("block"))
    )
    updated = StagedDataFrame(cogrouped.applyInArrow(update_sender, schema))
    senders.drop()
    responses.drop()
    return updated


def _unpack_runs(runs: pa.Table) -> tuple[Sequence[np.ndarray], np.ndarray]:
    enable_memory_reuse()
    packed = runs["run"].combine_chunks().flatten()
    n_columns = len(packed) // len(runs)
    columns, offsets = zip(
        *(unpack_deltas(packed[i::n_columns]) for i in range(n_columns))
    )
    return columns, offsets[0]


def _build_responses(
    runs: pa.Table, results: np.ndarray, offsets: np.ndarray, rank_span: int = 0
) -> pa.Table:
    responses = runs.drop_columns("run").append_column(
        "answers", pack_deltas(results, offsets)
    )
    return responses.append_column("top", pa.repeat(rank_span, len(runs)))


def _relay_requests(relay: pa.RecordBatch) -> KeyRequest:
    (*columns, key_ranges), _ = _unpack_runs(
        pa.Table.from_struct_array(relay["runs"][0].values)
    )
    order = np.argsort(key_ranges, kind="stable")
    return KeyRequest([column[order] for column in columns], key_ranges[order])


def _relay_responses(relay: pa.Table, in_order: np.ndarray) -> pa.Table:
    runs = pa.Table.from_struct_array(relay["runs"][0].values)
    (*_, key_ranges), offsets = _unpack_runs(runs)
    results = np.empty_like(in_order)
    results[np.argsort(key_ranges, kind="stable")] = in_order
    return _build_responses(runs, results, offsets)
