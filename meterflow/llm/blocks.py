"""Packing of text into bounded-size blocks, and staging of intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from meterflow.llm.batches import (
    flat_bytes,
    get_lengths,
    lengths_to_offsets,
    enable_memory_reuse,
    iter_slices,
)
from meterflow.sinks.filesystem import HadoopDirectory
from meterflow.sinks.scratch import create_scratch_dir

BLOCK_BYTES = 2**19
MAX_CHUNK_BYTES = 2**19
POSITION_BITS = 21

BLOCK_SCHEMA = (
    "block bigint, doc_ids array<bigint>, text_hashes array<bigint>, starts array<bigint>, "
    "lengths array<bigint>, content binary"
)

# Clean up shuffle files after each staging write, and limit Arrow batches to a few blocks.
_STAGING_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BLOCK_BYTES),
}


class Block(NamedTuple):
    """Concatenated text chunks, each followed by one padding position.

    ``content`` has one entry per position: initially the text byte, which later steps may replace.
    """

    block: int
    doc_ids: np.ndarray
    text_hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    content: bytes

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> Block:
        block_id, *chunk_columns, content = (row[name][0] for name in cls._fields)
        arrays = (column.values.to_numpy() for column in chunk_columns)
        return cls(block_id.as_py(), *arrays, zstandard.decompress(content.as_buffer()))

    def row(self, **extra_fields: object) -> pa.RecordBatch:
        fields = (
            self._asdict()
            | {"content": zstandard.compress(self.content, 1)}
            | extra_fields
        )
        return pa.record_batch({name: [value] for name, value in fields.items()})

    def offsets(self) -> np.ndarray:
        """Return the offset of each chunk in the block, followed by the block size."""
        return lengths_to_offsets(self.lengths + 1)

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map block positions to their source documents and the offsets within them."""
        offsets = self.offsets()
        chunk_idx = np.searchsorted(offsets, positions, "right") - 1
        return {
            "doc_id": self.doc_ids[chunk_idx],
            "text_hash": self.text_hashes[chunk_idx],
            "start": self.starts[chunk_idx] + positions - offsets[chunk_idx],
        }


class StagedDataFrame:
    """A DataFrame materialized to shared scratch storage. Call ``drop`` to delete its files."""

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        self._folder = HadoopDirectory(spark, create_scratch_dir(spark)).new_subfolder(
            "step-"
        )
        with ExitStack() as stack:
            for key, value in _STAGING_SPARK_CONF.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)
            df.write.option("parquet.enable.dictionary", False).parquet(
                self._folder.path
            )
        self.rows = spark.read.schema(df.schema).parquet(self._folder.path)

    def drop(self) -> None:
        self._folder.remove()


def pack_blocks(
    chunks: DataFrame,
    block_bytes: int,
    to_batch: Callable[[Block], pa.RecordBatch] = Block.row,
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Pack consecutive rows of ``doc_id``, ``text_hash``, ``start`` and ``data`` into blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enable_memory_reuse()
        for batch in batches:
            for row_slice in iter_slices(get_lengths(batch["data"]) + 1, block_bytes):
                row_ids, *location_columns, texts = batch[row_slice].columns
                lengths = get_lengths(texts)
                content = np.insert(
                    flat_bytes(texts), lengths_to_offsets(lengths)[1:], 0
                ).tobytes()
                arrays = (column.to_numpy() for column in location_columns)
                yield to_batch(Block(row_ids[0].as_py(), *arrays, lengths, content))

    columns = ["monotonically_increasing_id()", "doc_id", "text_hash", "start", "data"]
    return chunks.selectExpr(*columns).mapInArrow(pack, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def spans_multiple_documents(doc_ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return whether each run beginning at ``starts`` contains more than one document id."""
    n_changes = np.cumsum(np.append(False, doc_ids[1:] != doc_ids[:-1]), dtype=np.int32)
    return n_changes[np.append(starts, len(doc_ids))[1:] - 1] > n_changes[starts]


def may_be_shared(group_ids: np.ndarray, in_multiple_docs: np.ndarray) -> np.ndarray:
    """Return whether each key occurs in multiple blocks, or in multiple documents of one block."""
    return (np.bincount(group_ids)[group_ids] > 1) | (in_multiple_docs > 0)
