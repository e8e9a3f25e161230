"""NumPy helpers for Arrow arrays, and Arrow UDFs that process batches in bounded slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_SIZE = 2**20


def enable_memory_reuse() -> None:
    """Make the C allocator reuse freed arrays across slices to avoid repeated page faults.

    The allocator retains buffers up to the largest size it has freed, if that is under 32 MiB.
    """
    np.empty(2**25 - 2**16, np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total length."""
    offsets = np.empty(len(lengths) + 1, np.int64)
    offsets[0], offsets[1:] = 0, lengths
    return np.cumsum(offsets, out=offsets)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each text or the element count of each list, with 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def flat_bytes(texts: pa.Array) -> np.ndarray:
    """Return the concatenated bytes of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slices(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of consecutive rows that total less than ``limit``, excluding their last row."""
    slice_ids = lengths_to_offsets(sizes)[:-1] // limit
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def map_slices(
    values: Column,
    result_type: str,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    limit: int = SLICE_SIZE,
) -> Column:
    """Apply a function to a column of texts or lists, about ``limit`` bytes or elements at a time.

    ``func_factory`` is called once per task, so the function it returns can keep a cache.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        enable_memory_reuse()
        func = func_factory()
        for batch in batches:
            for row_slice in iter_slices(get_lengths(batch), limit):
                yield func(batch[row_slice])
        # Release memory, since this worker may stay idle while others are still running.
        del func
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(values)
