"""Compact encodings for integer arrays: fixed-width bit packing and variable-length deltas."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meterflow.llm.batches import (
    binary_array,
    flat_bytes,
    get_lengths,
    lengths_to_offsets,
)

DELTAS_SCHEMA = "struct<sizes: binary, digits: binary>"

_BYTE_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)


def sliding_uint64_words(data: np.ndarray | bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 64-bit word starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def min_bit_width(n_values: int) -> int:
    """Return the number of bits needed to represent ``n_values`` distinct values (at least 1)."""
    return max(1, (n_values - 1).bit_length())


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Bit-pack value ``i`` at bit offset ``i * bit_width``, LSB first. Supports up to 32 bits."""
    if len(values) and not 0 <= values.min() <= values.max() < 2**bit_width:
        raise ValueError(f"some values do not fit {bit_width} bits")
    bits = np.unpackbits(values.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(bits.reshape(-1, 32)[:, :bit_width], bitorder="little").tobytes()


def unpack_bits(data: bytes, bit_width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the values in ``[start, stop)``, reading only the bytes that contain them."""
    first_byte = start * bit_width // 8
    words = sliding_uint64_words(
        memoryview(data)[first_byte : (stop * bit_width + 7) // 8]
    )
    bit_offsets = np.arange(start, stop, dtype=np.int64) * bit_width - 8 * first_byte
    return words[bit_offsets >> 3].view(np.int64) >> (bit_offsets & 7) & (
        2**bit_width - 1
    )


def pack_deltas(values: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Encode each segment between ``offsets`` as variable-length zigzag deltas.

    Segments must be non-empty. Byte lengths (``sizes``) are stored separately from the payload
    (``digits``) so that they compress well.
    """
    values = values.astype(np.int64, copy=False)
    deltas = np.diff(values, prepend=0)
    deltas[offsets[:-1]] = values[offsets[:-1]]
    zigzag = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    sizes = np.zeros(len(zigzag), np.uint8)
    for shift in range(0, int(zigzag.max(initial=0)).bit_length(), 8):
        sizes += zigzag >= 1 << shift
    starts = lengths_to_offsets(sizes)
    payload = np.empty(starts[-1] + 8, np.uint8)
    # Writes overlap: each word overwrites the high-order zero bytes of the previous one.
    np.ndarray(starts[-1] + 1, "<u8", payload, strides=(1,))[starts[:-1]] = zigzag
    fields = binary_array(sizes, offsets), binary_array(payload, starts[offsets])
    return pa.StructArray.from_arrays(fields, ["sizes", "digits"])


def unpack_deltas(packed: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_deltas`` into the original values and offsets."""
    sizes, payload = map(flat_bytes, packed.flatten())
    zigzag = (
        sliding_uint64_words(np.append(payload, sizes[:1]))[
            lengths_to_offsets(sizes)[:-1]
        ]
        & _BYTE_MASKS[sizes]
    )
    prefix_sums = lengths_to_offsets((zigzag >> 1 ^ -(zigzag & 1)).view(np.int64))
    offsets = lengths_to_offsets(get_lengths(packed.field("sizes")))
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )
