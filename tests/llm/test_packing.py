from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm.batches import lengths_to_offsets, iter_slices
from meterflow.llm.packing import (
    min_bit_width,
    pack_bits,
    pack_deltas,
    unpack_bits,
    unpack_deltas,
)


def test_min_bit_width_returns_smallest_sufficient_width():
    assert [min_bit_width(n) for n in (1, 2, 3, 32_000, 2**15, 2**15 + 1)] == [
        1,
        1,
        2,
        15,
        15,
        16,
    ]


def test_pack_bits_writes_lsb_first_and_rejects_overflow():
    assert pack_bits(np.array([0b101, 0b011, 0b111]), 3) == bytes([0b11_011_101, 0b1])
    with pytest.raises(ValueError, match="do not fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_round_trips_arbitrary_slices(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 100), [0, 2**bits - 1]
    )
    packed = pack_bits(values, bits)
    assert len(packed) == -(-len(values) * bits // 8)
    for start, stop in ((0, 102), (13, 14), (7, 61), (101, 102), (5, 5)):
        assert (
            unpack_bits(packed, bits, start, stop).tolist()
            == values[start:stop].tolist()
        )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1)))
def test_delta_encoding_round_trips(runs):
    values = np.array([value for run in runs for value in run], np.int64)
    offsets = lengths_to_offsets([len(run) for run in runs])
    unpacked = unpack_deltas(pack_deltas(values, offsets))
    assert [array.tolist() for array in unpacked] == [values.tolist(), offsets.tolist()]


def test_slices_cover_all_rows_including_oversized_rows():
    slices = list(iter_slices(np.array([4, 4, 4, 50, 0, 1]), limit=10))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert not list(iter_slices(np.array([], int)))
