"""Varint (LEB128) encoding for lists of non-negative integers. Seven bits per byte keeps small values compact."""

import numpy as np
import pyarrow as pa

from gavelwatch.llm.words import byte_view, lengths_to_offsets

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode ``values`` into one binary value per segment defined by ``offsets``."""
    byte_widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >> shift > 0
    starts = lengths_to_offsets(byte_widths)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values % _CONTINUATION_BIT + _CONTINUATION_BIT * has_more
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` back into values and offsets."""
    data, byte_offsets = byte_view(packed)
    starts = np.concatenate([[0], np.flatnonzero(data < _CONTINUATION_BIT) + 1])
    values = np.zeros(len(starts) - 1, np.int64)
    pending, byte_index = np.arange(len(values)), 0
    while len(pending):
        current_bytes = data[starts[pending] + byte_index]
        values[pending] += (current_bytes % _CONTINUATION_BIT).astype(
            np.int64
        ) << 7 * byte_index
        pending = pending[current_bytes >= _CONTINUATION_BIT]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, byte_offsets)
