"""Varint encoding for lists of non-negative integers: seven bits per byte keeps small ones short.

Operations are vectorised over a whole column, so cost scales with the number of integers rather
than the number of lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, start_offsets: np.ndarray | int = 0) -> pa.BinaryArray:
    """Encode each list as one binary value, given the flattened values and list start offsets."""
    max_value = int(values.max(initial=1))
    remaining = values.astype(np.min_scalar_type(max_value))
    max_bytes = -(-max_value.bit_length() // 7)
    encoded = np.empty((len(values), max_bytes), np.uint8)
    for i in range(max_bytes):
        encoded[:, i] = remaining.astype(np.uint8) | (
            remaining >= _CONTINUATION_BIT
        ) * np.uint8(_CONTINUATION_BIT)
        remaining >>= 7
    # Zero bytes are padding, except for the single byte that encodes the value 0.
    keep_mask = encoded != 0
    keep_mask[:, 0] = True
    positions = np.flatnonzero(keep_mask)
    byte_offsets = np.searchsorted(
        positions, np.append(start_offsets, len(values)) * max_bytes
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(encoded.take(positions))]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all lists in the column into one flat integer array."""
    data = np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), np.uint8)
    positions = np.flatnonzero(data < _CONTINUATION_BIT)
    values = data.take(positions).astype(np.int64)
    # Decode backwards from each terminal byte. The first varint stops too: index -1 is terminal.
    pending_indices = np.flatnonzero(data.take(positions - 1) >= _CONTINUATION_BIT)
    positions = positions.take(pending_indices) - 1
    while len(positions):
        values[pending_indices] = (
            values.take(pending_indices) << 7 | data.take(positions) - _CONTINUATION_BIT
        )
        unfinished = np.flatnonzero(data.take(positions - 1) >= _CONTINUATION_BIT)
        pending_indices = pending_indices.take(unfinished)
        positions = positions.take(unfinished) - 1
    return values
