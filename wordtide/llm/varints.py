"""Varint encoding of integer lists, at seven bits per byte. Most words then take only two or three bytes in a shuffle."""

import numpy as np
import pyarrow as pa

from wordtide.llm.batches import counts_to_offsets, flatten_text_bytes


def pack_runs(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """Encode each run of integers as one binary value. All integers must be non-negative."""
    byte_lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    value_offsets = counts_to_offsets(byte_lengths)
    data = np.empty(value_offsets[-1], np.uint8)
    positions = value_offsets[:-1]
    while len(values):
        continued = np.flatnonzero(values > 127)
        encoded_bytes = values.astype(np.uint8) & 127
        encoded_bytes[continued] |= 128
        data[positions] = encoded_bytes
        values = values[continued] >> 7
        positions = positions[continued] + 1
    run_offsets = value_offsets[counts_to_offsets(counts)].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, pa.py_buffer(run_offsets), pa.py_buffer(data)]
    )


def unpack_runs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed runs into the length of each run and a flat array of their integers."""
    lengths, data = flatten_text_bytes(packed)
    end_positions = np.flatnonzero(data < 128)
    values = data[end_positions].astype(np.int64)
    byte_lengths = np.diff(end_positions, prepend=-1)
    pending = np.flatnonzero(byte_lengths > 1)
    bytes_read = 1
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_positions[pending] - bytes_read] & 127
        )
        bytes_read += 1
        pending = pending[byte_lengths[pending] > bytes_read]
    return np.diff(np.searchsorted(end_positions, counts_to_offsets(lengths))), values
