"""Varint encoding of integer arrays into binary values.

A Spark row costs tens of bytes in a shuffle, several times the size of a single word. Operators
that shuffle per-word data therefore pack it as varints (seven bits per byte), with one row per
sender and receiver. Encoding and decoding are vectorized over all rows of a batch.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process this many values at a time so that temporary arrays stay small and fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)[1]
    # Sorting the keys with their indices in the low bits is several times faster than an argsort.
    sorted_keys = np.sort(keys << index_bits | np.arange(len(keys)))
    ranks = np.empty_like(sorted_keys)
    ranks[sorted_keys & (1 << index_bits) - 1] = (
        np.cumsum(np.diff(sorted_keys >> index_bits, prepend=-1) > 0) - 1
    )
    return ranks


def pack(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.BinaryArray:
    """Varint-encode each run of 64-bit ``values`` as one binary value. Defaults to a single run."""
    values = np.ascontiguousarray(values, np.int64).reshape(-1).view(np.uint64)
    value_offsets = lengths_to_offsets([len(values)] if lengths is None else lengths)
    data = bytearray()
    byte_offsets = np.zeros_like(value_offsets)
    for start in range(0, len(values), _CHUNK_SIZE):
        encoded, varint_offsets = _encode_varints(values[start : start + _CHUNK_SIZE])
        in_chunk = slice(
            *np.searchsorted(value_offsets, [start, start + _CHUNK_SIZE + 1])
        )
        byte_offsets[in_chunk] = (
            len(data) + varint_offsets[value_offsets[in_chunk] - start]
        )
        data += encoded.data
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into the original values and run lengths."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    byte_offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy())
    values = np.empty(np.count_nonzero(data < 128), np.int64)
    value_offsets = np.zeros_like(byte_offsets)
    start = n_decoded = 0
    while start < len(data):
        decoded, ends = _decode_varints(data[start : start + _CHUNK_SIZE])
        in_chunk = slice(
            *np.searchsorted(byte_offsets, [start, start + _CHUNK_SIZE + 1])
        )
        value_offsets[in_chunk] = n_decoded + np.searchsorted(
            ends, byte_offsets[in_chunk] - start
        )
        values[n_decoded : n_decoded + len(ends)] = decoded
        start = start + ends[-1] + 1
        n_decoded = n_decoded + len(ends)
    return values, np.diff(value_offsets)


def pack_sorted(rows: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack runs of matrix rows, delta-encoding the first column, which is sorted within each run."""
    deltas = rows.astype(np.int64)
    deltas[1:, 0] -= rows[:-1, 0]
    run_starts = lengths_to_offsets(lengths)[:-1][lengths > 0]
    deltas[run_starts, 0] = rows[run_starts, 0]
    return pack(deltas, lengths * rows.shape[1])


def unpack_sorted(
    packed: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_sorted` into the original rows and run lengths."""
    values, lengths = unpack(packed)
    rows = values.reshape(-1, n_columns)
    lengths = lengths // n_columns
    prefix_sums = lengths_to_offsets(rows[:, 0])
    rows[:, 0] = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths
    )
    return rows, lengths


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return LEB128 bytes (low bits first, high bit as continuation flag) and per-value offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max()).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = np.flatnonzero(has_more)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    return data, offsets


def _decode_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and last-byte index of each complete varint in ``data``."""
    ends = np.flatnonzero(data < 128)
    sizes = np.diff(ends, prepend=-1)
    values = data[ends].astype(np.int64)
    remaining = np.flatnonzero(sizes > 1)
    for n_read in range(1, sizes.max()):
        values[remaining] = (
            values[remaining] << 7 | data[ends[remaining] - n_read] & 127
        )
        remaining = remaining[sizes[remaining] > n_read + 1]
    return values, ends
