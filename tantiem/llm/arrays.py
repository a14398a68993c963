"""NumPy helpers for ragged arrays, stored as flat values with segment ``offsets``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd 64-bit constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIXER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIXER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of true values in a mask."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Flag each value that differs from the previous one. The first value is always flagged."""
    return np.concatenate(
        [np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]
    )


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float = 0
) -> np.ndarray:
    """Reduce each segment to a single value, using ``fill_value`` for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    result = np.full(len(non_empty), fill_value, values.dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return result


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes of each segment."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MIXER
    values ^= values >> 27
    values *= _SECOND_MIXER
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[positions] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
        return mix64(masked + remaining.astype(np.uint64) * GOLDEN_RATIO_64)

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    )
    hashes[long_spans] += reduce_segments(
        np.add, tail_hashes, lengths_to_offsets(tail_counts)
    )
    return hashes


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every window of ``width`` unsigned, well-mixed symbols.

    Doubles the window width instead of sliding it, which takes O(log width) array operations.
    """
    if width == 1 or len(symbols) < width:
        return symbols[width - 1 :]
    half = width // 2
    modulus = 2 ** (8 * symbols.itemsize)
    half_hashes = rolling_hashes(symbols, half)
    hashes = (
        half_hashes[:-half] * pow(int(GOLDEN_RATIO_64), half, modulus)
        + half_hashes[half:]
    )
    return (
        hashes[:-1] * (int(GOLDEN_RATIO_64) % modulus) + symbols[width - 1 :]
        if width % 2
        else hashes
    )
