"""Executor-side array helpers for batches of texts stored as a single byte buffer with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flatten(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a binary column, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets. Inverse of `flatten`, for elements of any width."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def batch_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield slices with a total weight of at most `max_weight`. An oversized element gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def find_word_boundaries(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the runs of `in_word` bytes, and each text's offset into those two arrays."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def extract_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract ranges of `data` into a binary array. The ranges must be sorted and non-overlapping."""
    words_and_gaps = as_binary(
        data, np.append(np.column_stack((starts, ends)).ravel(), len(data))
    )
    return words_and_gaps.take(np.arange(0, 2 * len(starts), 2))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a cheap bijective bit mixer to uint64 values."""
    mixed = values * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def group_values_by_row(
    row_indices: np.ndarray, values: pa.Array, row_count: int
) -> pa.Array:
    """Group `values` into one list per row. The values must already be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )
