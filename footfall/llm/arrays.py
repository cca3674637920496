"""Helpers for ragged arrays, stored as a flat values array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(values, offsets[non_empty_rows], dtype=dtype)
    return sums


def row_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def count_codes_per_row(
    row_indices: np.ndarray, codes: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return the distinct codes in each row, their counts, and the row offsets of the result."""
    keys, counts = np.unique(
        row_indices.astype(np.int64) << 32 | codes, return_counts=True
    )
    return keys & 0xFFFFFFFF, counts, np.searchsorted(keys, np.arange(n_rows + 1) << 32)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Split rows into slices of at most ``max_weight``. An oversized row gets its own slice."""
    cumulative_weights = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + max_weight, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_bytes(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def decode_code_points(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of UTF-8 text and the byte offset of each."""
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from bytes and row offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode the distinct rows of a matrix as zero-based codes, in order of first occurrence."""
    matrix = np.ascontiguousarray(matrix)
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return (
        to_binary_array(matrix.reshape(-1), offsets)
        .dictionary_encode()
        .indices.to_numpy()
    )


def is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each code from ``factorize_rows``."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers using the published SplitMix64 constants."""
    values = values + 0x9E3779B97F4A7C15
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
