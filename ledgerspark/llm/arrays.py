"""Ragged arrays in NumPy, stored as flat `values` and `offsets`: row i is `values[offsets[i]:offsets[i + 1]]`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges with the given starts, lengths and step into one array."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.float64
    )
    return sums


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Spark has no unsigned integers, so uint64 hashes are reinterpreted as int64."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(signed))


def from_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return pc.list_flatten(column).to_numpy(), lengths_to_offsets(
        pc.list_value_length(column).to_numpy()
    )


def to_binary_array(
    values: np.ndarray, offsets: ArrayLike | None = None
) -> pa.BinaryArray:
    """Build an Arrow binary array, with one row by default. Spark copies binary in bulk, but arrays per element."""
    byte_offsets = (
        np.asarray([0, len(values)] if offsets is None else offsets) * values.itemsize
    ).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def from_blobs(
    column: pa.Array | pa.ChunkedArray, kind: DTypeLike = np.int64
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
