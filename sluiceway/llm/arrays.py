"""Small numpy idioms for ragged data and 64-bit hashes, used inside tasks."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

# Odd multipliers with well-spread bits: the golden ratio and the two of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Rows, columns and bytes per value of a packed matrix.
_PACKED_HEADER = "<IQB"


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix64(first * GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for every pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of neighbours that are equal in every column."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def split_by(labels: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each distinct non-negative label, with the ascending positions that bear it."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts, _ = find_equal_runs(labels[order])
    return list(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``values`` as an Arrow column, cut at element ``offsets``."""
    cuts = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    content = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, cuts, content]
    ).cast(pa.binary())


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """``values`` as an Arrow column of lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of non-negative integers, byte plane by byte plane, to cross a shuffle as one value."""
    narrow = np.ascontiguousarray(matrix, np.min_scalar_type(matrix.max(initial=0)))
    planes = (
        narrow.view(np.uint8).reshape(*matrix.shape, narrow.itemsize).transpose(0, 2, 1)
    )
    header = struct.pack(_PACKED_HEADER, *matrix.shape, narrow.itemsize)
    return header + pa.compress(
        np.ascontiguousarray(planes).ravel(), "zstd", asbytes=True
    )


def unpack_matrix(packed: bytes) -> np.ndarray:
    """The matrix that ``pack`` compressed, in the narrowest unsigned type that holds it."""
    n_rows, n_columns, width = struct.unpack_from(_PACKED_HEADER, packed)
    content = pa.decompress(
        packed[struct.calcsize(_PACKED_HEADER) :], n_rows * n_columns * width, "zstd"
    )
    planes = np.frombuffer(content, np.uint8).reshape(n_rows, width, n_columns)
    matrix = np.zeros((n_rows, n_columns), f"<u{width}")
    for plane in reversed(range(width)):
        matrix <<= 8
        matrix |= planes[:, plane]
    return matrix
