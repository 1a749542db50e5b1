"""NumPy and Arrow helpers for processing batches of rows within a task.

Variable-length rows are stored as one flat array plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: an odd multiplier that spreads out similar inputs.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size.

    The two sub-windows passed to ``combine`` may overlap.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * HASH_MULTIPLIER + right)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_row(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce the values of each row with ``ufunc``, returning zero for empty rows."""
    result = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    result[non_empty_rows] = ufunc.reduceat(values, offsets[non_empty_rows])
    return result


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that start a run of equal ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = reduce(np.logical_or, (key[1:] != key[:-1] for key in keys))
    return is_start


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any ``[start, end)`` range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists into ``lists.flatten()``, treating nulls as empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of Arrow strings, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build Arrow strings from UTF-8 bytes and offsets; the inverse of :func:`to_utf8_bytes`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of Arrow strings, which must not be null."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def from_code_points(points: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build Arrow strings from code points and offsets; the inverse of :func:`to_code_points`."""
    data = points.astype("<u4").tobytes().decode("utf-32-le").encode()
    byte_lengths = (
        1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    )
    return from_utf8_bytes(
        np.frombuffer(data, np.uint8), lengths_to_offsets(byte_lengths)[offsets]
    )


def factorize_code_points(points: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Return the distinct characters in ``points`` and each code point's index into that list."""
    present = np.bincount(points, minlength=1) > 0
    return [chr(point) for point in np.flatnonzero(present)], (np.cumsum(present) - 1)[
        points
    ]
