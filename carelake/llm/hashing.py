"""Vectorised reading and hashing of texts inside tasks: UTF-8 bytes, words and runs of either."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: A-Z to a-z, all other bytes as they are.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_LEFT = U64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole value (a bijection)."""
    x = x ^ (x >> U64(30))
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and the n + 1 offsets; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow array of byte strings over ``data``; the reverse of ``utf8``."""
    parts = [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, parts)


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (n + 1); no word crosses texts."""
    solid = ~WHITE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    full = offsets[1:] > offsets[:-1]
    at, last = offsets[:-1][full], offsets[1:][full] - 1
    begins[at], ends[last] = solid[at], solid[last]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word: its bytes times a random odd factor for each place, summed and mixed."""
    if not len(start):
        return np.zeros(0, U64)
    length = end - start
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    factor = mix(np.arange(int(length.max()), dtype=U64) + _LEFT) | U64(1)
    return mix(np.add.reduceat((data[np.repeat(start, length) + place].astype(U64) + U64(1)) * factor[place], at))


def grams(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` successive values from each place on; up to eight bytes stand as they are."""
    n = len(values) - size + 1
    if n <= 0 or size == 1:
        return values[: max(n, 0)].astype(U64, copy=False)
    half = size // 2
    left = grams(values, half)
    right = left if size == 2 * half else grams(values, size - half)
    if values.dtype == np.uint8 and size <= 8:
        return left[:n] | right[half : half + n] << U64(8 * half)
    return mix(left[:n] * _LEFT + right[half : half + n])


def lowest(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the ``size`` successive values from each place on."""
    n, step = len(values) - size + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * step <= size:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[size - step : size - step + n])


def spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... (length[0] of them), start[1], ... in one array."""
    ends = np.cumsum(length)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - length), length)
