"""Sets of 64-bit values exchanged between tasks as packed rows, many values to a row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.hashing import U64, utf8

_ODD = U64(1)
_CODEC = pa.Codec("zstd", compression_level=1)
#: What a chunk learns from the buckets, or from a job before them.
ANSWER = "chunk long, firsts array<long>, data binary"
REPORT = "bucket long, chunk long, data binary"


def packed(rows: Iterable[np.ndarray], width: int | None = None) -> pa.Array:
    """A byte string for every row of numbers; with ``width``, only so many low bytes of each number."""
    return pa.array([np.ascontiguousarray(x if width is None else x.view(np.uint8).reshape(len(x), -1)[:, :width]).tobytes() for x in rows], pa.binary())


def unpacked(column: pa.ChunkedArray, dtype: type, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each row has."""
    data, offsets = utf8(column)
    size = np.dtype(dtype).itemsize
    if width is None or width == size:
        return np.frombuffer(data.tobytes(), dtype), np.diff(offsets) // size
    whole = np.zeros((len(data) // width, size), np.uint8)
    whole[:, :width] = data.reshape(-1, width)
    return whole.view(dtype)[:, 0], np.diff(offsets) // width


def _small(data: bytes | memoryview) -> bytes:
    return len(data).to_bytes(8, "little") + _CODEC.compress(data, asbytes=True)


def _whole(data: bytes) -> bytes:
    return _CODEC.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def compressed(column: pa.Array) -> pa.Array:
    """Each text or byte string compressed by itself; null stays null."""
    return pa.array([None if x is None else _small(x) for x in column.cast(pa.large_binary()).to_pylist()], pa.binary())


def decompressed(column: pa.ChunkedArray) -> pa.ChunkedArray:
    """The reverse of ``compressed``, as byte strings."""
    return pa.chunked_array([pa.array([None if x is None else _whole(x) for x in column.to_pylist()], pa.large_binary())])


def squeezed(rows: Iterable[np.ndarray]) -> pa.Array:
    """Rows of whole numbers, compressed: all first bytes, then all second ones, and so on, as most high bytes are 0."""
    return pa.array([_small(np.ascontiguousarray(np.ravel(x).astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()) for x in rows], pa.binary())


def unsqueezed(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows, and how many each row has; an empty row may be null."""
    rows = [np.ascontiguousarray(np.frombuffer(_whole(x), np.uint8).reshape(8, -1).T).view(np.int64)[:, 0] for x in column.to_pylist() if x is not None]
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.array([len(x) for x in rows], np.int64)


def slices(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of sorted keys, and where each begins, with the end."""
    new = np.ones(len(sorted_keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    begin = np.flatnonzero(new)
    return sorted_keys[begin], np.append(begin, len(sorted_keys))


def bounded(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        _, begin = slices((np.cumsum(length) - length) // size)
        for a, b in zip(begin[:-1], begin[1:], strict=True):
            yield batch.slice(a, b - a)


def report(value: np.ndarray, holder: np.ndarray, buckets: int, chunk: int, width: int = 8) -> pa.Table:
    """The distinct values of a chunk by bucket (REPORT); the lowest bit says that two holders have the value.

    ``width`` is the number of bytes that the values take; ``answer`` and ``known_to_others`` need the same."""
    value = value & ~_ODD
    order = np.argsort(value, kind="stable")
    value, holder = value[order], holder[order]
    distinct, begin = slices(value)
    if len(distinct):
        distinct = distinct | (np.minimum.reduceat(holder, begin[:-1]) != np.maximum.reduceat(holder, begin[:-1])).astype(U64)
    bucket = ((distinct >> _ODD) % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    full, begin = slices(bucket[order])
    distinct = distinct[order]
    return pa.table({"bucket": full, "chunk": np.full(len(full), chunk), "data": packed((distinct[a:b] for a, b in zip(begin[:-1], begin[1:], strict=True)), width)})


def answer(hot: int, table: pa.Table, width: int = 8) -> pa.Table:
    """To each chunk those of its values that others have too (ANSWER); the lowest bit marks those of over ``hot`` chunks."""
    value, size = unpacked(table["data"], U64, width)
    order = np.argsort(value, kind="stable")
    _, begin = slices(value[order] & ~_ODD)
    count = np.diff(begin)
    many = (count > 1) | ((value[order][begin[1:] - 1] & _ODD) > 0)
    reply = np.zeros(len(value), U64)
    reply[order] = np.repeat(np.where(many, U64(2) | (count > hot).astype(U64), U64(0)), count)
    row = np.repeat(np.arange(len(size)), size)[reply > 0]
    value = ((value & ~_ODD) | (reply & _ODD))[reply > 0]
    rows, begin = slices(row)
    return pa.table({
        "chunk": table["chunk"].take(pa.array(rows)), "firsts": pa.nulls(len(rows), pa.list_(pa.int64())),
        "data": packed((value[a:b] for a, b in zip(begin[:-1], begin[1:], strict=True)), width),
    })


def known_to_others(value: np.ndarray, data: pa.ChunkedArray, width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Of each value, whether the answers have it, and whether they mark it as very frequent."""
    known = np.sort(unpacked(data, U64, width)[0])
    if not len(known):
        return np.zeros(len(value), bool), np.zeros(len(value), bool)
    at = np.minimum(np.searchsorted(known, value & ~_ODD), len(known) - 1)
    found = (known[at] & ~_ODD) == (value & ~_ODD)
    return found, found & ((known[at] & _ODD) > 0)
