"""Exact removal of repeated byte strings, found with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import binary_array, spread, utf8
from carelake.llm.repeats import Passages, without_repeats
from carelake.llm.suffix_array import common_prefixes, suffix_array


def equal_strings(data: np.ndarray, first: np.ndarray, window: int) -> np.ndarray:
    """A number for every ``window`` bytes within each piece; equal strings, equal numbers.

    The pieces are joined with 0xFF, which no UTF-8 text holds. Neighbours in the suffix array that share
    ``window`` bytes are equal.
    """
    size = np.diff(first)
    joined = np.full(len(data) + len(size), 0xFF, np.uint8)
    begin = first[:-1] + np.arange(len(size))
    joined[spread(begin, size)] = data
    order = suffix_array(joined)
    shared = common_prefixes(joined, order)
    number = np.zeros(len(joined), np.int64)
    number[order] = np.cumsum(shared[order] < window) - 1
    return number[spread(begin, size - window + 1)]


def _cut(texts: pa.ChunkedArray, first: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    data, _ = utf8(texts)
    total = np.concatenate([[0], np.cumsum(removed)])
    starts = removed.copy()
    starts[1:] &= ~removed[:-1]
    at = first[:-1][first[1:] > first[:-1]]
    starts[at] = removed[at]
    spans = np.concatenate([[0], np.cumsum(starts)])
    kept = binary_array(data[~removed], first - total[first]).cast(pa.binary())
    return {"n_bytes": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(total[first])), "n_spans": pa.array(np.diff(spans[first])), "kept": kept}


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, chunk_rows: int = 256, hot: int = 4096) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts in a row with a smaller id.

    Strings are judged on the given texts, not on what is left of them; none crosses rows. Returns per
    row: the id, n_bytes, n_removed, n_spans (maximal removed runs) and kept (the remaining bytes). A null
    text is empty. A row with a null id is kept whole and removes nothing elsewhere; rows with the same id
    do not cut each other. Other columns are not read.
    """
    p = Passages(length, min(16, length), 1, utf8, equal_strings, _cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return without_repeats(rows, p, chunk_rows, hot).withColumnRenamed("id", id_column)
