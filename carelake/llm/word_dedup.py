"""Exact removal of repeated passages of words, found with prefix-partitioned suffix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import binary_array, grams, spread, utf8, word_hashes, word_spans
from carelake.llm.repeats import Passages, without_repeats


def words_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and the n + 1 offsets of texts among them."""
    data, offsets = utf8(texts)
    start, end, first = word_spans(data, offsets)
    return word_hashes(data, start, end), first


def deep_nodes(words: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """A number for every suffix of at least ``depth`` words within its piece: its suffix-tree node at ``depth``.

    The tree grows from the root for all suffixes at once. Prefixes of 1, 2, 4, ... words split them into
    ever smaller groups; a suffix whose prefix no other has is a leaf and is split no further. What is still
    together at ``depth`` words lies below an inner node that deep: a repeat.
    """
    size = np.diff(first)
    start = spread(first[:-1], size - depth + 1)
    node, below, length = np.arange(len(start)), np.arange(len(start)), 1
    while len(below):
        prefix = grams(words, length)[start[below]]
        order = np.argsort(prefix)
        new = np.diff(prefix[order], prepend=prefix[order[:1]] + np.uint64(1)) != 0
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(order)))
        node[below[order]] = np.repeat(below[order[head]], count)
        below = below[order[np.repeat(count > 1, count)]]
        if length == depth:
            break
        length = min(2 * length, depth)
    return node


def _cut(texts: pa.ChunkedArray, first: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    data, offsets = utf8(texts)
    start, end, _ = word_spans(data, offsets)
    total = np.concatenate([[0], np.cumsum(removed)])
    start, end, left = start[~removed], end[~removed], first - total[first]
    spaced = np.append(data, np.uint8(0x20))[spread(start, end - start + 1)]
    stop = np.cumsum(end - start + 1)
    spaced[stop - 1] = 0x20
    some = np.diff(left) > 0
    solid = np.ones(len(spaced), bool)
    solid[stop[left[1:][some] - 1] - 1] = False
    ends = np.concatenate([[0], stop])[left] - np.concatenate([[0], np.cumsum(some)])
    return {"n_words": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(total[first])), "kept": binary_array(spaced[solid], ends).cast(pa.binary()).cast(pa.string())}


def _cut_in_place(texts: pa.ChunkedArray, first: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    """As ``_cut``, but what is left keeps its white space; a removed word takes the white space after it along."""
    data, offsets = utf8(texts)
    start, _, _ = word_spans(data, offsets)
    following = np.append(start[1:], len(data))
    last = first[1:][np.diff(first) > 0] - 1
    following[last] = offsets[1:][np.diff(first) > 0]
    gone = np.zeros(len(data), bool)
    gone[spread(start[removed], (following - start)[removed])] = True
    kept = binary_array(data[~gone], offsets - np.append(0, np.cumsum(gone))[offsets])
    total = np.append(0, np.cumsum(removed))
    return {"n_words": pa.array(np.diff(first)), "n_removed": pa.array(np.diff(total[first])), "kept": kept.cast(pa.binary()).cast(pa.string())}


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50, keep_spacing: bool = False, chunk_rows: int = 256, hot: int = 4096,
) -> DataFrame:
    """Remove every word covered by ``length`` words in a row that also start in a row with a smaller id.

    Words are parted by space, tab, line feed, vertical tab, form feed and carriage return. Passages are
    judged on the given texts, not on what is left of them; none crosses rows. Returns per row the id,
    n_words, n_removed and kept (the remaining words, joined by one space, or by the text's own white space
    with ``keep_spacing``), and in ``rest`` all other columns. A null text is empty. A row with a null id is kept whole and removes nothing elsewhere; rows
    with the same id do not cut each other.
    """
    p = Passages(length, min(8, length), 8, words_of, deep_nodes, _cut_in_place if keep_spacing else _cut, "n_words long, n_removed long, kept string")
    others = [c for c in docs.columns if c not in (id_column, text_column)]
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), *[F.struct(*others).alias("rest")] * bool(others))
    return without_repeats(rows, p, chunk_rows, hot).withColumnRenamed("id", id_column)
