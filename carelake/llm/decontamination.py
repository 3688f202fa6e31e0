"""Documents that contain benchmark items, found by fingerprints of item-sized windows.

1. Every document task knows a fixed number of bits of which shingles the benchmark has. Only the stretches of text
   that mostly consist of such shingles go on; clean documents end here.
2. Stretches meet the items in a grid of parts and blocks. There every window as long as an item gets a fingerprint,
   and windows are compared exactly with those items whose fingerprints are near.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import LOWER, U64, grams, mix, spread, utf8, word_hashes, word_spans
from carelake.llm.packing import bounded, packed, slices, unpacked
from carelake.operators.ranking import stable

#: Bits that tell which shingles the benchmark may have: 4 MB, whatever its size.
_FILTER_BITS = 25
#: A fingerprint has four times 64 bits.
_LANES = 4
_STEP = U64(0x9E3779B97F4A7C15)
#: Values held at a time for windows or comparisons.
_MOST = 1 << 21


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``words`` lower-cased words, and the n + 1 offsets of texts among them."""
    data, offsets = utf8(texts)
    data = LOWER[data]
    start, end, first = word_spans(data, offsets)
    found, size = grams(word_hashes(data, start, end), words), np.maximum(np.diff(first) - words + 1, 0)
    return found[spread(first[:-1], size)], np.append(0, np.cumsum(size))


def _numbered(group: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A hash of every shingle with its occurrence number (first, second, ...) in its group.

    Of two lists, those that both have are as many as the shingles they share, repeated ones included.
    """
    order = np.lexsort((shingles, group))
    new = np.ones(len(order), bool)
    new[1:] = (shingles[order][1:] != shingles[order][:-1]) | (group[order][1:] != group[order][:-1])
    begin = np.flatnonzero(new)
    number = np.empty(len(order), U64)
    number[order] = (np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))).astype(U64)
    return mix(shingles + number * _STEP)


def radius(percent: float) -> int:
    """In how many bits the fingerprints of a window and an item with this similarity may differ.

    That is the expected number and 3.4 standard deviations, exceeded by fewer than one pair in a thousand. At a
    similarity of 0.8, 39 bits are expected and 58 allowed; texts that share a half differ in about 85.
    """
    part = float(np.arccos(2 * percent / (100 + percent)) / np.pi)
    return int(64 * _LANES * part + 3.4 * (64 * _LANES * part * (1 - part)) ** 0.5)


def _votes(values: np.ndarray) -> np.ndarray:
    """For each value a row of random bits that depend on it, as 1 or -1."""
    lanes = np.stack([values, *(mix(values + U64(k)) for k in range(1, _LANES))], axis=1)
    return np.unpackbits(lanes.view(np.uint8), axis=1).view(np.int8) * np.int8(2) - np.int8(1)


def _signs(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(U64)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits each fingerprint of ``a`` differs from each of ``b``."""
    out = np.zeros((len(a), len(b)), np.uint16)
    for k in range(_LANES):
        out += np.bitwise_count(a[:, k, None] ^ b[:, k])
    return out


def fingerprints(shingles: np.ndarray, length: int) -> np.ndarray:
    """The fingerprint of the ``length`` shingles from each place on: the majority of their numbered hashes, bit by bit.

    A window that moves on loses the highest number of its first shingle and gains the next one of the new shingle.
    """
    n = len(shingles)
    if n < length:
        return np.zeros((0, _LANES), U64)
    _, kind = np.unique(shingles, return_inverse=True)
    place = np.arange(n)
    line = np.sort(kind * (2 * n) + place)
    at = np.searchsorted(line, kind * (2 * n) + place)
    before = np.searchsorted(line, kind * (2 * n) + np.maximum(place - length + 1, 0))
    after = np.searchsorted(line, kind * (2 * n) + np.minimum(place + length, n))
    # Running totals may overflow, their differences can't.
    total = np.int16 if length < 1 << 15 else np.int32
    gained = _votes(mix(shingles + (at - before).astype(U64) * _STEP)).cumsum(0, dtype=total)
    lost = _votes(mix(shingles + (after - at - 1).astype(U64) * _STEP)).cumsum(0, dtype=total)
    out = gained[length - 1 :].copy()
    out[1:] -= lost[: n - length]
    return _signs(out)


def _encode(words: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        shingles, first = _shingles(batch["text"], words)
        full = np.flatnonzero(np.diff(first))
        yield pa.record_batch({"item": batch["item"].take(pa.array(full)), "size": np.diff(first)[full], "shingles": packed(shingles[first[i] : first[i + 1]] for i in full)})


def _mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bit = np.unique(unpacked(pa.chunked_array([batch["shingles"]]), U64)[0] & U64((1 << _FILTER_BITS) - 1))
        slot, begin = slices((bit >> U64(6)).astype(np.int64))
        if len(slot):
            yield pa.record_batch({"slot": slot, "bits": np.bitwise_or.reduceat(U64(1) << (bit & U64(63)), begin[:-1]).view(np.int64)})


def _stretches(known: np.ndarray, words: int, least: int, share: float, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each text the part from the first to the last window, at least ``least`` long, of which the benchmark may have ``share``."""
    for batch in bounded(batches, "text"):
        shingles, first = _shingles(batch["text"], words)
        low = shingles & U64((1 << _FILTER_BITS) - 1)
        hit = known[(low >> U64(6)).astype(np.int64)] >> (low & U64(63)) & U64(1) > 0
        hits = np.append(0, np.cumsum(hit))
        rows, parts, whole = [], [], []
        for i in np.flatnonzero(hits[first[1:]] - hits[first[:-1]] >= max(share * least, 1)):
            a, b = first[i], first[i + 1]
            # A window has enough of them if the balance at its end is not below that at its start.
            balance = np.append(0, np.cumsum(hit[a:b] - share)) + 1e-6 * np.arange(b - a + 1)
            if len(balance) <= least:
                continue
            ahead, behind = np.maximum.accumulate(balance[::-1])[::-1], np.minimum.accumulate(balance)
            start, end = np.flatnonzero(ahead[least:] >= balance[:-least]), np.flatnonzero(behind[:-least] <= balance[least:])
            if len(start):
                rows.append(i)
                parts.append(shingles[a + start[0] : a + end[-1] + least])
                whole.append(len(parts[-1]) == b - a)
        yield pa.record_batch({"id": batch["id"].take(pa.array(rows, pa.int64())), "whole": pa.array(whole, pa.bool_()), "shingles": packed(parts)})


def _compare(percent: float, items: pa.Table, texts: pa.Table) -> pa.Table:
    """Text, item and similarity of all windows that match an item of the block, the best one of each pair."""
    own, size = unpacked(items["shingles"], U64)
    first = np.append(0, np.cumsum(size))
    item_print = _signs(np.add.reduceat(_votes(_numbered(np.repeat(np.arange(len(size)), size), own)), first[:-1], dtype=np.int32))
    share, seeds, reach = 2 * percent / (100 + percent), np.unique(own), radius(percent)
    found: dict[tuple[int, int], float] = {}

    def confirm(text: np.ndarray, begin: np.ndarray, length: int, item: np.ndarray, shingles: np.ndarray) -> None:
        pair = np.concatenate([np.repeat(np.arange(len(item)), length), np.repeat(np.arange(len(item)), size[item])])
        both = np.concatenate([shingles[spread(begin, np.full(len(begin), length))], own[spread(first[item], size[item])]])
        side = np.repeat([0, 1], [len(item) * length, len(both) - len(item) * length])
        value = _numbered(2 * pair + side, both)
        order = np.lexsort((value, pair))
        same = (value[order][1:] == value[order][:-1]) & (pair[order][1:] == pair[order][:-1])
        common = np.bincount(pair[order][1:][same], minlength=len(item))
        score = common / (length + size[item] - common)
        for t, i, s in zip(text.tolist(), item.tolist(), score.tolist(), strict=True):
            if round(s * 100, 9) >= percent:
                found[t, i] = max(found.get((t, i), 0.0), s)

    def search(shingles: np.ndarray, offsets: np.ndarray, row: np.ndarray, whole: np.ndarray) -> None:
        hits = np.append(0, np.cumsum(np.isin(shingles, seeds)))
        count = np.diff(offsets)
        for length in np.union1d(size, count[whole & (count < size.max())]).tolist():
            begin = spread(offsets[:-1], np.maximum(count - length + 1, 0))
            begin = begin[hits[begin + length] - hits[begin] >= share * length - 1e-6]
            if not len(begin):
                continue
            text = np.searchsorted(offsets, begin, side="right") - 1
            some, nth = np.unique(text, return_inverse=True)
            moved = np.cumsum(count[some]) - count[some]
            window = fingerprints(shingles[spread(offsets[some], count[some])], length)[begin - offsets[text] + moved[nth]]
            # A text that is shorter than an item is compared as a whole.
            for chosen, fits in ((np.ones(len(begin), bool), size == length), (whole[text] & (count[text] == length), (size > length) & (size * percent <= 100 * length))):
                near, at = np.flatnonzero(fits), np.flatnonzero(chosen)
                if not len(near):
                    continue
                step = max(_MOST // len(near), 1)
                for a in range(0, len(at), step):
                    w, i = np.nonzero(_distance(window[at[a : a + step]], item_print[near]) <= reach)
                    w, i, most = at[a + w], near[i], max(_MOST // (2 * int(size[near].max())), 1)
                    for b in range(0, len(w), most):
                        confirm(row[text[w[b : b + most]]], begin[w[b : b + most]], length, i[b : b + most], shingles)

    whole = texts["whole"].to_numpy()
    shingles, count = unpacked(texts["shingles"], U64)
    offsets = np.append(0, np.cumsum(count))
    _, groups = slices((offsets[1:] - 1) // (_MOST >> 7))
    for a, b in zip(groups[:-1], groups[1:], strict=True):
        search(shingles[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], np.arange(a, b), whole[a:b])
    text, item = np.array(list(found), np.int64).reshape(-1, 2).T
    return pa.table({"id": texts["id"].take(pa.array(text)), "item_id": items["item"].take(pa.array(item)), "similarity": pa.array(list(found.values()), pa.float64())})


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
    words: int = 5, percent: int = 80, item_rows: int = 20_000, part_rows: int = 500,
) -> DataFrame:
    """The documents that contain a benchmark item: id, item_id and the best window's similarity, once for each pair.

    A window as long as an item matches it if their lists of ``words``-word shingles have a weighted Jaccard
    similarity of ``percent`` or more; a shorter text is one window. A-Z are lower-cased. Items and documents with fewer
    words, null texts and items with a null id match nothing. Equal items are reported each; rows that share an id
    are one document. Fingerprints miss a window right at the threshold about once in a thousand.

    ``item_rows`` items and suspicious stretches of ``part_rows`` documents meet in a task.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).alias("text")).where("item is not null and text is not null")
    items = stable(items.mapInArrow(lambda b: _encode(words, b), "item long, size long, shingles binary"))
    n, shortest = items.agg(F.count("*"), F.min("size")).first()
    marks = items.mapInArrow(_mark, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    known = np.zeros(1 << _FILTER_BITS - 6, U64)
    known[marks["slot"].to_numpy()] = marks["bits"].to_numpy().view(U64)
    least = max(int((shortest or 1) * percent / 100), 1)
    share = 2 * percent / (100 + percent)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("text is not null")
    texts = stable(rows.mapInArrow(lambda b: _stretches(known, words, least, share, b), "id long, whole boolean, shingles binary"))
    blocks, parts = n // item_rows + 1, texts.count() // part_rows + 1

    def every(count: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    left = items.select("*", F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("block"), every(parts, "part"))
    right = texts.select("*", F.pmod(F.xxhash64("shingles"), F.lit(parts)).cast("int").alias("part"), every(blocks, "block"))

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        if a.num_rows and b.num_rows:
            return _compare(percent, a, b)
        return pa.table({"id": pa.array([], pa.int64()), "item_id": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(meet, "id long, item_id long, similarity double")
    return found.groupBy(F.col("id").alias(id_column), F.col("item_id").alias(item_column)).agg(F.max("similarity").alias("similarity"))
