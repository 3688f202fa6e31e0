"""Removal of long passages that already occur in a document with a smaller id.

A passage is a window of consecutive units (bytes or words). All equal windows have the same lowest
gram (a short run of units, by hash), which keys the work:

1. Documents are dealt into chunks. A chunk reports the lowest grams of its windows to buckets, which
   answer which of them other documents have too. Text that repeats nowhere goes no further.
2. Runs of windows with a repeated gram travel to the gram's bucket as one piece. There the caller's
   index (a suffix array, a suffix tree) finds equal windows, and each class of equal windows its
   smallest document. A gram found in very many chunks would fill one bucket: its windows are
   dealt out one by one, each by its whole content.
3. The places to cut return to the chunk that holds the text.

The text itself is shuffled once, compressed; all three steps read the same exchange. Only the first of
several equal texts takes part; later copies are cut whole.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import U64, binary_array, grams, lowest, mix, spread, utf8
from carelake.llm.packing import ANSWER, REPORT, answer, compressed, decompressed, known_to_others, report, slices, squeezed, unsqueezed

#: Windows hashed at a time, few enough for a core's cache.
_BLOCK = 1 << 16
#: Bytes of a gram's hash. Grams with equal hashes count as one: that costs time, but no window is missed.
_HASH = 5
#: Units indexed at a time; the index of more would leave the cache and take longer for each unit.
_INDEXED = 1 << 18


@dataclass(frozen=True)
class Passages:
    """What a passage is, and how its text is read, indexed and cut.

    ``read`` gives the units of all texts and the n + 1 offsets of texts among them. ``classes`` numbers
    the windows of the given pieces, in order, so that equal windows have equal numbers. ``cut`` returns
    the result columns for texts and a mask of their removed units.
    """

    window: int
    gram: int
    width: int
    read: Callable[[pa.ChunkedArray], tuple[np.ndarray, np.ndarray]]
    classes: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    cut: Callable[[pa.ChunkedArray, np.ndarray, np.ndarray], dict[str, pa.Array]]
    schema: str


def window_runs(units: np.ndarray, first: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Start, end and value of every run of windows with the same lowest gram; no window crosses texts."""
    found: list[tuple[np.ndarray, ...]] = []
    text_end = np.repeat(first[1:], np.diff(first))
    for lo in range(0, max(len(units) - window + 1, 0), _BLOCK):
        low = lowest(grams(units[lo : lo + _BLOCK + window - 1], gram), window - gram + 1)
        inside = np.arange(lo + window, lo + window + len(low)) <= text_end[lo : lo + len(low)]
        new = np.ones(len(low) + 1, bool)
        new[1:-1] = (low[1:] != low[:-1]) | ~inside[:-1] | ~inside[1:]
        start = np.flatnonzero(new[:-1] & inside)
        found.append((start + lo, np.flatnonzero(new[1:] & inside) + lo + 1, low[start]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, U64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _ordered(texts: pa.Table) -> pa.Table:
    """The chunk with its texts as they were, in the same order whenever it is read."""
    texts = texts.set_column(texts.schema.get_field_index("text"), "text", decompressed(texts["text"]))
    return texts.sort_by([("id", "ascending"), ("text", "ascending")])


def _firsts(texts: pa.Table, found: pa.Table) -> np.ndarray:
    """Which rows are the first of their text."""
    ids = found["firsts"].combine_chunks().flatten()
    return pc.fill_null(pc.is_in(texts["id"], value_set=ids, skip_nulls=True), False).to_numpy().astype(bool)


def _first_runs(p: Passages, texts: pa.Table, found: pa.Table) -> tuple[np.ndarray, ...]:
    """Units of the chunk's first texts; row of each; start, end, value and text of every run of windows."""
    rows = np.flatnonzero(_firsts(texts, found))
    units, first = p.read(texts["text"].take(pa.array(rows)))
    start, end, low = window_runs(units, first, p.window, p.gram)
    value = mix(low) >> U64(64 - 8 * _HASH)
    return rows, units, first, start, end, value, np.searchsorted(first, start, side="right") - 1


def _report(p: Passages, buckets: int, key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
    *_, value, text = _first_runs(p, _ordered(texts), found)
    return report(value, text, buckets, key[0].as_py(), _HASH)


def _pieces(p: Passages, buckets: int, key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
    """The chunk's text around repeated grams, each different piece once, and who has it where, by bucket."""
    texts = _ordered(texts)
    rows, units, first, start, end, value, text = _first_runs(p, texts, found)
    known, hot = known_to_others(value, found["data"], _HASH)
    start, end, value, text, hot = start[known], end[known], value[known], text[known], hot[known]
    if hot.any():
        single = spread(start[hot], (end - start)[hot])
        whole = grams(units, p.window)[single]
        text = np.concatenate([text[~hot], np.repeat(text[hot], (end - start)[hot])])
        start, end = np.concatenate([start[~hot], single]), np.concatenate([end[~hot], single + 1])
        value = np.concatenate([value[~hot], whole])
    size = end - start + p.window - 1
    body = binary_array(units[spread(start, size)].view(np.uint8), np.append(0, np.cumsum(size * p.width))).dictionary_encode()
    piece = body.indices.to_numpy()
    bucket = np.zeros(len(body.dictionary), np.int64)
    bucket[piece] = ((value >> U64(1)) % U64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    buckets_, begin = slices(bucket[order])
    number = np.zeros(len(order), np.int64)
    number[order] = np.arange(len(order))
    data, offsets = utf8(body.dictionary.take(pa.array(order)))
    piece = number[piece]
    order = np.argsort(piece, kind="stable")
    piece, text, start = piece[order], text[order], start[order]
    ids = texts["id"].take(pa.array(rows)).to_numpy()
    has = np.searchsorted(piece, begin)
    spans = list(zip(begin[:-1], begin[1:], has[:-1], has[1:], strict=True))
    holders = np.stack([piece - np.repeat(begin[:-1], np.diff(has)), ids[text], rows[text], start - first[text]], axis=1) if len(piece) else np.zeros((0, 4), np.int64)
    return pa.table({
        "bucket": buckets_, "chunk": np.full(len(buckets_), key[0].as_py()),
        "sizes": squeezed(np.diff(offsets[a : b + 1]) for a, b, _, _ in spans),
        "data": compressed(binary_array(data, offsets[begin])),
        "holders": squeezed(holders[a:b].T for _, _, a, b in spans),
    })


def _classes(p: Passages, units: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``p.classes`` of different pieces, indexed in groups with the same lowest grams, as equal windows have the same.

    A piece whose lowest gram no other has needs no index: whoever holds one of its windows holds all of them."""
    size = np.diff(first)
    windows = size - p.window + 1
    begin = np.cumsum(windows) - windows
    kind = np.arange(int(windows.sum()))
    low = mix(lowest(grams(units, p.gram), p.window - p.gram + 1)[first[:-1]])
    order = np.argsort(low)
    _, bounds = slices(low[order])
    shared = order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
    group = low[shared] % U64(int(size[shared].sum()) // _INDEXED + 1)
    shared = shared[np.argsort(group, kind="stable")]
    _, bounds = slices(np.sort(group))
    used = len(kind)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        own = shared[a:b]
        found = p.classes(units[spread(first[own], size[own])], np.append(0, np.cumsum(size[own])), p.window)
        kind[spread(begin[own], windows[own])] = found + used
        used += int(found.max()) + 1
    return kind


def _cuts(p: Passages, table: pa.Table) -> pa.Table:
    """For every piece's holder, the runs of windows that a document with a smaller id has too."""
    size, count = unsqueezed(table["sizes"])
    data, _ = utf8(decompressed(table["data"]))
    pieces = binary_array(data, np.append(0, np.cumsum(size))).dictionary_encode()
    numbers, length = unsqueezed(table["holders"])
    holders = np.concatenate([x.reshape(4, -1).T for x in np.split(numbers, np.cumsum(length)[:-1])])
    row = np.repeat(np.arange(len(length)), length // 4)
    piece = pieces.indices.to_numpy()[holders[:, 0] + (np.cumsum(count) - count)[row]]
    data, offsets = utf8(pieces.dictionary)
    first = offsets // p.width
    units = data if p.width == 1 else np.frombuffer(data.tobytes(), U64)
    kind = _classes(p, units, first)
    windows = np.diff(first) - p.window + 1
    begin = np.cumsum(windows) - windows
    smallest = np.full(len(windows), np.iinfo(np.int64).max)
    np.minimum.at(smallest, piece, holders[:, 1])
    owner = np.full(int(kind.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(owner, kind, np.repeat(smallest, windows))
    of = np.repeat(np.arange(len(piece)), windows[piece])
    nth = spread(np.zeros(len(piece), np.int64), windows[piece])
    later = owner[kind[begin[piece][of] + nth]] < holders[of, 1]
    edge = np.ones(len(later) + 1, bool)
    edge[1:-1] = (later[1:] != later[:-1]) | (of[1:] != of[:-1])
    a, b = np.flatnonzero(edge[:-1] & later), np.flatnonzero(edge[1:] & later)
    start = holders[of[a], 3]
    cuts = np.stack([holders[of[a], 2], start + nth[a], start + nth[b] + p.window], axis=1)
    rows, begin = slices(row[of[a]])
    return pa.table({
        "chunk": table["chunk"].take(pa.array(rows)), "firsts": pa.nulls(len(rows), pa.list_(pa.int64())),
        "data": squeezed(cuts[a:b].T for a, b in zip(begin[:-1], begin[1:], strict=True)),
    })


def loosened(kind: pa.DataType) -> pa.DataType:
    """The type with every part nullable, as Spark declares the columns that a function returns."""
    if pa.types.is_struct(kind):
        return pa.struct([pa.field(f.name, loosened(f.type)) for f in kind])
    if pa.types.is_map(kind):
        return pa.map_(loosened(kind.key_type), loosened(kind.item_type))
    return pa.list_(loosened(kind.value_type)) if pa.types.is_list(kind) else kind


def _result(p: Passages, extra: bool, key: tuple, texts: pa.Table, found: pa.Table) -> pa.Table:
    texts = _ordered(texts)
    _, first = p.read(texts["text"])
    numbers, length = unsqueezed(found["data"])
    cuts = np.concatenate([np.zeros((0, 3), np.int64), *[x.reshape(3, -1).T for x in np.split(numbers, np.cumsum(length)[:-1])]])
    depth = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(depth, first[cuts[:, 0]] + cuts[:, 1], 1)
    np.add.at(depth, first[cuts[:, 0]] + cuts[:, 2], -1)
    copy = ~_firsts(texts, found) & texts["id"].is_valid().to_numpy().astype(bool) & (np.diff(first) >= p.window)
    removed = (np.cumsum(depth[:-1]) > 0) | np.repeat(copy, np.diff(first))
    return pa.table({"id": texts["id"], **p.cut(texts["text"], first, removed), **({"rest": texts["rest"].cast(loosened(texts["rest"].type))} if extra else {})})


def without_repeats(docs: DataFrame, p: Passages, chunk_rows: int = 256, hot: int = 4096) -> DataFrame:
    """``p.cut``'s columns for every row of ``docs`` (id long, text string, optionally rest: passed on).

    ``chunk_rows`` documents on average are held in a task at a time; a gram in over ``hot`` chunks is
    dealt out by whole windows. Rows with a null id are kept as they are and cut nothing from others.
    """
    rows = docs.count()
    chunks, buckets = rows // chunk_rows + 1, rows // (16 * chunk_rows) + 96

    def chunk(id_: Column) -> Column:
        return F.pmod(F.xxhash64(id_), F.lit(chunks)).alias("chunk")

    spread_id = F.coalesce("id", F.xxhash64("text"))
    texts = docs.select(chunk(spread_id), "*").withColumn("text", F.arrow_udf(compressed, "binary")("text"))
    firsts = (
        docs.where("id is not null").groupBy(F.md5(F.coalesce("text", F.lit(""))).alias("key")).agg(F.min("id").alias("id"))
        .groupBy(chunk(F.col("id"))).agg(F.collect_list("id").alias("firsts"))
        .withColumn("data", F.lit(None).cast("binary"))
    )

    def by_chunk(step: Callable, found: DataFrame, schema: str) -> DataFrame:
        return texts.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(step, schema)

    reports = by_chunk(lambda k, a, b: _report(p, buckets, k, a, b), firsts, REPORT)
    known = reports.groupBy("bucket").applyInArrow(lambda t: answer(hot, t, _HASH), ANSWER)
    pieces = by_chunk(lambda k, a, b: _pieces(p, buckets, k, a, b), firsts.unionByName(known), "bucket long, chunk long, sizes binary, data binary, holders binary")
    cuts = pieces.groupBy("bucket").applyInArrow(lambda t: _cuts(p, t), ANSWER)
    extra = "rest" in docs.columns
    rest = f", rest {docs.schema['rest'].dataType.simpleString()}" if extra else ""
    return by_chunk(lambda k, a, b: _result(p, extra, k, a, b), firsts.unionByName(cuts), f"id long, {p.schema}{rest}")
