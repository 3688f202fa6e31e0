"""Near-duplicate documents: minhash signatures joined on their coordinates, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import LOWER, U64, grams, mix, utf8, word_hashes, word_spans
from carelake.llm.packing import ANSWER, REPORT, answer, bounded, known_to_others, report
from carelake.operators.components import connected_components
from carelake.operators.ranking import stable

COORDINATES = 128
_FACTORS = (mix(np.arange(1, COORDINATES + 1, dtype=U64)) >> U64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text as sorted hashes, and the n + 1 offsets of texts among them.

    A-Z are lower-cased. A text with fewer than ``words`` words has its whole sequence as one shingle.
    """
    data, offsets = utf8(texts)
    data = LOWER[data]
    start, end, first = word_spans(data, offsets)
    hashes = word_hashes(data, start, end)
    windows, sets = grams(hashes, words), []
    for a, b in zip(first[:-1], first[1:], strict=True):
        whole = grams(hashes[a:b], b - a) if a < b < a + words else windows[a : max(b - words + 1, a)]
        whole = np.sort(whole)
        sets.append(whole[np.append(True, whole[1:] != whole[:-1])] if len(whole) else whole)
    return np.concatenate(sets) if sets else np.zeros(0, U64), np.cumsum([0, *map(len, sets)])


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per set and coordinate, the lowest value of a hash function over the set; equal with probability Jaccard."""
    out = np.zeros((len(first) - 1, COORDINATES), np.uint32)
    full = np.flatnonzero(np.diff(first))
    short = (shingles >> U64(32)).astype(np.uint32)
    if len(full):
        for k, factor in enumerate(_FACTORS):
            out[full, k] = np.minimum.reduceat(short * factor, first[full])
    return out


def _sign(words: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", 1 << 19):
        shingles, first = shingle_sets(batch["text"], words)
        full = np.flatnonzero(np.diff(first))
        key = np.zeros((batch.num_rows, 2), U64)
        if len(full):
            key[full, 0] = np.add.reduceat(shingles, first[full])
            key[full, 1] = np.add.reduceat(mix(shingles), first[full])
        signature = signatures(shingles, first)
        yield pa.record_batch({
            "id": batch["id"], "n_shingles": pa.array(np.diff(first)),
            "key": pa.array([x.tobytes() for x in key], pa.binary()), "signature": pa.array([x.tobytes() for x in signature], pa.binary()),
        })


def _coordinates(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of all rows, and a 64-bit value for each coordinate with its content."""
    signature = np.frombuffer(utf8(rows["signature"])[0].tobytes(), np.uint32).reshape(-1, COORDINATES)
    return signature, mix(signature.astype(U64) << U64(8) | np.arange(COORDINATES, dtype=U64)) & ~U64(1)


def _post(least: int, key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
    """Postings of the rows that can have ``least`` coordinates in common with another row.

    All coordinates are ordered the same way for every row: first values that no other row has, then by
    hash, then very frequent ones. Two rows with ``least`` common values share one of the first
    ``COORDINATES - least + 1``, so only these are posted; a row with too many values of its own is skipped.
    """
    signature, value = _coordinates(rows)
    known, hot = known_to_others(value.ravel(), found["data"])
    known, hot = known.reshape(value.shape), hot.reshape(value.shape)
    rank = np.where(known, (value >> U64(2)) + U64(1) + (hot.astype(U64) << U64(62)), U64(0))
    prefix = np.argsort(rank, axis=1)[:, : COORDINATES - least + 1]
    at = np.repeat(np.arange(len(value)), prefix.shape[1])
    posted = (known.sum(1)[at] >= least) & known[at, prefix.ravel()]
    at, column = at[posted], prefix.ravel()[posted]
    short = [x.tobytes() for x in (signature & np.uint32(255)).astype(np.uint8)]
    return pa.table({
        "value": value[at, column].view(np.int64), "hot": hot[at, column], "id": rows["id"].take(pa.array(at)),
        "short": pa.array([short[i] for i in at], pa.binary()),
    })


def forest(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Links that connect all of 0..n-1 that chains of links connect.

    ``linked(i, others)`` tells which others i is linked with. Whatever is reached is not compared again
    but with what is still unreached, so a group around one text costs about one comparison for each member.
    """
    left, links = np.arange(n), [np.zeros((0, 2), np.int64)]
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = linked(at, left)
            new, left = left[hit], left[~hit]
            links.append(np.stack([np.full(len(new), at), new], axis=1))
            queue += new.tolist()
    return np.concatenate(links)


def _merge(least: int, postings: pa.Table) -> pa.Table:
    """Links within each posting list between signatures that agree in ``least`` coordinates."""
    postings = postings.sort_by([("value", "ascending"), ("id", "ascending")])
    value, ids = postings["value"].to_numpy(), postings["id"].to_numpy()
    short = np.frombuffer(utf8(postings["short"])[0].tobytes(), np.uint8).reshape(-1, COORDINATES)
    begin = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    links = [np.zeros((0, 2), np.int64)]
    for a, b in zip(begin, np.append(begin[1:], len(value)), strict=True):
        if b - a > 1:
            own = short[a:b]
            links.append(a + forest(b - a, lambda i, others, own=own: np.count_nonzero(own[others] == own[i], axis=1) >= least))
    pairs = np.unique(ids[np.concatenate(links)], axis=0).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _confirm(words: int, least: int, percent: int, rows: pa.Table) -> pa.Table:
    """Links between rows whose whole shingle sets have a Jaccard similarity of at least ``percent``."""
    shingles, first = shingle_sets(rows["text"], words)
    signature, ids = signatures(shingles, first), rows["id"].to_numpy()
    sets = [shingles[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        hit = np.count_nonzero(signature[others] == signature[i], axis=1) >= least
        for k in np.flatnonzero(hit):
            mine, other = sorted((sets[i], sets[others[k]]), key=len)
            common = int((other[np.minimum(np.searchsorted(other, mine), len(other) - 1)] == mine).sum())
            hit[k] = 100 * common >= percent * (len(mine) + len(other) - common)
        return hit

    links = ids[forest(len(sets), linked)].reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80,
    chunk_rows: int = 2048, hot: int = 256, block_rows: int = 4096,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns for every row the id, n_shingles, component_id (the smallest id that chains of links lead to)
    and kept (whether the row's id is that). A text without words is linked with nothing. A null id
    has a null component_id and is kept.

    Each distinct shingle set takes part once. Its minhash signature is posted under a few coordinates;
    sets that agree in enough of them make up clusters, and within a cluster links are confirmed on
    whole sets. A signature misses a pair right at the threshold about once in a million. Clusters of
    over ``block_rows`` sets are compared block against block in separate tasks; a coordinate value in
    over ``hot`` chunks joins its sets to one cluster without comparing signatures.
    """
    share = percent / 100
    least = int(COORDINATES * share - 5 * (COORDINATES * share * (1 - share)) ** 0.5)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stable(rows.mapInArrow(lambda b: _sign(words, b), "id long, n_shingles long, key binary, signature binary"))
    n = signed.count()
    chunks, buckets = n // chunk_rows + 48, n // (4 * chunk_rows) + 96

    sets = signed.where("id is not null and n_shingles > 0").groupBy("key").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    placed = sets.select(F.pmod(F.xxhash64("id"), F.lit(chunks)).alias("chunk"), "id", "signature")

    def tell(key: tuple, x: pa.Table) -> pa.Table:
        value = _coordinates(x)[1]
        return report(value.ravel(), np.repeat(np.arange(len(value)), COORDINATES), buckets, key[0].as_py())

    known = placed.groupBy("chunk").applyInArrow(tell, REPORT).groupBy("bucket").applyInArrow(lambda t: answer(hot, t), ANSWER)
    postings = stable(placed.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        lambda k, a, b: _post(least, k, a, b), "value long, hot boolean, id long, short binary"))
    merged = (
        postings.where("not hot").groupBy(F.pmod(F.col("value"), F.lit(buckets)).alias("bucket"))
        .applyInArrow(lambda t: _merge(least, t.select(["value", "id", "short"])), "a long, b long")
    )
    frequent = postings.where("hot")
    stars = frequent.join(frequent.groupBy("value").agg(F.min("id").alias("a")), "value").select("a", F.col("id").alias("b"))
    clusters = connected_components(merged.union(stars.where("a < b")), "a", "b")

    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    members = clusters.join(blocks, "component").select(F.col("node").alias("id"), "component", "blocks")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiles = members.withColumn("own", own).withColumn("other", other).select(
        "id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    links = (
        tiles.join(rows.where("id is not null"), "id").groupBy("component", "i", "j")
        .applyInArrow(lambda t: _confirm(words, least, percent, t), "a long, b long")
    )
    groups = connected_components(links, "a", "b")

    ids = sets.select("key", "id").join(groups, F.col("id") == F.col("node"), "left").select("key", F.coalesce("component", "id").alias("component_id"))
    out = signed.select("id", "n_shingles", "key").join(ids, "key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
