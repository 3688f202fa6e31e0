"""SentencePiece encoding with merge-dropout, for byte-pair models, and decoding without loss."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import U64, binary_array, mix, spread, utf8
from carelake.llm.packing import bounded

_BLANK = "▁"
_NONE = np.int64(1) << 62
#: Groups of more letters are rare and keep their agenda in a heap.
_LONG = 1000


class Vocabulary:
    """The pieces of a model: how letters map to them, which neighbours merge, and what each decodes to."""

    def __init__(self, model: bytes) -> None:
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(sp)) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.byte = np.zeros(256, np.int64)
        names: dict[str, int] = {}
        content = [b""] * len(sp)
        for i in ids:
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte[int(piece[3:5], 16)] = i
                content[i] = bytes([int(piece[3:5], 16)])
            else:
                names[piece] = i
                content[i] = piece.replace(_BLANK, " ").encode()
        self.size = np.array([len(x) for x in content])
        self.begin, self.content = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(content), np.uint8)
        self.letter = np.full(0x110000, -1, np.int32)
        for piece, i in names.items():
            if len(piece) == 1:
                self.letter[ord(piece)] = i
        self.letter[0x20], self.letter[ord(_BLANK)] = self.letter[ord(_BLANK)], -1
        ranks = {i: r for r, i in enumerate(sorted(names.values(), key=lambda i: (-sp.get_score(i), i)))}
        self.ranked = np.array(sorted(ranks, key=ranks.__getitem__))
        merges = [(names[p[:k]] << 20 | names[p[k:]], ranks[i]) for p, i in names.items() for k in range(1, len(p)) if p[:k] in names and p[k:] in names]
        # An open hash table: a key lies in its slot or in one of the next, before the first empty one.
        self.bits = max(len(merges).bit_length() + 3, 8)
        self.keys, self.values = np.full((1 << self.bits) + 64, -1, np.int64), np.full((1 << self.bits) + 64, _NONE)
        keys, values = np.array(merges, np.int64).reshape(-1, 2).T
        for slot, key, value in zip(self._slot(keys).tolist(), keys.tolist(), values.tolist(), strict=True):
            while self.keys[slot] >= 0:
                slot += 1
            self.keys[slot], self.values[slot] = key, value

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(U64) * U64(0x9E3779B97F4A7C15) >> U64(64 - self.bits)).astype(np.int64)

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that two neighbours merge into; _NONE if they don't."""
        keys = left.astype(np.int64) << 20 | right
        slot = self._slot(keys)
        found = np.where((left >= 0) & (right >= 0), self.keys[slot], -1)
        out = np.where(found == keys, self.values[slot], _NONE)
        open_ = np.flatnonzero((found != keys) & (found >= 0))
        while len(open_):
            slot[open_] += 1
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found >= 0)]
        return out


@lru_cache(maxsize=4)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def segment(letters: np.ndarray, size: np.ndarray, key: np.ndarray, v: Vocabulary, dropout: float) -> np.ndarray:
    """Merge neighbouring pieces within groups of ``size`` letters; returns pieces where they begin, else -2.

    Every group keeps an agenda of its possible merges. In each round all groups do their best one: the highest
    score, leftmost among equals. A merge whose hash with ``key`` falls under ``dropout`` is struck off the agenda;
    what it would have joined may still merge with others. Groups come longest first, so each round reads only
    those that can still have a merge.
    """
    n, begin = len(letters), np.cumsum(size) - size
    group = np.repeat(np.arange(len(size), dtype=np.int32), size)
    piece = np.append(letters, -1).astype(np.int64)
    after, before, group = np.arange(1, n + 2), np.arange(-1, n), np.append(group, -1)
    limit = U64(min(int(dropout * 2**64), 2**64 - 1))

    def offers(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = np.where(group[left] == group[right], v.merge(piece[left], piece[right]), _NONE)
        if dropout > 0:
            some = np.flatnonzero(rank < _NONE)
            rank[some[mix(key[left[some]] ^ mix(rank[some].astype(U64))) <= limit]] = _NONE
        return np.where(rank < _NONE, rank << 32 | left, _NONE)

    def merge(best: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left = best & 0xFFFFFFFF
        right = after[left]
        piece[left], piece[right] = v.ranked[best >> 32], -2
        after[left] = after[right]
        before[after[left]] = left
        agenda[right] = _NONE
        earlier = np.maximum(before[left], 0)
        agenda[left], new = offers(left, after[left]), offers(earlier, left)
        inner = earlier < left
        agenda[earlier[inner]] = new[inner]
        return left, earlier

    agenda = np.append(offers(np.arange(n), np.arange(1, n + 1)), _NONE)
    long = int((size > _LONG).sum())
    for a, b in zip(begin[:long], (begin + size)[:long], strict=True):
        heap = agenda[a:b][agenda[a:b] < _NONE].tolist()
        heapq.heapify(heap)
        while heap:
            best = heapq.heappop(heap)
            if agenda[best & 0xFFFFFFFF] == best:
                for at in np.unique(merge(np.array([best]))):
                    if agenda[at] < _NONE:
                        heapq.heappush(heap, int(agenda[at]))
    for done in range(1, min(int(size.max(initial=0)), _LONG)):
        groups = int(np.searchsorted(-size, -done))
        if groups <= long:
            break
        best = np.minimum.reduceat(agenda[: begin[groups - 1] + size[groups - 1]], begin[long:groups])
        best = best[best < _NONE]
        if not len(best):
            break
        merge(best)
    return piece[:n]


def encode(texts: pa.Array, keys: np.ndarray, v: Vocabulary, dropout: float) -> pa.Array:
    """Piece ids of every text; null for a null text. ``keys`` (64-bit) decide which merges a text leaves out."""
    strings = ["" if not x else " " + x for x in texts.to_pylist()]
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    length = np.array([len(x) for x in strings], np.int64)
    text = np.repeat(np.arange(len(strings)), length)
    letters = v.letter[codes]
    blank = codes == 0x20
    # No piece has a blank after another letter, so merges stay within blanks and what follows them.
    new = np.ones(len(codes), bool)
    new[1:] = (blank[1:] & ~blank[:-1]) | (text[1:] != text[:-1]) | (letters[1:] < 0) | (letters[:-1] < 0)
    begin = np.flatnonzero(new)
    size = np.diff(np.append(begin, len(codes)))
    order = np.argsort(-size, kind="stable")
    source = spread(begin[order], size[order])
    within = source - (np.cumsum(length) - length)[text[source]]
    piece = np.empty(len(codes), np.int64)
    piece[source] = segment(letters[source], size[order], mix(keys[text[source]] + within.astype(U64)), v, dropout)
    place = np.flatnonzero(piece > -2)
    piece = piece[place]
    size = np.ones(len(place), np.int64)
    raw = np.flatnonzero(piece < 0)
    spelled = [chr(c).encode() for c in codes[place[raw]].tolist()]
    size[raw] = [len(x) for x in spelled]
    end = np.cumsum(size)
    ids = np.repeat(piece, size)
    ids[spread(end[raw] - size[raw], size[raw])] = v.byte[np.frombuffer(b"".join(spelled), np.uint8)]
    count = np.concatenate([[0], end])[np.searchsorted(place, np.append(0, np.cumsum(length)))]
    mask = texts.is_null() if texts.null_count else None
    return pa.ListArray.from_arrays(pa.array(count.astype(np.int32)), pa.array(ids.astype(np.int32)), mask=mask)


def decode(ids: pa.Array, v: Vocabulary) -> pa.Array:
    """The texts that ``encode`` was given."""
    flat = ids.flatten().to_numpy()
    count = np.where(ids.is_valid().to_numpy(zero_copy_only=False), np.diff(ids.offsets.to_numpy()), 0)
    data = v.content[spread(v.begin[flat], v.size[flat])]
    end = np.concatenate([[0], np.cumsum(v.size[flat])])[np.append(0, np.cumsum(count))]
    # Every text that isn't empty begins with a blank that encode put there.
    solid = np.ones(len(data), bool)
    solid[end[:-1][end[1:] > end[:-1]]] = False
    texts = binary_array(data[solid], end - np.append(0, np.cumsum(end[1:] > end[:-1]))).cast(pa.binary()).cast(pa.string())
    return pa.compute.if_else(ids.is_valid(), texts, pa.scalar(None, pa.string()))


def encode_texts(docs: DataFrame, model: bytes, dropout: float = 0.1, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id and ``ids``, the text's pieces under the given SentencePiece model (its file's content).

    Each possible merge is left out with probability ``dropout``, decided by a hash of the seed, the row's id,
    the place and the merge: another seed gives other pieces, a rerun the same ones. With 0, the pieces are the
    model's own. Letters that the model lacks, and U+2581, become byte pieces. A null text has null ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for batch in bounded(batches, "text", 1 << 18):
            keys = mix(batch["key"].to_numpy().view(U64))
            yield pa.record_batch({"id": batch["id"], "ids": encode(batch["text"], keys, v, dropout)})

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(F.lit(seed), F.col(id_column).cast("long")).alias("key"))
    return rows.mapInArrow(step, "id long, ids array<int>").withColumnRenamed("id", id_column)


def decode_texts(encoded: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text that each row's ids stand for."""
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                yield pa.record_batch({"row": batch["row"], "text": decode(batch["ids"], v)})

    others = [c for c in encoded.columns if c != text_column]
    nested = encoded.select(F.struct(*others).alias("row"), F.col(ids_column).cast("array<int>").alias("ids"))
    row = encoded.select(*others).schema.simpleString()
    return nested.mapInArrow(step, f"row {row}, text string").select("row.*", F.col("text").alias(text_column))
