"""Exact token counts of every prefix of a text, so that limits are answered without encoding again."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.packing import bounded

#: Words whose counts a task remembers; beyond that it starts anew.
_REMEMBERED = 1 << 19
_NEVER = 1 << 62
#: Which characters below U+3001 are white space; there are none above.
_WHITE = np.array([regex.match(r"\s", chr(c)) is not None for c in range(0x3002)])


class WordTokens:
    """A byte-pair vocabulary whose last piece of a word is marked, from a tokenizer's JSON file.

    Merging works in order of rank, and a prefix of a word's tokens is always the encoding of the text it
    covers. So the encoding of a prefix is that of a shorter one and one more token: the only token that the
    one before it doesn't merge with.
    """

    def __init__(self, file: bytes) -> None:
        content = json.loads(file)
        model, steps = content["model"], content["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or [x["type"] for x in content["normalizer"]["normalizers"]] != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a vocabulary of lower-case words with marked ends")
        self.word = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(x["content"]) for x in content["added_tokens"]) or r"(?!)")
        # Bytes that can't be printed are written as letters from U+0100 on.
        printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        letter = {b: chr(b) for b in printed} | {b: chr(0x100 + i) for i, b in enumerate(sorted({*range(256)} - {*printed}))}
        byte = {c: b for b, c in letter.items()}
        #: Tokens by content, within a word and at its end. A number is also the rank of the merge that makes it.
        self.inner = {bytes([b]): b - 512 for b in letter}
        self.last = {bytes([b]): b - 256 for b in letter}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ended = right.endswith("</w>")
            a, b = (bytes(byte[c] for c in x) for x in (left, right.removesuffix("</w>")))
            parts = self.inner[a], (self.last if ended else self.inner)[b]
            self.merges[parts], self.parts[rank] = rank, parts
            if self.apart(*parts, rank):
                (self.last if ended else self.inner)[a + b] = rank
        #: Both as one tree: a node has the following bytes, and the tokens that end there.
        self.trie: list = [{}, None, None]
        for kind, vocabulary in ((1, self.inner), (2, self.last)):
            for content, token in vocabulary.items():
                node = self.trie
                for b in content:
                    node = node[0].setdefault(b, [{}, None, None])
                node[kind] = token
        #: For each prefix of the last word seen: its last token, how many it has within a word and as a whole
        #: word, and the tokens begun in it with their starts.
        self.way: list[tuple] = [(0, 0, 0, [(0, self.trie)])]
        self.seen = b""
        self.known: dict[str, bytes] = {}
        self.apart = lru_cache(1 << 18)(self.apart)

    def apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether two neighbouring tokens come about without a merge across their border before rank ``until``."""
        gone_right, y = until, right
        while True:
            gone_left, x = until, left
            while True:
                # Of equal merges the left one comes first: it may take y from its token, but not x.
                rank = self.merges.get((x, y), _NEVER)
                if rank < gone_left and rank <= gone_right:
                    return False
                if x < 0:
                    break
                gone_left, x = x, self.parts[x][1]
            if y < 0:
                return True
            gone_right, y = y, self.parts[y][0]

    def _extend(self, byte: int) -> None:
        """Go one byte on: which token ends there, within a word and as its last, and how many there are then."""
        way = self.way
        inner = n_inner = n_last = 0
        begun = []
        for start, (following, _, _) in way[-1][3]:
            node = following.get(byte)
            if node is None:
                continue
            begun.append((start, node))
            _, token, ending = node
            if token is not None and not n_inner and (not start or self.apart(way[start][0], token)):
                inner, n_inner = token, way[start][1] + 1
            if ending is not None and not n_last and (not start or self.apart(way[start][0], ending)):
                n_last = way[start][1] + 1
        begun.append((len(way), self.trie))
        way.append((inner, n_inner, n_last, begun))

    def prefixes(self, word: str) -> np.ndarray:
        """How many tokens the first 1, 2, ... letters of a word have. Words in order share most of the work."""
        data, n = word.encode(), 0
        for a, b in zip(data, self.seen, strict=False):
            if a != b:
                break
            n += 1
        del self.way[n + 1 :]
        for byte in data[n:]:
            self._extend(byte)
        self.seen = data
        out = [x[2] for x in self.way[1:]]
        if len(data) > len(word):
            out = [x for x, following in zip(out, data[1:] + b" ", strict=True) if following & 0xC0 != 0x80]
        if word[0] == "'":
            # A cut ending such as 'r of 're is not one word.
            for end in range(1, len(word)):
                parts = self.word.findall(word[:end])
                if len(parts) > 1:
                    out[end - 1] = sum(self.prefixes(x)[-1] for x in parts)
        return np.array(out, np.int32)

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        for word in sorted(words.difference(self.known)):
            self.known[word] = self.prefixes(word).tobytes()

    def _within(self, text: str, lower: str, words: list[str]) -> np.ndarray:
        """How many tokens the first 1, 2, ... characters of a text have, from those of its words."""
        within = np.frombuffer(b"".join([self.known[x] for x in words]), np.int32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        total = within[np.cumsum(size) - 1]
        solid = ~_WHITE[np.minimum(np.frombuffer(lower.encode("utf-32-le"), np.uint32), len(_WHITE) - 1)]
        out = np.append(0, within + np.repeat(np.cumsum(total) - total, size))[np.cumsum(solid)]
        return out if len(lower) == len(text) else out[np.cumsum([len(c.lower()) for c in text]) - 1]

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """How many tokens the first 1, 2, ... characters of each text have. Special tokens in it count as one each."""
        parts: list[tuple[int, str, int]] = []
        for row, text in enumerate(texts):
            done = 0
            for special in self.special.finditer(text):
                parts.append((row, text[done : special.end()], len(special[0])))
                done = special.end()
            parts.append((row, text[done:], 0))
        plain = [unicodedata.normalize("NFC", x) for _, x, _ in parts]
        # Letter by letter: a closing sigma is like any other.
        lower = [x.replace("Σ", "σ").lower() for x in plain]
        words = [self.word.findall(x) for x in lower]
        self._learn(set().union(*words))
        out: list[list[np.ndarray]] = [[] for _ in texts]
        before = [0] * len(texts)
        for (row, _, special), *part in zip(parts, plain, lower, words, strict=True):
            count = self._within(*part) + before[row]
            if special:
                # Until its last character, a special token is ordinary text.
                at = len(count) - special
                before[row] = count[-1] = (count[at - 1] if at else before[row]) + 1
            out[row].append(count)
        return [np.concatenate(x).astype(np.int32) for x in out]


@lru_cache(1)
def _vocabulary(file: bytes) -> WordTokens:
    return WordTokens(file)


def count_tokens(docs: DataFrame, tokenizer: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id, n_bytes (of the text as UTF-8) and ``counts``: the tokens of each prefix of the text.

    ``tokenizer`` is the content of a tokenizer's JSON file (see ``WordTokens``). The n-th entry is how many
    tokens the first n characters have when they are encoded alone, without begin and end tokens; the last one
    is the whole text's. Characters are those of the text's composed form (NFC), which nearly every text is in.
    A null or empty text has no entries. Other columns are not read.
    """
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = _vocabulary(tokenizer)
        for batch in bounded(batches, "text"):
            found = v.counts([x or "" for x in batch["text"].to_pylist()])
            ends = np.cumsum([0, *map(len, found)])
            yield pa.record_batch({"id": batch["id"], "n_bytes": batch["n_bytes"], "counts": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(found)))})

    text = F.col(text_column)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(step, "id long, n_bytes long, counts array<int>").withColumnRenamed("id", id_column)


def n_tokens(counts: Column) -> Column:
    """The tokens of the whole text."""
    return F.coalesce(F.try_element_at(counts, F.lit(-1)), F.lit(0)).cast("long")


def tokens_until(counts: Column, characters: Column) -> Column:
    """The tokens of the text's first ``characters`` characters."""
    return F.coalesce(F.get(counts, F.least(characters, F.size(counts)) - 1), F.lit(0)).cast("long")


def longest_within(counts: Column, budget: int) -> Column:
    """How many characters the longest prefix of at most ``budget`` tokens has."""
    # One more character may join tokens, so a longer prefix can have fewer: the last fit counts.
    too_long = F.array_position(F.transform(F.reverse(counts), lambda n: n <= budget), True)
    return F.when(too_long > 0, F.size(counts) - too_long + 1).otherwise(0).cast("long")
