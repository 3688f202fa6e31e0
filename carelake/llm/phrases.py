"""Phrases of two to four words that occur together more often than their parts let expect.

A phrase can only be frequent if its beginning is. So phrases are counted by length: the frequent ones of one
length make up a trie that every task walks from all positions of its texts at once, and only where one of them
stands is it counted with the word that follows. The counts of all tasks are added up in a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.hashing import LOWER, U64, binary_array, mix, spread, utf8, word_hashes, word_spans
from carelake.llm.packing import bounded
from carelake.llm.tries import LARGEST_ALPHABET, Trie
from carelake.operators.ranking import stable

UNKNOWN = "und"
#: A-Z to a-z; marks that end a piece of text to a line feed.
_PLAIN = LOWER.copy()
_PLAIN[list(b".,;:!?")] = 0x0A
_ENDS = np.isin(np.arange(256), range(0x0A, 0x0E))
_MARK = U64(0x9E3779B97F4A7C15)


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Bytes, starts and ends of all words, a number for each word of a language, the piece it is in, and its row."""
    data, offsets = utf8(batch["text"])
    data = _PLAIN[data]
    start, end, first = word_spans(data, offsets)
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))
    words = mix(word_hashes(data, start, end) ^ batch["tongue"].to_numpy().view(U64)[row])
    return data, start, end, words, np.cumsum(_ENDS[data])[start] + row, row


def _counted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key stands first, and how often it occurs."""
    _, at, count = np.unique(key, return_index=True, return_counts=True)
    return at, count


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", 1 << 22):
        data, start, end, words, _, row = _read(batch)
        at, count = _counted(words)
        size = (end - start)[at]
        text = binary_array(data[spread(start[at], size)], np.append(0, np.cumsum(size))).cast(pa.binary()).cast(pa.string())
        yield pa.record_batch({"id": words[at].view(np.int64), "lang": batch["lang"].take(pa.array(row[at])), "word": text, "n": count})


def _count_longer(texts: DataFrame, phrases: np.ndarray) -> DataFrame:
    """Occurrences in each batch of the given phrases (rows of words) with the word after them."""
    length = phrases.shape[1]
    alphabet, symbols = np.unique(phrases, return_inverse=True)
    trie = Trie(symbols.reshape(phrases.shape))

    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 22):
            _, _, _, words, piece, _ = _read(batch)
            words = words.view(np.int64)
            symbol = np.minimum(np.searchsorted(alphabet, words), len(alphabet) - 1)
            row = trie.rows(np.where(alphabet[symbol] == words, symbol, -1), length)
            n = max(len(words) - length, 0)
            at = np.flatnonzero((row[:n] >= 0) & (piece[:n] == piece[length:]))
            last = words[at + length]
            first, count = _counted(mix(row[at].astype(U64) * _MARK ^ last.view(U64)))
            columns = [*phrases[row[at[first]]].T, last[first]]
            yield pa.record_batch({**{f"w{k}": x for k, x in enumerate(columns)}, "n": count})

    return texts.mapInArrow(step, "".join(f"w{k} long, " for k in range(length + 1)) + "n long")


def frequent_phrases(texts: DataFrame, words: DataFrame, longest: int, min_count: int, block_phrases: int) -> DataFrame:
    """All phrases of up to ``longest`` words (ids of ``words``) with ``min_count`` or more occurrences: words, n."""
    level = words.select(F.col("id").alias("w0"), "n")
    found = [level.select(F.array("w0").alias("words"), "n")]
    for length in range(1, longest):
        columns = [f"w{k}" for k in range(length)]
        # A trie has a bounded number of phrases; further ones get a pass of their own.
        blocks = -(-level.count() // block_phrases)
        block = F.pmod(F.xxhash64(*columns), F.lit(max(blocks, 1)))
        counts = []
        for b in range(blocks):
            rows = level.where(block == b).select(columns).toArrow()
            if rows.num_rows:
                counts.append(_count_longer(texts, np.stack([c.to_numpy() for c in rows.columns], axis=1)))
        if not counts:
            break
        longer = reduce(DataFrame.union, counts).groupBy(*columns, f"w{length}").agg(F.sum("n").alias("n"))
        level = stable(longer.where(F.col("n") >= min_count))
        found.append(level.select(F.array(*columns, f"w{length}").alias("words"), "n"))
    return reduce(DataFrame.union, found)


def _slices(words: Column) -> Column:
    """All shorter phrases of two words or more within a phrase."""
    def of(length: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda at: F.slice(words, at, length))

    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), of))


def collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 4, min_count: int = 30,
    inside_percent: int = 80, top: int = 2000, block_phrases: int = 1 << 19,
) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words by how much they stick together.

    A-Z are lower-cased. Space and tab part words; ``.,;:!?`` and line ends also part phrases. Phrases with fewer than
    ``min_count`` occurrences (a) are left out. Cut after any of its words, a phrase has two parts, with l and r
    occurrences; its score is the lowest floor(2,000,000 a / (l + r)) of all cuts, the first of equal ones. A phrase within a
    longer one is left out if that has at least ``inside_percent`` of its occurrences.

    Returns lang (``und`` for null), rank, phrase, a, l, r, n (all words of the language) and score, by descending
    score and a, then by phrase. A null text is empty; repeated rows count each. Other columns are not read.
    """
    if not 0 < block_phrases * longest <= LARGEST_ALPHABET:
        raise ValueError("a block has more words than a trie can tell apart")
    lang = F.coalesce(F.col(lang_column), F.lit(UNKNOWN))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("tongue"), F.col(text_column).alias("text")).where("text is not null")
    counted = texts.mapInArrow(_count_words, "id long, lang string, word string, n long")
    words = stable(counted.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n")))
    frequent = words.where(F.col("n") >= min_count)
    phrases = stable(frequent_phrases(texts, frequent, longest, min_count, block_phrases))

    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")
    cuts = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    left, right = (phrases.select(F.col("words").alias(x), F.col("n").alias(x[0])) for x in ("left_words", "right_words"))
    cuts = cuts.withColumn("left_words", F.expr("slice(words, 1, cut)")).withColumn("right_words", F.expr("slice(words, cut + 1, size(words))"))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(20, 0)) div (l + r)")
    cuts = cuts.join(left, "left_words").join(right, "right_words")
    scored = cuts.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best")).select("words", "a", "best.*")

    within = candidates.where(F.size("words") > 2).select(F.explode(_slices(F.col("words"))).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    apart = scored.join(within, "words", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * inside_percent))

    spelling = apart.select("words", F.posexplode("words").alias("place", "id")).join(frequent.select("id", "lang", "word"), "id")
    spelling = spelling.groupBy("words").agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("parts"))
    named = apart.join(spelling, "words").withColumn("phrase", F.array_join("parts.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
