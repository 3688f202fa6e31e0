"""Language identification with hyperdimensional profiles of letter trigrams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.hashing import U64, mix
from carelake.llm.packing import bounded

DIMENSIONS = 512
UNKNOWN = "und"
#: Letters beyond this code point share vectors by remainder.
_CODES = 1 << 13


def _letter_table() -> np.ndarray:
    """For each code of the basic plane: 0 for what is no letter, else the lower-case letter's code."""
    table = np.zeros(1 << 16, np.uint16)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0]) % (_CODES - 1) + 1
    return table


_LETTERS = _letter_table()


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter trigrams of a text and their counts; what lies between words counts as one blank."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    letters = _LETTERS[np.minimum(codes, 0xFFFF)].astype(np.int64)
    far = codes > 0xFFFF
    if far.any():
        letters[far] = [chr(c).isalpha() and c % (_CODES - 1) + 1 for c in codes[far].tolist()]
    letters = letters[(letters > 0) | (np.append(0, letters[:-1]) > 0)]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = np.concatenate([[0], letters, [0] * int(letters[-1] > 0)])
    return np.unique(letters[:-2] * _CODES * _CODES + letters[1:-1] * _CODES + letters[2:], return_counts=True)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each letter code."""
    words = mix(mix(letters.astype(U64) + U64(1))[:, None] + np.arange(DIMENSIONS // 64, dtype=U64))
    return np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


class Profiles:
    """Trigram vectors: the product of its letters' vectors, each permuted by its place. Made when first met."""

    def __init__(self) -> None:
        self.known = np.zeros(0, np.int64)
        self.vectors = np.zeros((0, DIMENSIONS), np.float32)

    def learn(self, grams: np.ndarray) -> None:
        if len(self.known) > 50_000:  # about 100 MB
            self.known, self.vectors = self.known[:0], self.vectors[:0]
        fresh = np.setdiff1d(grams, self.known)
        if not len(fresh):
            return
        bound = letter_vectors(fresh % _CODES)
        for place in (1, 2):
            bound = bound * np.roll(letter_vectors(fresh // _CODES**place % _CODES), place, axis=1)
        known = np.concatenate([self.known, fresh])
        order = np.argsort(known)
        self.known, self.vectors = known[order], np.concatenate([self.vectors, bound.astype(np.float32)])[order]

    def bundles(self, texts: list[str | None]) -> Iterator[np.ndarray | None]:
        """For each text, the sum of the vectors of all its trigrams; None for a text without letters."""
        counted = [trigrams(text or "") for text in texts]
        self.learn(np.unique(np.concatenate([grams for grams, _ in counted])))
        for grams, counts in counted:
            yield counts.astype(np.float32) @ self.vectors[np.searchsorted(self.known, grams)] if len(grams) else None


def _sum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    profiles, total = Profiles(), {}
    for batch in bounded(batches, "text"):
        for lang, vector in zip(batch["lang"].to_pylist(), profiles.bundles(batch["text"].to_pylist()), strict=True):
            if vector is not None:
                # Every text weighs the same, long or short.
                total[lang] = total.get(lang, 0) + vector.astype(np.float64) / np.linalg.norm(vector)
    places = np.arange(DIMENSIONS)
    for lang, vector in total.items():
        yield pa.record_batch({"lang": pa.array([lang] * DIMENSIONS), "place": places, "value": vector})


def learn_prototypes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", sample_rows: int = 20_000) -> dict[str, np.ndarray]:
    """One unit vector per language: the bundle of its labelled texts.

    Of each language about ``sample_rows`` labelled rows, picked by the hash of their ids, are enough to learn
    from; of a language with fewer, all are used, however many rows the others have. Tasks send one vector for
    each language; the result has ``DIMENSIONS`` numbers for each. The label "und" counts as none.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).where(F.col("lang") != UNKNOWN)
    rows = rows.withColumn("pick", F.pmod(F.xxhash64("id"), F.lit(1 << 40)))
    # Ids that are all null or equal have one hash: the lowest is always taken, so that no language is left out.
    shares = rows.groupBy("lang").agg(F.greatest(F.min("pick"), (F.lit(float(sample_rows << 40)) / F.count("*")).cast("long")).alias("last"))
    rows = rows.join(F.broadcast(shares), "lang").where("pick <= last").select("text", "lang")
    sums = rows.mapInArrow(_sum, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    found: dict[str, np.ndarray] = {}
    for lang, place, value in sums.orderBy("lang", "place").toLocalIterator():
        found.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: vector / np.linalg.norm(vector) for lang, vector in found.items()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_column: str = "text") -> DataFrame:
    """Add lang_pred, the language whose prototype has the highest cosine with the text's bundle, and score, that cosine.

    A text that is null or has no letter gets "und" and 0. If no language was learned, any other text gets null and 0.
    The text is read whole; no other column has any influence. Columns named lang_pred or score are replaced.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values())).reshape(-1, DIMENSIONS)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        profiles = Profiles()
        for batch in bounded(batches, "text"):
            langs, scores = [], []
            for vector in profiles.bundles(batch["text"].to_pylist()):
                cosines = matrix @ vector / np.linalg.norm(vector) if names and vector is not None else np.zeros(1)
                best = int(np.argmax(cosines))
                langs.append(UNKNOWN if vector is None else names[best] if names else None)
                scores.append(float(min(max(cosines[best], 0.0), 1.0)))
            yield pa.record_batch({"row": batch["row"], "lang_pred": pa.array(langs, pa.string()), "score": pa.array(scores, pa.float64())})

    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    nested = docs.select(F.struct(*others).alias("row"), F.col(text_column).alias("text"))
    row = docs.select(*others).schema.simpleString()
    return nested.mapInArrow(predict, f"row {row}, lang_pred string, score double").select("row.*", "lang_pred", "score")


def held_out(id_column: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the part that models are tested on: one of ``folds``, by the CRC of its id."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == 0, F.lit(False))
