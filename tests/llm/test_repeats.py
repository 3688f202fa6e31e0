"""Removal of repeated byte strings and passages, against a brute-force version on small made-up texts."""

import random
import re

import numpy as np
import pytest

from carelake.llm.byte_dedup import equal_strings, remove_repeated_bytes
from carelake.llm.hashing import grams, lowest
from carelake.llm.repeats import Passages, _classes
from carelake.llm.suffix_array import common_prefixes, suffix_array
from carelake.llm.word_dedup import remove_repeated_passages

DOCS = "doc_id long, text string"


def texts(seed, repeated_ids):
    r = random.Random(seed)
    rows = []
    for i in range(60):
        text = r.choice([" ", "\n", "  "]).join(r.choice(["a", "be", "sea", "dé", "e\0", "ff", "gross"]) for _ in range(r.choice([0, 3, 30, 80])))
        if rows and r.random() < 0.6:
            other = r.choice(rows)[1] or ""
            at = r.randint(0, len(other))
            text = text[: len(text) // 2] + other[at : at + r.randint(0, 200)] + text[len(text) // 2 :]
        if rows and r.random() < 0.1:
            text = r.choice(rows)[1]
        rows.append((r.choice([i, i, i, i, None, 3]) if repeated_ids else i, None if r.random() < 0.05 else text))
    return rows


def brute(rows, units, join, length):
    first = {}
    for i, text in rows:
        u = units(text or "")
        for j in range(len(u) - length + 1):
            key = tuple(u[j : j + length])
            first[key] = min(first.get(key, 1 << 60), (1 << 60) if i is None else i)
    out = []
    for i, text in rows:
        u = units(text or "")
        gone = [False] * len(u)
        for j in range(len(u) - length + 1):
            if i is not None and first[tuple(u[j : j + length])] < i:
                gone[j : j + length] = [True] * length
        out.append((i, len(u), sum(gone), join([x for x, g in zip(u, gone, strict=True) if not g])))
    return sorted(out, key=str)


@pytest.mark.parametrize(("repeated_ids", "hot"), [(False, 4096), (True, 0)])
def test_equals_brute_force(spark, repeated_ids, hot):
    rows = texts(5 + repeated_ids, repeated_ids)
    df = spark.createDataFrame(rows, DOCS)
    got = [(x.doc_id, x.n_bytes, x.n_removed, bytes(x.kept)) for x in remove_repeated_bytes(df, length=12, chunk_rows=9, hot=hot).collect()]
    assert sorted(got, key=str) == brute(rows, lambda t: list(t.encode()), bytes, 12)
    got = [(x.doc_id, x.n_words, x.n_removed, x.kept) for x in remove_repeated_passages(df, length=4, chunk_rows=9, hot=hot).collect()]
    assert sorted(got, key=str) == brute(rows, lambda t: re.findall("[^\x20\x09-\x0D]+", t), " ".join, 4)


def test_spacing_and_other_columns_stay(spark):
    rows = [(1, "a b c\nd", "x"), (2, "z  a b c\n y \n", "y"), (3, " q\n\nr ", None)]
    out = remove_repeated_passages(spark.createDataFrame(rows, f"{DOCS}, id string"), length=3, keep_spacing=True)
    assert {(x.doc_id, x.kept, x.rest.id) for x in out.collect()} == {(1, "a b c\nd", "x"), (2, "z  y \n", "y"), (3, " q\n\nr ", None)}


def test_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert remove_repeated_bytes(empty).count() == remove_repeated_passages(empty).count() == 0


def test_suffix_array_passes_long_runs_at_once():
    text = np.repeat(np.frombuffer(b"b a b aab ", np.uint8), [1, 9000, 1, 9000, 1, 8999, 7, 1, 1, 9000])
    order, data = suffix_array(text), text.tobytes()
    assert sorted(order.tolist()) == list(range(len(text)))
    assert all(data[a:] < data[b:] for a, b in zip(order[:-1], order[1:], strict=True))


def test_suffix_array_and_common_prefixes():
    for seed in range(400):
        r = random.Random(seed)
        text = bytes(r.randrange(r.choice([1, 2, 3, 250])) for _ in range(r.randint(1, 60)))
        order = suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(np.frombuffer(text, np.uint8), order)
        for a, b in zip(order[:-1], order[1:], strict=True):
            n = 0
            while max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            assert shared[b] == n


def test_index_takes_only_pieces_that_may_match_and_few_at_a_time():
    sizes = []

    def classes(units, first, window):
        sizes.append(len(units))
        return equal_strings(units, first, window)

    r = np.random.default_rng(3)
    lone, twice = r.integers(0, 250, (9000, 60), np.uint8), r.integers(0, 250, (8000, 50), np.uint8)
    edges = np.stack([np.concatenate([np.full((8000, 1), c, np.uint8), twice], axis=1) for c in (251, 252)])
    # All windows of a piece have the same lowest gram.
    low = lowest(grams(edges.ravel(), 16), 35)
    at = np.arange(8000 * 2 - 1).reshape(-1) * 51
    same = np.append(low[at] == low[at + 1], False).reshape(2, 8000).all(axis=0)
    edges, n = edges[:, same], int(same.sum())
    units = np.concatenate([lone.ravel(), edges.ravel()])
    first = np.concatenate([np.arange(9000) * 60, 540_000 + np.arange(2 * n + 1) * 51])
    kind = _classes(Passages(50, 16, 1, None, classes, None, ""), units, first)
    assert n > 6000 and sum(sizes) == edges.size and max(sizes) < 400_000
    a, b = kind[99_000:].reshape(2, n, 2)
    assert (a[:, 1] == b[:, 1]).all() and len(np.unique(a[:, 1])) == n
