"""Near-duplicate groups against all pairs compared one by one, on small made-up texts."""

import random
import re

import pytest

from carelake.llm.near_dedup import near_duplicates

DOCS = "doc_id long, text string"


def shingles(text, words):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall("[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set()


@pytest.mark.parametrize("limits", [{}, {"hot": 0, "chunk_rows": 10}, {"block_rows": 7, "chunk_rows": 20}])
def test_equals_all_pairs(spark, limits):
    r = random.Random(3)
    vocabulary, rows = [f"W{i}" for i in range(400)], []
    for i in range(120):
        words = [r.choice(vocabulary) for _ in range(r.choice([0, 1, 2, 40, 90]))]
        if i and r.random() < 0.7:
            words = (r.choice(rows)[1] or "").split()
            for _ in range(r.randint(0, 4) if words else 0):
                words[r.randrange(len(words))] = r.choice(vocabulary)
        rows.append((i, " ".join(words) if r.random() > 0.03 else None))
    sets, group = [shingles(t, 3) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    out = near_duplicates(spark.createDataFrame(rows, DOCS), words=3, percent=85, **limits)
    assert {x.doc_id: (x.n_shingles, x.component_id, x.kept) for x in out.collect()} == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(rows))}


def test_null_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  b"), (3, None)]
    out = near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted([(x.doc_id or 0, x.component_id or 0, x.kept) for x in out]) == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
