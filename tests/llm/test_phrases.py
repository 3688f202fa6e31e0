"""Phrases against counting every window of words, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from carelake.llm.phrases import collocations
from carelake.llm.tries import Trie

ROWS = "lang string, text string"


def brute(rows, least, top):
    seen, total, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in seen.items():
        candidates, longer = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, Counter()
        for p, a in candidates.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                longer[part] = max(longer[part], a)
        rows = []
        for p, a in candidates.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("block_phrases", [1 << 19, 7])
def test_equals_counting_every_window(spark, block_phrases):
    r = random.Random(4)
    parts = ["a", "B", "b", "ç", "new york", "x.", "y,", "the the", "z\n", "e\t", " "]
    rows = [(r.choice(["en", "de", None, "und"]), r.choice([None, "", " ".join(r.choice(parts) for _ in range(r.randint(0, 60)))])) for _ in range(200)]
    out = collocations(spark.createDataFrame(rows, ROWS), min_count=5, top=25, block_phrases=block_phrases)
    assert sorted(map(tuple, out.collect())) == brute(rows, 5, 25)


def test_scores_are_exact_and_odd_tables_work(spark):
    rows = [("en", "so it goes " * 40)] * 3
    odd = spark.createDataFrame([(*x, "x", 1, 2) for x in rows], f"{ROWS}, words string, n long, id long")
    assert sorted(map(tuple, collocations(odd).collect())) == brute(rows, 30, 2000)
    assert collocations(odd.limit(0)).count() == collocations(spark.createDataFrame([("en", "only once")], ROWS)).count() == 0


def test_trie_finds_every_sequence():
    r = np.random.default_rng(1)
    known = np.unique(r.integers(0, [40, 2000, 1 << 21], (3000, 3)), axis=0)
    text = np.concatenate([known[r.permutation(len(known))].ravel(), [-1, 5, 7]])
    rows = {tuple(x): i for i, x in enumerate(known.tolist())}
    want = [rows.get(tuple(text[i : i + 3].tolist()), -1) for i in range(len(text))]
    assert Trie(known).rows(text, 3).tolist() == want and max(want) == len(known) - 1
    assert Trie(known[:0]).rows(text, 3).max() == -1
