"""Children registered twice, against a comparison of all pairs of made-up names."""

import datetime as dt
import itertools
import random

from carelake.plans.duplicates import duplicate_children
from tests.frames import tables


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_pairs_equal_all_comparisons(spark):
    rng = random.Random(3)
    kids = [{"id": f"c{i:03}", "full_name": "".join(rng.choice("ab ") for _ in range(rng.randrange(6))), "birthday": rng.choice([dt.date(2020, 2, 29), dt.date(2021, 1, 1), None]),
             "css_number": rng.choice([None, "", "1", "2"]), "id_number": rng.choice([None, None, " ", "x", "y"])} for i in range(150)]
    want = set()
    for a, b in itertools.combinations(kids, 2):
        x, y = (" ".join(k["full_name"].split()) for k in (a, b))
        clash = any((a[c] or "").strip() and (b[c] or "").strip() and a[c] != b[c] for c in ("css_number", "id_number"))
        if x and y and a["birthday"] and a["birthday"] == b["birthday"] and one_edit(x, y) and not clash:
            want.add((a["id"], b["id"], x == y, 0))
    got = [tuple(r) for r in duplicate_children(tables(spark, dependents=kids)).collect()]
    assert len(got) == len(want) > 100 and set(got) == want


def test_accents_case_and_sessions(spark):
    day = dt.date(2020, 1, 1)
    kids = [{"id": "b", "full_name": " Íñigo  Peña", "birthday": day}, {"id": "a", "full_name": "INIGO PENA", "birthday": day}, {"id": "c", "full_name": "inigo pen", "birthday": day}]
    sessions = [{"id": "1", "dependent_id": "a"}, {"id": "2", "dependent_id": "b"}, {"id": "3", "dependent_id": None}, {"id": "4", "dependent_id": "a"}]
    got = {tuple(r) for r in duplicate_children(tables(spark, dependents=kids, chat_sessions=sessions)).collect()}
    assert got == {("a", "b", True, 3), ("a", "c", False, 2), ("b", "c", False, 1)}
