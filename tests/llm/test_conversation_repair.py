"""Repair of conversations against a search through all edits, on small made-up conversations."""

import hashlib
import heapq
import random

import pytest
import regex

from carelake.llm.conversation_repair import repair_report, repair_turns, repaired

TURNS = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\f\r"


def faults(turns):
    out = []
    for i, (_, role, text) in enumerate(turns):
        solid = text.strip(WHITE)
        again = any((role, text) == x[1:] for x in turns[:i])
        out.append("blank" if not solid else "duplicate" if again else None if solid[-1] in ".!?" else "truncated")
    return out


def cheapest(turns, wrong):
    """Edits in order of cost and letters; the first complete ones are the answer."""
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, i, done = heapq.heappop(heap)
        roles = "".join(role[:1] or "?" for role, _ in done)
        if not regex.fullmatch("(s?(ua)+)?", roles, partial=True):
            continue
        if i == len(turns) and regex.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, hashlib.sha256("\n".join(map(":".join, done)).encode()).hexdigest()
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, (*done, (role, ""))))
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, done))
            if wrong[i] in (None, "truncated"):
                more = 5 if wrong[i] else 0
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*done, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 1, audit + "R", i + 1, (*done, (other, text))))


def report(turns):
    turns = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
    wrong, numbers = faults(turns), {t for t, *_ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    return gaps, wrong.count("blank"), wrong.count("duplicate"), wrong.count("truncated"), illegal, *cheapest(turns, wrong)


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(7)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Why?\n", "And", " ", "", None]
    turn = lambda i: (r.choice([i, i, 2 * i, None]), r.choice(roles), r.choice(texts) if r.random() < 0.5 else f"Made-up answer {r.random()}.")
    return {k if k else None: [turn(i) for i in range(r.randint(1, 6))] for k in range(150)}


def test_equals_a_search_through_all_edits(spark, conversations):
    rows = spark.createDataFrame([(k, *x, "x") for k, turns in conversations.items() for x in turns], f"{TURNS}, place string")
    every = rows.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    got = {x.conv_id: tuple(x)[1:] for x in repair_report(rows, every).collect()}
    assert got.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {k: report(turns) for k, turns in conversations.items()}
    assert repair_report(rows.limit(0), rows.limit(0)).count() == 0


def test_turns_say_what_becomes_of_them(spark):
    turns = [(1, 0, "user", "Hello."), (1, 1, "user", "Are you there?"), (1, 2, "assistant", "Yes.")]
    rows = sorted(repair_turns(spark.createDataFrame(turns, TURNS)).collect(), key=lambda x: x.place)
    assert [(x.edits, x.written) for x in rows] == [("D", ""), ("K", "u"), ("K", "a")]
    assert [y for x in rows for y in repaired(x.role, x.text, x.edits, x.written)] == [("user", "Are you there?"), ("assistant", "Yes.")]


def test_long_conversation(spark):
    rows = spark.range(60000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    out = repair_report(rows.where("turn != 30001"), rows).first()
    assert (out.gaps, out.illegal, out.cost, len(out.audit)) == (1, 1, 2, 59999)
