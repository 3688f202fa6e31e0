"""Red flags without a timely answer, from streams that stop, resume and receive late rows."""

import datetime as dt
import random

from carelake.plans.followup import unanswered_flags
from carelake.streaming import streams
from tests.frames import frame

START = dt.datetime(2025, 3, 1, 8, 57)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def said(i, role, minutes, session="s"):
    return {"id": i, "session_id": session, "sender_role": role, "created_at": at(minutes)}


def test_late_answers_remove_rows_after_a_restart(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))

    def arrive(name, rows):
        frame(spark, name, rows).write.mode("append").parquet(f"{source}/{name}.parquet")

    arrive("messages", [said("a", "user", 0), said("b", "guardian", 30), said("c", "bot", 90), said("d", "user", 100), said("e", "Bot", 100)])
    arrive("message_flags", [{"message_id": m, "flag_type": f} for m, f in (("a", "y"), ("a", "x"), ("a", "x"), ("b", "x"), ("?", "x"))])
    first = streams.unanswered_red_flags(spark, source, out, checkpoint).collect()
    assert {tuple(r)[0]: (r.flags, r.answered_at) for r in first} == {"a": (["x", "y"], at(90)), "b": (["x"], at(90))}
    arrive("messages", [said("a", "user", 0), said("f", "assistant", 5)])
    arrive("message_flags", [{"message_id": "d", "flag_type": "z"}])
    second = streams.unanswered_red_flags(spark, source, out, checkpoint).collect()
    assert {tuple(r)[0]: r.answered_at for r in second} == {"b": at(90), "d": None}


def test_list_equals_a_search_through_all_replies(spark):
    rng = random.Random(2)
    rows = [said(f"m{i}", rng.choice(["user", "guardian", "bot", "Assistant", "system"]), rng.randrange(600), rng.choice("sst")) for i in range(250)]
    flagged = {r["id"] for r in rows if rng.random() < 0.6}
    want = {}
    for r in rows:
        if r["id"] in flagged and r["sender_role"] in ("user", "guardian"):
            replies = [x["created_at"] for x in rows if x["session_id"] == r["session_id"] and x["sender_role"] in ("bot", "Assistant") and x["created_at"] > r["created_at"]]
            if not replies or min(replies) > r["created_at"] + dt.timedelta(minutes=5):
                want[r["id"]] = min(replies, default=None)
    flags = frame(spark, "message_flags", [{"message_id": i, "flag_type": "x"} for i in flagged])
    got = unanswered_flags(frame(spark, "messages", rows), flags).collect()
    assert {r.message_id: r.answered_at for r in got} == want and len(got) == len(want) > 5
