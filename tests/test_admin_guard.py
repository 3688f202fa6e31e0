"""The last-administrator guard agrees with a sequential simulation on generated batches."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.plans import changes
from tests.frames import tables

ROLES = ["super_admin", "admin", "doctor", "guardian"]

USERS = st.lists(st.tuples(st.sampled_from(ROLES), st.sampled_from(["active", "inactive"]), st.booleans(),
                           st.booleans()), min_size=1, max_size=8)


def simulate(users, requests):
    """Requests in seq order against the evolving set of live users."""
    live = {u["id"]: dict(u) for u in users if u["deleted_at"] is None}
    out = {}
    for seq, target, actor in requests:
        if target not in live:
            out[seq] = "not_found"
        elif target == actor:
            out[seq] = "conflict"
        elif live[target]["role"] == "super_admin" and not any(
                uid != target and u["role"] == "super_admin" and u["status"] == "active" and u["dashboard_access"]
                for uid, u in live.items()):
            out[seq] = "conflict"
        else:
            out[seq] = "accepted"
            del live[target]
    return out


@settings(max_examples=12, deadline=None)
@given(USERS, st.data())
def test_guard_matches_sequential_rules(spark, spec, data):
    users = [{"id": f"u{i}", "role": r, "status": s, "dashboard_access": a,
              "deleted_at": dt.datetime(2025, 1, 1) if d else None}
             for i, (r, s, a, d) in enumerate(spec)]
    ids = [u["id"] for u in users] + ["nobody"]
    targets = data.draw(st.lists(st.sampled_from(ids), min_size=1, max_size=10))
    actor = data.draw(st.sampled_from(ids))
    requests = [(i + 1, target, actor) for i, target in enumerate(targets)]
    t = tables(spark, users=users)
    req = spark.createDataFrame(requests, "seq long, user_id string, actor_id string").withColumn(
        "removes_access", F.lit(True))
    got = {r["seq"]: r["outcome"] for r in changes.guard_admin_changes(t, req).collect()}
    assert got == simulate(users, requests)
