"""Staff requests decided in rounds against deciding them one by one, on generated (invented) requests."""

import random

import pytest

from carelake.plans import staff_changes
from tests.frames import tables

AS_OF = "2025-12-01 00:00:00"


def users(spark, admins):
    rows = [{"id": f"u{i}", "role": "super_admin" if i < admins else "doctor", "status": "active", "dashboard_access": True,
             "email": f"u{i}@example.com", "phone_number": f"900{i}"} for i in range(8)]
    return tables(spark, users=rows)


@pytest.mark.parametrize("seed", range(3))
def test_new_staff(spark, seed):
    r = random.Random(seed)
    rows = [(seq, f"m{r.randrange(12)}@example.com", r.choice([None, *(str(n) for n in range(12))]), r.choice(["admin"] * 5 + ["guardian"])) for seq in range(50)]
    taken, want = set(), {}
    for seq, email, phone, role in rows:
        contacts = {email, phone} - {None}
        want[seq] = "invalid" if role == "guardian" else "conflict" if contacts & taken else "accepted"
        if want[seq] == "accepted":
            taken |= contacts
    got = staff_changes.ingest_staff(users(spark, 1), spark.createDataFrame(rows, "seq long, email string, phone string, role string"), AS_OF)
    assert {x.seq: x.outcome for x in got.outcomes.collect()} == want


@pytest.mark.parametrize("seed", range(3))
def test_patched_staff(spark, seed):
    r = random.Random(seed)
    pick = lambda kind: r.choice([None, *(f"{n}{kind}" for n in range(7))])
    rows = [(seq, f"u{r.randrange(8)}", r.choice(["u0", "u5"]), pick("@example.com"), pick(""), r.choice([None, None, "suspended"])) for seq in range(40)]
    admins, removed, holder, want = {"u0", "u1", "u2"}, set(), {}, {}
    for seq, user, actor, email, phone, status in rows:
        contacts = {email, phone} - {None}
        if any(holder.get(c, user) != user for c in contacts):
            want[seq] = "conflict"
        elif status and user in removed:
            want[seq] = "not_found"
        elif status and (user == actor or admins == {user}):
            want[seq] = "conflict"
        else:
            want[seq] = "accepted"
            holder |= dict.fromkeys(contacts, user)
            if status:
                removed.add(user)
                admins.discard(user)
    schema = "seq long, user_id string, actor_id string, email string, phone string, status string"
    got = staff_changes.patch_staff(users(spark, 3), spark.createDataFrame(rows, schema), AS_OF)
    assert {x.seq: x.outcome for x in got.outcomes.collect()} == want
