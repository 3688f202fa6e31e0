"""Merged accounts, enrolment in steps and the return forecast on small made-up tables."""

import datetime as dt

from carelake.plans import enrolment
from carelake.plans.reconciliation import reconcile_payments
from carelake.plans.return_model import return_forecast
from tests.frames import tables


def user(i, email, day, **more):
    return {"id": i, "role": "guardian", "status": "active", "is_active": True, "email": email, "created_at": dt.datetime(2025, 1, day), **more}


def test_merging_moves_everything_and_a_second_run_changes_nothing(spark):
    t = tables(
        spark, users=[user("u1", "Ana@x.pa ", 2), user("u2", "ana@x.pa", 1), user("u3", "aná@x.pa", 1), user("u4", " ", 1), user("u5", " ", 1)],
        guardians=[{"id": f"g{i}", "user_id": f"u{i}"} for i in range(1, 6)],
        guardian_dependent=[{"guardian_id": "g1", "dependent_id": "d", "is_primary": True}, {"guardian_id": "g2", "dependent_id": "d", "is_primary": False}],
        chat_sessions=[{"id": "s", "guardian_id": "g1", "status": "active"}], payments=[{"id": "p", "user_id": "u1"}, {"id": "q", "user_id": "u3"}])
    result = enrolment.merge_duplicate_accounts(t)
    assert [tuple(r) for r in result.outcomes.collect()] == [("u1", "u2", 1, 1, 1)]
    after = t.replace(**result.tables)
    assert [tuple(r) for r in after.guardian_dependent.collect()] == [("g2", "d", True)]
    assert after.chat_sessions.first().guardian_id == "g2"
    assert {r.id: r.user_id for r in after.payments.collect()} == {"p": "u2", "q": "u3"}
    assert {r.id for r in after.users.collect() if r.deleted_at} == {"u1"}
    assert after.users.count() == 5
    assert enrolment.merge_duplicate_accounts(after).outcomes.count() == 0


def test_statement_lines_are_found_by_either_id(spark):
    paid = dict(user_id="u", status="confirmed", amount_usd=None)
    t = tables(spark, payments=[{**paid, "id": "a", "provider_txn_id": "x"}, {**paid, "id": "b", "provider_txn_id": "x"}, {**paid, "id": "x"}])
    lines = spark.createDataFrame([("x", None), ("no", None), (None, None)], "reference string, amount decimal(12,2)")
    got = {(r.reference, r.payment_id, r.result) for r in reconcile_payments(t.payments, lines).collect()}
    assert got == {("x", "a", "amount_differs"), ("no", None, "not_in_ledger"), (None, None, "not_in_ledger"),
                   (None, "b", "not_in_statement"), (None, "x", "not_in_statement")}


def test_forecast_without_history_is_even(spark, tmp_path):
    t = tables(spark, guardians=[{"id": "g", "user_id": "u", "created_at": dt.datetime(2025, 9, 30)}])
    assert [tuple(r) for r in return_forecast(t, str(tmp_path)).collect()] == [("g", 0.5, False)]


def test_merging_does_not_broadcast_tables(spark):
    t = tables(
        spark, users=[user("u1", "a@x.pa", 2), user("u2", "a@x.pa", 1)], guardians=[{"id": "g1", "user_id": "u1"}, {"id": "g2", "user_id": "u2"}],
        guardian_dependent=[{"guardian_id": "g1", "dependent_id": "d", "is_primary": True}], payments=[{"id": "p", "user_id": "u1"}])
    plan = enrolment.merge_duplicate_accounts(t).tables["payments"]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
