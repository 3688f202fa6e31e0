"""Batch change sets on small tables built by the test (invented people and contacts)."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.plans import changes, sessions
from tests.frames import frame, tables

AS_OF = "2025-12-01 00:00:00"
TS = dt.datetime(2025, 12, 1)


def staff(spark):
    users = [
        {"id": "a1", "role": "super_admin", "status": "active", "dashboard_access": True},
        {"id": "a2", "role": "super_admin", "status": "active", "dashboard_access": True},
        {"id": "a3", "role": "super_admin", "status": "inactive", "dashboard_access": True},
        {"id": "ad", "role": "admin", "status": "active", "dashboard_access": True},
        {"id": "dx", "role": "doctor", "status": "active", "deleted_at": dt.datetime(2025, 1, 1)},
        {"id": "g1", "role": "guardian", "status": "active"},
    ]
    return tables(spark, users=users)


def test_last_super_admin_cannot_be_removed(spark):
    t = staff(spark)
    req = spark.createDataFrame(
        [(1, "a1", "ad"), (2, "ad", "ad"), (3, "a2", "ad"), (4, "a3", "ad"), (5, "a1", "ad"), (6, "dx", "ad"),
         (7, "nobody", "ad")], "seq long, user_id string, actor_id string")
    result = changes.soft_delete_staff(t, req, AS_OF)
    got = {r["seq"]: r["outcome"] for r in result.outcomes.collect()}
    # a1 goes; a2 would be the last pooled super admin; a3 is outside the pool but a2 remains;
    # a repeated request for a1 finds it already deleted.
    assert got == {1: "accepted", 2: "conflict", 3: "conflict", 4: "accepted", 5: "not_found", 6: "not_found",
                   7: "not_found"}
    users = {r["id"]: r for r in result.tables["users"].collect()}
    assert users["a1"]["deleted_at"] == TS and users["a1"]["dashboard_access"] is False
    assert users["a2"]["deleted_at"] is None
    assert {r["seq"] for r in result.rejects.collect()} == {2, 3, 5, 6, 7}


def test_upsert_insurers_refuses_folded_duplicates(spark):
    t = tables(spark, insurance_companies=[{"id": 1, "name": "Salud Istmo", "active": True},
                                           {"id": 2, "name": "Seguros Delta", "active": True}])
    req = spark.createDataFrame(
        [(1, "patch", 2, None, False), (2, "insert", None, "  Nueva Aseguradora  ", None),
         (3, "insert", None, "salud istmo", None), (4, "insert", None, "nueva ASEGURADORA", None),
         (5, "patch", 999, None, False), (6, "insert", None, "Otra", None)],
        "seq long, op string, id int, name string, active boolean")
    result = changes.upsert_insurers(t, req)
    got = {r["seq"]: r["outcome"] for r in result.outcomes.collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "conflict", 4: "conflict", 5: "not_found", 6: "accepted"}
    rows = {r["id"]: (r["name"], r["active"]) for r in result.tables["insurance_companies"].collect()}
    assert rows == {1: ("Salud Istmo", True), 2: ("Seguros Delta", False), 3: ("Nueva Aseguradora", True),
                    4: ("Otra", True)}


def test_ingest_guardians_normalises_contacts(spark):
    t = tables(spark)
    req = spark.createDataFrame(
        [(1, "  Ana Ríos ", " ++507 6000 ", " ANA@Example.COM ", "Mother", "  ", 3),
         (2, None, "1", "x@y.z", None, None, None)],
        "seq long, name string, phone string, email string, relationship string, id_number string, insurance_id int")
    req = req.withColumn("status", F.lit(None).cast("string")).withColumn("plan", F.lit(None).cast("string"))
    result = changes.ingest_guardians(t, req, AS_OF, "b1")
    out = {r["seq"]: r for r in result.outcomes.collect()}
    assert out[1]["outcome"] == "accepted" and out[1]["email"] == "ana@example.com"
    assert out[1]["phone_number"] == "507 6000" and out[1]["full_name"] == "Ana Ríos"
    assert out[1]["relationship_type"] == "madre" and out[1]["id_number"] is None
    assert out[2]["outcome"] == "invalid" and out[2]["email"] is None
    assert result.tables["users"].count() == 1 and result.tables["guardians"].count() == 1
    again = changes.ingest_guardians(t, req, AS_OF, "b1").tables["users"].first()["id"]
    assert again == result.tables["users"].first()["id"]


def test_plan_changes_refund_and_extend(spark):
    users = [{"id": "u1", "role": "guardian", "subscription_expires_at": dt.datetime(2026, 3, 1)},
             {"id": "u2", "role": "guardian"}]
    pays = [{"id": "p1", "user_id": "u1", "plan_id": "pl1", "billing_cycle": "monthly", "status": "confirmed",
             "confirmed_at": dt.datetime(2025, 1, 1), "created_at": dt.datetime(2025, 1, 1)},
            {"id": "p2", "user_id": "u1", "plan_id": "pl1", "billing_cycle": "monthly", "status": "failed",
             "created_at": dt.datetime(2025, 2, 1)}]
    plans = [{"id": "free", "name": "Gratis", "max_dependents": 1, "price_monthly_usd": 0, "price_annual_usd": 0,
              "active": True},
             {"id": "pl1", "name": "Premium", "max_dependents": 3, "price_monthly_usd": 8.99,
              "price_annual_usd": 89, "active": True}]
    from decimal import Decimal
    for p in plans:
        p["price_monthly_usd"] = Decimal(str(p["price_monthly_usd"]))
        p["price_annual_usd"] = Decimal(str(p["price_annual_usd"]))
    t = tables(spark, users=users, payments=pays, subscription_plans=plans)
    req = spark.createDataFrame([(1, "u1", "PREMIUM_ANNUAL"), (2, "u2", "Free"), (3, "u1", "free"),
                                 (4, "zz", "free"), (5, "u2", "gold")], "seq long, user_id string, plan string")
    result = changes.apply_plan_changes(t, req, AS_OF, "b")
    out = {r["seq"]: r for r in result.outcomes.collect()}
    assert out[1]["outcome"] == "applied" and out[1]["refunded"] == 1
    assert out[1]["new_amount"] == Decimal("89.00") and out[1]["subscription_expires_at"] == dt.datetime(2027, 3, 1)
    assert out[2]["outcome"] == "unchanged"
    assert out[3]["outcome"] == "conflict" and out[4]["outcome"] == "not_found" and out[5]["outcome"] == "invalid"
    p = {r["id"]: r for r in result.tables["payments"].collect()}
    assert p["p1"]["status"] == "refunded" and p["p2"]["status"] == "failed" and len(p) == 3


def test_merge_by_key_is_idempotent(spark):
    table = frame(spark, "chat_sessions", [{"id": "s1", "guardian_id": "g", "status": "active"},
                                           {"id": "s2", "guardian_id": "g", "status": "closed"}])
    feed = frame(spark, "chat_sessions", [{"id": "s1", "guardian_id": "g", "status": "closed"},
                                          {"id": "s1", "guardian_id": "g", "status": "closed"},
                                          {"id": "s3", "guardian_id": "g", "status": "active"}])
    once = sessions.merge_by_key(table, feed)
    twice = sessions.merge_by_key(once, feed)
    rows = sorted((r["id"], r["status"]) for r in once.collect())
    assert rows == [("s1", "closed"), ("s2", "closed"), ("s3", "active")]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())


def test_deactivate_keeps_rows(spark):
    t = tables(spark, insurance_companies=[{"id": 1, "name": "A", "active": True}, {"id": 2, "name": "B", "active": True}])
    r = changes.deactivate(t, "insurance_companies", spark.createDataFrame([(1, 2), (2, 9)], "seq long, id int"))
    assert {x["seq"]: x["outcome"] for x in r.outcomes.collect()} == {1: "accepted", 2: "not_found"}
    assert sorted((x["id"], x["active"]) for x in r.tables["insurance_companies"].collect()) == [(1, True), (2, False)]


def test_new_guardian_with_a_plan_gets_a_premium_payment(spark):
    from decimal import Decimal
    plans = [{"id": "pl1", "name": "Premium", "max_dependents": 3, "price_monthly_usd": Decimal("8.99"),
              "price_annual_usd": Decimal("89.00"), "active": True}]
    t = tables(spark, subscription_plans=plans)
    req = spark.createDataFrame([(1, "Ana", "1", "a@b.c", "premium_monthly"), (2, "Bea", "2", "b@b.c", None)],
                                "seq long, name string, phone string, email string, plan string")
    for c in ("relationship", "id_number", "status"):
        req = req.withColumn(c, F.lit(None).cast("string"))
    req = req.withColumn("insurance_id", F.lit(None).cast("int"))
    r = changes.ingest_guardians(t, req, AS_OF, "b2")
    pays = r.tables["payments"].collect()
    assert len(pays) == 1 and pays[0]["amount_usd"] == Decimal("8.99") and pays[0]["billing_cycle"] == "monthly"
    users = {x["email"]: x for x in r.tables["users"].collect()}
    assert users["a@b.c"]["subscription_expires_at"] == dt.datetime(2026, 1, 1)
    assert users["b@b.c"]["subscription_expires_at"] is None


def test_patch_with_a_plan_moves_the_user(spark):
    from decimal import Decimal
    plans = [{"id": "pl1", "name": "Premium", "max_dependents": 3, "price_monthly_usd": Decimal("8.99"),
              "price_annual_usd": Decimal("89.00"), "active": True}]
    t = tables(spark, users=[{"id": "u1", "role": "guardian", "status": "active"}],
               guardians=[{"id": "g1", "user_id": "u1", "relationship_type": "madre"}], subscription_plans=plans)
    req = spark.createDataFrame([(1, "g1", "premium_annual", "suspended")],
                                "seq long, guardian_id string, plan string, status string")
    r = changes.patch_guardians(t, req, AS_OF)
    assert r.outcomes.first()["outcome"] == "accepted"
    user = r.tables["users"].first()
    assert user["status"] == "suspended" and user["subscription_expires_at"] == dt.datetime(2026, 12, 1)
    assert [p["amount_usd"] for p in r.tables["payments"].collect()] == [Decimal("89.00")]


def test_constraint_checks_on_a_batch(spark):
    from carelake.plans import integrity
    batch = frame(spark, "guardians", [{"id": "g1", "user_id": "u1"}, {"id": "g1", "user_id": "u9"},
                                       {"id": None, "user_id": "u1"}, {"id": "g2", "user_id": None}])
    users = frame(spark, "users", [{"id": "u1"}])
    found = integrity.violations({"guardians": batch, "users": users}, [("guardians", "user_id", "users")]).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("guardians", "id", "duplicate_key", "g1", 2),
        ("guardians", "id", "null_key", None, 1),
        ("guardians", "user_id", "broken_reference", "u9", 1)]


def test_constraint_checks_read_each_table_once(spark):
    from carelake.plans import integrity
    from carelake.sources.tables import load_tables
    from tests.conftest import data_dir
    plan = integrity.check_constraints(load_tables(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 12 and "Join" not in plan
