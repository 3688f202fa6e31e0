"""Account overview, insurer breakdown and catalogues on small tables with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from carelake.plans import metrics, staff, views
from tests.frames import tables

DAY = dt.datetime


def test_account_overview(spark):
    t = tables(
        spark,
        users=[{"id": "u1", "role": "guardian", "status": "active", "email": " A@x.example", "phone_number": "6000", "created_at": DAY(2025, 1, 1), "subscription_expires_at": DAY(2026, 1, 1)},
               {"id": "u2", "role": "guardian", "status": "inactive", "created_at": DAY(2025, 2, 1), "subscription_expires_at": DAY(2025, 3, 1)},
               {"id": "u3", "role": "guardian", "status": "active", "created_at": DAY(2025, 2, 1), "deleted_at": DAY(2025, 3, 1)}],
        guardians=[{"id": "g1", "user_id": "u1", "full_name": "ana", "insurance_company_id": 2}, {"id": "g2", "user_id": "u2", "insurance_company_id": 99}, {"id": "g3", "user_id": "u3"}],
        insurance_companies=[{"id": 2, "name": "Segura", "active": True}],
        guardian_dependent=[{"guardian_id": "g1", "dependent_id": "d1", "is_primary": True}, {"guardian_id": "g1", "dependent_id": "d2", "is_primary": True}],
        chat_sessions=[{"id": "s1", "guardian_id": "g1", "status": "closed"}],
        subscription_plans=[{"id": "p1", "name": "Premium", "active": True}],
        payments=[{"id": "a", "user_id": "u1", "plan_id": "p1", "status": "confirmed", "created_at": DAY(2025, 5, 1), "confirmed_at": DAY(2025, 5, 1)},
                  {"id": "b", "user_id": "u1", "plan_id": "p1", "status": "failed", "created_at": DAY(2025, 6, 1)}])
    got = {x.id: x for x in views.account_overview(t).collect()}
    fields = ("guardian", "insurance", "status", "plan", "payment_status", "children", "chats", "phone", "email")
    assert {k: tuple(x[f] for f in fields) for k, x in got.items()} == {
        "g1": ("ana", "Segura", "active", "Premium", "failed", 2, 1, "6000", " A@x.example"),
        "g2": (None, None, "inactive", "free", None, 0, 0, None, None)}
    assert got["g1"].subscription_state != got["g2"].subscription_state


def test_insurance_breakdown(spark):
    session = lambda i, guardian, child, kind, day: {"id": f"s{i}", "guardian_id": guardian, "dependent_id": child, "classification_id": kind, "status": "closed", "opened_at": day}
    t = tables(
        spark,
        classification=[{"id": 1, "name": "general"}, {"id": 2, "name": "urgente"}, {"id": 3, "name": "emergencia"}],
        insurance_companies=[{"id": 1, "name": "Ágil", "active": True}, {"id": 2, "name": "AGIL", "active": True}],
        guardians=[{"id": "g1", "user_id": "u1", "insurance_company_id": 1}, {"id": "g2", "user_id": "u2"}],
        dependents=[{"id": "d1", "full_name": "x", "insurance_company_id": 2}, {"id": "d2", "full_name": "y"}],
        chat_sessions=[session(1, "g1", None, 1, DAY(2025, 1, 1)), session(2, "g1", "d2", 2, DAY(2025, 6, 30, 23)), session(3, "g2", "d1", 3, DAY(2025, 2, 1)),
                       session(4, "g2", "d2", None, DAY(2025, 2, 1)), session(5, "g1", None, 1, DAY(2025, 7, 1)), session(6, "g1", None, 1, None)])
    assert {tuple(x) for x in metrics.insurance_breakdown(t).collect()} == {("AGIL", 1, 1, 1, 3), ("Sin seguro", 0, 0, 0, 1)}


def test_catalogues(spark):
    t = tables(
        spark,
        hospitals=[{"id": "h1", "name": "urgencias Sur", "active": True, "city": "David", "recommended": True, "tier": "css"}, {"id": "h2", "name": "Clínica Ñandú", "active": True},
                   {"id": "h3", "name": "Hospital", "active": False}, {"id": "h4", "name": "ágape", "active": True}],
        specialties=[{"id": 1, "name": "Pediatría"}, {"id": 2, "name": "alergia"}, {"id": 3, "name": "Ética"}],
        countries=[{"code": "PA", "name": "Panamá", "phone_code": "507", "active": True}, {"code": "CR", "name": "Costa Rica", "phone_code": "506", "active": True}, {"code": "XX", "name": "x", "active": False}],
        states=[{"id": 1, "country_code": "PA", "name": "Colón", "active": True}, {"id": 2, "country_code": "PA", "name": "Chiriquí", "active": True}, {"id": 3, "country_code": "PA", "name": "x", "active": None}],
        subscription_plans=[{"id": "b", "name": "Plus", "active": True, "max_dependents": 4, "price_monthly_usd": Decimal("9.50"), "price_annual_usd": Decimal("90")},
                            {"id": "a", "name": "Free", "active": True, "max_dependents": 1, "price_monthly_usd": Decimal("0"), "price_annual_usd": Decimal("0")}, {"id": "c", "name": "Old", "active": False}],
        insurance_companies=[{"id": 1, "name": "Óptima", "active": True}, {"id": 2, "name": "nacional", "active": True}, {"id": 3, "name": "A", "active": False}])
    assert [tuple(x)[1:7] + (x.recommended,) for x in staff.center_directory(t).collect()] == [
        ("ágape", "Hospital", "", "", "", None, False), ("Clínica Ñandú", "Clinic", "", "", "", None, False), ("urgencias Sur", "Emergency", "David", "", "", "css", True)]
    assert sorted((x["rank"], x.name) for x in staff.specialty_catalog(t).collect()) == [(1, "alergia"), (2, "Ética"), (3, "Pediatría")]
    assert [tuple(x) for x in staff.geo_catalog(t).collect()] == [("CR", "Costa Rica", "506", []), ("PA", "Panamá", "507", ["Chiriquí", "Colón"])]
    assert sorted((x["rank"], x.name, x.price_monthly, x.max_dependents) for x in views.plan_catalog(t).collect()) == [(1, "Free", 0.0, 1), (2, "Plus", 9.5, 4)]
    assert sorted((x["rank"], x.name) for x in views.insurer_catalog(t).collect()) == [(1, "nacional"), (2, "Óptima")]
