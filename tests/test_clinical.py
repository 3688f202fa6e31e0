"""Clinical-history facts on small conversations built by the test (invented text)."""

import datetime as dt

from carelake.plans import clinical
from tests.frames import tables

T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_reason_guidance_and_flags(spark):
    # Invented messages for the test.
    msgs = [
        {"id": "m1", "session_id": "s1", "sender_role": "user", "content": "Hola buenos días que tal", "created_at": at(0)},
        {"id": "m2", "session_id": "s1", "sender_role": "bot", "content": "¿Qué le pasa?", "created_at": at(1)},
        {"id": "m3", "session_id": "s1", "sender_role": "guardian", "content": "tiene tos", "created_at": at(2)},
        {"id": "m4", "session_id": "s1", "sender_role": "user", "content": "  mi hija tiene fiebre \n", "created_at": at(3)},
        {"id": "m4", "session_id": "s1", "sender_role": "user", "content": "  mi hija tiene fiebre \n", "created_at": at(3)},
        {"id": "m5", "session_id": "s1", "sender_role": None, "content": " Vigile la temperatura. ", "created_at": at(4)},
        {"id": "m6", "session_id": "s2", "sender_role": "User", "content": "hola", "created_at": at(0)},
        {"id": "m7", "session_id": "s2", "sender_role": "guardian", "content": None, "created_at": at(1)},
        {"id": "m8", "session_id": "s2", "sender_role": "guardian", "content": "hola", "created_at": at(1)},
    ]
    flags = [{"message_id": "m4", "flag_type": "fiebre_alta"}, {"message_id": "m4", "flag_type": "fiebre_alta"},
             {"message_id": "m3", "flag_type": "zz_unlisted"}, {"message_id": "m3", "flag_type": "convulsion"},
             {"message_id": "nope", "flag_type": "sangrado"}]
    sessions = [{"id": "s1", "guardian_id": "g1", "status": "closed"}, {"id": "s2", "guardian_id": "g1", "status": "active"},
                {"id": "s3", "guardian_id": "g1", "status": "active"}]
    t = tables(spark, messages=msgs, message_flags=flags, chat_sessions=sessions)
    reason = {r["session_id"]: r["reason"] for r in clinical.consult_reason(t).collect()}
    # s2: no informative family message, so the first family message; its NULL text counts as ''.
    assert reason == {"s1": "mi hija tiene fiebre", "s2": "", "s3": ""}
    guidance = {r["session_id"]: r["guidance"] for r in clinical.consult_guidance(t).collect()}
    # A NULL role counts as not-family; 'User' (other case) is not family either.
    assert guidance == {"s1": "Vigile la temperatura.", "s2": "hola", "s3": ""}
    fl = {r["session_id"]: (r["codes"], r["labels"]) for r in clinical.consult_flags(t).collect()}
    assert fl == {"s1": (["convulsion", "fiebre_alta", "zz_unlisted"], "Convulsión, Fiebre alta, zz_unlisted")}


def test_header_picks_primary_then_lowest_guardian(spark):
    t = tables(
        spark,
        users=[{"id": "u1", "phone_number": "111"}, {"id": "u2", "phone_number": "222"}],
        guardians=[{"id": "g2", "user_id": "u2", "full_name": "B", "city": "", "province": "Norte",
                    "relationship_type": "abuelo"},
                   {"id": "g1", "user_id": "u1", "full_name": "A", "city": "Sur", "province": "Norte"},
                   {"id": "g0", "user_id": "missing", "full_name": "no user"}],
        dependents=[{"id": "d1", "full_name": "Niña", "birthday": dt.date(2020, 2, 29), "allergies": ""},
                    {"id": "d2", "full_name": "Niño"}, {"id": "d3", "full_name": "Sin tutor"}],
        guardian_dependent=[{"guardian_id": "g1", "dependent_id": "d1", "is_primary": False},
                            {"guardian_id": "g2", "dependent_id": "d1", "is_primary": True},
                            {"guardian_id": "g0", "dependent_id": "d2", "is_primary": True},
                            {"guardian_id": "g1", "dependent_id": "d2", "is_primary": False}],
    )
    h = {r["dependent_id"]: r for r in clinical.clinical_header(t, "2021-02-28 00:00:00").collect()}
    assert set(h) == {"d1", "d2"}
    assert h["d1"]["guardian_id"] == "g2" and h["d1"]["relationship"] == "Abuelo/a"
    assert h["d1"]["city_province"] == "Norte" and h["d1"]["age"] == 0
    assert h["d1"]["allergies"] == "Ninguna referida"
    assert h["d2"]["guardian_id"] == "g1" and h["d2"]["city_province"] == "Sur · Norte"


def test_timeline_numbers_sessions_per_child(spark):
    sessions = [{"id": f"s{i}", "guardian_id": "g", "dependent_id": "d1", "opened_at": at(10 - i)} for i in range(4)]
    sessions += [{"id": "s9", "guardian_id": "g", "dependent_id": "d1", "opened_at": None,
                  "summary": "resumen", "doctor_note": ""},
                 {"id": "sx", "guardian_id": "g", "dependent_id": "unknown", "opened_at": at(0)}]
    t = tables(spark, chat_sessions=sessions, dependents=[{"id": "d1", "full_name": "x"}])
    tl = {r["session_id"]: r for r in clinical.clinical_timeline(t).collect()}
    assert {k: v["number"] for k, v in tl.items()} == {"s9": 1, "s3": 2, "s2": 3, "s1": 4, "s0": 5}
    assert tl["s9"]["summary"] == "resumen" and tl["s9"]["reason"] is None and tl["s9"]["reviewed"] is False
    assert tl["s0"]["conduct"] == "Sin clasificar" and tl["s0"]["flags"] == ""


def test_scope_to_guardians_keeps_only_their_rows(spark):
    from carelake.plans import views
    t = tables(
        spark,
        users=[{"id": "u1", "role": "guardian"}, {"id": "u2", "role": "guardian"}],
        guardians=[{"id": "g1", "user_id": "u1"}, {"id": "g2", "user_id": "u2"}],
        dependents=[{"id": "d1", "full_name": "a"}, {"id": "d2", "full_name": "b"}],
        guardian_dependent=[{"guardian_id": "g1", "dependent_id": "d1", "is_primary": True},
                            {"guardian_id": "g2", "dependent_id": "d2", "is_primary": True}],
        payments=[{"id": "p1", "user_id": "u1", "status": "confirmed"}, {"id": "p2", "user_id": "u2", "status": "failed"}],
    )
    ids = spark.createDataFrame([("g1",)], "guardian_id string")
    assert [r["id"] for r in views.scope_to_guardians(t, "patient_profiles", ids).collect()] == ["d1"]
    assert [r["payment_id"] for r in views.scope_to_guardians(t, "payment_ledger", ids).collect()] == ["p1"]
    assert [r["id"] for r in views.scope_to_guardians(t, "guardian_profiles", ids).collect()] == ["g1"]


def test_chat_summaries_filters(spark):
    import pytest
    from pyspark.sql import functions as F

    from carelake.plans import views
    from carelake.sources.tables import load_tables
    from tests.conftest import data_dir

    t = load_tables(spark, data_dir("sf0.01"))
    all_rows = views.chat_summaries(t)
    home = views.chat_summaries(t, derivation="home", date_from="2025-01-01", date_to="2025-09-30")
    general = t.classification.filter(F.col("name") == "general").select(F.col("id").alias("classification_id"))
    in_range = (t.chat_sessions.join(general, "classification_id", "left_semi")
                .filter((F.col("opened_at") >= "2025-01-01") & (F.col("opened_at") < "2025-10-01")).select("id"))
    expected = all_rows.join(in_range, "id", "left_semi")
    assert home.count() == expected.count() > 0
    assert home.exceptAll(expected).count() == 0
    with pytest.raises(ValueError):
        views.chat_summaries(t, derivation="nowhere")
