"""Masked transcripts and erased families; all names, numbers and addresses are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from carelake import jobs
from carelake.operators import relational
from carelake.plans import privacy
from carelake.sources import schemas, snapshot
from tests.frames import frame, tables


def family(**more):
    return {
        "users": [{"id": "u", "role": "guardian", "full_name": "Ana de la Peña"}],
        "guardians": [{"id": "g", "user_id": "u", "full_name": "ANA PEÑA Ruiz"}],
        "dependents": [{"id": "d", "full_name": "Íker Li"}, {"id": "e", "full_name": "Zoe"}, {"id": "f", "full_name": "Otto"}],
        "guardian_dependent": [{"guardian_id": "g", "dependent_id": "d"}],
        "chat_sessions": [{"id": "s", "guardian_id": "g", "dependent_id": "e"}], **more}


def test_masks(spark):
    cases = {
        "Soy ana  pena,\n\tla mamá de IKER y Zoé; Otto no, Li tampoco": "Soy [nombre]  [nombre],\n\tla mamá de [nombre] y [nombre]; Otto no, Li tampoco",
        "a@b.c, x@ y @ fin": "[correo] [correo] y [correo] fin",
        "507 6123-4567 o 12-34-56 o 1  234567 8.": "[número] o 12-34-56 o 1  [número].",
        "Peña Anabel [Ruiz]": "[nombre] Anabel [[nombre]]",
        "": "", None: None, "1" * 50_000 + "z" * 50_000: "[número]" + "z" * 50_000,
    }
    messages = [{"id": str(i), "session_id": "s", "content": c} for i, c in enumerate(cases)]
    t = tables(spark, **family(messages=[*messages, messages[0], {"id": "x", "session_id": "?", "content": "Ana 1234567"}]))
    got = {r.message_id: r.content for r in privacy.mask_transcripts(t).collect()}
    assert got == {**{str(i): c for i, c in enumerate(cases.values())}, "x": "Ana [número]"}
    assert privacy.mask_transcripts(t).count() == len(cases) + 1


def test_a_very_long_session_is_masked_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(relational, "PART_ROWS", 20, raising=False)
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    messages = [{"id": str(i), "session_id": "s" if i else "?", "content": f"Ana {i}"} for i in range(200)]
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        masked = privacy.mask_transcripts(tables(spark, **family(messages=[*messages, *messages[:50]])))
        rows = masked.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.message_id: r.content for r in rows} == {str(i): f"[nombre] {i}" if i else "Ana 0" for i in range(200)}
    assert len(rows) == 200 and len({r.task for r in rows if r.session_id == "s"}) > 1


def test_erasure_spares_other_families(spark, tmp_path):
    gone = dt.datetime(2025, 11, 30)
    rows = {
        "users": [{"id": "u1", "role": "guardian", "deleted_at": gone}, {"id": "u2", "role": "guardian"}, {"id": "u3", "role": "admin", "deleted_at": gone},
                  {"id": "u4", "role": "guardian", "deleted_at": dt.datetime(2025, 12, 1)}],
        "guardians": [{"id": "g1", "user_id": "u1"}, {"id": "g2", "user_id": "u2"}],
        "dependents": [{"id": i} for i in ("only", "shared", "free")],
        "guardian_dependent": [{"guardian_id": "g1", "dependent_id": "only"}, {"guardian_id": "g1", "dependent_id": "only"},
                               {"guardian_id": "g1", "dependent_id": "shared"}, {"guardian_id": "g2", "dependent_id": "shared"}],
        "chat_sessions": [{"id": "s1", "guardian_id": "g1", "dependent_id": "shared"}, {"id": "s2", "guardian_id": "g2", "dependent_id": "only"},
                          {"id": "s3", "guardian_id": None, "dependent_id": "shared"}],
        "messages": [{"id": "m1", "session_id": "s1"}, {"id": "m1", "session_id": "s1"}, {"id": "m2", "session_id": "s2"}],
        "message_flags": [{"message_id": "m1", "flag_type": "x"}, {"message_id": "?", "flag_type": "x"}],
        "payments": [{"id": "p1", "user_id": "u1"}, {"id": "p2", "user_id": None}],
        "ai_model_runs": [{"id": 1, "session_id": "s1"}, {"id": 2, "session_id": None}],
    }
    source = str(tmp_path / "in")
    for name in (*schemas.CORE_TABLES, "hospitals"):
        frame(spark, name, rows.get(name, [])).write.parquet(f"{source}/{name}.parquet")
    got = {r.table_name: (r.rows_erased, r.rows_left) for r in jobs.erase_families(spark, source).collect()}
    assert got == {"users": (1, 3), "guardians": (1, 1), "dependents": (1, 2), "guardian_dependent": (3, 1), "chat_sessions": (1, 2),
                   "messages": (2, 1), "message_flags": (1, 1), "payments": (1, 1), "ai_model_runs": (1, 1)}
    after = snapshot.load_snapshot(spark, jobs.work_dir(spark, "erase_families", source))
    assert {r.id: r.dependent_id for r in after.chat_sessions.collect()} == {"s2": None, "s3": "shared"}
    assert set(after.files()) == {*schemas.CORE_TABLES, "hospitals"}
    again = after.replace(**privacy.without_families(after))
    assert all(r.rows_erased == 0 for r in privacy.rows_erased(after, again).collect())
