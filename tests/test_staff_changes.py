"""Staff, affiliation and catalogue change sets on small tables built by the test (invented staff)."""

import datetime as dt

from carelake.plans import staff, staff_changes
from tests.frames import tables

AS_OF = "2025-12-01 00:00:00"


def base(spark):
    return tables(
        spark,
        users=[{"id": "a1", "role": "super_admin", "status": "active", "dashboard_access": True,
                "email": "boss@example.com", "phone_number": "+507 6000-0001"},
               {"id": "d1", "role": "doctor", "status": "active", "dashboard_access": True, "email": "doc@example.com",
                "phone_number": "6000 0002", "full_name": "Doc"},
               {"id": "x1", "role": "doctor", "status": "inactive", "email": "gone@example.com",
                "deleted_at": dt.datetime(2025, 1, 1)}],
        hospitals=[{"id": "h1", "name": "Clínica Sur", "active": True}, {"id": "h2", "name": "Hospital Norte", "active": True}],
        doctor_hospital_affiliations=[{"doctor_id": "d1", "hospital_id": "h1", "active": True}],
        users_doctor=[{"user_id": "d1", "full_name": "Doc", "license_id": "L1", "specialty": "Pediatría"}],
        specialties=[{"id": 1, "name": "Pediatría"}, {"id": 2, "name": "Neonatología"}],
    )


def test_replace_affiliations_is_idempotent(spark):
    t = base(spark)
    rows = spark.createDataFrame([(1, "d1", [" h2", "h2", "", "h1"]), (2, "a1", ["h9"]), (3, "zz", [])],
                                 "seq long, user_id string, centers array<string>")
    r1 = staff_changes.replace_affiliations(t, rows)
    assert {r["seq"]: r["outcome"] for r in r1.outcomes.collect()} == {1: "accepted", 2: "invalid", 3: "not_found"}
    links = sorted((r["doctor_id"], r["hospital_id"]) for r in r1.tables["doctor_hospital_affiliations"].collect())
    assert links == [("d1", "h1"), ("d1", "h2")]
    t2 = t.replace(doctor_hospital_affiliations=r1.tables["doctor_hospital_affiliations"])
    r2 = staff_changes.replace_affiliations(t2, rows)
    assert sorted((r["doctor_id"], r["hospital_id"]) for r in r2.tables["doctor_hospital_affiliations"].collect()) == links
    centers = {r["user_id"]: [c["name"] for c in r["centers"]] for r in staff.staff_centers(t2).collect()}
    assert centers == {"d1": ["Clínica Sur", "Hospital Norte"]}


def test_ingest_staff_uniqueness(spark):
    t = base(spark)
    rows = spark.createDataFrame(
        [(1, " New@Example.com ", None, "Ana", "doctor"), (2, "new@example.com", None, "Ana 2", "admin"),
         (3, "DOC@example.com", None, "Dup", "admin"), (4, "p@example.com", "507-6000-0001", "Phone dup", "marketing"),
         (5, "g@example.com", None, "Guardian", "guardian"), (6, "gone@example.com", "123", "Reuse", "admin")],
        "seq long, email string, phone string, full_name string, role string")
    r = staff_changes.ingest_staff(t, rows, AS_OF, "b")
    got = {x["seq"]: x["outcome"] for x in r.outcomes.collect()}
    # A deleted user's email may be reused.
    assert got == {1: "accepted", 2: "conflict", 3: "conflict", 4: "conflict", 5: "invalid", 6: "accepted"}
    new = {x["email"]: x for x in r.tables["users"].collect() if x["created_at"] is not None}
    assert new["new@example.com"]["phone_number"].startswith("dash-") and new["new@example.com"]["dashboard_access"]
    assert new["gone@example.com"]["phone_number"] == "123"
    assert {x["user_id"] for x in r.tables["users_doctor"].collect()} == {"d1", new["new@example.com"]["id"]}


def test_upsert_specialties(spark):
    t = base(spark)
    rows = spark.createDataFrame(
        [(1, "delete", 1, None), (2, "delete", 2, None), (3, "insert", None, " neonatologia "),
         (4, "rename", 1, "Pediatría general"), (5, "insert", None, "Cardiología")],
        "seq long, op string, id int, name string")
    r = staff_changes.upsert_specialties(t, rows)
    got = {x["seq"]: x["outcome"] for x in r.outcomes.collect()}
    # Pediatría is named by a doctor row, so it cannot be deleted; names are checked against the table.
    assert got == {1: "conflict", 2: "accepted", 3: "conflict", 4: "accepted", 5: "accepted"}
    assert sorted((x["id"], x["name"]) for x in r.tables["specialties"].collect()) == [(1, "Pediatría general"),
                                                                                      (3, "Cardiología")]


def test_soft_delete_by_kind(spark):
    t = base(spark)
    ids = spark.createDataFrame([(1, "h1"), (2, "nope")], "seq long, id string")
    r = staff_changes.soft_delete(t, "center", ids)
    assert {x["seq"]: x["outcome"] for x in r.outcomes.collect()} == {1: "accepted", 2: "not_found"}
    assert {x["id"]: x["active"] for x in r.tables["hospitals"].collect()} == {"h1": False, "h2": True}
    staff_req = spark.createDataFrame([(1, "a1", "d1")], "seq long, user_id string, actor_id string")
    # a1 is the only pooled super administrator, so it stays.
    assert staff_changes.soft_delete(t, "staff", staff_req).outcomes.first()["outcome"] == "conflict"


def test_refused_staff_requests_block_nobody(spark):
    rows = spark.createDataFrame(
        [(1, "n@example.com", "1", "guardian", None), (2, "n@example.com", "1", "admin", ["h9"]), (3, "n@example.com", "1", "admin", ["h1"]),
         (4, "N@example.com", None, "admin", None), (5, "m@example.com", "1", "admin", None)],
        "seq long, email string, phone string, role string, centers array<string>")
    r = staff_changes.ingest_staff(base(spark), rows, AS_OF, "b")
    assert {x.seq: x.outcome for x in r.outcomes.collect()} == {1: "invalid", 2: "invalid", 3: "accepted", 4: "conflict", 5: "conflict"}
    assert r.tables["doctor_hospital_affiliations"].count() == 2


def test_staff_patches_keep_contacts_unique(spark):
    rows = spark.createDataFrame(
        [(1, "a1", "New@Example.com", None, None, None), (2, "d1", "new@example.com", None, None, None), (3, "d1", None, "60000001 507", None, None),
         (4, "d1", None, "507 6000 0001", None, None), (5, "d1", None, None, ["h9"], None), (6, "d1", "doc2@example.com", None, ["h2"], None),
         (7, "a1", None, None, None, "suspended")],
        "seq long, user_id string, email string, phone string, centers array<string>, status string").selectExpr("*", "'a1' actor_id")
    r = staff_changes.patch_staff(base(spark), rows, AS_OF)
    assert {x.seq: x.outcome for x in r.outcomes.collect()} == {
        1: "accepted", 2: "conflict", 3: "accepted", 4: "conflict", 5: "invalid", 6: "accepted", 7: "conflict"}
    users = {x.id: x for x in r.tables["users"].collect()}
    assert (users["a1"].email, users["d1"].email, users["d1"].phone_number) == ("new@example.com", "doc2@example.com", "60000001507")
    assert [tuple(x) for x in r.tables["doctor_hospital_affiliations"].collect()] == [("d1", "h2", True)]


def test_demoting_oneself_needs_another_administrator(spark):
    t = base(spark)
    rows = spark.createDataFrame([(1, "a1", "a1", "admin")], "seq long, user_id string, actor_id string, role string")
    assert staff_changes.patch_staff(t, rows, AS_OF).outcomes.first().outcome == "conflict"
    more = t.users.filter("id = 'a1'").selectExpr("'a2' id", "* except (id, email, phone_number)", "'b@example.com' email", "'7' phone_number")
    assert staff_changes.patch_staff(t.replace(users=t.users.unionByName(more)), rows, AS_OF).outcomes.first().outcome == "accepted"


def test_new_and_corrected_centres(spark):
    rows = spark.createDataFrame([(1, "insert", None, " Nueva ", "zz", "\tDavid"), (5, "insert", None, "Sin ciudad", None, " "), (2, "patch", "h1", " Sur", None, None), (3, "patch", "h1", "X", "zz", None), (4, "patch", "h9", "X", None, None)],
                                 "seq long, op string, id string, name string, tier string, city string")
    r = staff_changes.upsert_centers(base(spark), rows, as_of=AS_OF)
    assert {x.seq: x.outcome for x in r.outcomes.collect()} == {1: "accepted", 2: "accepted", 3: "invalid", 4: "not_found", 5: "invalid"}
    got = {x.name: x for x in r.tables["hospitals"].collect()}
    assert set(got) == {"Nueva", "Sur", "Hospital Norte"}
    assert (got["Nueva"].tier, got["Nueva"].country, got["Nueva"].created_at) == ("publico_minsa", "Panamá", dt.datetime(2025, 12, 1))
