"""Changes that build on one another, and publishing that never touches what is published."""

import datetime as dt

from carelake.plans import changes, views
from carelake.plans.households import family_groups
from carelake.sources import schemas, snapshot
from carelake.sources.tables import load_tables
from tests.frames import tables


def patch(spark, rows):
    return spark.createDataFrame(rows, "seq long, guardian_id string, city string, phone string, plan string")


def start(spark, root):
    t = tables(spark, users=[{"id": "u1", "role": "guardian", "status": "active"}, {"id": "u2", "role": "guardian", "status": "active"}],
               guardians=[{"id": "g1", "user_id": "u1"}, {"id": "g2", "user_id": "u1"}, {"id": "g3", "user_id": "u2"}],
               hospitals=[{"id": "h1", "name": "Centro", "active": True}])
    for name in ("hospitals", *schemas.CORE_TABLES):
        t.get(name).write.parquet(f"{root}/{name}.parquet")
    return load_tables(spark, root)


def test_second_change_builds_on_the_first(spark, tmp_path):
    t, out = start(spark, f"{tmp_path}/raw"), f"{tmp_path}/out"
    for sid, city in (("one", "Colón"), ("two", "David")):
        result = changes.patch_guardians(t, patch(spark, [(1, "g1", city, None, None)]))
        changes.publish_change(t, result, out, sid)
        t = snapshot.load_snapshot(spark, out, sid)
    assert {r.id: r.city for r in t.guardians.collect()}["g1"] == "David"
    assert [r.name for r in t.hospitals.collect()] == ["Centro"]
    first = snapshot.load_snapshot(spark, out, "one")
    assert {r.id: r.city for r in first.guardians.collect()}["g1"] == "Colón"


def test_a_published_id_stays_as_it_is(spark, tmp_path):
    one, two = spark.range(1).selectExpr("'a' id"), spark.range(1).selectExpr("'b' id")
    paths = snapshot.write_snapshot(spark, str(tmp_path), "s", {"users": one})
    assert snapshot.write_snapshot(spark, str(tmp_path), "s", {"users": two}) == paths
    assert [r.id for r in spark.read.parquet(paths["users"]).collect()] == ["a"]


def test_an_unknown_plan_changes_nothing_and_users_stay_single(spark, tmp_path):
    t = start(spark, f"{tmp_path}/raw")
    result = changes.patch_guardians(t, patch(spark, [(1, "g3", "Colón", None, "gold"), (2, "g1", None, "111", None), (3, "g2", None, "222", None)]))
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == {1: "invalid", 2: "accepted", 3: "accepted"}
    assert [(r.seq, r.reason) for r in result.rejects.collect()] == [(1, "invalid")] and all(r.detail for r in result.rejects.collect())
    assert {r.id: r.city for r in result.tables["guardians"].collect()}["g3"] is None
    assert sorted((r.id, r.phone_number) for r in result.tables["users"].collect()) == [("u1", "222"), ("u2", None)]


def test_long_chain_of_shared_children(spark):
    names = [f"g{i:04d}" for i in range(300)]
    links = [{"guardian_id": names[299 - i - k], "dependent_id": f"c{i}", "is_primary": True} for i in range(299) for k in (0, 1)]
    t = tables(spark, guardians=[{"id": g} for g in names], guardian_dependent=links)
    assert {(r.group_id, r.group_size) for r in family_groups(t).collect()} == {("g0000", 300)}


def test_registration_time_is_the_users(spark):
    user, guardian = dt.datetime(2024, 1, 2), dt.datetime(2024, 5, 6)
    t = tables(spark, users=[{"id": "u", "created_at": user, "status": "active"}], guardians=[{"id": "g", "user_id": "u", "created_at": guardian}])
    assert [r.registered_at for r in views.guardian_profiles(t).collect()] == [user]
