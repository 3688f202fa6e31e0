"""Snapshot round trips, stream-equals-batch and approximate counts on the small tables."""

import tempfile
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from carelake.plans import approx, integrity, usage
from carelake.sources import schemas, snapshot
from carelake.sources.tables import load_tables
from carelake.streaming import streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tests.frames import frame


def test_publish_reads_back_the_same_rows(spark):
    root = data_dir("odd")
    t = load_tables(spark, root)
    target = tempfile.mkdtemp(prefix="snap-")
    names = ["users", "messages", "guardian_dependent"]
    counts = integrity.snapshot_publish(spark, {n: t.get(n) for n in names}, target, "s1").collect()
    assert {r["table_name"]: r["rows"] for r in counts} == {n: t.get(n).count() for n in names}
    back = snapshot.load_snapshot(spark, target)
    for n in names:
        assert back.get(n).exceptAll(t.get(n)).count() == 0 and t.get(n).exceptAll(back.get(n)).count() == 0
    # A rerun with the same id yields the same published snapshot.
    integrity.snapshot_publish(spark, {n: t.get(n) for n in names}, target, "s1").collect()
    assert snapshot.read_manifest(spark, target).select("snapshot_id").distinct().collect()[0][0] == "s1"


def test_lost_tables_are_errors_and_absent_ones_are_empty(spark, tmp_path):
    rows = frame(spark, "hospitals", [{"id": "h1", "name": "Centro"}])
    snapshot.write_snapshot(spark, str(tmp_path), "s1", {"hospitals": rows})
    t = snapshot.load_snapshot(spark, str(tmp_path))
    assert t.hospitals.count() == 1 and t.specialties.count() == 0
    with pytest.raises(FileNotFoundError):
        load_tables(spark, str(tmp_path)).users
    Path(t.files()["hospitals"].removeprefix("file:")).rename(tmp_path / "elsewhere")
    with pytest.raises(AnalysisException):
        snapshot.load_snapshot(spark, str(tmp_path))


def test_ingest_accounts_for_every_row(spark):
    root = data_dir("odd")
    out = integrity.snapshot_ingest(spark, root, tempfile.mkdtemp(prefix="ingest-")).collect()
    t = load_tables(spark, root)
    for r in out:
        rows = [tuple(x) for x in t.get(r["table_name"]).collect()]
        assert r["rows_read"] == len(rows)
        key = schemas.KEYS.get(r["table_name"])
        if key is None:
            assert (r["rows_written"], r["rows_quarantined"]) == (len(rows), 0)
            continue
        k = t.get(r["table_name"]).columns.index(key)
        versions = {}
        for row in set(rows):
            versions.setdefault(row[k], set()).add(row)
        bad = {v for v, rs in versions.items() if v is None or len(rs) > 1}
        assert r["rows_written"] == sum(1 for v, rs in versions.items() if v not in bad)
        assert r["rows_quarantined"] == sum(1 for row in rows if row[k] in bad)


def test_usage_stream_equals_batch(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-")
    got = streams.usage_by_day_stream(spark, root, f"{work}/t", f"{work}/c")
    assert_same_rows(got.collect(), usage.usage_by_day(load_tables(spark, root)).collect())
    # A restart finds nothing new and keeps the same totals.
    again = streams.usage_by_day_stream(spark, root, f"{work}/t", f"{work}/c")
    assert_same_rows(again.collect(), got.collect())


def test_streams_read_files_and_folders_by_url(spark, tmp_path):
    """A table may be one file or a folder, and its path may name the file system."""
    calls = spark.read.parquet(f"{data_dir('sf0.001')}/ai_model_runs.parquet")
    calls.repartition(2).write.parquet(f"{tmp_path}/ai_model_runs.parquet")
    want = sorted(map(tuple, streams.usage_by_day_stream(spark, data_dir("sf0.001"), f"{tmp_path}/t0", f"{tmp_path}/c0").collect()))
    for i, root in enumerate((f"file://{data_dir('sf0.001')}", f"file://{tmp_path}", str(tmp_path)), 1):
        assert sorted(map(tuple, streams.usage_by_day_stream(spark, root, f"{tmp_path}/t{i}", f"{tmp_path}/c{i}").collect())) == want


def test_message_ingest_keeps_one_row_per_id(spark):
    root = data_dir("odd")
    work = tempfile.mkdtemp(prefix="land-")
    landed = streams.message_stream_ingest(spark, root, f"{work}/t", f"{work}/c")
    src = load_tables(spark, root).messages
    assert landed.count() == src.select("id").distinct().count()
    assert landed.exceptAll(src.distinct()).count() == 0


def test_approx_counts_are_exact_when_small(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    r = approx.confirmed_payers_approx(t).first()
    exact = t.payments.filter(F.col("status") == "confirmed").select("user_id").distinct().count()
    assert r["payers"] == exact and r["users"] == t.users.count()


def _split_copy(src_file, dst_dir, parts):
    """Copy a table into a folder as consecutive part files, in file order."""
    import os

    import pyarrow.parquet as pq
    table = pq.read_table(src_file)
    n = table.num_rows
    bounds = [round(n * i / parts) for i in range(parts + 1)]
    os.makedirs(dst_dir, exist_ok=True)
    return [(os.path.join(dst_dir, f"part-{i:03d}.parquet"), table.slice(bounds[i], bounds[i + 1] - bounds[i]))
            for i in range(parts)]


def test_streams_resume_without_losing_or_double_counting(spark):
    import pyarrow.parquet as pq

    src = data_dir("odd")
    work = tempfile.mkdtemp(prefix="resume-")
    root = f"{work}/src"
    runs = _split_copy(f"{src}/ai_model_runs.parquet", f"{root}/ai_model_runs.parquet", 3)
    msgs = _split_copy(f"{src}/messages.parquet", f"{root}/messages.parquet", 3)
    # First delivery: the first two files; the stream stops; the last file (redeliveries and
    # late rows sit at the end of the table) arrives while it is down.
    for path, part in runs[:2] + msgs[:2]:
        pq.write_table(part, path)
    streams.usage_by_day_stream(spark, root, f"{work}/u", f"{work}/uc").collect()
    streams.session_answer_stream(spark, root, f"{work}/s", f"{work}/sc").collect()
    streams.message_stream_ingest(spark, root, f"{work}/m", f"{work}/mc").collect()
    for path, part in runs[2:] + msgs[2:]:
        pq.write_table(part, path)
    daily = streams.usage_by_day_stream(spark, root, f"{work}/u", f"{work}/uc")
    answers = streams.session_answer_stream(spark, root, f"{work}/s", f"{work}/sc")
    landed = streams.message_stream_ingest(spark, root, f"{work}/m", f"{work}/mc")
    t = load_tables(spark, src)
    assert_same_rows(daily.collect(), usage.usage_by_day(t).collect())
    assert landed.count() == t.messages.select("id").distinct().count()
    expected = streams.session_answer_updates(t.messages).select(
        "session_id", F.col("messages").cast("bigint"), F.col("family_messages").cast("bigint"), "answered",
        "first_at", "last_at")
    assert_same_rows(answers.collect(), expected.collect())


def test_jdbc_rows_are_typed_with_flags_as_booleans(spark):
    from carelake.sources import jdbc
    # Rows shaped like a relational extract: 0/1 integer flags, text timestamps, a missing column.
    raw = spark.createDataFrame([("s1", "g1", 1, 0, "2025-01-02 03:04:05", 4), ("s2", "g2", None, 1, None, None)],
                                "id string, guardian_id string, er_confirmed int, tech_failure int, "
                                "opened_at string, feedback_score long")
    typed = jdbc.typed(raw, schemas.CHAT_SESSIONS)
    assert typed.schema == schemas.CHAT_SESSIONS
    rows = {r["id"]: r for r in typed.collect()}
    assert rows["s1"]["er_confirmed"] is True and rows["s1"]["tech_failure"] is False
    assert rows["s2"]["er_confirmed"] is None and rows["s2"]["tech_failure"] is True
    assert rows["s1"]["feedback_score"] == 4 and rows["s1"]["summary"] is None


def test_clinical_histories_are_written_flat(spark):
    from carelake.plans import clinical
    t = load_tables(spark, data_dir("sf0.001"))
    out = tempfile.mkdtemp(prefix="histories-")
    paths = clinical.write_clinical_histories(t, f"{out}/h")
    headers = spark.read.json(paths["headers"])
    timeline = spark.read.json(paths["timeline"])
    assert headers.count() == clinical.clinical_header(t).count()
    assert timeline.count() == clinical.clinical_timeline(t).count()
    total = headers.agg(F.sum("sessions")).first()[0]
    per_child = timeline.join(headers.select("dependent_id"), "dependent_id", "left_semi").count()
    assert total == per_child


def test_clinical_history_job_exports_the_consultations(spark):
    from carelake import jobs
    from carelake.plans import clinical
    t = load_tables(spark, data_dir("sf0.001"))
    headers = jobs.clinical_history_export(spark, data_dir("sf0.001"))
    assert_same_rows(headers.collect(), clinical.clinical_history_export(t).collect())
    timeline = spark.read.json(headers.inputFiles()[0].rsplit("/", 2)[0] + "/timeline")
    assert timeline.count() == clinical.clinical_timeline(t).count() > 0
    names = [r["file_name"] for r in headers.collect()]
    assert None not in names and len(set(names)) == len(names)


def test_compacted_log_reads_the_same(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="compact-")
    before = streams.usage_by_day_stream(spark, root, f"{work}/t", f"{work}/c").collect()
    upto = streams.compact_keyed_log(spark, f"{work}/t", ["date"])
    assert upto >= 0
    after = streams.usage_by_day_stream(spark, root, f"{work}/t", f"{work}/c").collect()
    assert_same_rows(after, before)
