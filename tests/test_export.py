"""The exported dashboard files hold what the metrics return, and the largest tables are read once."""

import json
from pathlib import Path

from carelake.plans import export, metrics, usage
from carelake.sources.tables import load_tables
from tests.conftest import data_dir


def lines(folder):
    return [json.loads(x) for f in sorted(Path(folder).glob("part-*")) for x in f.read_text().splitlines()]


def test_exported_files_hold_the_metrics(spark, tmp_path):
    t = load_tables(spark, data_dir("odd"))
    written = {r["metric"]: r for r in export.export_metrics(t, str(tmp_path)).collect()}
    assert len(written) == 29
    assert all(len(lines(r["path"])) == r["rows"] for r in written.values())
    for name, df in {"summary": metrics.summary(t), "chat_totals": metrics.chat_totals(t), "usage_by_user": usage.usage_by_user(t),
                     "usage_by_day": usage.usage_by_day(t), "csat_weekly": metrics.csat_weekly(t)}.items():
        want = [json.loads(x) for x in export.for_display(df).toJSON().collect()]
        got = [{k: v for k, v in r.items() if v is not None} for r in lines(tmp_path / name)]
        assert sorted(got, key=str) == sorted(want, key=str), name
    week = lines(tmp_path / "csat_weekly")[0]["week_start"]
    assert len(week) == 10 and week[4] == week[7] == "-"


def test_messages_and_model_runs_are_read_once(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    large = ("messages.parquet", "ai_model_runs.parquet")
    assert any(f.endswith(large) for f in metrics.summary(t).inputFiles())
    for name, df in export.dashboard_metrics(t).items():
        assert not [f for f in df.inputFiles() if f.endswith(large)], name
