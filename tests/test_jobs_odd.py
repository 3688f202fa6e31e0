"""Every job runs to completion on the odd tables (NULLs, repeated rows, repeated keys)."""

import pytest

from carelake.__main__ import job_names
from carelake import jobs
from tests.conftest import data_dir


@pytest.mark.parametrize("name", job_names())
def test_job_runs_on_odd_rows(spark, name):
    df = getattr(jobs, name)(spark, data_dir("odd"))
    df.write.format("noop").mode("overwrite").save()
    assert df.columns


def test_command_line_lists_jobs(capsys):
    from carelake.__main__ import main
    assert main(["--list"]) == 0
    assert "summary" in capsys.readouterr().out.split()
