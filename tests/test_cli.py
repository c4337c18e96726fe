"""The command-line runner lists jobs and runs one."""

import pytest

from pillbox import __main__ as cli


def test_runs_a_job_into_a_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "daily")
    assert cli.main(["daily_revenue", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refuses_unknown_jobs():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])
