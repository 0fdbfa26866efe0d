"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from quoteloom import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_writes_under_output_dir(awkward_dir, tmp_path):
    cli.main(["dashboard_headers", "--input", awkward_dir, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "dashboard_headers").num_rows == 6


def test_job_requires_output_dir(awkward_dir):
    with pytest.raises(SystemExit):
        cli.main(["daily_refresh", "--input", awkward_dir])


def test_report_is_written_or_printed(awkward_dir, tmp_path, capsys):
    cli.main(["last30_fx", "--input", awkward_dir, "--output", str(tmp_path)])
    assert pq.read_table(tmp_path / "last30_fx").num_rows == 30
    cli.main(["last30_fx", "--input", awkward_dir, "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.COMMANDS) <= set(capsys.readouterr().out.split())
