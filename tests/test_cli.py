"""Test the command-line interface."""

import pytest

from halfstar import cli
from halfstar.jobs import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= {"study", "report", "ingest", *JOBS}


def test_prints_job_result(awkward_data, capsys):
    cli.main(["table_profile", awkward_data])
    assert "rated_at" in capsys.readouterr().out
