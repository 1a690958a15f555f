"""Tests for the CLI and its CSV import."""

import gzip
import os

import pytest
from pyspark.sql.types import StructType

from pitchcast.cli import main
from pitchcast.sources.csv_files import read_export
from pitchcast.sources.tables import read_table
from tests.support import at


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("pitchcast.cli.build_session", lambda: spark)


def test_read_export_drops_unnamed_columns(spark, tmp_path):
    (tmp_path / "X_train.csv").write_text(",Unnamed: 0,age\n0,0,41.5\n")
    df = read_export(
        spark, str(tmp_path / "X_train.csv"), StructType.fromDDL("age double")
    )
    assert [row.asDict() for row in df.collect()] == [{"age": 41.5}]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "score_requests_batch" in capsys.readouterr().out
