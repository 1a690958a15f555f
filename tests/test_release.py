"""Tests for file registration, model release and deployment."""

from pathlib import Path

import pytest

from pitchcast.errors import MissingInputError
from pitchcast.plans.scoring import score_requests_batch
from pitchcast.sources.tables import read_table
from tests.support import (
    append_table_file,
    at,
    make_upload_lines,
    make_tables,
    read_sample_rows,
)


def add_upload(data_dir, upload_id, day, lines):
    upload = {"upload_id": upload_id, "file_path": "raw/a.csv", "uploaded_at": at(day)}
    append_table_file(data_dir, "uploads", [upload])
    append_table_file(data_dir, "upload_lines", make_upload_lines({upload_id: lines}))


@pytest.mark.parametrize("job", [score_requests_batch])
def test_incomplete_model_raises_missing_input_error(spark, tmp_path, job):
    versions_without_encoders = [
        {**row, "encoders": []} for row in read_sample_rows("model_versions")
    ]
    cases = {
        "No model is registered": {"model_versions": []},
        "has no encoder for": {"model_versions": versions_without_encoders},
        "trees of the": {"model_trees": []},
    }
    for message, tables in cases.items():
        with pytest.raises(MissingInputError, match=message):
            job(spark, make_tables(tmp_path / message, **tables))
