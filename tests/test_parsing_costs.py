"""Tests that training parses the raw lines only once. The input file is synthetic."""

from pitchcast.models.grid import boosting
from pitchcast.plans.inference import train_on_inferred_columns
from tests.support import append_table_file, at, make_upload_lines


def test_training_reuses_parsed_values_for_scoring(spark, tmp_path, capsys):
    append_table_file(
        tmp_path,
        "uploads",
        [{"upload_id": 1, "file_path": "1.csv", "uploaded_at": at(1)}],
    )
    append_table_file(
        tmp_path,
        "upload_lines",
        make_upload_lines({1: ["prod_taken,word", *["1,b", "0,a"] * 5]}),
    )
    scored_df = train_on_inferred_columns(spark, str(tmp_path), setting=boosting(1, 1))
    scored_df.explain("formatted")
    assert "line_text" not in capsys.readouterr().out
    actual = [(row.inputs, row.prediction) for row in sorted(scored_df.collect())]
    assert actual == [([1], 1), ([0], 0)] * 5
