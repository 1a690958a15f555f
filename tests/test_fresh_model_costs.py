"""Tests that boosting and scoring keep per-row data transfer low without changing results."""

import re

import pytest
from pyspark.sql import functions as F
from pitchcast.models.scorer import Scorer
from pitchcast.sources.tables import read_table
from tests.support import sample_dir


def test_score_valid_passes_features_to_udf_as_columns(spark, capsys):
    scorer = Scorer.load(spark, sample_dir())
    requests_df = read_table(spark, sample_dir(), "score_requests")
    scored_df = scorer.score_valid(requests_df)
    scored_df.explain()
    assert re.search(r"ArrowEvalPython \[leaf_sum\(", capsys.readouterr().out)
    array_scored_df = scorer.form_model.score(
        scorer.form.valid(requests_df), where=F.lit(True)
    )
    assert (
        scored_df.columns == array_scored_df.columns
        and scored_df.collect() == array_scored_df.collect()
    )
