"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest

from pitchcast.operators.joins import filter_by_ids
from pitchcast.plans import evaluation, monitoring, scoring, splits
from pitchcast.session import materialize_as_parquet
from pitchcast.sources.tables import create_local_df
from tests.support import LARGE_DATA_CONF, sample_dir, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, sample_dir()).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [splits.stratified_split, splits.stratified_folds])
def test_stratified_splits_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.evaluate_model_versions,
        scoring.score_with_version_at_time,
        scoring.best_product_per_request,
    ],
)
def test_multiple_predictions_share_one_scan_and_one_python_stage(plan_of, job):
    plan = plan_of(job)
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Join" not in plan


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "100, Partial" in plan_of(scoring.top_prospects)


def test_class_report_pushes_down_holdout_filter(plan_of):
    assert "EqualTo(holdout,test)" in plan_of(evaluation.class_report)


def test_filter_by_ids_pushes_down_small_sets_and_semi_joins_large_sets(spark, capsys):
    def make_df(*ids):
        return create_local_df(
            spark, [(str(row_id), row_id) for row_id in ids], "name string, id bigint"
        )

    stored_df = materialize_as_parquet(
        make_df(-(2**63), 1, 1, 2, 2**63 - 1, None), "stored"
    )
    ids_df = make_df(-(2**63), 1, 1, 7, 2**63 - 1, None)
    expected = sorted(make_df(-(2**63), 1, 1, 2**63 - 1).collect())
    for conf, plan_fragment in (
        ({}, "PushedFilters: [In(id"),
        (LARGE_DATA_CONF, "LeftSemi"),
    ):
        with settings(spark, conf):
            filtered_df = filter_by_ids(stored_df, ids_df, "id")
            filtered_df.explain("formatted")
            assert (
                plan_fragment in capsys.readouterr().out
                and sorted(filtered_df.collect()) == expected
            )
    assert filter_by_ids(stored_df, make_df(None), "id").inputFiles() == []
