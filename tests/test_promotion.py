"""Tests for champion/challenger model promotion and its visibility to downstream jobs."""

import pandas as pd
import pytest

from pitchcast.models.grid import boosting, forest
from pitchcast.models.model import Model
from pitchcast.models.registry import Registry
from pitchcast.plans import promotion
from pitchcast.plans.monitoring import evaluate_model_versions, version_disagreement
from pitchcast.plans.requests import unseen_values
from pitchcast.sources.store import Store
from tests.support import compute_f1, held_out, make_tables, read_sample_rows

ALWAYS_NEGATIVE_BASE_SCORE = -99.0


def make_tables_with_live_base_score(base_dir, base_score):
    versions = [
        {**row, "base_score": base_score} for row in read_sample_rows("model_versions")
    ]
    return make_tables(
        base_dir, model_versions=[row for row in versions if row["model_version"] > 3]
    )


@pytest.mark.parametrize(
    "live_base_score, promoted", [(-1.4, False), (ALWAYS_NEGATIVE_BASE_SCORE, True)]
)
def test_retrained_model_is_registered_only_if_f1_improves(
    spark, tmp_path, output_dir, live_base_score, promoted
):
    data_dir = make_tables_with_live_base_score(tmp_path, live_base_score)
    scored_pdf = promotion.retrain_against_live(
        spark, data_dir, output_dir, boosting(2, 3)
    ).toPandas()
    live_f1, retrained_f1 = (
        compute_f1(held_out(scored_pdf), f"{name}_prediction")
        for name in ("live", "fresh")
    )
    assert set(scored_pdf.promoted) == {promoted} == {retrained_f1 > live_f1}
    metric_rows = (
        Store(spark, f"{output_dir}/runs")
        .read("log")
        .where("kind = 'metric'")
        .collect()
    )
    logged_metrics = {row.log_key: float(row.log_value) for row in metric_rows}
    assert logged_metrics == {"live_f1_score": live_f1, "f1_score": retrained_f1}
    registry_commits = Store(spark, f"{output_dir}/registry").current()
    assert [Model.load(commit).version for commit in registry_commits] == [6] * promoted


def test_interrupted_lifecycle_resumes_without_duplicate_registration(
    spark, tmp_path, output_dir, monkeypatch
):
    def run_lifecycle():
        candidates = [forest(20, 6), boosting(1, 2)]
        return promotion.registry_lifecycle(spark, data_dir, output_dir, candidates)

    def interrupt(*_):
        raise InterruptedError

    data_dir = make_tables_with_live_base_score(tmp_path, ALWAYS_NEGATIVE_BASE_SCORE)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Registry, "deploy_newest", interrupt)
        run_lifecycle()
    monkeypatch.setattr(promotion, "fit_model", interrupt)
    scored_pdf = run_lifecycle().toPandas()
    models_pdf = scored_pdf[
        ["model_no", "model_version", "rival_version", "is_deployed"]
    ].fillna(-1)
    n_labelled = sum(
        lead["prod_taken"] is not None for lead in read_sample_rows("leads")
    )
    assert models_pdf.value_counts().to_dict() == dict.fromkeys(
        [(1, 4, -1, False), (2, 5, -1, False), (3, 6, 5, True), (4, -1, 6, False)],
        n_labelled,
    )
    f1 = {
        model_no: compute_f1(test_pdf)
        for model_no, test_pdf in held_out(scored_pdf).groupby("model_no")
    }
    logged_runs = [
        commit.details for commit in Store(spark, f"{output_dir}/runs").current()
    ]
    f1_comparisons = [(run["live_f1_score"], run["f1_score"]) for run in logged_runs]
    assert f1_comparisons == [(0, f1[3]), (f1[3], f1[4])]
    assert list(Registry(Store(spark, f"{output_dir}/registry")).commits()) == [4, 5, 6]
