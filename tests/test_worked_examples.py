"""Tests on small inputs with hand-computed expected results."""

import math
from datetime import UTC, date, datetime

import pytest

from pitchcast.plans.diagnostics import feature_importance, input_drift
from pitchcast.plans.run_log import run_overview
from pitchcast.plans.scoring import score_with_version_at_time, top_prospects
from pitchcast.plans.searches import cv_results
from tests.support import at, make_tables


def leaf(probability):
    return {"leaf_value": probability}


def make_age_stump_tables(*versions):
    """Build model tables of single-stump forests from (day, P(age <= 40), P(age > 40)) tuples."""
    split = {"feature_index": 1, "threshold": 40.0, "left_child": 1, "right_child": 2}
    model = {
        "family": "RandomForest",
        "base_score": 0.0,
        "tree_weight": 1.0,
        "encoders": [],
    }
    model["feature_names"] = ["passport", "age"]
    return {
        "model_versions": [
            {**model, "model_version": version, "registered_at": at(day)}
            for version, (day, *_) in enumerate(versions, 1)
        ],
        "model_trees": [
            {
                "model_version": version,
                "tree_no": 0,
                "nodes": [split, *map(leaf, leaves)],
            }
            for version, (_, *leaves) in enumerate(versions, 1)
        ],
    }


def requests(*rows):
    columns = ("request_id", "requested_at", "age", "customer_id", "product_pitched")
    return [dict(zip(columns, row)) for row in rows]


def test_scoring_uses_model_version_as_of_request_time(spark, tmp_path):
    request_rows = 2 * requests(
        (1, at(1), 30),
        (2, at(2), 40),
        (3, at(4, 23), 41),
        (4, at(5), 41),
        (5, at(6), 9),
    )
    data_dir = make_tables(
        tmp_path,
        score_requests=request_rows,
        **make_age_stump_tables((2, 0.1, 0.6), (5, 0, 0.5)),
    )
    assert sorted(
        score_with_version_at_time(spark, data_dir).drop("family").collect()
    ) == [
        (1, None, None, None),
        (2, 1, 0.1, 0),
        (3, 1, 0.6, 1),
        (4, 2, 0.5, 0),
    ]


def test_prospects_are_ranked_by_their_latest_valid_request(spark, tmp_path):
    request_rows = requests(
        (1, at(1), 50, 7, "King"),
        (2, at(2), 30, 7, "Basic"),
        (3, at(1), 50, 9, "Basic"),
        (4, at(2), 500, 9, "King"),
        (5, at(1), 60, 8, "Basic"),
        (6, at(1), 60, None, "Basic"),
    )
    data_dir = make_tables(
        tmp_path, score_requests=request_rows, **make_age_stump_tables((1, 0.25, 0.75))
    )
    assert sorted(top_prospects(spark, data_dir).collect()) == [
        ("Basic", 1, 8, 5, 0.75),
        ("Basic", 2, 9, 3, 0.75),
        ("Basic", 3, 7, 2, 0.25),
    ]


def test_cv_results_reports_per_fold_and_mean_f1(spark, tmp_path):
    outcomes = {
        "fold0": ["11", "00"],
        "fold1": ["11", "01", "10"],
        "fold2": ["10"],
        "test": ["11"],
    }
    predictions = [
        {
            "trial_id": 1,
            "holdout": holdout,
            "actual": int(actual),
            "predicted": int(predicted),
        }
        for holdout, pairs in outcomes.items()
        for actual, predicted in pairs
    ]
    trial = {
        "trial_id": 1,
        "search_id": 1,
        "family": "RandomForest",
        "n_estimators": 100,
    }
    data_dir = make_tables(
        tmp_path, search_trials=[trial], trial_predictions=predictions
    )
    (row,) = cv_results(spark, data_dir).collect()
    assert (row.f1_fold0, row.f1_fold1, row.f1_fold2, row.mean_f1) == (1, 0.5, 0, 0.5)


def test_run_overview_reports_latest_metric_value(spark, tmp_path):
    entries = [
        ("metric", "f1_score", "0.7", at(3)),
        ("metric", "f1_score", "0.9", at(2)),
    ]
    entries += [
        ("param", "n_estimators", "200", at(1)),
        ("param", "max_depth", "None", at(1)),
    ]
    run = {"run_id": 1, "experiment": "spring", "run_name": "forest"}
    log = [
        run | dict(zip(("kind", "log_key", "log_value", "logged_at"), entry))
        for entry in entries
    ]
    (row,) = run_overview(spark, make_tables(tmp_path, run_logs=log)).collect()
    assert (row.f1_score, row.accuracy, row.n_estimators, row.max_depth) == (
        0.7,
        None,
        200,
        None,
    )


def test_input_drift_for_numeric_and_categorical_features(spark, tmp_path):
    baseline = [
        (20, "Basic"),
        (30, "Basic"),
        (40, "King"),
        (50, "king"),
        (math.nan, None),
    ]
    leads = [{"age": age, "product_pitched": product} for age, product in baseline]
    request_rows = requests(
        *[(1, at(31, 23), 40, None, "King")] * 3,
        (2, at(1), math.inf, None, ""),
        (3, datetime(2025, 4, 1, tzinfo=UTC), None),
    )
    result = input_drift(
        spark, make_tables(tmp_path, leads=leads, score_requests=request_rows)
    ).collect()
    drift = {row[:2]: row[2:] for row in result}
    march = date(2025, 3, 1)
    april = date(2025, 4, 1)
    assert len(drift) == 36
    assert drift[march, "age"] == (4, 2, 0.5)
    assert drift[march, "product_pitched"] == (4, 2, 0.75)
    assert drift[april, "age"] == (4, 0, None)
    assert drift[april, "gender"] == (0, 0, None)


def test_permuting_only_split_feature_reduces_score_to_chance(spark, tmp_path):
    leads = [
        {"lead_id": i, "prod_taken": i % 2, "age": 30 + i % 2 * 20} for i in range(4000)
    ]
    forward, backward = (
        sorted(
            feature_importance(
                spark, make_tables(tmp_path / str(step), **tables)
            ).collect()
        )
        for step in (1, -1)
        for tables in [{"leads": leads[::step], **make_age_stump_tables((1, 0.0, 1.0))}]
    )
    assert forward == backward
    assert forward[0][1:] == pytest.approx((1, 0.5, 0.5, 0.5), abs=0.03)
    assert forward[1] == ("passport", 1, 1, 0, 0)
