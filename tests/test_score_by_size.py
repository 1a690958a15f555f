"""Batch-aggregated metrics for each ensemble size, checked against row-level scoring."""

import pytest
from pyspark.sql import functions as F

from pitchcast.functions.metrics import confusion_aggregates, log_loss
from pitchcast.models.ensemble import Ensemble
from pitchcast.models.trees import Cut
from pitchcast.schema import BOOSTING, FITTED_TREES_SCHEMA, FOREST
from pitchcast.sources.tables import create_local_df
from tests.support import assert_same_rows


def make_stump(threshold, left, right):
    root = {
        "feature_index": 0,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
    }
    return [root, {"leaf_value": left}, {"leaf_value": right}]


@pytest.mark.parametrize("family", [BOOSTING, FOREST])
def test_batch_aggregates_match_row_level_scoring(spark, family):
    stumps = [
        make_stump(3.0, -0.4, 0.9),
        make_stump(6.0, 0.1, 0.7),
        make_stump(8.0, 0.3, -9000.0),
    ]
    trees_df = create_local_df(spark, enumerate(stumps), FITTED_TREES_SCHEMA)
    ensemble = Ensemble(family, 0.1, 0.5, ["x"], trees_df)
    df = spark.range(0, 500, 1, 3).selectExpr(
        "nullif(id % 4, 3) AS label",
        "nullif(string(id % 3), '0') AS part",
        "if(id % 7 > 0, array(id % 11), NULL) AS given",
    )
    label, features = F.col("label"), F.col("given")
    row_scores_df = ensemble.score_cuts(df, [Cut(1), Cut(2), Cut(3)], features)
    expected_df = row_scores_df.groupBy(
        "part", (F.col("cut_no") + 1).alias("n_trees")
    ).agg(
        *confusion_aggregates(label, F.col("prediction")),
        F.avg(log_loss(label, F.col("score"))).alias("log_loss"),
    )
    result_df = ensemble.score_by_size(df, label, features, ["part"])
    assert_same_rows(result_df.toArrow(), expected_df.toArrow())
    assert ensemble.score_by_size(df.filter("false"), label, features).isEmpty()
