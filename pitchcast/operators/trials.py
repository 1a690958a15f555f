"""Select the best trials and the winner of each model search from its stored predictions.

Predictions are aggregated to confusion counts first, so all later steps process only a few rows
per trial.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchcast.functions.common import round_for_ranking
from pitchcast.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_aggregates,
    f1_score,
    scores,
)
from pitchcast.operators.splitting import N_FOLDS
from pitchcast.operators.windows import get_top_n_per_group
from pitchcast.schema import FOREST

FOLDS = tuple(f"fold{fold}" for fold in range(N_FOLDS))
FOLD_F1_COLUMNS = tuple(f"f1_{fold}" for fold in FOLDS)


def compute_holdout_counts(predictions_df: DataFrame) -> DataFrame:
    """Compute confusion counts for each trial and holdout."""
    count_aggs = confusion_aggregates(F.col("actual"), F.col("predicted"))
    return predictions_df.groupBy("trial_id", "holdout").agg(*count_aggs)


def get_cross_validated_trials(
    trials_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return the trials that have predictions in every fold.

    Adds ``FOLD_F1_COLUMNS``, ``mean_f1`` and the test confusion counts (null for untested trials).
    """

    def get_holdout_value(holdout: str, value: Column) -> Column:
        return F.max(F.when(F.col("holdout") == holdout, value))

    fold_f1 = [
        get_holdout_value(fold, f1_score()).alias(name)
        for fold, name in zip(FOLDS, FOLD_F1_COLUMNS)
    ]
    test_counts = [
        get_holdout_value("test", F.col(name)).alias(name) for name in CONFUSION_COLUMNS
    ]
    return (
        compute_holdout_counts(predictions_df)
        .groupBy("trial_id")
        .agg(*fold_f1, *test_counts)
        .withColumn("mean_f1", sum(map(F.col, FOLD_F1_COLUMNS)) / N_FOLDS)
        .filter(F.isnotnull("mean_f1"))
        .join(trials_df, "trial_id")
    )


def trial_sort_order() -> Column:
    """Return the sort expression that ranks trials by rounded mean F1, descending."""
    return round_for_ranking("mean_f1").desc()


def build_leaderboard(trials_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Return the best tested trial per search and family, with test metrics and ``is_winner``.

    Each family's trial is selected by cross-validation F1. The winner has the highest test F1 in
    its search, which must be above 0; ties go to the random forest.
    """
    tested_df = get_cross_validated_trials(trials_df, predictions_df).filter(
        F.isnotnull("tp")
    )
    best_df = get_top_n_per_group(
        tested_df, ["search_id", "family"], [trial_sort_order(), "trial_id"], 1
    )
    window = Window.partitionBy("search_id").orderBy(
        F.desc("f1_score"), F.col("family") != FOREST
    )
    is_winner = (F.row_number().over(window) == 1) & (F.col("f1_score") > 0)
    metrics_df = best_df.select("*", *scores()).withColumnRenamed(
        "mean_f1", "best_cv_f1"
    )
    return metrics_df.withColumn("is_winner", is_winner).drop("place")
