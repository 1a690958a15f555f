"""Evaluate each trial of a model search from its stored predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.functions.common import collection_literal, count_true, nan_to_null
from pitchcast.functions.metrics import (
    CLASS_SCORES,
    confusion_aggregates,
    report_rows,
    report_text,
    scores,
)
from pitchcast.operators.trials import compute_holdout_counts
from pitchcast.sources.tables import read_table

CUTOFF_PERCENTS = tuple(range(5, 100, 5))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for every trial and holdout."""
    partition_cols = ["trial_id", "holdout", "actual"]
    n_actual = F.sum("n_rows").over(Window.partitionBy(*partition_cols))
    return (
        read_table(spark, data_dir, "trial_predictions")
        .groupBy(*partition_cols, "predicted")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("share_of_actual", F.col("n_rows") / n_actual)
    )


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and positive-class precision, recall and F1 for every trial and holdout."""
    return compute_holdout_counts(
        read_table(spark, data_dir, "trial_predictions")
    ).select("*", *scores())


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trial's per-class test metrics, with accuracy, macro and weighted averages."""
    counts_df = compute_holdout_counts(_read_test_predictions(spark, data_dir))
    return counts_df.select("trial_id", F.inline(report_rows()))


def class_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each trial's classification report as fixed-width text for a run summary."""
    counts_df = compute_holdout_counts(_read_test_predictions(spark, data_dir))
    return counts_df.select("trial_id", report_text().alias("report_text"))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trial's test metrics at decision thresholds of 5%, 10%, ..., 95%.

    Rows are pre-aggregated by how many thresholds they exceed, so only the counts are exploded.
    """
    probability = nan_to_null(F.col("probability"))
    n_exceeded = count_true(probability > percent / 100 for percent in CUTOFF_PERCENTS)
    thresholds = F.posexplode(collection_literal(CUTOFF_PERCENTS, "array<int>")).alias(
        "no", "cutoff_percent"
    )
    predicted = (F.col("n_exceeded") > F.col("no")).cast("int")
    return (
        _read_test_predictions(spark, data_dir)
        .filter(probability.isNotNull())
        .groupBy("trial_id", "actual", n_exceeded.alias("n_exceeded"))
        .count()
        .select("*", thresholds)
        .groupBy("trial_id", "cutoff_percent")
        .agg(*confusion_aggregates(F.col("actual"), predicted, F.col("count")))
        .select("*", *scores(*CLASS_SCORES))
    )


def _read_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trial_predictions").filter(
        F.col("holdout") == "test"
    )
