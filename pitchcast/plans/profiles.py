"""Exact and approximate training data profiles: missing values, medians, modes and cardinality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.functions.common import stack_rows
from pitchcast.functions.metrics import safe_divide
from pitchcast.operators.encoding import unpivot_text_features, value_counts
from pitchcast.operators.form import VIOLATION_REASONS, Form
from pitchcast.operators.imputation import (
    is_missing,
    compute_medians,
    most_frequent,
    missing_to_null,
)
from pitchcast.schema import FEATURES, LABEL, NUMERIC_FEATURES, TEXT_FEATURES
from pitchcast.sources.tables import read_table, create_local_df

# The relative rank error of an approximate median is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Relative standard deviation of an approximate distinct count.
DISTINCT_COUNT_RSD = 0.01
# Minimum support for a frequent value, as a share of its feature's non-null rows. The sketch error
# is below 0.1% of the rows, so all values at or above 1% are reported and none below 0.5%.
FREQUENT_ITEM_SUPPORT = 0.0075
_MAX_ITEMS_TRACKED = 4096
# A single task merges a feature's sketches, so their number must not grow with the table size.
_MAX_SKETCHES = 8_000
_VALIDATION_OUTCOMES = ["missing", *VIOLATION_REASONS, "allowed"]


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and NaN values in the label and in each feature."""
    n_rows = F.count("*")
    missing_counts = stack_rows(
        {
            "column_name": name,
            "kind": "text" if name in TEXT_FEATURES else "numeric",
            "n_rows": n_rows,
            "n_null": n_rows - F.count(name),
            "n_nan": F.count_if(F.isnan(name)) if name in NUMERIC_FEATURES else 0,
        }
        for name in (LABEL, *FEATURES)
    )
    missing_share = safe_divide(F.col("n_null") + F.col("n_nan"), F.col("n_rows"))
    return (
        read_table(spark, data_dir, "leads")
        .select(missing_counts)
        .withColumn("missing_share", missing_share)
    )


def numeric_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of the label and of each numeric feature."""
    median_stats = compute_medians(
        read_table(spark, data_dir, "leads"), [LABEL, *NUMERIC_FEATURES]
    )
    rows = [(name, *stats) for name, stats in median_stats.items()]
    return create_local_df(
        spark, rows, "column_name string, n_values bigint, median_value double"
    )


def text_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mode of each text feature, breaking ties by the smallest value."""
    counts_df = value_counts(read_table(spark, data_dir, "leads"), TEXT_FEATURES)
    modes_df = (
        counts_df.filter(F.isnotnull("class_value"))
        .groupBy("feature")
        .agg(
            most_frequent("class_value").alias("mode_value"),
            F.max("n_rows").alias("mode_count"),
            F.sum("n_rows").alias("n_values"),
            F.count("*").alias("n_distinct"),
        )
    )
    return _add_missing_feature_rows(TEXT_FEATURES, modes_df)


def leads_outside_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate training values against the input form and count each outcome per feature."""
    validation_outcomes = stack_rows(
        {
            "feature": field.name,
            "finding": F.when(is_missing(field.name), "missing").otherwise(
                field.objection()
            ),
        }
        for field in Form.load(spark, data_dir).fields
    )
    counts_df = (
        read_table(spark, data_dir, "leads")
        .select(validation_outcomes)
        .fillna({"finding": "allowed"})
        .groupBy("feature")
        .pivot("finding", _VALIDATION_OUTCOMES)
        .count()
    )
    return _add_missing_feature_rows(
        FEATURES,
        counts_df.toDF("feature", *(f"n_{name}" for name in _VALIDATION_OUTCOMES)),
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric feature in a single scan."""
    estimates = stack_rows(
        {
            "feature": name,
            "n_values": F.count(missing_to_null(name)),
            "approx_median": F.percentile_approx(
                missing_to_null(name), 0.5, QUANTILE_ACCURACY
            ),
        }
        for name in NUMERIC_FEATURES
    )
    return _read_coalesced_leads(spark, data_dir).select(estimates)


def approx_distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each text feature without shuffling the values."""
    unpivoted_df = unpivot_text_features(
        _read_coalesced_leads(spark, data_dir), TEXT_FEATURES
    )
    cardinality_df = unpivoted_df.groupBy("feature").agg(
        F.count("class_value").alias("n_values"),
        F.approx_count_distinct("class_value", DISTINCT_COUNT_RSD).alias(
            "approx_classes"
        ),
    )
    return _add_missing_feature_rows(TEXT_FEATURES, cardinality_df)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each text feature's frequent values and mode with a frequent-items sketch."""
    n_candidates = F.lit(int(1 / FREQUENT_ITEM_SUPPORT) + 2)
    n_tracked = F.lit(_MAX_ITEMS_TRACKED)
    sketches = stack_rows(
        {
            "feature": name,
            "n_values": F.count(name),
            "leaders": F.call_function(
                "approx_top_k", F.col(name), n_candidates, n_tracked
            ),
        }
        for name in TEXT_FEATURES
    )
    frequency_window = Window.partitionBy("feature").orderBy(
        F.desc("approx_rows"), "class_value"
    )
    return (
        _read_coalesced_leads(spark, data_dir)
        .select(sketches)
        .select(
            "feature",
            "n_values",
            F.inline("leaders").alias("class_value", "approx_rows"),
        )
        .filter(F.isnotnull("class_value"))
        .filter(F.col("approx_rows") >= FREQUENT_ITEM_SUPPORT * F.col("n_values"))
        .withColumn("is_mode", F.row_number().over(frequency_window) == 1)
        .select("feature", "class_value", "n_values", "approx_rows", "is_mode")
    )


def _read_coalesced_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leads").coalesce(_MAX_SKETCHES)


def _add_missing_feature_rows(
    features: Sequence[str], summary_df: DataFrame
) -> DataFrame:
    """Add a zero-filled row for each of ``features`` that is missing from ``summary_df``."""
    features_df = create_local_df(
        summary_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return features_df.join(summary_df, "feature", "left").fillna(0)
