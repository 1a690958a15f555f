"""Summarize the experiment log, which stores one row per logged parameter or metric."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.cells import to_number
from pitchcast.functions.metrics import LOGGED_SCORES
from pitchcast.models.grid import PARAMETER_COLUMNS
from pitchcast.sources.tables import read_table


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the log to one row per run, with its parameters and latest metrics."""
    metric_columns = {**LOGGED_SCORES, "best_cv_f1": "best_cv_f1"}
    return (
        _read_log(spark, data_dir)
        .groupBy("experiment", "run_id", "run_name")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            *(
                _latest_logged_value("param", name).alias(name)
                for name in PARAMETER_COLUMNS
            ),
            *(
                _latest_logged_value("metric", key).alias(name)
                for key, name in metric_columns.items()
            ),
        )
    )


def best_run_per_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each experiment's run with the highest positive F1, breaking ties by earliest start."""
    runs_df = (
        _read_log(spark, data_dir)
        .groupBy("experiment", "run_id")
        .agg(
            F.min("logged_at").alias("started_at"),
            _latest_logged_value("metric", "f1_score").alias("f1"),
        )
    )
    f1 = F.col("f1")
    sort_key = F.when(f1 > 0, F.struct(-f1, "started_at", "run_id"))
    return runs_df.groupBy("experiment").agg(
        F.count("*").alias("n_runs"),
        F.count(f1).alias("n_scored"),
        F.min_by("run_id", sort_key).alias("best_run_id"),
        F.max(F.when(f1 > 0, f1)).alias("best_f1_score"),
    )


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "run_logs")
    return log_df.withColumn("number", to_number(F.col("log_value")))


def _latest_logged_value(kind: str, key: str) -> Column:
    """Return the latest numeric value logged for a key, taking the largest on timestamp ties."""
    is_match = (
        (F.col("kind") == kind) & (F.col("log_key") == key) & F.isnotnull("number")
    )
    return F.max(F.when(is_match, F.struct("logged_at", "number")))["number"]
