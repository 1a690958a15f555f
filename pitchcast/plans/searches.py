"""Hyperparameter search jobs: cross-validation results, best models, summaries and pending fits."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchcast.functions.common import collection_literal, stack_rows
from pitchcast.functions.metrics import LOGGED_SCORES, SCORES, report_text
from pitchcast.functions.wording import format_registration_message
from pitchcast.models.experiment import SEARCH_RUN, WINNER_RUN
from pitchcast.models.grid import GRID, PARAMETER_COLUMNS, PARAMETERS, SETTING_COLUMNS
from pitchcast.operators.trials import (
    FOLD_F1_COLUMNS,
    FOLDS,
    trial_sort_order,
    build_leaderboard,
    get_cross_validated_trials,
)
from pitchcast.operators.windows import with_rank
from pitchcast.schema import HYPERPARAMETER_SCHEMA
from pitchcast.session import checkpoint
from pitchcast.sources.store import Workspace
from pitchcast.sources.tables import read_table

_VERSION_SCHEMA = (
    "model_version bigint, family string, search_id bigint, trial_id bigint, f1_score double, "
    "commit_message string"
)


def cv_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each search's cross-validation results and flag the best trial per model family."""
    family_window = Window.partitionBy("search_id", "family")
    return get_cross_validated_trials(*_read_search_tables(spark, data_dir)).select(
        "trial_id",
        "search_id",
        *SETTING_COLUMNS,
        *FOLD_F1_COLUMNS,
        "mean_f1",
        F.rank().over(family_window.orderBy(trial_sort_order())).alias("f1_rank"),
        (
            F.row_number().over(family_window.orderBy(trial_sort_order(), "trial_id"))
            == 1
        ).alias("is_best"),
    )


def family_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's tuned model families on the test set and flag the winner."""
    return build_leaderboard(*_read_search_tables(spark, data_dir)).select(
        "search_id",
        "family",
        "trial_id",
        *PARAMETER_COLUMNS,
        "best_cv_f1",
        *SCORES,
        "is_winner",
    )


def search_summary_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON summary of each search's winner to ``summaries``, partitioned by search."""
    winners_df = build_leaderboard(*_read_search_tables(spark, data_dir)).filter(
        "is_winner"
    )
    summary_exprs = [
        F.when(F.col("family") == family, _build_summary_json(family))
        for family in PARAMETERS
    ]
    summaries_df = checkpoint(
        winners_df.withColumn("classification_report", report_text()).select(
            "search_id",
            F.col("family").alias("best_model"),
            F.col("f1_score").alias("best_f1_score"),
            F.coalesce(*summary_exprs).alias("summary_json"),
        )
    )
    writer = summaries_df.select("search_id", "summary_json").write.partitionBy(
        "search_id"
    )
    Workspace.open(spark, output_dir).store("summaries").replace(
        {"summaries": writer.text}
    )
    return summaries_df


def pending_search_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the combinations of grid setting and fold that each search has yet to fit."""
    trials_df, predictions_df = _read_search_tables(spark, data_dir)
    fitted_folds_df = predictions_df.filter(F.col("holdout").isin(*FOLDS)).select(
        "trial_id", "holdout"
    )
    setting = F.struct(*SETTING_COLUMNS).alias("setting")
    started_df = (
        trials_df.join(fitted_folds_df.distinct(), "trial_id", "left")
        .groupBy("search_id", setting)
        .agg(F.collect_set("holdout").alias("done"))
    )
    grid = collection_literal(
        [asdict(params) for params in GRID], f"array<struct<{HYPERPARAMETER_SCHEMA}>>"
    )
    searches_df = trials_df.select("search_id").distinct()
    expected_df = searches_df.select(
        "search_id", F.posexplode(grid).alias("setting_no", "setting")
    )
    pending_folds = F.array_except(
        collection_literal(FOLDS, "array<string>"), F.coalesce("done", F.array())
    )
    # Struct equality is null-safe, so settings with a null (unlimited) max_depth still match.
    return expected_df.join(started_df, ["search_id", "setting"], "left").select(
        "search_id",
        "setting_no",
        F.explode(pending_folds).alias("holdout"),
        "setting.*",
        F.isnotnull("done").alias("was_begun"),
    )


def log_search_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log one run per search and model family, plus one per winner, to ``search_log``.

    Runs that are already logged are left unchanged. Returns the full log.
    """
    leaderboard_df = checkpoint(
        build_leaderboard(*_read_search_tables(spark, data_dir))
    )
    family_entries_df = _build_run_log_entries(
        leaderboard_df, SEARCH_RUN, {"best_cv_f1": "best_cv_f1", **LOGGED_SCORES}
    )
    winner_entries_df = _build_run_log_entries(
        leaderboard_df.filter("is_winner"), WINNER_RUN, {"best_f1_score": "f1_score"}
    )
    entries_df = family_entries_df.unionByName(winner_entries_df)
    log_store = Workspace.open(spark, output_dir).store("search_log")
    if log_store.exists():
        entries_df = entries_df.join(
            log_store.read("log"), ["search_id", "run_name"], "anti"
        )
    log_store.append({"log": entries_df})
    return log_store.read("log")


def register_winners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign a new version number to each unregistered search winner and return all versions.

    Versions are stored in ``version_list``, which is initialized from the model catalog.
    """
    winners_df = build_leaderboard(*_read_search_tables(spark, data_dir)).filter(
        "is_winner"
    )
    commit_message = format_registration_message(
        F.col("family"), F.col("f1_score")
    ).alias("commit_message")
    winners_df = winners_df.select(
        "family", "search_id", "trial_id", "f1_score", commit_message
    )
    store = Workspace.open(spark, output_dir).store("version_list")
    if not store.exists():
        catalog_df = read_table(spark, data_dir, "model_versions").select(
            "model_version", "family"
        )
        store.append({"versions": catalog_df.to(StructType.fromDDL(_VERSION_SCHEMA))})
    registered_df = store.read("versions")
    next_version = (registered_df.agg(F.max("model_version")).first()[0] or 0) + 1
    new_versions_df = with_rank(
        winners_df.join(registered_df, "search_id", "anti"), [], ["search_id"], "place"
    )
    new_versions_df = new_versions_df.withColumn(
        "model_version", F.col("place") + next_version
    )
    store.append({"versions": new_versions_df.select(*registered_df.columns)})
    return store.read("versions")


def _read_search_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("search_trials", "trial_predictions")
    ]


def _build_summary_json(family: str) -> Column:
    metrics = [F.col(column).alias(name) for name, column in LOGGED_SCORES.items()]
    summary = F.struct(
        F.col("family").alias("best_model"),
        F.col("f1_score").alias("best_f1_score"),
        F.struct(*PARAMETERS[family]).alias("best_params"),
        F.struct(*metrics, "classification_report").alias("metrics"),
    )
    return F.to_json(summary, {"ignoreNullFields": "false"})


def _build_run_log_entries(
    leaderboard_df: DataFrame, run_prefix: str, metric_columns: dict[str, str]
) -> DataFrame:
    """Unpivot each trial into one row per metric and per hyperparameter of its model family.

    ``metric_columns`` maps each metric's log key to its source column.
    """
    columns_by_kind = {
        "param": {name: name for name in PARAMETER_COLUMNS},
        "metric": metric_columns,
    }
    entries = stack_rows(
        {"log_key": key, "kind": kind, "log_value": F.col(column).cast("double")}
        for kind, columns_by_key in columns_by_kind.items()
        for key, column in columns_by_key.items()
    )
    family_params = collection_literal(PARAMETERS, "map<string, array<string>>")[
        F.col("family")
    ]
    run_name = F.concat(F.lit(run_prefix), "family").alias("run_name")
    return (
        leaderboard_df.select("search_id", "family", entries)
        .filter(
            (F.col("kind") == "metric")
            | F.array_contains(family_params, F.col("log_key"))
        )
        .select("search_id", run_name, "log_key", "kind", "log_value")
    )
