"""Streaming reports on requests and predictions. Late rows update their event-time period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import any_of
from pitchcast.functions.metrics import CONFUSION_COLUMNS, scores
from pitchcast.functions.times import to_utc_date, truncate_to_utc_hour
from pitchcast.models.catalog import Catalog
from pitchcast.models.scorer import Scorer, is_valid
from pitchcast.operators.encoding import is_unseen
from pitchcast.operators.form import Form
from pitchcast.operators.imputation import is_missing
from pitchcast.operators.messages import parse_messages
from pitchcast.operators.trials import compute_holdout_counts
from pitchcast.operators.windows import get_latest_per_group, sum_per_group
from pitchcast.schema import FEATURES, TEXT_FEATURES
from pitchcast.sources.keyed_table import KeyedTable
from pitchcast.sources.store import Workspace
from pitchcast.sources.tables import read_table, stream_table
from pitchcast.streaming.runner import StreamJob


def stream_violation_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily counts of missing and invalid inputs per form field in ``violation_counts``."""
    workspace = Workspace.open(spark, output_dir)
    form = Form.load(spark, data_dir)
    table = KeyedTable(
        workspace.store("violation_counts"),
        lambda df: sum_per_group(df, ["request_day", "feature"]),
    )

    def flag_violations(requests: DataFrame) -> DataFrame:
        """Flag whether each feature fails form validation, using null for missing values."""
        violation_flags = [
            F.when(~is_missing(field.name), ~field.allows()).alias(field.name)
            for field in form.fields
        ]
        return requests.select("request_id", "requested_at", *violation_flags)

    def upsert_counts(flags_df: DataFrame, token: str) -> None:
        with_day_df = flags_df.withColumn("request_day", to_utc_date("requested_at"))
        unpivoted_df = with_day_df.unpivot(
            "request_day", list(FEATURES), "feature", "is_refused"
        )
        counts = unpivoted_df.groupBy("request_day", "feature").agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.isnull("is_refused")).alias("n_defaulted"),
            F.count_if("is_refused").alias("n_violations"),
        )
        table.upsert(counts, token)

    StreamJob(workspace, "violation_counts").run_without_repeats(
        stream_table(spark, data_dir, "score_requests"),
        "request_id",
        "requested_at",
        flag_violations,
        upsert_counts,
    )
    return table.read()


def stream_hourly_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Update hourly counts of requests, rejections, requests with unseen values and likely buyers.

    ``hourly_verdicts`` stores the sum of the probabilities, and the mean is derived on read.
    """
    workspace = Workspace.open(spark, output_dir)
    scorer = Scorer.load(spark, data_dir, model_dir)
    table = KeyedTable(
        workspace.store("hourly_verdicts"), lambda df: sum_per_group(df, ["hour_start"])
    )

    def score_batch(requests: DataFrame) -> DataFrame:
        return scorer.score_all(requests).select(
            "request_id",
            "requested_at",
            F.lit(1).alias("n_requests"),
            (~is_valid()).cast("int").alias("n_rejected"),
            F.zeroifnull("prediction").alias("n_likely"),
            (is_valid() & (F.size("unseen") > 0)).cast("int").alias("n_with_unseen"),
            F.col("probability").alias("probability_sum"),
        )

    def upsert_counts(scored_df: DataFrame, token: str) -> None:
        with_hour_df = scored_df.withColumn(
            "hour_start", truncate_to_utc_hour("requested_at")
        )
        table.upsert(with_hour_df.drop("request_id", "requested_at"), token)

    StreamJob(workspace, "hourly_verdicts").run_without_repeats(
        stream_table(spark, data_dir, "score_requests"),
        "request_id",
        "requested_at",
        score_batch,
        upsert_counts,
    )
    mean = F.try_divide("probability_sum", F.col("n_requests") - F.col("n_rejected"))
    return table.read().withColumn("mean_probability", mean).drop("probability_sum")


def stream_unseen_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update ``unseen_report`` with categorical values in messages unseen by the latest model."""
    workspace = Workspace.open(spark, output_dir)
    catalog = Catalog.load(spark, data_dir)
    encoders = catalog.encoders(catalog.newest)
    table = KeyedTable(
        workspace.store("unseen_report"),
        lambda df: df.groupBy("feature", "unseen_value").agg(
            F.sum("n_messages").alias("n_messages"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ),
    )

    def filter_messages_with_unseen_values(messages: DataFrame) -> DataFrame:
        parsed_df = parse_messages(messages, TEXT_FEATURES).drop("payload", "is_object")
        has_unseen = any_of(
            F.isnotnull(name) & is_unseen(name) for name in encoders.features
        )
        return (
            encoders.with_codes(parsed_df).filter(has_unseen).select(*parsed_df.columns)
        )

    def upsert_counts(parsed_df: DataFrame, token: str) -> None:
        sent_at = F.col("sent_at")
        initial_stats = {
            "n_messages": F.lit(1),
            "first_at": sent_at,
            "last_at": sent_at,
        }
        table.upsert(
            encoders.unseen_values(parsed_df, ["sent_at"]).withColumns(initial_stats),
            token,
        )

    StreamJob(workspace, "unseen_report").run_without_repeats(
        stream_table(spark, data_dir, "request_messages"),
        "message_id",
        "sent_at",
        filter_messages_with_unseen_values,
        upsert_counts,
    )
    return table.read()


def stream_holdout_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the confusion matrix counts and F1 per trial and holdout in ``holdout_metrics``.

    The counts use a streaming aggregation whose state is four counters per trial and holdout.
    """
    workspace = Workspace.open(spark, output_dir)
    key_columns = ["trial_id", "holdout"]
    # Counts increase monotonically, so the highest counts for a key are also the latest.
    table = KeyedTable(
        workspace.store("holdout_metrics"),
        lambda df: get_latest_per_group(df, key_columns, CONFUSION_COLUMNS),
    )
    trials = read_table(spark, data_dir, "search_trials")
    metrics = (
        compute_holdout_counts(stream_table(spark, data_dir, "trial_predictions"))
        .join(trials, "trial_id", "left")
        .select(
            *key_columns, "search_id", "family", *CONFUSION_COLUMNS, *scores("f1_score")
        )
    )
    StreamJob(workspace, "holdout_metrics").run_aggregate(metrics, table.upsert)
    return table.read()
