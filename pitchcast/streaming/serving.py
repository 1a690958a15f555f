"""Streaming jobs that score incoming requests. Each model is loaded once."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchcast.models.grid import Hyperparameters, boosting
from pitchcast.models.model import Model
from pitchcast.models.scorer import Scorer, is_valid, get_latest_per_customer
from pitchcast.operators.form import Form
from pitchcast.plans.preparation import prepare_leads
from pitchcast.plans.training import fit_model
from pitchcast.schema import FEATURES
from pitchcast.sources.keyed_table import KeyedTable
from pitchcast.sources.store import Commit, RoutedRows, Workspace, concatenated
from pitchcast.sources.tables import stream_table
from pitchcast.streaming.runner import StreamJob, await_termination

SERVING_MODEL_PARAMS = boosting(n_estimators=100, max_depth=3)
_MESSAGE_COLUMNS = ("message_id", "status", "violations")
_RESPONSE_COLUMNS = ("model_version", "probability", "prediction", "verdict")
_SCORE_COLUMNS = ("probability", "prediction")
_REQUEST_COLUMNS = ("request_id", "model_version", "status")


def score_messages_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score a stream of JSON requests and quarantine malformed or invalid ones.

    Writes two tables to the ``message_scores`` store: ``scored``, which includes the numeric model
    inputs, and ``quarantine``, which includes the payloads of rejected messages.
    """
    workspace = Workspace.open(spark, output_dir)
    store = workspace.store("message_scores")
    scorer = Scorer.load(spark, data_dir, model_dir)
    is_scored = F.col("status") == "scored"
    table_columns = {
        "scored": [*_MESSAGE_COLUMNS, "sent_at", *_RESPONSE_COLUMNS, "model_inputs"],
        "quarantine": [*_MESSAGE_COLUMNS, "sent_at", "payload"],
    }

    def score_batch(messages: DataFrame) -> DataFrame:
        payload = F.when(~is_scored, F.col("payload")).alias("payload")
        return scorer.score_messages(messages).select(*table_columns["scored"], payload)

    def write_batch(df: DataFrame, token: str) -> None:
        routed = RoutedRows(
            df, F.when(is_scored, "scored").otherwise("quarantine"), table_columns
        )
        store.append(
            routed, token=token, details=scorer.model.details, fold=concatenated
        )

    StreamJob(workspace, "message_scores").run_without_repeats(
        stream_table(spark, data_dir, "request_messages"),
        "message_id",
        "sent_at",
        score_batch,
        write_batch,
    )
    responses_df = store.read("scored").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )
    return responses_df.select(*_MESSAGE_COLUMNS, *_RESPONSE_COLUMNS)


def stream_score_fresh_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    params: Hyperparameters = SERVING_MODEL_PARAMS,
) -> DataFrame:
    """Fit a model on the leads and use it to score valid requests as they arrive.

    The model is saved to ``model`` and reused on restart. Scores are written to ``request_scores``.
    """
    workspace = Workspace.open(spark, output_dir)
    model_store = workspace.store("model")
    score_store = workspace.store("request_scores")
    if not model_store.exists():
        fit_model(prepare_leads(workspace, data_dir), params).save(model_store)
    StreamJob(workspace, "request_scores").run_without_repeats(
        stream_table(spark, data_dir, "score_requests"),
        "request_id",
        "requested_at",
        Scorer.load(spark, data_dir, model_store.path).score_briefly,
        lambda df, token: score_store.append(
            {"scored": df}, token=token, fold=concatenated
        ),
    )
    return score_store.read("scored").drop("requested_at")


def stream_latest_customer_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest score and valid request count into ``latest_scores``."""
    workspace = Workspace.open(spark, output_dir)
    scorer = Scorer.load(spark, data_dir, model_dir)
    table = KeyedTable(
        workspace.store("latest_scores"),
        lambda df: get_latest_per_customer(
            df, _SCORE_COLUMNS, n_requests=F.sum("n_requests")
        ),
    )

    def score_batch(requests: DataFrame) -> DataFrame:
        scored_df = scorer.score_valid(requests.filter(F.isnotnull("customer_id")))
        n_requests = F.lit(1).alias("n_requests")
        return scored_df.select(
            "customer_id", "request_id", "requested_at", *_SCORE_COLUMNS, n_requests
        )

    StreamJob(workspace, "latest_scores").run_without_repeats(
        stream_table(spark, data_dir, "score_requests"),
        "request_id",
        "requested_at",
        score_batch,
        table.upsert,
    )
    return table.read()


def serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str, poll_seconds: int = 5
) -> DataFrame:
    """Score requests with the latest model in ``registry`` until the query is stopped."""
    workspace = Workspace.open(spark, output_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    await_termination(
        start_serving(workspace, requests, Form.load(spark, data_dir), poll_seconds)
    )
    return read_served_responses(workspace)


def start_serving(
    workspace: Workspace, requests: DataFrame, form: Form, poll_seconds: float
) -> StreamingQuery:
    """Start a long-running scoring query that hot-reloads new model versions from ``registry``.

    Writes ``scored`` and ``quarantine`` to the ``answers`` store, which is readable while the query
    runs. Each request gets one response, from the version that was latest when it first arrived.
    """
    registry = workspace.store("registry")
    response_store = workspace.store("answers")
    table_columns = {
        "scored": [*_REQUEST_COLUMNS, "requested_at", "n_unseen", *_SCORE_COLUMNS],
        "quarantine": [*_REQUEST_COLUMNS, "requested_at", "violations", "inputs"],
    }

    @lru_cache(maxsize=1)
    def load_scorer(commit: Commit) -> Scorer:
        return Scorer(form, Model.load(commit))

    def score_batch(batch_df: DataFrame) -> DataFrame:
        scorer = load_scorer(registry.latest())
        responses_df = scorer.score_all(batch_df).withColumns(
            {
                "model_version": F.lit(scorer.model.version).cast("bigint"),
                "status": F.when(is_valid(), "scored").otherwise("invalid"),
                "n_unseen": F.array_size("unseen"),
                "inputs": F.when(~is_valid(), F.struct(*FEATURES)),
            }
        )
        return responses_df.select(*table_columns["scored"], "violations", "inputs")

    def write_batch(df: DataFrame, token: str) -> None:
        destination = F.when(is_valid(), "scored").otherwise("quarantine")
        response_store.append(
            RoutedRows(df, destination, table_columns), token=token, fold=concatenated
        )

    # Load the first model eagerly so an empty registry raises in the caller, not inside the query.
    load_scorer(registry.latest())
    job = StreamJob(workspace, "answers", poll_seconds)
    return job.start_without_repeats(
        requests, "request_id", "requested_at", score_batch, write_batch
    )


def read_served_responses(workspace: Workspace) -> DataFrame:
    """Return one row per request processed so far, with status 'scored' or 'invalid'."""
    scored_df, quarantined_df = map(
        workspace.store("answers").read, ("scored", "quarantine")
    )
    responses_df = scored_df.unionByName(quarantined_df, allowMissingColumns=True)
    return responses_df.select(*_REQUEST_COLUMNS, "n_unseen", *_SCORE_COLUMNS)
