"""Score form requests and build sales lists from the scores.

Jobs that accept ``model_dir`` use the model saved there, such as a release's ``deployment``. They
default to the latest model in the catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import round_for_ranking
from pitchcast.functions.wording import percent_text, verdict
from pitchcast.models.catalog import Catalog
from pitchcast.models.scorer import (
    Scorer,
    is_valid,
    get_latest_per_customer,
    deduplicate_requests,
    score_with_live_version,
)
from pitchcast.operators.form import Form
from pitchcast.operators.windows import get_top_n_per_group
from pitchcast.schema import FEATURES
from pitchcast.sources.keyed_table import KeyedTable
from pitchcast.sources.store import RoutedRows, Workspace
from pitchcast.sources.tables import read_table

N_PROSPECTS = 100
_SCORE_COLUMNS = ("model_version", "probability", "prediction")
_RESPONSE_COLUMNS = (
    "model_version",
    "unseen",
    "probability",
    "prediction",
    "verdict",
    "percent_text",
)


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Validate and score each request, returning its violations or its probability and verdict.

    Writes two tables to ``scores``: ``scored``, with the encoded model inputs, and
    ``quarantine``, with the inputs of the rejected requests.
    """
    scorer = Scorer.load(spark, data_dir, model_dir)
    scored_df = scorer.score_all(
        read_table(spark, data_dir, "score_requests").distinct()
    ).withColumns(
        {
            "verdict": verdict(F.col("prediction")),
            "percent_text": percent_text(F.col("probability")),
            "inputs": F.when(~is_valid(), F.struct(*FEATURES)),
        }
    )
    request_columns = ["request_id", "customer_id", "violations"]
    routed_rows = RoutedRows(
        scored_df,
        F.when(is_valid(), "scored").otherwise("quarantine"),
        {
            "scored": [*request_columns, *_RESPONSE_COLUMNS, "model_inputs"],
            "quarantine": [*request_columns, "inputs"],
        },
    )
    store = Workspace.open(spark, output_dir).store("scores")
    commit = store.replace(routed_rows, details=scorer.model.details)
    combined_df = commit.read("scored").unionByName(
        commit.read("quarantine"), allowMissingColumns=True
    )
    return combined_df.select(*request_columns, *_RESPONSE_COLUMNS)


def score_with_version_at_time(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Score each valid request with the model version that was live at request time."""
    catalog = Catalog.load(spark, data_dir, registry_dir)
    requests_df = Form.load(spark, data_dir).valid(
        read_table(spark, data_dir, "score_requests")
    )
    family = catalog.family_of(F.col("model_version"))
    return deduplicate_requests(
        score_with_live_version(catalog, requests_df), *_SCORE_COLUMNS
    ).select(
        "request_id",
        "model_version",
        family.alias("family"),
        "probability",
        "prediction",
    )


def top_prospects(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the top 100 customers per product by their latest request's purchase probability."""
    scorer = Scorer.load(spark, data_dir, model_dir)
    scored_df = scorer.score_valid(read_table(spark, data_dir, "score_requests"))
    latest_df = get_latest_per_customer(scored_df, ["product_pitched", "probability"])
    sort_order = [round_for_ranking("probability").desc(), "customer_id"]
    return get_top_n_per_group(
        latest_df, ["product_pitched"], sort_order, N_PROSPECTS
    ).select("product_pitched", "place", "customer_id", "request_id", "probability")


def best_product_per_request(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each valid request with every product on the form and pick the most likely to sell."""
    scorer = Scorer.load(spark, data_dir, model_dir)
    requests_df = scorer.form.valid(read_table(spark, data_dir, "score_requests"))
    pitched_probabilities = []
    product_scores = []
    predictions = []
    for index, product in enumerate(scorer.form.choices["product_pitched"]):
        overrides = {"product_pitched": F.lit(product)}
        requests_df = scorer.form_model.score(
            requests_df, using=overrides, prefix=f"pitch{index}_"
        )
        probability = F.col(f"pitch{index}_probability")
        pitched_probabilities.append(
            F.when(F.col("product_pitched") == product, probability)
        )
        predictions.append(F.col(f"pitch{index}_prediction"))
        product_scores.append(
            F.struct(
                round_for_ranking(probability).alias("merit"),
                F.lit(-index).alias("earliness"),
                F.lit(product).alias("best_product"),
                probability.alias("best_probability"),
            )
        )
    best_product_df = requests_df.withColumn(
        "best", F.array_max(F.array(*product_scores))
    )
    return deduplicate_requests(
        best_product_df,
        "product_pitched",
        F.coalesce(*pitched_probabilities).alias("probability"),
        "best.best_product",
        "best.best_probability",
        sum(predictions).alias("n_likely"),
    )


def refresh_customer_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert requests made since the last release into the table of latest scores per customer.

    ``customer_scores`` is first built from the requests before that release. ``merge_action`` shows
    whether the newer requests left a customer's row 'inserted', 'updated' or 'kept' (unchanged).
    """
    catalog = Catalog.load(spark, data_dir)
    requests_df = Form.load(spark, data_dir).valid(
        read_table(spark, data_dir, "score_requests")
    )
    scored_df = score_with_live_version(catalog, requests_df).filter(
        F.isnotnull("model_version")
    )
    scored_df = scored_df.withColumn("first_at", F.col("requested_at"))
    table = KeyedTable(
        Workspace.open(spark, output_dir).store("customer_scores"),
        lambda df: get_latest_per_customer(
            df, _SCORE_COLUMNS, first_at=F.min("first_at")
        ),
    )
    released_at = catalog.registered_at(catalog.newest)
    is_before_release = F.col("requested_at") < released_at
    table.upsert(scored_df.filter(is_before_release))
    table.upsert(scored_df.filter(~is_before_release))
    merge_action = F.when(is_before_release, "kept").when(
        F.col("first_at") < released_at, "updated"
    )
    return (
        table.read()
        .withColumn("merge_action", merge_action.otherwise("inserted"))
        .drop("first_at")
    )
