"""Model monitoring: performance on current leads, by segment, and against actual outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchcast.errors import MissingInputError
from pitchcast.functions.common import stack_rows
from pitchcast.functions.metrics import (
    CONFUSION_COLUMNS,
    confusion_aggregates,
    f1_score,
    scores,
)
from pitchcast.models.catalog import Catalog
from pitchcast.models.scorer import (
    Scorer,
    get_latest_per_customer,
    deduplicate_requests,
)
from pitchcast.operators.encoding import unpivot_text_features
from pitchcast.operators.form import Form
from pitchcast.schema import BOOSTING, LABEL, TEXT_FEATURES
from pitchcast.sources.tables import read_table, create_local_df

N_BANDS = 10
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
_VERSION_DISAGREEMENT_SCHEMA = (
    "product_pitched string, old_prediction int, new_prediction int, "
    "n_requests bigint, old_mean double, new_mean double"
)


def evaluate_model_versions(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Evaluate every model version in the catalog in a single scan of the labelled leads."""
    catalog = Catalog.load(spark, data_dir, registry_dir)
    form = Form.load(spark, data_dir)
    catalog.require_a_model()
    leads_df = _read_labelled_leads(spark, data_dir)
    for model in catalog.models(catalog.versions):
        leads_df = model.score(
            leads_df, using=form.defaulted, prefix=f"v{model.version}_"
        )
    predictions = stack_rows(
        {
            "model_version": version,
            "prediction": F.col(f"v{version}_prediction"),
            "has_unseen": F.size(f"v{version}_unseen") > 0,
        }
        for version in catalog.versions
    )
    # Null placeholders give each version a row even with no leads, without affecting the counts.
    placeholders_df = create_local_df(
        spark, [(version,) for version in catalog.versions], "model_version bigint"
    )
    family = catalog.family_of(F.col("model_version")).alias("family")
    f1_rank = F.row_number().over(Window.orderBy(f1_score().desc(), "model_version"))
    return (
        leads_df.select(LABEL, predictions)
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("model_version")
        .agg(*_confusion_counts(), F.count_if("has_unseen").alias("n_with_unseen"))
        .withColumn("is_best", (f1_rank == 1) & (f1_score() > 0))
        .select(
            "model_version",
            family,
            *CONFUSION_COLUMNS,
            *scores(),
            "n_with_unseen",
            "is_best",
        )
    )


def segment_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the served model's evaluation metrics for each value of each text feature."""
    scored_df = Scorer.load(spark, data_dir, model_dir).score_leads(
        _read_labelled_leads(spark, data_dir)
    )
    segment = F.coalesce("class_value", F.lit("(missing)")).alias("segment")
    unpivoted_df = unpivot_text_features(
        scored_df, TEXT_FEATURES, keep=[LABEL, "prediction"]
    )
    return (
        unpivoted_df.groupBy("feature", segment)
        .agg(*_confusion_counts())
        .select("*", *scores())
    )


def tree_count_effect(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Evaluate the latest boosted model at each tree count, to show how many trees are needed."""
    catalog = Catalog.load(spark, data_dir, registry_dir)
    form = Form.load(spark, data_dir)
    boosting_versions = [
        version
        for version, entry in catalog.entries.items()
        if entry.family == BOOSTING
    ]
    if not boosting_versions:
        raise MissingInputError(f"No {BOOSTING} model is registered in {data_dir}.")
    model = catalog.model(max(boosting_versions))
    leads_df = model.with_inputs(
        _read_labelled_leads(spark, data_dir), using=form.defaulted
    )
    staged_metrics_df = model.ensemble.score_by_size(
        leads_df, F.col(LABEL), F.col("model_inputs")
    )
    return staged_metrics_df.select(
        "n_trees", *CONFUSION_COLUMNS, *scores("f1_score"), "log_loss"
    )


def version_disagreement(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate the predictions of the two latest model versions for each product."""
    catalog = Catalog.load(spark, data_dir, registry_dir)
    if len(catalog.versions) < 2:
        return create_local_df(spark, [], _VERSION_DISAGREEMENT_SCHEMA)
    old_model, new_model = catalog.models(catalog.versions[-2:])
    requests_df = Form.load(spark, data_dir).valid(
        read_table(spark, data_dir, "score_requests")
    )
    scored_df = new_model.score(
        old_model.score(requests_df, prefix="old_"), prefix="new_"
    )
    score_columns = [
        "old_prediction",
        "old_probability",
        "new_prediction",
        "new_probability",
    ]
    return (
        deduplicate_requests(scored_df, "product_pitched", *score_columns)
        .groupBy("product_pitched", "old_prediction", "new_prediction")
        .agg(
            F.count("*").alias("n_requests"),
            F.avg("old_probability").alias("old_mean"),
            F.avg("new_probability").alias("new_mean"),
        )
    )


def served_score_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare customers' latest predicted probabilities with actual purchases, in 10% bands."""
    scorer = Scorer.load(spark, data_dir, model_dir)
    scored_df = scorer.score_valid(read_table(spark, data_dir, "score_requests"))
    is_buyer = F.bool_or(F.col(LABEL) == 1).alias("is_buyer")
    outcomes_df = (
        _read_labelled_leads(spark, data_dir).groupBy("customer_id").agg(is_buyer)
    )
    band = F.least(F.floor(N_BANDS * F.col("probability")), F.lit(N_BANDS - 1))
    return (
        get_latest_per_customer(scored_df, ["probability"])
        .join(outcomes_df, "customer_id")
        .groupBy(band.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if("is_buyer").alias("n_buyers"),
            F.avg("probability").alias("mean_probability"),
        )
        .withColumn("purchase_rate", F.col("n_buyers") / F.col("n_customers"))
    )


def approx_probability_quantiles(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Estimate purchase probability quantiles of valid requests for each product."""
    scorer = Scorer.load(spark, data_dir, model_dir)
    scored_df = scorer.score_valid(read_table(spark, data_dir, "score_requests"))
    quantiles = F.percentile_approx(
        "probability", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    by_product = deduplicate_requests(
        scored_df, "product_pitched", "probability"
    ).groupBy("product_pitched")
    return by_product.agg(F.count("*").alias("n_requests"), *quantile_columns)


def _read_labelled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leads").filter(F.isnotnull(LABEL))


def _confusion_counts() -> list[Column]:
    return confusion_aggregates(F.col(LABEL), F.col("prediction"))
