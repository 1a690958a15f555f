"""Validate scoring requests and inspect the inputs they produce for the latest model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import collection_literal, count_true, stack_rows
from pitchcast.models.catalog import Catalog
from pitchcast.models.scorer import is_valid
from pitchcast.operators.encoding import encoded_feature, is_unseen
from pitchcast.operators.form import Form
from pitchcast.operators.imputation import is_missing
from pitchcast.schema import FEATURES, TEXT_FEATURES
from pitchcast.session import run_concurrently
from pitchcast.sources.store import RoutedRows, Workspace
from pitchcast.sources.tables import read_table

_FEATURE_LISTS_TYPE = "map<string, array<string>>"


def quarantine_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the requests, quarantine the invalid ones, and return one row per violation.

    Writes the ``accepted`` and ``quarantine`` tables to ``checked``, both with defaults applied.
    """
    form = Form.load(spark, data_dir)
    requests_df = form.with_defaults(
        read_table(spark, data_dir, "score_requests").distinct()
    )
    routed_rows = RoutedRows(
        requests_df.withColumn("violations", form.violations()),
        F.when(is_valid(), "accepted").otherwise("quarantine"),
        {
            "accepted": requests_df.columns,
            "quarantine": [*requests_df.columns, "violations"],
        },
    )
    commit = Workspace.open(spark, output_dir).store("checked").replace(routed_rows)
    field_checks = stack_rows(
        {
            "feature": field.name,
            "reason": field.objection(),
            "number_value": None if field.kind == "text" else F.col(field.name),
            "text_value": F.col(field.name) if field.kind == "text" else None,
        }
        for field in form.fields
    )
    n_violations = F.size("violations").alias("n_violations")
    quarantined_df = commit.read("quarantine").select(
        "request_id", field_checks, n_violations
    )
    return quarantined_df.filter(F.isnotnull("reason"))


def encode_requests(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Encode each request's features for the latest model, flagging unseen categories."""
    form, catalog = _load_form_and_catalog(spark, data_dir, registry_dir)
    requests_df = _read_distinct_inputs(spark, data_dir)
    requests_df = requests_df.withColumn(
        "n_defaults", count_true(map(is_missing, FEATURES))
    )
    return catalog.encoders(catalog.newest).encode(form.with_defaults(requests_df))


def request_input_summary(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """List each valid request's inputs to the latest model, with the origin of each value."""
    form, catalog = _load_form_and_catalog(spark, data_dir, registry_dir)
    missing_flags = F.struct(*(is_missing(name).alias(name) for name in FEATURES))
    requests_df = form.valid(
        _read_distinct_inputs(spark, data_dir).withColumn("omitted", missing_flags)
    )

    def build_input_row(index: int, name: str) -> dict:
        value = F.col(name)
        origin = F.when(F.col(f"omitted.{name}"), "default").otherwise("given")
        if name in TEXT_FEATURES:
            value = encoded_feature(name)
            origin = F.when(is_unseen(name), "unseen").otherwise(origin)
        value = value.cast("double")
        return {
            "feature": name,
            "feature_index": index,
            "input_value": value,
            "origin": origin,
        }

    inputs = stack_rows(
        build_input_row(*indexed_feature)
        for indexed_feature in enumerate(catalog.feature_names(catalog.newest))
    )
    return (
        catalog.encoders(catalog.newest)
        .with_codes(requests_df)
        .select("request_id", inputs)
    )


def unseen_values(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Report categories in requests that the latest model has not seen, with its known classes."""
    form, catalog = _load_form_and_catalog(spark, data_dir, registry_dir)
    requests_df = form.with_defaults(read_table(spark, data_dir, "score_requests"))
    encoders = catalog.encoders(catalog.newest)
    form_choices = collection_literal(form.choices, _FEATURE_LISTS_TYPE)[
        F.col("feature")
    ]
    known_classes = collection_literal(
        catalog.classes(catalog.newest), _FEATURE_LISTS_TYPE
    )[F.col("feature")]
    return (
        encoders.unseen_values(
            requests_df, ["request_id", "requested_at", "customer_id"]
        )
        .distinct()
        .groupBy("feature", "unseen_value")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .withColumns(
            {
                "on_form": F.array_contains(form_choices, F.col("unseen_value")),
                "known_classes": known_classes,
            }
        )
    )


def _load_form_and_catalog(
    spark: SparkSession, data_dir: str, registry_dir: str | None
) -> list:
    return run_concurrently(
        spark,
        lambda: Form.load(spark, data_dir),
        lambda: Catalog.load(spark, data_dir, registry_dir),
    )


def _read_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", *FEATURES)
        .distinct()
    )
