"""Scoring service shared by batch and streaming jobs: form validation, then model inference.

Scoring is row-wise and preserves duplicate requests. Jobs deduplicate afterwards, once only a few
columns remain, to minimize the shuffle size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import names_where
from pitchcast.functions.wording import verdict
from pitchcast.models.catalog import Catalog, load_latest_model
from pitchcast.models.model import Model
from pitchcast.operators.form import Form
from pitchcast.operators.messages import parse_messages
from pitchcast.operators.windows import get_latest_per_group
from pitchcast.session import run_concurrently
from pitchcast.sources.store import Store


@dataclass(frozen=True)
class Scorer:
    """Validates and scores requests using a form and a model that are loaded once."""

    form: Form
    model: Model

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, model_dir: str | None = None
    ) -> "Scorer":
        """Load the form and the model in ``model_dir``, defaulting to the latest catalog model."""

        def load_model() -> Model:
            if model_dir is None:
                return load_latest_model(spark, data_dir)
            return Model.load(Store(spark, model_dir).latest())

        form, model = run_concurrently(
            spark, lambda: Form.load(spark, data_dir), load_model
        )
        return cls(form, model)

    @cached_property
    def form_model(self) -> Model:
        """The model for requests that have passed form validation."""
        return self.model.for_form(self.form)

    def score_valid(self, requests: DataFrame) -> DataFrame:
        """Apply defaults, drop invalid requests and score the rest."""
        return self.form_model.score(self.form.valid(requests))

    def score_briefly(self, requests: DataFrame) -> DataFrame:
        """Run ``score_valid`` and select the ID, timestamp, unseen feature count and scores."""
        n_unseen = F.size("unseen").alias("n_unseen")
        scored = self.score_valid(requests)
        return scored.select(
            "request_id", "requested_at", n_unseen, "probability", "prediction"
        )

    def score_leads(self, leads: DataFrame) -> DataFrame:
        """Score leads without validating or modifying them, using defaults for missing values."""
        return self.model.score(leads, using=self.form.defaulted)

    def score_all(self, requests: DataFrame) -> DataFrame:
        """Return all requests with defaults and ``violations``, scoring only the valid ones."""
        checked = self.form.with_defaults(requests).withColumn(
            "violations", self.form.violations()
        )
        return self.form_model.score(checked, where=is_valid())

    def score_messages(self, messages: DataFrame) -> DataFrame:
        """Score JSON messages, setting each ``status`` to 'malformed', 'invalid' or 'scored'."""
        invalid = {
            field.name: F.isnull(field.name) | ~field.allows()
            for field in self.form.fields
        }
        parsed = parse_messages(messages, defaults=self.form.defaults)
        checked = parsed.withColumn(
            "violations", F.when(F.col("is_object"), names_where(invalid))
        )
        status = F.when(F.isnull("violations"), "malformed").when(is_valid(), "scored")
        return self.form_model.score(checked, where=is_valid()).withColumns(
            {
                "status": status.otherwise("invalid"),
                "verdict": verdict(F.col("prediction")),
            }
        )


def is_valid() -> Column:
    """Return whether a row's ``violations`` array is empty."""
    return F.size("violations") == 0


def score_with_live_version(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Score each request with the model version that was live at request time.

    Requests that predate the first version get nulls. The input is scanned once, and each request
    is evaluated by at most one version.
    """
    df = requests.withColumn("live_version", catalog.live_at(F.col("requested_at")))
    for model in catalog.models(catalog.versions):
        is_live = F.col("live_version") == model.version
        df = model.score(df, where=is_live, prefix=f"v{model.version}_")

    def coalesce_versions(name: str, data_type: str) -> Column:
        candidates = [f"v{version}_{name}" for version in catalog.versions]
        return F.coalesce(*candidates, F.lit(None).cast(data_type)).alias(name)

    return df.select(
        *requests.columns,
        F.col("live_version").alias("model_version"),
        coalesce_versions("probability", "double"),
        coalesce_versions("prediction", "int"),
    )


def deduplicate_requests(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``request_id`` and the given columns, deduplicated by ``request_id``."""
    return df.select("request_id", *columns).dropDuplicates(["request_id"])


def get_latest_per_customer(
    df: DataFrame, columns: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest request per non-null customer, with ``columns`` and aggregates ``aggs``."""
    non_null = df.filter(F.isnotnull("customer_id"))
    projected = non_null.select(
        "customer_id", "request_id", "requested_at", *columns, *aggs
    )
    return get_latest_per_group(
        projected, ["customer_id"], ["requested_at", "request_id"], **aggs
    )
