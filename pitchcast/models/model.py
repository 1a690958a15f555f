"""A tree ensemble and its feature encoders, saved and loaded as a single model."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.models.ensemble import Ensemble
from pitchcast.operators.encoding import Encoders, encoded_feature
from pitchcast.operators.form import Form
from pitchcast.sources.store import Commit, Store

_SCORE_COLUMNS = (
    "model_inputs",
    "unseen",
    "model_version",
    "probability",
    "prediction",
)


@dataclass(frozen=True)
class Model:
    """Encodes text features and scores rows. ``version`` is None until the model is registered."""

    ensemble: Ensemble
    encoders: Encoders
    version: int | None = None

    @classmethod
    def load(cls, commit: Commit) -> "Model":
        """Load a model from a commit, whose directory is self-contained."""
        details = commit.details
        ensemble = Ensemble(**details["ensemble"], trees=commit.read("trees"))
        encoders = Encoders.from_table(
            commit.read("encoders"), details["text_features"]
        )
        return cls(ensemble, encoders, details["model_version"])

    def save(self, store: Store, token: str | None = None) -> Commit:
        """Overwrite the contents of ``store`` with this model."""
        return store.replace(self.tables, token=token, details=self.details)

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables to write when committing this model."""
        return {"trees": self.ensemble.trees, "encoders": self.encoders.table}

    @property
    def details(self) -> dict:
        """The metadata to write when committing this model."""
        return {
            "model_version": self.version,
            "text_features": self.encoders.features,
            "ensemble": {
                "family": self.ensemble.family,
                "base_score": self.ensemble.base_score,
                "tree_weight": self.ensemble.tree_weight,
                "feature_names": self.ensemble.feature_names,
            },
        }

    def for_form(self, form: Form) -> "Model":
        """Return a copy with encoders restricted to the form's choices, for valid requests only.

        Scoring then needs no join, regardless of the size of the original encoders.
        """
        return replace(self, encoders=self.encoders.restricted_to(form.choices))

    def with_inputs(
        self,
        df: DataFrame,
        using: Mapping[str, Column] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Add ``model_inputs`` (the numeric feature vector, in model input order) and ``unseen``.

        ``using`` overrides individual features without changing those columns in the result.
        Rows that do not match ``where`` are kept, with nulls in the added columns.
        """
        return self._coded(df, using, where).select(
            *df.columns, "model_inputs", "unseen"
        )

    def score(
        self,
        df: DataFrame,
        using: Mapping[str, Column] | None = None,
        where: Column | None = None,
        prefix: str = "",
    ) -> DataFrame:
        """Add the ``with_inputs`` columns, ``model_version``, ``probability`` and ``prediction``.

        To score the same rows several times, pass a different column ``prefix`` on each call.
        """
        inputs = F.col("model_inputs")
        version = F.when(inputs.isNotNull(), self.version).cast("bigint")
        encoded = self._coded(df, using, where).withColumn("model_version", version)
        columns = [F.col(name) for name in self._input_names]
        scored = self.ensemble.score(
            encoded, columns if columns and where is None else inputs
        )
        renames = {name: prefix + name for name in _SCORE_COLUMNS}
        return scored.drop(*self._input_names).withColumnsRenamed(renames)

    @property
    def _input_names(self) -> list[str]:
        return [f"_input_{i}" for i in range(len(self.ensemble.feature_names))]

    def _coded(
        self, df: DataFrame, using: Mapping[str, Column] | None, where: Column | None
    ) -> DataFrame:
        """Add the ``with_inputs`` columns, plus a separate column for each model input."""
        using, where = using or {}, F.lit(True) if where is None else where
        inputs = [
            (
                encoded_feature(name)
                if name in self.encoders.features
                else using.get(name, F.col(name))
            )
            for name in self.ensemble.feature_names
        ]
        return self.encoders.with_codes(df, using).select(
            *df.columns,
            F.when(where, F.array(*inputs).cast("array<double>")).alias("model_inputs"),
            F.when(where, self.encoders.unseen()).alias("unseen"),
            *(column.alias(name) for column, name in zip(inputs, self._input_names)),
        )
