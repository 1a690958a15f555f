"""Catalog of model versions from ``model_versions``, ``model_trees`` and an optional registry."""

from dataclasses import dataclass

from pyspark.sql import Column, Row, SparkSession
from pyspark.sql import functions as F

from pitchcast.errors import MissingInputError
from pitchcast.functions.common import collection_literal
from pitchcast.models.ensemble import Ensemble
from pitchcast.models.model import Model
from pitchcast.models.registry import Registry
from pitchcast.operators.encoding import Encoders
from pitchcast.schema import TEXT_FEATURES
from pitchcast.session import map_concurrently
from pitchcast.sources.store import Commit, Store
from pitchcast.sources.tables import collect_config_rows, read_table


@dataclass(frozen=True)
class Catalog:
    """Model versions in ascending order. Trees are loaded lazily, when needed for scoring."""

    spark: SparkSession
    data_dir: str
    entries: dict[int, Row]
    commits: dict[int, Commit]

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, registry_dir: str | None = None
    ) -> "Catalog":
        """Load the versions in the tables, plus any additional ones in ``registry_dir``."""
        df = read_table(spark, data_dir, "model_versions")
        df = df.withColumn("registered_micros", F.unix_micros("registered_at"))
        entries = {
            row.model_version: row for row in collect_config_rows(df, "model_versions")
        }
        stored = Registry(Store(spark, registry_dir)).commits() if registry_dir else {}
        commits = {
            version: stored[version] for version in stored.keys() - entries.keys()
        }
        for version, commit in commits.items():
            micros = commit.details["registered_micros"]
            entries[version] = Row(
                **commit.details["ensemble"], registered_micros=micros
            )
        return cls(spark, data_dir, dict(sorted(entries.items())), commits)

    @property
    def versions(self) -> list[int]:
        return list(self.entries)

    @property
    def newest(self) -> int:
        self.require_a_model()
        return self.versions[-1]

    def require_a_model(self) -> None:
        """Raise ``MissingInputError`` if the catalog is empty."""
        if not self.entries:
            raise MissingInputError(f"No model is registered in {self.data_dir}.")

    def feature_names(self, version: int) -> list[str]:
        """Return a version's feature names in model input order."""
        return self.entries[version].feature_names

    def registered_at(self, version: int) -> Column:
        """Return a version's registration timestamp, with no time zone conversion."""
        return F.timestamp_micros(F.lit(self.entries[version].registered_micros))

    def family_of(self, version: Column) -> Column:
        """Look up the model family for each row's version."""
        families = {v: entry.family for v, entry in self.entries.items()}
        return collection_literal(families, "map<string, string>")[
            version.cast("string")
        ]

    def live_at(self, timestamp: Column) -> Column:
        """Return the highest version registered as of ``timestamp``, or null if there is none."""
        candidates = [
            F.when(self.registered_at(v) <= timestamp, v) for v in self.versions[::-1]
        ]
        return F.coalesce(*candidates, F.lit(None)).cast("bigint")

    def classes(self, version: int) -> dict[str, list[str]]:
        """Return a version's encoder classes for each text feature, in training order.

        Registry encoders can be arbitrarily large, so only their most frequent values are returned.
        """
        if version in self.commits:
            return {
                name: sorted(values)
                for name, values in self.encoders(version).common.items()
            }
        entry = self.entries[version]
        classes = {
            enc.feature: enc.classes
            for enc in entry.encoders
            if enc.classes is not None
        }
        required = [name for name in entry.feature_names if name in TEXT_FEATURES]
        if missing := [name for name in required if name not in classes]:
            raise MissingInputError(
                f"Model {version} has no encoder for {', '.join(missing)}."
            )
        return {name: classes[name] for name in TEXT_FEATURES if name in classes}

    def encoders(self, version: int) -> Encoders:
        if version in self.commits:
            return self.model(version).encoders
        return Encoders.from_classes(self.spark, self.classes(version))

    def model(self, version: int) -> Model:
        """Load a version for scoring. Raise an error if its trees or encoders are missing."""
        if version in self.commits:
            return Model.load(self.commits[version])
        entry = self.entries[version]
        trees = read_table(self.spark, self.data_dir, "model_trees")
        trees = trees.filter(F.col("model_version") == version).select(
            "tree_no", "nodes"
        )
        ensemble = Ensemble(
            entry.family,
            entry.base_score,
            entry.tree_weight,
            entry.feature_names,
            trees,
        )
        return Model(ensemble, self.encoders(version), version)

    def models(self, versions: list[int]) -> list[Model]:
        """Load several versions concurrently."""
        return map_concurrently(self.spark, self.model, versions)

    def copy_to(self, registry: Registry, version: int) -> None:
        """Copy a model to a registry, preserving its version number and registration time."""
        registry.adopt(self.model(version), self.entries[version].registered_micros)


def load_latest_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> Model:
    """Load the highest model version in the catalog."""
    catalog = Catalog.load(spark, data_dir, registry_dir)
    return catalog.model(catalog.newest)
