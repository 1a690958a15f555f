"""Label encoding: map each text value to its rank within its feature, in code point order."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.common import (
    any_of,
    collection_literal,
    names_where,
    stack_rows,
)
from pitchcast.operators.joins import LookupTable
from pitchcast.operators.windows import get_top_n_per_group, with_rank
from pitchcast.session import checkpoint
from pitchcast.sources.tables import create_local_df

# Number of most frequent values per feature that are inlined in the query as literals.
N_COMMON_VALUES = 64
ENCODER_SCHEMA = "feature string, class_value string, code int, n_rows bigint"


def unpivot_text_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one (keep..., feature, class_value) row per row and feature, including nulls."""
    return df.unpivot(list(keep), list(features), "feature", "class_value")


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per feature and value, including null, in a single scan."""
    unpivoted = unpivot_text_features(df, features)
    return unpivoted.groupBy("feature", "class_value").agg(F.count("*").alias("n_rows"))


def assign_codes(
    counts: DataFrame, group_cols: Sequence[str] = ("feature",)
) -> DataFrame:
    """Build the encoder table by assigning each non-null value a ``code`` within its group."""
    classes = counts.filter(F.col("class_value").isNotNull())
    ranked = with_rank(classes, group_cols, ["class_value"], "code")
    return ranked.select(
        *group_cols, "class_value", F.col("code").cast("int"), "n_rows"
    )


def encoded_feature(feature: str) -> Column:
    """Return the code used as model input, or 0 if unseen. Requires ``Encoders.with_codes``."""
    return F.coalesce(f"{feature}_code", F.lit(0))


def is_unseen(feature: str) -> Column:
    """Return whether the value is unknown to the encoder. Requires ``Encoders.with_codes``."""
    return F.isnull(f"{feature}_code")


@dataclass(frozen=True)
class Encoders:
    """Label encoders for all text features.

    ``table`` holds every entry and may be arbitrarily large. ``common`` holds each feature's most
    frequent entries in descending frequency; they are looked up in a map literal. Only the
    high-cardinality features in ``long_tailed`` may have more entries, so only those need a join.
    """

    table: DataFrame
    common: dict[str, dict[str, int]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Encoders":
        """Fit encoders on the distinct non-null values in ``df``."""
        return cls.from_table(
            checkpoint(assign_codes(value_counts(df, features))), features
        )

    @classmethod
    def from_table(cls, table: DataFrame, features: Sequence[str]) -> "Encoders":
        """Build encoders from an encoder table, collecting only the most frequent entries."""
        entries = table.filter(F.col("feature").isin(*features))
        order_by = [F.desc("n_rows"), "class_value"]
        top_entries = get_top_n_per_group(
            entries, ["feature"], order_by, N_COMMON_VALUES
        ).collect()
        common = {feature: {} for feature in features}
        for entry in sorted(top_entries, key=lambda entry: entry.place):
            common[entry.feature][entry.class_value] = entry.code
        return cls(table, common)

    @classmethod
    def from_classes(
        cls, spark: SparkSession, classes: Mapping[str, Sequence[str]]
    ) -> "Encoders":
        """Build encoders from lists of classes, using each value's index as its code."""
        entries = [
            (feature, value, code, None)
            for feature, values in classes.items()
            for code, value in enumerate(values)
        ]
        common = {
            name: dict(zip(values, range(N_COMMON_VALUES)))
            for name, values in classes.items()
        }
        return cls(create_local_df(spark, entries, ENCODER_SCHEMA), common)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.common)

    @property
    def long_tailed(self) -> tuple[str, ...]:
        return tuple(
            name for name, codes in self.common.items() if len(codes) >= N_COMMON_VALUES
        )

    def modes(self) -> dict[str, str | None]:
        """Return the most frequent value of each feature in the training data."""
        return {
            feature: next(iter(codes), None) for feature, codes in self.common.items()
        }

    def renamed(self, name_map: Mapping[str, str]) -> "Encoders":
        """Return a copy with the features renamed according to ``name_map``."""
        feature = collection_literal(dict(name_map), "map<string, string>")[
            F.col("feature")
        ]
        common = {name_map[name]: codes for name, codes in self.common.items()}
        return Encoders(self.table.withColumn("feature", feature), common)

    def restricted_to(self, choices: Mapping[str, Sequence[str]]) -> "Encoders":
        """Prune high-cardinality encoders for data known to contain only values in ``choices``."""
        if not self.long_tailed:
            return self
        allowed = collection_literal(dict(choices), "map<string, array<string>>")[
            F.col("feature")
        ]
        table = self.table.filter(F.array_contains(allowed, F.col("class_value")))
        common = {feature: {} for feature in self.features}
        for entry in table.collect():
            common[entry.feature][entry.class_value] = entry.code
        return Encoders(table, common)

    def with_codes(
        self, df: DataFrame, overrides: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add a ``<feature>_code`` column for every feature, null where the value is unseen.

        ``overrides`` provides expressions to encode instead of the matching columns. If a lookup
        table is too large to broadcast, only rows with an uncommon value are shuffled for the join.
        """
        values = {
            feature: (overrides or {}).get(feature, F.col(feature))
            for feature in self.features
        }
        df = df.withColumns(
            {
                f"{feature}_code": collection_literal(codes, "map<string, int>")[
                    values[feature]
                ]
                for feature, codes in self.common.items()
            }
        )
        if all(lookup.is_small for lookup in self._lookups.values()):
            return self._join_codes(df, values)
        is_uncommon = any_of(map(is_unseen, self.long_tailed))
        uncommon_df = self._join_codes(checkpoint(df.filter(is_uncommon)), values)
        return df.filter(~is_uncommon).unionByName(uncommon_df)

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace text values with codes; ``unseen`` lists the features that fell back to 0."""
        codes = {feature: encoded_feature(feature) for feature in self.features}
        encoded = self.with_codes(df).withColumns({**codes, "unseen": self.unseen()})
        return encoded.select(*df.columns, "unseen")

    def unseen(self) -> Column:
        """Return the names of the row's features with unseen values. Requires ``with_codes``."""
        return names_where({feature: is_unseen(feature) for feature in self.features})

    def unseen_values(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return one (keep..., feature, unseen_value) row per non-null unseen value in each row."""
        values = stack_rows(
            {
                "feature": feature,
                "unseen_value": F.when(is_unseen(feature), F.col(feature)),
            }
            for feature in self.features
        )
        return (
            self.with_codes(df)
            .select(*keep, values)
            .filter(F.isnotnull("unseen_value"))
        )

    @cached_property
    def _lookups(self) -> dict[str, LookupTable]:
        def select_codes(feature: str) -> DataFrame:
            entries = self.table.filter(F.col("feature") == feature)
            return entries.select("class_value", F.col("code").alias(f"{feature}_code"))

        return {
            feature: LookupTable(select_codes(feature), ["class_value"])
            for feature in self.long_tailed
        }

    def _join_codes(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        for feature, lookup in self._lookups.items():
            with_join_key = df.drop(f"{feature}_code").withColumn(
                "class_value", values[feature]
            )
            df = lookup.join(with_join_key, "left").drop("class_value")
        return df
