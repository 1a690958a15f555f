"""Validation rules and default values for the input form."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pitchcast.errors import MissingInputError
from pitchcast.functions.common import all_of, pushdown_barrier, names_where
from pitchcast.operators.imputation import impute_columns
from pitchcast.schema import FEATURES
from pitchcast.sources.tables import collect_config_rows, read_table

VIOLATION_REASONS = ("below", "above", "fraction", "unlisted")


@dataclass(frozen=True)
class Field:
    """A form field. ``kind`` is 'text' (uses ``choices``) or 'whole'/'number' (uses ``bounds``)."""

    name: str
    kind: str
    bounds: tuple[float, ...]
    choices: tuple[str, ...]
    default: float | str

    @classmethod
    def from_row(cls, row: Row) -> "Field":
        default = row.default_value if row.kind == "text" else float(row.default_value)
        return cls(
            row.feature, row.kind, tuple(row.bounds), tuple(row.choices), default
        )

    def rules(self) -> dict[str, Column]:
        """Return the rules for a non-null value, keyed by violation reason, in precedence order."""
        value = F.col(self.name)
        if self.kind == "text":
            return {"unlisted": value.isin(*self.choices)}
        min_value, max_value = self.bounds
        rules = {"below": value >= min_value, "above": value <= max_value}
        if self.kind == "whole":
            rules["fraction"] = value == F.rint(value)
        return rules

    def allows(self) -> Column:
        """Return whether a non-null value passes all validation rules."""
        return all_of(self.rules().values())

    def objection(self) -> Column:
        """Return the first of ``VIOLATION_REASONS`` that applies to a non-null value, or null."""
        return F.coalesce(
            *(F.when(~rule, reason) for reason, rule in self.rules().items())
        )


@dataclass(frozen=True)
class Form:
    """All fields in training order. Rules are inlined as literals, so validation needs no join."""

    fields: tuple[Field, ...]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Form":
        """Load the form from ``form_fields``, which must define a field for every feature."""
        rows = collect_config_rows(
            read_table(spark, data_dir, "form_fields"), "form_fields"
        )
        if missing := [
            name for name in FEATURES if name not in {row.feature for row in rows}
        ]:
            raise MissingInputError(f"The form has no field for {', '.join(missing)}.")
        return cls(
            tuple(map(Field.from_row, sorted(rows, key=lambda row: row.feature_no)))
        )

    @property
    def choices(self) -> dict[str, tuple[str, ...]]:
        return {
            field.name: field.choices for field in self.fields if field.kind == "text"
        }

    @property
    def defaults(self) -> dict[str, float | str]:
        return {field.name: field.default for field in self.fields}

    @cached_property
    def defaulted(self) -> dict[str, Column]:
        """An expression per field that replaces missing values with the field's default."""
        return impute_columns(self.defaults)

    def with_defaults(self, df: DataFrame) -> DataFrame:
        """Fill missing values with each field's default."""
        return df.withColumns(self.defaulted)

    def violations(self) -> Column:
        """Return the names of the fields that fail validation. Requires ``with_defaults``."""
        return names_where({field.name: ~field.allows() for field in self.fields})

    def valid(self, df: DataFrame) -> DataFrame:
        """Apply defaults and return the rows that pass validation."""
        is_valid = pushdown_barrier(all_of(field.allows() for field in self.fields))
        checked = self.with_defaults(df).withColumn("_is_accepted", is_valid)
        return checked.filter("_is_accepted").drop("_is_accepted")
