"""Schema inference and per-type feature preparation for raw files with arbitrary columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.functions.cells import (
    FALSE_VALUES,
    TRUE_VALUES,
    is_decimal,
    is_missing_marker,
    to_number,
)
from pitchcast.operators.encoding import Encoders
from pitchcast.operators.imputation import impute_columns, compute_medians
from pitchcast.operators.records import cells_of, with_named_cells
from pitchcast.schema import LABEL
from pitchcast.session import materialize_as_parquet
from pitchcast.sources.tables import collect_config_rows


def is_dropped(column_name: Column) -> Column:
    """Return whether a header name denotes an ID column or an index left over from an export."""
    return column_name.isin("", "customer_id") | column_name.startswith("Unnamed")


@dataclass(frozen=True)
class TypedRecords:
    """Records parsed into one typed column per header name in ``kinds``; missing values are null.

    Each type is 'number', 'boolean' or 'text'. Header names can be arbitrary strings, so columns
    use positional names during processing.
    """

    rows: DataFrame
    kinds: dict[str, str]

    @classmethod
    def infer(cls, records: DataFrame, headers: DataFrame) -> "TypedRecords":
        """Infer all column types and materialize the parsed values without the raw lines."""
        parsed = cls.parse(records, headers, _infer_column_types(records, headers))
        return cls(
            materialize_as_parquet(parsed.rows.drop("line_text"), "inferred"),
            parsed.kinds,
        )

    @classmethod
    def parse(
        cls, records: DataFrame, headers: DataFrame, column_types: dict[str, str]
    ) -> "TypedRecords":
        """Parse only the given columns. Missing columns and type mismatches become null."""
        name_map = _map_input_columns(column_types)
        values = {
            column: _parse_cell(F.col(column), column_types[name])
            for column, name in name_map.items()
        }
        return cls(
            with_named_cells(records, headers, name_map).withColumns(values),
            column_types,
        )


@dataclass(frozen=True)
class InferredFeatures:
    """Feature types, fill values and text encoders, keyed by header name in model input order."""

    kinds: dict[str, str]
    fills: dict[str, float | str]
    encoders: Encoders

    @classmethod
    def fit(cls, records: TypedRecords) -> "InferredFeatures":
        """Fit fill values and label encoders on the columns of ``records``."""
        df, column_types = records.rows, records.kinds
        name_map = _map_input_columns(column_types)
        text_cols = [
            column for column, name in name_map.items() if column_types[name] == "text"
        ]
        numeric_cols = [column for column in name_map if column not in text_cols]
        medians = compute_medians(df, numeric_cols) if numeric_cols else {}
        empty_encoders = Encoders.from_classes(df.sparkSession, {})
        encoders = Encoders.fit(df, text_cols) if text_cols else empty_encoders
        fill_values = {
            column: median.value for column, median in medians.items()
        } | encoders.modes()
        fill_values_by_header = {
            name: fill_values[column] for column, name in name_map.items()
        }
        return cls(column_types, fill_values_by_header, encoders.renamed(name_map))

    def with_inputs(self, records: TypedRecords) -> DataFrame:
        """Replace the feature columns with a numeric ``inputs`` array in feature order.

        Columns are matched by header name, and extra ones are ignored. Missing values are imputed,
        and unseen text values are encoded as 0.
        """
        columns = {
            name: column for column, name in _map_input_columns(records.kinds).items()
        }
        imputed_cols = impute_columns(
            {columns[name]: self.fills[name] for name in self.kinds}
        )
        df = records.rows.withColumns(imputed_cols)
        if self.encoders.features:
            df = self.encoders.renamed(columns).encode(df)
        passthrough_cols = records.rows.drop(*columns.values()).columns
        return df.select(
            *passthrough_cols,
            F.array(*imputed_cols).cast("array<double>").alias("inputs"),
        )


def _map_input_columns(column_types: dict[str, str]) -> dict[str, str]:
    return {f"input_{i}": name for i, name in enumerate(column_types)}


def _infer_column_types(records: DataFrame, headers: DataFrame) -> dict[str, str]:
    name, cell = F.col("column_name"), F.col("cell")
    cells = cells_of(records, headers).filter(
        ~is_missing_marker(cell) & ~is_dropped(name) & (name != LABEL)
    )
    is_boolean = F.every(cell.isin(*TRUE_VALUES, *FALSE_VALUES)) & (
        F.count("*") == records.count()
    )
    column_type = (
        F.when(F.every(is_decimal(cell)), "number")
        .when(is_boolean, "boolean")
        .otherwise("text")
    )
    if column_types := collect_config_rows(
        cells.groupBy(name).agg(column_type), "the list of columns"
    ):
        return dict(sorted(column_types))
    raise UnusableDataError("The files have no column with a value to learn from.")


def _parse_cell(cell: Column, column_type: str) -> Column:
    if column_type == "boolean":
        return F.when(cell.isin(*TRUE_VALUES), 1.0).when(cell.isin(*FALSE_VALUES), 0.0)
    return to_number(cell) if column_type == "number" else cell
