"""Missing value imputation with exact medians and modes."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.errors import UnusableDataError
from pitchcast.functions.common import nan_to_null
from pitchcast.operators.order_statistics import OrderStatistics
from pitchcast.operators.windows import with_running_totals
from pitchcast.schema import NUMERIC_FEATURES


class Median(NamedTuple):
    n_values: int
    value: float | None


def missing_to_null(name: str) -> Column:
    """Return a feature or label column with missing values normalized to null."""
    return nan_to_null(F.col(name)) if name in NUMERIC_FEATURES else F.col(name)


def is_missing(name: str) -> Column:
    """Return whether the value is null or NaN. Empty strings do not count as missing."""
    return missing_to_null(name).isNull()


def impute_columns(
    fill_values: Mapping[str, float | int | str | None],
) -> dict[str, Column]:
    """Build an imputation expression for each column. Raise if any fill value is None."""
    if empty_cols := [name for name, value in fill_values.items() if value is None]:
        raise UnusableDataError(
            f"Cannot fill {', '.join(empty_cols)}: no value at all."
        )
    return {
        name: F.coalesce(missing_to_null(name), F.lit(value))
        for name, value in fill_values.items()
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Compute the exact median of each column over all rows, sharing scans across columns."""
    stats = OrderStatistics(
        df, {name: missing_to_null(name).cast("double") for name in columns}
    )
    counts = {name: stats.count(name) for name in columns}
    median_ranks = {name: ((n - 1) // 2, n // 2) for name, n in counts.items() if n}
    rank_values = stats.at(
        (name, rank) for name, ranks in median_ranks.items() for rank in ranks
    )
    medians = {
        name: sum(rank_values[name, rank][0] / 2 for rank in ranks)
        for name, ranks in median_ranks.items()
    }
    return {name: Median(counts[name], medians.get(name)) for name in columns}


def compute_grouped_medians(
    counts: DataFrame, group_cols: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute the exact ``median`` for any number of groups from the value counts in ``n_rows``.

    Nulls are ignored. Additional ``aggregates`` over ``counts`` share the same shuffle.
    """
    tie_breakers = [
        name
        for name in counts.columns
        if name not in (*group_cols, value_col, "n_rows")
    ]
    weight = F.when(F.isnull(value_col), 0).otherwise(F.col("n_rows"))
    cumulative = with_running_totals(
        counts, group_cols, [value_col, *tie_breakers], weight
    )
    n_preceding = F.col("before")
    total = F.col("total")
    middle_value = F.when(
        (2 * n_preceding <= total) & (2 * (n_preceding + weight) >= total),
        F.col(value_col),
    )
    median = F.min(middle_value) / 2 + F.max(middle_value) / 2
    return cumulative.groupBy(*group_cols).agg(median.alias("median"), *aggregates)


def most_frequent(value_col: str, result_col: str | None = None) -> Column:
    """Aggregate the value counts in ``n_rows`` to the mode, breaking ties by smallest value.

    If ``result_col`` is given, return that column from the mode's row instead of the mode itself.
    """
    sort_key = F.when(
        F.col(value_col).isNotNull(), F.struct(-F.col("n_rows"), value_col)
    )
    return F.min_by(result_col or value_col, sort_key)
