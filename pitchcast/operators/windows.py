"""Window operations for skewed data, where a group may be too large for one task.

A standard window sorts each group in a single task. Here the group sizes are checked first. If any
exceeds ``taskRows``, the rows are range-partitioned into slices, the window is evaluated per slice,
and partial aggregates from the other slices are joined in. Only the first and last group of a
slice can span other slices, so the broadcast table has at most two rows per slice.

Null keys form their own group. The order of rows that tie on ``order_cols`` is nondeterministic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchcast.session import checkpoint, limit

_SLICE_COLUMN = "_slice"


def with_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add per-group sums of ``weight`` over preceding rows (``before``) and all rows (``total``)."""
    rows, partition_cols = _slice_large_groups(checkpoint(rows), group_cols, order_cols)
    preceding_sum = F.coalesce(
        F.sum(weight).over(_earlier(partition_cols, order_cols)), F.lit(0)
    )
    total = F.sum(weight).over(Window.partitionBy(*partition_cols))
    if _SLICE_COLUMN not in partition_cols:
        return rows.withColumns({"before": preceding_sum, "total": total})

    offsets_df = (
        rows.groupBy(*partition_cols)
        .agg(F.sum(weight).alias("_own"))
        .select(
            *partition_cols,
            F.sum("_own").over(_earlier(group_cols, [_SLICE_COLUMN])).alias("_earlier"),
            (F.sum("_own").over(Window.partitionBy(*group_cols)) - F.col("_own")).alias(
                "_other"
            ),
        )
        .filter(F.col("_other") > 0)
    )
    sums = {
        "before": preceding_sum + F.zeroifnull("_earlier"),
        "total": total + F.zeroifnull("_other"),
    }
    joined_df = _join_slices(rows, offsets_df, partition_cols)
    return joined_df.withColumns(sums).drop(_SLICE_COLUMN, "_earlier", "_other")


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a zero-based row number within each group."""
    return (
        with_running_totals(rows, group_cols, order_cols, F.lit(1))
        .drop("total")
        .withColumnRenamed("before", output_col)
    )


def with_lag(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``input_col`` value within each group, or null for the first row.

    ``rows`` is evaluated more than once, so checkpoint it if it is expensive to compute.
    """
    rows, partition_cols = _slice_large_groups(rows, group_cols, order_cols)
    value = F.struct(input_col)
    local_lag = F.lag(value).over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    if _SLICE_COLUMN not in partition_cols:
        return rows.withColumn(output_col, local_lag[input_col])

    slice_window = Window.partitionBy(*group_cols).orderBy(_SLICE_COLUMN)
    boundary_df = (
        rows.groupBy(*partition_cols)
        .agg(F.max_by(value, F.struct(*order_cols)).alias("_last"))
        .select(*partition_cols, F.lag("_last").over(slice_window).alias("_carried"))
        .filter(F.col("_carried").isNotNull())
    )
    joined_df = _join_slices(rows, boundary_df, partition_cols)
    return joined_df.withColumn(
        output_col, F.coalesce(local_lag, "_carried")[input_col]
    ).drop(_SLICE_COLUMN, "_carried")


def get_latest_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **aggs: Column
) -> DataFrame:
    """Return the latest row per group, replacing columns named in ``aggs`` with those aggregates.

    Partial aggregation limits the shuffle to one row per group per map task.
    """
    value_cols = [
        name for name in rows.columns if name not in (*group_cols, *order_cols, *aggs)
    ]
    latest = F.max(F.struct(*order_cols, *value_cols)).alias("_last")
    aggregated_df = rows.groupBy(*group_cols).agg(
        latest, *(agg.alias(name) for name, agg in aggs.items())
    )
    return aggregated_df.select(*group_cols, "_last.*", *aggs).select(*rows.columns)


def sum_per_group(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum all non-grouping columns per group, preserving their names."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in group_cols]
    return rows.groupBy(*group_cols).agg(*sums)


def get_top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first ``n`` rows per group, with a one-based row number in ``place``.

    Spark pushes rank limits of up to 1,000 into every map task (``WindowGroupLimit``), so only
    each task's top rows are shuffled, regardless of group size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def _earlier(partition_cols: Sequence[str], order_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_slices(
    rows: DataFrame, boundary_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    # A struct key makes the join null-safe, because null fields compare as equal.
    join_key = F.struct(*partition_cols)
    boundary_df = boundary_df.withColumn("_part", join_key).drop(*partition_cols)
    return (
        rows.withColumn("_part", join_key)
        .join(F.broadcast(boundary_df), "_part", "left")
        .drop("_part")
    )


def _slice_large_groups(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Return the rows, sliced if a group exceeds ``taskRows``, and the window partition columns."""
    is_oversized = F.col("count") > limit(rows.sparkSession, "taskRows")
    if rows.groupBy(*group_cols).count().filter(is_oversized).isEmpty():
        return rows, list(group_cols)
    # Range boundaries are sampled, so checkpoint to keep the slices stable when they are reused.
    sliced_df = rows.repartitionByRange(*group_cols, *order_cols).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    return checkpoint(sliced_df), [_SLICE_COLUMN, *group_cols]
