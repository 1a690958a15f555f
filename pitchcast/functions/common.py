"""Small expression builders used across the library."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDING_TIE_TOLERANCE = 1e-12
RANKING_DECIMALS = 9


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(operator.and_, conditions, F.lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order.

    Uses empty strings as placeholders rather than nulls because ``array_compact`` lacks codegen.
    """
    names = [
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return F.array_remove(F.array(*names), "")


def collection_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build an array or string-keyed map literal.

    The value is sent to the JVM in bulk as JSON and constant-folded by the optimizer. The query
    fails if it does not match ``data_type``.
    """
    if not isinstance(value, dict):
        return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
    # Serialize keys as JSON values because the parser limits the length of field names.
    value_type = data_type.partition(",")[2].removesuffix(">")
    keys = collection_literal([str(key) for key in value], "array<string>")
    return F.map_from_arrays(
        keys, collection_literal(list(value.values()), f"array<{value_type}>")
    )


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator to block predicate pushdown.

    Pushing down a filter on a derived column duplicates the column's whole expression.
    The filter cannot be pushed past the generator, so expensive parsing is evaluated only once.
    """
    return F.explode(F.array(value))


def nan_to_null(number: Column) -> Column:
    """Convert NaN to null, the library's only missing value; Spark sorts NaN above all numbers."""
    return F.nanvl(number, F.lit(None))


def round_for_ranking(score: Column | str) -> Column:
    """Round a score for ranking to remove floating-point noise caused by summation order."""
    return F.round(score, RANKING_DECIMALS)


def format_fixed_point(number: Column, decimals: int) -> Column:
    """Format a non-negative number to ``decimals`` places, rounding half to even."""
    scale = 10**decimals
    scaled = number * scale
    midpoint = F.floor(scaled) + 0.5
    snapped = F.when(
        F.abs(scaled - midpoint) <= ROUNDING_TIE_TOLERANCE * scale, midpoint
    ).otherwise(scaled)
    return (F.rint(snapped) / scale).cast(f"decimal(18, {decimals})").cast("string")


def content_hash(*columns: str) -> Column:
    """Aggregate distinct rows into a checksum that is independent of order and partitioning.

    XORs a 128-bit hash of each row, which allows map-side partial aggregation. Suitable for
    detecting content changes, but not resistant to deliberate collisions.
    """
    partial_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in range(2)]
    return F.sha2(F.concat_ws(":", F.count("*"), *partial_hashes), 256)


def stack_rows(rows: Iterable[Mapping[str, Column | str | int | None]]) -> Column:
    """Build a generator column that emits one row per mapping, using its keys as column names."""
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
