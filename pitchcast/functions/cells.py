"""Column expressions for splitting CSV lines and validating and casting cell values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used by spreadsheets and export tools.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
TRUE_VALUES = ("True", "TRUE", "true")
FALSE_VALUES = ("False", "FALSE", "false")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]{1,18} *+\z"
_IDENTIFIER_PATTERN = r"^[0-9]{1,18}\z"
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. Lines without quotes skip regex extraction."""
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.like('"%"'), unquoted).otherwise(cell)


def is_missing_marker(cell: Column) -> Column:
    """Check whether the cell exactly matches a missing-value marker; ' NA' does not."""
    return cell.isin(*MISSING_MARKERS)


def unless_marker(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return F.when(~is_missing_marker(cell), cell)


def is_decimal(text: Column) -> Column:
    """Check for a decimal number. Rejects 'NaN', 'inf' and '1d', which Spark's cast accepts."""
    return text.rlike(_DECIMAL_PATTERN)


def is_integer(text: Column) -> Column:
    """Check for an optionally signed integer of at most 18 digits."""
    return text.rlike(_INTEGER_PATTERN)


def to_number(text: Column) -> Column:
    """Cast a decimal string to double, returning null for any other value."""
    return F.when(is_decimal(text), text.cast("double"))


def to_identifier(text: Column) -> Column:
    """Cast a string of 1 to 18 digits to bigint, returning null for any other value."""
    return F.when(text.rlike(_IDENTIFIER_PATTERN), text.cast("bigint"))


def to_label(text: Column) -> Column:
    """Parse any decimal representation of 0 or 1 as an int, returning null for any other value."""
    number = to_number(text)
    return F.when(number == 0, 0).when(number == 1, 1)
