"""Parse JSON payloads into typed feature columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchcast.functions.cells import to_number
from pitchcast.functions.common import pushdown_barrier
from pitchcast.schema import FEATURES, TEXT_FEATURES

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "pitchcast_end_of_payload"
# The strings Spark returns for JSON numbers that overflow a double.
_OVERFLOW_LITERALS = ('"Infinity"', '"-Infinity"')
# Spark's parser rejects keys over 50,000 bytes; this character limit always stays below that.
MAX_KEY_CHARS = 12_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_NEXT_STRING_PATTERN = (
    rf'\G([^"]*+"{_JSON_CHAR_PATTERN}{{0,{MAX_KEY_CHARS}}}+)'
    rf'(?:{_JSON_CHAR_PATTERN}*+(")(?=\s*+:)|({_JSON_CHAR_PATTERN}*+"))'
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def truncate_json_keys(payload: Column) -> Column:
    """Truncate every JSON key to ``MAX_KEY_CHARS``, leaving the rest of the payload unchanged."""
    truncated = F.regexp_replace(payload, _NEXT_STRING_PATTERN, "$1$2$3")
    return F.when(F.octet_length(payload) > MAX_KEY_CHARS, truncated).otherwise(payload)


def extract_json_keys(payload: Column) -> Column:
    """Return the untruncated top-level keys of a complete JSON object, in order.

    The parser's key length limit does not apply to values, so a long object is parsed as an array
    of alternating keys and values.
    """
    array_json = payload
    for old, new in ("{[", "}]", ":,"):
        unquoted_pattern = rf'\G((?:[^"{old}]++|{_JSON_STRING_PATTERN})*+)[{old}]'
        array_json = F.regexp_replace(array_json, unquoted_pattern, f"$1{new}")
    keys = F.filter(F.from_json(array_json, "array<string>"), lambda _, i: i % 2 == 0)
    is_long = F.octet_length(payload) > MAX_KEY_CHARS
    return F.when(is_long, keys).otherwise(F.json_object_keys(payload))


def parse_messages(
    messages: DataFrame,
    features: Sequence[str] = FEATURES,
    defaults: Mapping[str, float | str] | None = None,
) -> DataFrame:
    """Parse ``features`` from each payload and flag complete JSON objects in ``is_object``.

    Text features accept JSON strings. Numeric features accept JSON numbers or numeric strings.
    Any other value becomes null. Missing keys and JSON nulls fall back to the default, if any.
    """
    defaults = defaults or {}
    # Variant preserves the JSON type of text features. Numbers parse the same quoted or unquoted.
    field_ddls = [
        f"{name} {'variant' if name in TEXT_FEATURES else 'string'}"
        for name in features
    ]
    schema = f"array<struct<{', '.join([*field_ddls, f'{_END_SENTINEL} string'])}>>"
    # Spark stops after the first JSON value and ignores trailing text. To detect it, parse the
    # payload as the first element of an array whose second element must be a sentinel. The sentinel
    # is the payload's own hash, which the payload cannot contain.
    payload = truncate_json_keys(F.col("payload"))
    sentinel = F.md5("payload")
    wrapped = F.concat(
        F.lit("["), payload, F.lit(f',{{"{_END_SENTINEL}":"'), sentinel, F.lit('"}]')
    )
    df = messages.withColumn(
        "_parsed", pushdown_barrier(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))
    )
    is_complete = (F.size("_parsed") == 2) & (
        F.get("_parsed", 1)[_END_SENTINEL] == sentinel
    )
    df = df.withColumn("_fields", F.when(is_complete, F.get("_parsed", 0)))
    feature_cols = [
        _extract_feature(name, defaults.get(name)).alias(name) for name in features
    ]
    return df.select(
        *messages.columns, F.isnotnull("_fields").alias("is_object"), *feature_cols
    )


def _extract_feature(name: str, default: float | str | None) -> Column:
    field = F.col(f"_fields.{name}")
    if name in TEXT_FEATURES:
        is_missing = field.isNull() | F.is_variant_null(field)
        value = F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
    else:
        is_missing = field.isNull()
        reparsed = F.from_json(truncate_json_keys(F.col("payload")), f"{name} double")[
            name
        ]
        value = F.when(field.isin(*_OVERFLOW_LITERALS), reparsed).otherwise(
            to_number(field)
        )
    return value if default is None else F.when(is_missing, default).otherwise(value)
