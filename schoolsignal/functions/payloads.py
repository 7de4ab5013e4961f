"""Parse device JSON payloads and extract typed fields.

Input that is not exactly one complete JSON value yields null for every field. A type mismatch
yields null for that field only. None of these functions raise on malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from schoolsignal.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"

# The types Spark infers for JSON strings, integers, and large integers of 19 to 38 digits.
TEXT_TYPES = ("STRING", "BIGINT", *(f"DECIMAL({digits},0)" for digits in range(19, 39)))

# Spark's parsers ignore trailing content after the first value. To detect it, a sentinel is
# appended before parsing; it is only at the expected index if the input was a single value.
_END_SENTINEL = "end of payload"


def with_parsed_json(df: DataFrame, output_col: str, text: ColumnOrName) -> DataFrame:
    """Parse the JSON in ``text`` once into ``output_col``, for use by the ``*_at`` functions."""
    return df.withColumn(output_col, _parse_with_sentinel(text))


def is_malformed(text: ColumnOrName) -> Column:
    """Return true for non-null text that is not exactly one JSON value, including empty strings."""
    return as_column(text).isNotNull() & ~_has_sentinel(_parse_with_sentinel(text))


def exists_at(parsed: ColumnOrName, path: str) -> Column:
    """Return whether ``path`` exists. Unlike a missing key, a JSON null counts as present."""
    return _is_valid_value(parsed, _variant_at(parsed, path))


def json_at(parsed: ColumnOrName, path: str) -> Column:
    """Extract the value at ``path`` as a JSON string, regardless of its type."""
    return when(exists_at(parsed, path), to_json(_variant_at(parsed, path)))


def text_at(parsed: ColumnOrName, path: str) -> Column:
    """Extract a string or integer as text; null for other values, such as an object or 72.0."""
    value = _variant_at(parsed, path)
    is_text = schema_of_variant(value).isin(*TEXT_TYPES)
    return when(
        _is_valid_value(parsed, value) & is_text, try_variant_get(value, "$", "string")
    )


def integer_at(parsed: ColumnOrName, path: str, sql_type: str = "bigint") -> Column:
    """Extract an optionally signed integer, quoted or not; null for other values, such as 72.2."""
    value = _variant_at(parsed, path)
    is_bigint = _is_valid_value(parsed, value) & (schema_of_variant(value) == "BIGINT")
    integer_text = regexp_extract(text_at(parsed, path), INTEGER_PATTERN, 0)
    integer_value = try_variant_get(value, "$", sql_type)
    return when(is_bigint, integer_value).otherwise(integer_text.try_cast(sql_type))


def number_at(parsed: ColumnOrName, path: str, sql_type: str = "double") -> Column:
    """Extract a number, quoted or not; null if non-numeric, including "NaN" and booleans."""
    text = _variant_at(parsed, path, "string")
    return when(
        _is_valid_value(parsed, text) & text.rlike(NUMBER_PATTERN),
        text.try_cast(sql_type),
    )


def _variant_at(parsed: ColumnOrName, path: str, sql_type: str = "variant") -> Column:
    return try_variant_get(parsed, f"$[0]{path.removeprefix('$')}", sql_type)


def _is_valid_value(parsed: ColumnOrName, value: Column) -> Column:
    """Return whether the payload is well-formed and ``value`` is non-null.

    Spark extracts a value only once if a condition references it twice, as happens when callers
    combine this check with their own.
    """
    return _has_sentinel(as_column(parsed)) & value.isNotNull()


def _parse_with_sentinel(text: ColumnOrName) -> Column:
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def _has_sentinel(parsed: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)
