"""Labels, text normalization and manual overrides shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, lower, nullif, trim, when

from schoolsignal.functions.columns import ColumnOrName, as_column

LIVE_DAYS = 21
AT_RISK_DAYS = 30


def install_status(days_inactive: ColumnOrName) -> Column:
    """Classify an installation by the number of whole days since its last test."""
    days = as_column(days_inactive)
    return (
        when(days.isNull(), "Unknown")
        .when(days <= LIVE_DAYS, "live")
        .when(days <= AT_RISK_DAYS, "at-risk")
        .otherwise("drop-off")
    )


def yes_if_not_null(column: ColumnOrName) -> Column:
    """Return 'Yes' if the column is non-null, otherwise 'No'."""
    return when(as_column(column).isNull(), "No").otherwise("Yes")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase free text for comparison."""
    return lower(trim(text))


def matches_answer(text: ColumnOrName, answer: str) -> Column:
    """Return true if ``text`` equals ``answer`` after ``normalize_text``, otherwise false."""
    return normalize_text(text).eqNullSafe(answer)


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def concat_non_null(separator: str, items: Iterable[Column]) -> Column:
    """Concatenate the non-null ``items`` with ``separator``; null if the result is empty."""
    return null_if_empty(concat_ws(separator, *items))


def apply_overrides(
    value: ColumnOrName, key: ColumnOrName, overrides: Mapping[str, object]
) -> Column:
    """Replace ``value`` for the few keys that have a manual override."""
    result, key = as_column(value), as_column(key)
    for override_key, override_value in overrides.items():
        result = when(key == override_key, override_value).otherwise(result)
    return result
