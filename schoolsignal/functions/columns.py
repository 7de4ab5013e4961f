"""Helpers for building predicates and filtering DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return true if all ``columns`` are non-null. Unlike ``dropna``, allows Parquet pushdown."""
    return all_of(col(column).isNotNull() for column in columns)


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown so that expensive columns are evaluated only once.

    Spark pushes a plain filter below the projection that defines its columns and inlines their
    expressions at every reference, which would parse one JSON payload a dozen times. A filter on
    the output of a generator such as ``explode`` is not pushed down.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )
