"""Per-group deduplication, top-k values and row numbering."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.functions.columns import ColumnOrName, as_column, all_not_null
from schoolsignal.functions.labels import null_if_empty


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return each key's row with the lowest ``order``, which must be unique and non-null.

    Each column is aggregated separately so that Spark can prune unused columns.
    """
    order_col = col(order)
    value_cols = (name for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(
        *(min_by(name, order_col).alias(name) for name in value_cols)
    )


def unpivot_attributes(
    df: DataFrame, keys: Sequence[str], attributes: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Unpivot ``attributes``, given as ``{label: column}``, into one row per non-null value."""
    aliased_cols = (
        as_column(column).alias(label) for label, column in attributes.items()
    )
    return (
        df.select(*keys, *aliased_cols)
        .unpivot(list(keys), list(attributes), "attribute", "attribute_value")
        .filter(all_not_null("attribute_value"))
    )


def top_values(
    df: DataFrame, keys: Sequence[str], attributes: Mapping[str, str], k: int
) -> DataFrame:
    """Find the ``k`` most frequent values of each attribute per key, counted exactly in one pass.

    Returns the keys with ``attribute``, ``attribute_value``, ``occurrences`` and ``value_rank``.
    Ties go to the smaller value. Spark applies the rank limit before and after the shuffle, so
    each task shuffles at most ``k`` values per key, even for a high-cardinality attribute.
    """
    frequency_window = Window.partitionBy(*keys, "attribute").orderBy(
        desc("occurrences"), "attribute_value"
    )
    # Pre-aggregate before unpivoting so each row is shuffled once rather than once per attribute.
    combination_counts = df.groupBy(*keys, *attributes.values()).count()
    return (
        unpivot_attributes(combination_counts, [*keys, "count"], attributes)
        .groupBy(*keys, "attribute", "attribute_value")
        .agg(F.sum("count").alias("occurrences"))
        .withColumn("value_rank", row_number().over(frequency_window))
        .filter(col("value_rank") <= k)
    )


def top_value_lists(
    df: DataFrame, keys: Sequence[str], attributes: Mapping[str, str], k: int
) -> DataFrame:
    """Pivot ``top_values`` to one row per key, with a column like ``a=7; b=2`` for each label."""
    text = concat_ws("=", "attribute_value", "occurrences")
    entry = struct("value_rank", text.alias("text"))

    def format_ranked_values(label: str) -> Column:
        entries = sort_array(collect_list(when(col("attribute") == label, entry)))
        return null_if_empty(array_join(entries["text"], "; ")).alias(label)

    return (
        top_values(df, keys, attributes, k)
        .groupBy(*keys)
        .agg(*map(format_ranked_values, attributes))
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    *,
    section: ColumnOrName,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Number each group's rows from 1, by ascending ``section`` and then by ``order``.

    Sections are numbered in parallel and then offset by the row count of the preceding sections,
    so no task sorts a whole group. ``df`` is scanned twice and should be cheap to read. Nulls in
    ``keys`` are grouped like any other value.
    """
    sectioned_df = df.withColumn("_section", as_column(section))
    section_keys = [*keys, "_section"]
    row_count = count("*")
    cumulative_window = Window.partitionBy(*keys).orderBy("_section")
    offsets = sectioned_df.groupBy(*section_keys).agg(
        (F.sum(row_count).over(cumulative_window) - row_count).alias("_offset")
    )
    section_window = Window.partitionBy(*section_keys).orderBy(*order)
    numbered_df = sectioned_df.withColumn(output_col, row_number().over(section_window))
    return (
        join_lookup(numbered_df, offsets, section_keys, null_safe=True)
        .withColumn(output_col, (col("_offset") + col(output_col)).cast("int"))
        .drop("_section", "_offset")
    )
