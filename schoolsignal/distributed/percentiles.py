"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    log1p,
    percentile,
    rint,
    signum,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.functions.columns import any_of, all_not_null
from schoolsignal.sources.scratch import materialize

# Maps each output column to its input column and fraction, such as 0.5 for the median.
PercentileSpecs = Mapping[str, tuple[str, float]]

SMALL_GROUP_ROWS = 50_000
# Bins are evenly spaced on a log scale, so each bin's width is about 0.1% of its values' magnitude.
BINS_PER_LOG_UNIT = 1024


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], **specs: tuple[str, float]
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, e.g. ``median_speed=("speed", 0.5)``.

    Spark's built-in ``percentile`` holds a group's values in the memory of one task, so rows are
    counted first and it is used only for small groups. ``df`` is read more than once and should be
    cheap to read. Null values are ignored, null keys form their own groups, and groups with only
    null values are omitted.
    """
    non_null_df = df.filter(
        any_of(all_not_null(column) for column, _ in specs.values())
    )
    large_groups = materialize(
        non_null_df.groupBy(*keys).count().filter(col("count") > SMALL_GROUP_ROWS)
    )
    if large_groups.isEmpty():
        return _compute_percentiles_in_memory(non_null_df, keys, specs)
    small_group_rows = join_lookup(
        non_null_df, large_groups, keys, "left_anti", null_safe=True
    )
    large_group_rows = join_lookup(
        non_null_df, large_groups, keys, "left_semi", null_safe=True
    )
    return _compute_percentiles_in_memory(small_group_rows, keys, specs).unionByName(
        _compute_percentiles_by_histogram(large_group_rows, keys, specs)
    )


def _compute_percentiles_in_memory(
    df: DataFrame, keys: Sequence[str], specs: PercentileSpecs
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            percentile(column, fraction).alias(name)
            for name, (column, fraction) in specs.items()
        )
    )


def _compute_percentiles_by_histogram(
    df: DataFrame, keys: Sequence[str], specs: PercentileSpecs
) -> DataFrame:
    """Build a histogram, then shuffle and sort only the bins containing a requested percentile."""
    columns = sorted({column for column, _ in specs.values()})
    series_keys = [*keys, "measure"]
    value = col("value")
    values = (
        df.select(*keys, *(col(column).cast("double") for column in columns))
        .unpivot(list(keys), columns, "measure", "value")
        .filter(value.isNotNull())
        .withColumn(
            "bin", rint(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
        )
    )
    bins = _find_percentile_bins(
        values, series_keys, {fraction for _, fraction in specs.values()}
    )
    bin_window = Window.partitionBy(*series_keys, "bin").orderBy("value")
    return (
        join_lookup(
            values, materialize(bins), [*series_keys, "bin"], "inner", null_safe=True
        )
        .groupBy(*series_keys, "bin", "total", "below", "value")
        .count()
        .withColumn("through", col("below") + F.sum("count").over(bin_window))
        .groupBy(*keys)
        .agg(
            *(
                _interpolate_percentile(*spec).alias(name)
                for name, spec in specs.items()
            )
        )
    )


def _find_percentile_bins(
    values: DataFrame, series_keys: list[str], fractions: set[float]
) -> DataFrame:
    """Return the bins needed to interpolate each percentile.

    ``total`` is the number of values in the series, and ``below`` is the number in lower bins.
    """
    series_window = Window.partitionBy(*series_keys)
    bin_count = col("count")
    count_below = col("below")
    bins = (
        values.groupBy(*series_keys, "bin")
        .count()
        .withColumn("total", F.sum(bin_count).over(series_window))
        .withColumn(
            "below", F.sum(bin_count).over(series_window.orderBy("bin")) - bin_count
        )
    )
    contains_percentile = any_of(
        (ceil(position) >= count_below) & (floor(position) < count_below + bin_count)
        for position in map(_percentile_index, sorted(fractions))
    )
    return bins.filter(contains_percentile).drop("count")


def _percentile_index(fraction: float) -> Column:
    """Return the zero-based fractional index of a percentile in its sorted group."""
    return (col("total") - 1) * fraction


def _interpolate_percentile(column: str, fraction: float) -> Column:
    position = _percentile_index(fraction)
    matches_column = col("measure") == column
    lower, upper = (
        F.min(when(matches_column & (col("through") > index), col("value")))
        for index in (floor(position), ceil(position))
    )
    weight = F.max(when(matches_column, position - floor(position)))
    return when(lower == upper, lower).otherwise((1 - weight) * lower + weight * upper)
