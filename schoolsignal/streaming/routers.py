"""Streaming jobs for router samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt, try_divide, var_pop, when
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.operators.routers import (
    MB_PER_GB,
    SCHOOL_DAY_KEY,
    SPEED_COLUMNS,
    TRAFFIC_COLUMNS,
)
from schoolsignal.streaming.sinks import (
    PARTITION_COLUMN,
    BatchTable,
    Period,
    foreach_batch_writer,
    with_partition_column,
)


def summarise_router_days(
    qos_raw: DataFrame, folder: str, period: Period = "day"
) -> DataStreamWriter:
    """Maintain the statistical moments needed to derive speed statistics per school and day."""
    table = BatchTable(qos_raw.sparkSession, folder, "days", _merge_moments)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(
            batch_id,
            _compute_daily_moments(
                with_partition_column(batch_df, "report_date", period)
            ),
        )

    return foreach_batch_writer(qos_raw, folder, process_batch, table)


def router_days(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of ``summarise_router_days`` with the columns of ``router_daily_stats``."""
    metrics = []
    for speed in SPEED_COLUMNS:
        count = col(f"{speed}_count")
        m2 = col(f"{speed}_squares")
        stdev = when(count > 1, sqrt(m2 / (count - 1)))
        metrics += [
            f"{speed}_min",
            f"{speed}_mean",
            f"{speed}_max",
            stdev.alias(f"{speed}_stdev"),
        ]
    metrics += [
        (col(name) / MB_PER_GB).alias(f"{name}_sum") for name in TRAFFIC_COLUMNS
    ]
    daily_moments = BatchTable(spark, folder, "days", _merge_moments).merged()
    return daily_moments.select(*SCHOOL_DAY_KEY, "num_measurements", *metrics)


def _compute_daily_moments(samples: DataFrame) -> DataFrame:
    """Compute the daily count, min, max, mean and sum of squared deviations (M2, ``_squares``)."""
    aggregations = [F.count("*").alias("num_measurements")]
    aggregations += [F.sum(name).alias(name) for name in TRAFFIC_COLUMNS]
    for speed in SPEED_COLUMNS:
        aggregations += [
            F.count(speed).alias(f"{speed}_count"),
            F.min(speed).alias(f"{speed}_min"),
            F.max(speed).alias(f"{speed}_max"),
            avg(speed).alias(f"{speed}_mean"),
            (var_pop(speed) * F.count(speed)).alias(f"{speed}_squares"),
        ]
    return samples.groupBy(*SCHOOL_DAY_KEY, PARTITION_COLUMN).agg(*aggregations)


def _merge_moments(moments: DataFrame) -> DataFrame:
    """Merge partial moments per school and day. Each has at most one row per partition folder.

    Each row's sum of squared deviations is recentred on the combined mean. This avoids the
    catastrophic cancellation that raw sums of squares can cause.
    """
    day_window = Window.partitionBy(*SCHOOL_DAY_KEY, PARTITION_COLUMN)
    recentred_m2 = {}
    aggregations = [
        F.sum(name).alias(name) for name in ("num_measurements", *TRAFFIC_COLUMNS)
    ]
    for speed in SPEED_COLUMNS:
        count, mean, m2 = (
            col(f"{speed}_{name}") for name in ("count", "mean", "squares")
        )
        combined_mean = try_divide(
            F.sum(count * mean).over(day_window), F.sum(count).over(day_window)
        )
        recentred_m2[f"{speed}_squares"] = m2 + count * (mean - combined_mean) ** 2
        aggregations += [
            F.sum(count).alias(f"{speed}_count"),
            F.min(f"{speed}_min").alias(f"{speed}_min"),
            F.max(f"{speed}_max").alias(f"{speed}_max"),
            try_divide(F.sum(count * mean), F.sum(count)).alias(f"{speed}_mean"),
            F.sum(m2).alias(f"{speed}_squares"),
        ]
    return (
        moments.withColumns(recentred_m2)
        .groupBy(*SCHOOL_DAY_KEY, PARTITION_COLUMN)
        .agg(*aggregations)
    )
