"""A near-real-time view of which schools are reporting, for operational monitoring.

The other jobs order pings by device time; this one uses the time the server received them.
Duplicates do not affect its aggregates, so it needs no deduplication store and triggers can be
seconds apart.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import seconds_between
from schoolsignal.streaming.sinks import (
    PARTITION_COLUMN,
    BatchTable,
    Period,
    foreach_batch_writer,
    with_partition_column,
)

# If check time and received time differ by more than this, the check does not show current status.
MAX_CHECK_AGE = timedelta(minutes=30)


def record_heartbeats(
    pings: DataFrame, folder: str, period: Period = "day", window: str = "15 minutes"
) -> DataStreamWriter:
    """Aggregate pings into one row per school and tumbling ``window`` of received time.

    Every ping is included, regardless of file arrival order.
    """
    table = BatchTable(pings.sparkSession, folder, "heartbeats", _merge_heartbeats)
    is_recent = (
        F.abs(seconds_between("checked_at", "created_at"))
        <= MAX_CHECK_AGE.total_seconds()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        heartbeats = batch_df.select(
            "school_uid",
            F.window("created_at", window)["start"].alias("window_start"),
            col("created_at").alias("last_received_at"),
            is_recent.alias("is_recent"),
            when(is_recent, col("is_connected")).alias("is_connected"),
        )
        table.apply(
            batch_id,
            _merge_heartbeats(
                with_partition_column(heartbeats, "window_start", period)
            ),
        )

    return foreach_batch_writer(
        pings.filter(all_not_null("school_uid", "created_at")),
        folder,
        process_batch,
        table,
    )


def school_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Read the windows from ``record_heartbeats``, including the open one, with their ``state``.

    In order of precedence, the state is 'online' if a recent check succeeded, 'failing' if one
    failed, 'unknown' if one has no connection status, and otherwise 'backlog': a device is
    uploading old checks, or its clock is wrong.
    """
    is_connected = col("is_connected")
    state = when(is_connected, "online").when(~is_connected, "failing")
    state = state.when(col("is_recent"), "unknown").otherwise("backlog")
    windows = BatchTable(spark, folder, "heartbeats", _merge_heartbeats).merged()
    return windows.select(
        "school_uid", "window_start", "last_received_at", state.alias("state")
    )


def _merge_heartbeats(beats: DataFrame) -> DataFrame:
    value_columns = ("last_received_at", "is_recent", "is_connected")
    aggregations = (F.max(name).alias(name) for name in value_columns)
    return beats.groupBy("school_uid", "window_start", PARTITION_COLUMN).agg(
        *aggregations
    )
