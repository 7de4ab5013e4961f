"""Streaming jobs for connectivity checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.distributed.timelines import join_within, merge_intervals
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.dates import interval, seconds_between
from schoolsignal.operators.outages import MAX_CHECK_GAP
from schoolsignal.operators.speed_tests import raw_tests
from schoolsignal.operators.uptime import (
    HOUR_KEY,
    aggregate_hourly_totals,
    sum_hourly_totals,
    with_hourly_rates,
    with_local_hour,
)
from schoolsignal.sources.schemas import DEVICE_KEY
from schoolsignal.sources.tables import build_min_max_filter, get_partition_values
from schoolsignal.streaming.sinks import (
    PARTITION_COLUMN,
    BatchTable,
    LookupProvider,
    DeduplicationStore,
    Period,
    foreach_batch_writer,
    with_partition_column,
    truncate_to_period,
)


def count_hourly_uptime(
    pings: DataFrame, school_lookup: LookupProvider, folder: str, period: Period = "day"
) -> DataStreamWriter:
    """Maintain deduplicated ping totals per live school, device and local hour."""
    dedup_store = DeduplicationStore(pings.sparkSession, folder, "ledger")
    hourly_table = _hourly_uptime_table(pings.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pings = dedup_store.admit(
            batch_id, _partition_by_received_time(batch_df, period)
        )
        localized_pings = with_local_hour(new_pings, school_lookup()).filter(
            all_not_null("school_uid")
        )
        totals = aggregate_hourly_totals(localized_pings, has_copies=False)
        hourly_table.apply(
            batch_id, with_partition_column(totals, "local_date_hour", period)
        )

    valid_pings = pings.filter(all_not_null("school_uid", "checked_at"))
    return foreach_batch_writer(
        valid_pings, folder, process_batch, dedup_store, hourly_table
    )


def hourly_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals from ``count_hourly_uptime`` and derive uptime, availability and latency."""
    return with_hourly_rates(_hourly_uptime_table(spark, folder).merged()).select(
        *HOUR_KEY,
        "ping_records",
        "connected_pings",
        "uptime",
        "availability",
        "latency_ping",
    )


def track_sessions(
    pings: DataFrame, folder: str, period: Period = "day"
) -> DataStreamWriter:
    """Sessionize pings per device. A late ping can extend a session or merge two sessions."""
    spark = pings.sparkSession
    dedup_store = DeduplicationStore(spark, folder, "ledger")
    sessions_table = _partial_sessions_table(spark, folder, period)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_pings = dedup_store.admit(
            batch_id, _partition_by_received_time(batch_df, period)
        )
        sessions_table.apply(
            batch_id, sessions_table.merge(_to_single_ping_sessions(new_pings))
        )

    return foreach_batch_writer(
        pings.filter(all_not_null(*DEVICE_KEY, "checked_at")),
        folder,
        process_batch,
        dedup_store,
        sessions_table,
    )


def sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sessions written by ``track_sessions``, including open ones."""
    return _partial_sessions_table(spark, folder).merged()


def match_tests_to_outages(
    measurements: DataFrame,
    pings: DataFrame,
    folder: str,
    period: Period = "day",
    tolerance: timedelta = timedelta(minutes=15),
) -> DataStreamWriter:
    """Append each pair of an app test and a failed check on the same device within ``tolerance``.

    Both streams share one deduplication store. A pair is written by the batch in which its second
    row arrives, regardless of which stream that row comes from or how late it is.
    """
    tests = raw_tests(measurements).select(
        lit(True).alias("is_test"), "id", *DEVICE_KEY, col("created_at").alias("at")
    )
    failures = pings.filter(~col("is_connected")).select(
        lit(False).alias("is_test"),
        "id",
        *DEVICE_KEY,
        col("checked_at").alias("at"),
        "error_message",
    )
    events = tests.unionByName(failures, allowMissingColumns=True).filter(
        all_not_null(*DEVICE_KEY, "at")
    )
    spark = events.sparkSession
    dedup_store = DeduplicationStore(spark, folder, "ledger")
    pairs_table = BatchTable(spark, folder, "pairs")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = dedup_store.admit(
            batch_id, with_partition_column(batch_df, "at", period), "is_test"
        )
        time_bounds = [
            col("at") + interval(offset) for offset in (-tolerance, tolerance)
        ]
        bounds_df = new_events.select(explode(array(*time_bounds)).alias("at"))
        # The time range filter lets the scan skip most files in the selected partitions.
        periods = get_partition_values(bounds_df, truncate_to_period("at", period))
        candidates = dedup_store.read(periods).filter(
            build_min_max_filter(bounds_df, "at")
        )
        prior_events = candidates.filter(col("batch_id") < batch_id)
        matches = _pairs(new_events, candidates, tolerance).unionByName(
            _pairs(prior_events, new_events, tolerance)
        )
        pairs_table.apply(batch_id, matches)

    return foreach_batch_writer(events, folder, process_batch, dedup_store, pairs_table)


def outage_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pairs written by ``match_tests_to_outages``."""
    return BatchTable(spark, folder, "pairs").merged()


def _hourly_uptime_table(spark: SparkSession, folder: str) -> BatchTable:
    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        totals = partial_totals.groupBy(*HOUR_KEY, PARTITION_COLUMN).agg(
            *sum_hourly_totals()
        )
        return totals.select(*partial_totals.columns)

    return BatchTable(spark, folder, "hours", merge_totals)


def _partial_sessions_table(
    spark: SparkSession, folder: str, period: Period = "day"
) -> BatchTable:
    def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
        merged_sessions = merge_intervals(
            partial_sessions,
            DEVICE_KEY,
            start="session_start",
            end="session_end",
            max_gap=MAX_CHECK_GAP,
            totals=["pings", "failed_pings"],
        )
        return with_partition_column(merged_sessions, "session_end", period)

    return BatchTable(spark, folder, "sessions", merge_sessions)


def _partition_by_received_time(pings: DataFrame, period: Period) -> DataFrame:
    """Select the columns for the deduplication store, partitioned by received time.

    Using received time keeps a batch of late uploads from touching weeks of old partitions.
    """
    received_period = truncate_to_period(
        coalesce("created_at", "checked_at"), period
    ).alias(PARTITION_COLUMN)
    return pings.select(
        "id", *DEVICE_KEY, "checked_at", "is_connected", "latency", received_period
    )


def _to_single_ping_sessions(pings: DataFrame) -> DataFrame:
    return pings.select(
        *DEVICE_KEY,
        col("checked_at").alias("session_start"),
        col("checked_at").alias("session_end"),
        lit(1).alias("pings"),
        is_true(~col("is_connected")).cast("int").alias("failed_pings"),
    )


def _pairs(
    left_events: DataFrame, right_events: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Range-join the tests in ``left_events`` to the failed checks in ``right_events``."""
    tests = left_events.filter("is_test").select(
        col("id").alias("measurement_id"), *DEVICE_KEY, "at", PARTITION_COLUMN
    )
    failures = right_events.filter(~col("is_test")).select(
        col("id").alias("ping_id"),
        *DEVICE_KEY,
        col("at").alias("failed_at"),
        "error_message",
    )
    matches = join_within(
        tests,
        failures,
        DEVICE_KEY,
        left_time="at",
        right_time="failed_at",
        tolerance=tolerance,
    )
    offset = seconds_between("at", "failed_at").alias("offset_seconds")
    return matches.select(
        "measurement_id",
        "ping_id",
        *DEVICE_KEY,
        offset,
        "error_message",
        PARTITION_COLUMN,
    )
