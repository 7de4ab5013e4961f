"""Streaming jobs for speed tests."""

from __future__ import annotations

import operator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    size,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import require_monday, snapshot_dates_covering
from schoolsignal.operators.adoption import with_install_status
from schoolsignal.operators.app_versions import latest_version
from schoolsignal.operators.consistency import WINDOW_DAYS
from schoolsignal.operators.speed_tests import (
    is_in_school_hours,
    located_tests,
    raw_tests,
    speed_tests,
)
from schoolsignal.operators.validity import with_validation_results
from schoolsignal.settings import DAILY_TARGET, DEFAULT_SETTINGS
from schoolsignal.sources.schemas import DEVICE_KEY
from schoolsignal.sources.scratch import materialize
from schoolsignal.streaming.sinks import (
    PARTITION_COLUMN,
    BatchTable,
    LookupProvider,
    Period,
    foreach_batch_writer,
    with_partition_column,
)

VALIDATED_COLUMNS = (
    "measurement_id",
    "rt_source",
    "school_uid",
    "iso3_code",
    "local_created_timestamp",
    "download_speed",
    "upload_speed",
    "pass_fail_overall",
    "reasons_failed_overall",
)
WINDOW_KEY = (PARTITION_COLUMN, "snapshot_date", "school_uid")


def validate_tests(
    measurements: DataFrame,
    school_lookup: LookupProvider,
    folder: str,
    period: Period = "day",
) -> DataStreamWriter:
    """Normalise and validate incoming tests with the batch operators, appending each once."""
    table = BatchTable(measurements.sparkSession, folder, "validated_tests")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_partition_column(
            with_validation_results(speed_tests(batch_df, school_lookup())),
            "test_date",
            period,
        )
        table.apply(batch_id, validated_df.select(*VALIDATED_COLUMNS, PARTITION_COLUMN))

    return foreach_batch_writer(measurements, folder, process_batch, table)


def validated_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the tests written by ``validate_tests``."""
    return BatchTable(spark, folder, "validated_tests").merged()


def track_devices(measurements: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain each device's test count, first and last test times, and latest app version.

    This state grows with the number of devices rather than over time, so it uses Spark's state
    store. Update mode emits the changed devices, whose rows are appended and supersede older ones.
    """
    devices = (
        raw_tests(measurements)
        .filter(all_not_null(*DEVICE_KEY, "created_timestamp"))
        .groupBy(*DEVICE_KEY)
        .agg(
            count("*").alias("tests"),
            F.min("created_timestamp").alias("first_seen"),
            F.max("created_timestamp").alias("last_seen"),
            latest_version().alias("last_app_version"),
        )
    )
    table = _device_state_table(measurements.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances when the batch is evaluated, so force evaluation on replay.
        table.apply(
            batch_id, materialize(batch_df) if table.holds(batch_id) else batch_df
        )

    return foreach_batch_writer(devices, folder, process_batch, table).outputMode(
        "update"
    )


def device_status(spark: SparkSession, folder: str, run_date: date) -> DataFrame:
    """Read the devices written by ``track_devices`` and add their install status.

    Status is derived at read time because inactive devices produce no updates.
    """
    devices = _device_state_table(spark, folder).merged()
    return with_install_status(devices, "last_seen", run_date).drop("days_since_last")


def count_window_activity(
    measurements: DataFrame,
    school_lookup: LookupProvider,
    folder: str,
    first_snapshot: date = DEFAULT_SETTINGS.first_snapshot,
    period: Period = "week",
) -> DataStreamWriter:
    """Maintain daily counts of qualifying tests per school for each Monday snapshot window.

    Each row holds at most 31 daily entries, which is enough to keep distinct-day counts exact when
    tests arrive late.
    """
    require_monday(first_snapshot)
    table = BatchTable(measurements.sparkSession, folder, "windows", _merge_windows)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshot_dates = snapshot_dates_covering(
            "test_date", first_snapshot, date.max, WINDOW_DAYS
        )
        daily_counts = (
            located_tests(batch_df, school_lookup())
            .filter(is_in_school_hours())
            .groupBy("school_uid", "test_date")
            .agg(
                count("*").alias("tests"),
                count_if(col("notes") == "manual").alias("manual"),
            )
            .withColumn("snapshot_date", explode(snapshot_dates))
        )
        table.apply(
            batch_id,
            _collect_window_days(
                with_partition_column(daily_counts, "snapshot_date", period)
            ),
        )

    return foreach_batch_writer(measurements, folder, process_batch, table)


def window_activity(
    spark: SparkSession, folder: str, run_date: date, daily_target: int = DAILY_TARGET
) -> DataFrame:
    """Return the score's input counts from ``count_window_activity``, up to ``run_date``."""

    def sum_array(column: str) -> Column:
        return aggregate(column, lit(0).cast("bigint"), operator.add)

    days_meeting_target = F.filter(
        "days.tests", lambda test_count: test_count >= daily_target
    )
    windows = BatchTable(spark, folder, "windows", _merge_windows).merged()
    return windows.filter(col("snapshot_date") <= run_date).select(
        "snapshot_date",
        "school_uid",
        sum_array("days.tests").alias("total_measurements"),
        sum_array("days.manual").alias("manual_count"),
        size("days").cast("bigint").alias("active_days"),
        size(days_meeting_target).cast("bigint").alias("days_meeting_target"),
    )


def _device_state_table(spark: SparkSession, folder: str) -> BatchTable:
    def get_latest_states(states: DataFrame) -> DataFrame:
        latest = max_by(struct(*states.columns), "tests").alias("latest")
        return states.groupBy(*DEVICE_KEY).agg(latest).select("latest.*")

    return BatchTable(spark, folder, "devices", get_latest_states, partition_by=None)


def _collect_window_days(daily_counts: DataFrame) -> DataFrame:
    day_struct = struct("test_date", "tests", "manual")
    return daily_counts.groupBy(*WINDOW_KEY).agg(collect_list(day_struct).alias("days"))


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Sum each window's daily counts across batches. Both aggregations share one shuffle."""
    return _collect_window_days(
        windows.repartition(*WINDOW_KEY)
        .select(*WINDOW_KEY, inline("days"))
        .groupBy(*WINDOW_KEY, "test_date")
        .agg(F.sum("tests").alias("tests"), F.sum("manual").alias("manual"))
    )
