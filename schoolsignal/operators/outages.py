"""Detect school outages and match speed tests to connectivity checks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_trunc,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.sizes import partition_by_size
from schoolsignal.distributed.skew import is_known_unskewed
from schoolsignal.distributed.timelines import (
    join_nearest,
    find_state_runs,
    with_time_bucket,
)
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import seconds_between, week_start
from schoolsignal.functions.labels import normalize_text
from schoolsignal.sources.schemas import DEVICE_KEY

# Checks run every 15 minutes, so this tolerates at most one missed check.
MAX_CHECK_GAP = timedelta(minutes=30)

# Error message regex for each failure cause. The first match takes precedence.
FAILURE_CAUSE_PATTERNS = {
    "name lookup": "not resolved|dns",
    "no route": "unreachable",
    "timeout": "timeout|timed out",
    "connection dropped": "reset|refused",
}


def outage_episodes(pings: DataFrame, max_gap: timedelta = MAX_CHECK_GAP) -> DataFrame:
    """Group each device's consecutive failed checks into outages, with recovery time if observed."""
    valid_pings = with_time_bucket(
        pings.filter(all_not_null(*DEVICE_KEY, "checked_at", "is_connected")),
        "checked_at",
    )
    is_unskewed = is_known_unskewed(valid_pings, [*DEVICE_KEY, "slice"])
    if is_unskewed:
        valid_pings = partition_by_size(valid_pings, *DEVICE_KEY, "slice")
    checks = valid_pings.groupBy(*DEVICE_KEY, "slice", "checked_at").agg(
        bool_or("is_connected").alias("connected")
    )
    if not is_unskewed:
        checks = partition_by_size(checks, *DEVICE_KEY, "slice")
    runs = find_state_runs(
        checks, DEVICE_KEY, time="checked_at", state="connected", max_gap=max_gap
    )
    # A next check within max_gap must be a recovery, as a failure would have extended the run.
    within_max_gap = seconds_between("last_at", "next_at") <= max_gap.total_seconds()
    recovered_at = when(within_max_gap, col("next_at"))
    return runs.filter(~col("connected")).select(
        *DEVICE_KEY,
        col("first_at").alias("started_at"),
        col("last_at").alias("last_failed_at"),
        recovered_at.alias("recovered_at"),
        col("events").alias("failed_checks"),
        seconds_between("first_at", coalesce(recovered_at, "last_at")).alias(
            "duration_seconds"
        ),
    )


def area_outage_hours(
    pings: DataFrame,
    live_schools: DataFrame,
    min_schools: int = 2,
    min_share: float = 0.5,
) -> DataFrame:
    """Count reporting schools and those with no successful check, per province and UTC hour."""
    school_hours = (
        pings.filter(all_not_null("school_uid", "checked_at", "is_connected"))
        .groupBy("school_uid", date_trunc("hour", "checked_at").alias("hour_start"))
        .agg(bool_or("is_connected").alias("online"))
    )
    areas = live_schools.select("school_uid", "iso3_code", "admin1")
    num_down = count_if(~col("online"))
    num_reporting = count("*")
    return (
        join_lookup(school_hours, areas, "school_uid", "inner")
        .groupBy("iso3_code", "admin1", "hour_start")
        .agg(
            num_reporting.alias("schools_reporting"),
            num_down.alias("schools_down"),
            ((num_down >= min_schools) & (num_down >= num_reporting * min_share)).alias(
                "is_area_outage"
            ),
        )
    )


def failure_causes(pings: DataFrame, live_schools: DataFrame) -> DataFrame:
    """Return the count and share of live schools' failed checks per country, UTC week and cause.

    DNS failures and timeouts suggest a provider issue, while a missing route suggests an issue
    with the school's own network. Pings are deduplicated before counting.
    """
    week = week_start("checked_at").alias("week_start")
    school_failures = (
        pings.filter(~col("is_connected") & all_not_null("school_uid", "checked_at"))
        .select("id", "school_uid", week, _classify_failure_cause().alias("cause"))
        .distinct()
        .groupBy("school_uid", "week_start", "cause")
        .count()
    )
    num_failed = F.sum("count")
    country_week_window = Window.partitionBy("iso3_code", "week_start")
    return (
        join_lookup(
            school_failures,
            live_schools.select("school_uid", "iso3_code"),
            "school_uid",
            "inner",
        )
        .groupBy("iso3_code", "week_start", "cause")
        .agg(
            num_failed.alias("failed_checks"),
            count("*").alias("schools"),
            (num_failed / F.sum(num_failed).over(country_week_window)).alias(
                "failure_share"
            ),
        )
    )


def ping_context(
    app_tests: DataFrame, pings: DataFrame, max_age: timedelta = MAX_CHECK_GAP
) -> DataFrame:
    """As-of join each app test to its device's latest preceding check within ``max_age``."""
    checks = pings.select(
        *DEVICE_KEY,
        "checked_at",
        col("id").alias("ping_id"),
        "is_connected",
        col("latency").alias("ping_latency"),
    )
    matched = join_nearest(
        app_tests.select("measurement_id", *DEVICE_KEY, "created_timestamp"),
        checks,
        DEVICE_KEY,
        probe_time="created_timestamp",
        reading_time="checked_at",
        tolerance=max_age,
        priority=col("ping_id"),
    )
    age = seconds_between("checked_at", "created_timestamp")
    return matched.select(
        "measurement_id",
        "ping_id",
        "is_connected",
        "ping_latency",
        age.alias("ping_age_seconds"),
    )


def _classify_failure_cause() -> Column:
    message = normalize_text("error_message")
    cause = when(message.isNull() | (message == ""), "not given")
    for name, pattern in FAILURE_CAUSE_PATTERNS.items():
        cause = cause.when(message.rlike(pattern), name)
    return cause.otherwise("other")
