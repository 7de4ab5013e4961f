"""Hourly and daily uptime metrics from device connectivity checks ("pings")."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    length,
    lit,
    lpad,
    sequence,
    shiftright,
    split,
    to_date,
    try_divide,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.sizes import partition_by_size
from schoolsignal.distributed.skew import is_known_unskewed
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import (
    interval,
    is_weekday,
    midnight,
    to_local_time,
    truncate_to_local_hour,
    week_start,
)
from schoolsignal.functions.numbers import rounded_ratio
from schoolsignal.functions.versions import version_parts
from schoolsignal.operators.speed_tests import DATA_VOLUME_COLUMNS
from schoolsignal.parallel import parallel_map
from schoolsignal.settings import LOOKBACK_DAYS
from schoolsignal.sources.schemas import DEVICE_KEY
from schoolsignal.sources.scratch import materialize

PINGS_PER_HOUR = 4
# First and last local hour of the school day, inclusive. The hourly table's range is one hour
# longer than that of the daily tables.
HOURLY_SCHOOL_HOURS = (8, 20)
DAYTIME_HOURS = (8, 19)
HOURS_PER_DAYTIME = DAYTIME_HOURS[1] - DAYTIME_HOURS[0] + 1
# Test trigger types, as recorded by the app in the notes column.
TRIGGERS = ("startup", "daily", "manual")

HOUR_KEY = (*DEVICE_KEY, "local_date_hour")
DAY_KEY = (*DEVICE_KEY, "local_date")
# Hourly ping aggregates. All are additive, so they can be updated incrementally as pings arrive.
HOURLY_TOTAL_COLUMNS = (
    "ping_records",
    "connected_pings",
    "latency_sum",
    "latency_count",
)


def ping_hourly(
    pings: DataFrame,
    school_lookup: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute uptime and availability per school, device and local hour in the lookback period."""
    recent_pings = filter_pings_since(pings, run_date - timedelta(lookback_days))
    return build_hourly_report(
        aggregate_hourly_totals(with_local_hour(recent_pings, school_lookup)),
        school_lookup,
    )


def filter_pings_since(pings: DataFrame, start_date: date) -> DataFrame:
    """Return pings with a device timestamp at or after midnight UTC on ``start_date``."""
    return pings.filter(col("checked_at") >= midnight(start_date))


def with_local_hour(pings: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Add ``local_date_hour``. Both it and ``school_uid`` are null if no live school matches."""
    timezones = school_lookup.select("school_uid", "zone_name")
    return (
        join_lookup(pings, timezones, "school_uid", salt_by="checked_at")
        .withColumn("school_uid", when(all_not_null("zone_name"), col("school_uid")))
        .withColumn(
            "local_date_hour", truncate_to_local_hour("checked_at", "zone_name")
        )
        .drop("zone_name")
    )


def aggregate_hourly_totals(
    localised_pings: DataFrame, *extra_keys: str, has_copies: bool = True
) -> DataFrame:
    """Deduplicate pings and compute ``HOURLY_TOTAL_COLUMNS`` per ``HOUR_KEY`` and ``extra_keys``.

    Pass ``has_copies=False`` to avoid a shuffle if the input is already deduplicated.
    """
    keys = (*HOUR_KEY, *extra_keys)
    pings = localised_pings.select(*keys, "id", "is_connected", "latency")
    if has_copies:
        pings = pings.distinct()
    return pings.groupBy(*keys).agg(
        count("*").alias("ping_records"),
        count_if("is_connected").alias("connected_pings"),
        F.sum("latency").alias("latency_sum"),
        count("latency").alias("latency_count"),
    )


def sum_hourly_totals() -> list[Column]:
    """Return the sum expressions that roll up rows from ``aggregate_hourly_totals``."""
    return [F.sum(name).alias(name) for name in HOURLY_TOTAL_COLUMNS]


def with_hourly_rates(totals: DataFrame) -> DataFrame:
    """Add ``availability``, ``uptime`` and ``latency_ping`` to the hourly totals."""
    return totals.withColumns(
        {
            "availability": col("ping_records") / PINGS_PER_HOUR,
            "uptime": rounded_ratio("connected_pings", "ping_records", 2),
            "latency_ping": try_divide("latency_sum", "latency_count"),
        }
    )


def build_hourly_report(
    totals: DataFrame, school_lookup: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the report from hourly totals, joining school columns last to reduce shuffle size."""
    school_columns = ("school_id_govt", "school_name", "country", "admin1", "admin2")
    schools = school_lookup.select("school_uid", *school_columns)
    hour = col("local_date_hour")
    return join_lookup(with_hourly_rates(totals), schools, "school_uid").select(
        *HOUR_KEY,
        to_date(hour).alias("local_date"),
        F.hour(hour).alias("local_hour"),
        (hour - interval(timedelta(hours=1))).alias("local_date_minus_1hr"),
        F.hour(hour).between(*HOURLY_SCHOOL_HOURS).alias("is_school_hours"),
        *school_columns,
        "ping_records",
        "connected_pings",
        (PINGS_PER_HOUR - col("ping_records")).alias("missing_pings"),
        "availability",
        "uptime",
        "latency_ping",
        *extra_columns,
    )


def ping_daily_uptime(
    pings: DataFrame, registry_zones: DataFrame, ping_start: date
) -> DataFrame:
    """Compute day and night uptime per school, device and local date, without deduplicating."""
    recent_pings = filter_pings_since(pings, ping_start)
    localised_pings = (
        join_lookup(
            recent_pings, registry_zones, "school_uid", "inner", salt_by="checked_at"
        )
        .withColumn("local_time", to_local_time("checked_at", "zone_name"))
        .withColumn("local_date", to_date("local_time"))
        .withColumn("daytime", F.hour("local_time").between(*DAYTIME_HOURS))
    )
    if is_known_unskewed(recent_pings, [*DEVICE_KEY, to_date("checked_at")]):
        localised_pings = partition_by_size(localised_pings, *DAY_KEY)

    is_connected = col("is_connected")
    is_daytime = col("daytime")
    count_exprs = []
    for period, in_period in {"day": is_daytime, "night": ~is_daytime}.items():
        count_exprs += [
            count_if(in_period).alias(f"{period}_pings"),
            count_if(in_period & is_connected).alias(f"{period}_connected"),
            count_if(in_period & ~is_connected).alias(f"{period}_not_connected"),
        ]
    total_connected = col("day_connected") + col("night_connected")
    return (
        localised_pings.groupBy(*DAY_KEY, "country")
        .agg(
            count("*").alias("ping_records"),
            count_distinct("app_local_uuid").alias("distinct_checks"),
            *count_exprs,
            avg("latency").alias("latency_ping"),
        )
        .withColumn("uptime", rounded_ratio(total_connected, "ping_records", 2))
        .withColumn("day_uptime", rounded_ratio("day_connected", "day_pings", 2))
    )


def device_daily_speed(app_measurements: DataFrame, ping_start: date) -> DataFrame:
    """Aggregate app tests per school, device, app version and local date after ``ping_start``."""
    volume_columns = [f"{volume}_gb" for volume in DATA_VOLUME_COLUMNS]
    notes = col("notes")
    # No time zone is a full day ahead of UTC, so this filter only prunes old dates from the scan.
    recent_tests = app_measurements.filter(col("test_date") >= ping_start)
    return (
        recent_tests.withColumn("local_date", to_date("local_created_timestamp"))
        .filter(col("local_date") > ping_start)
        .groupBy(*DEVICE_KEY, "app_version", "local_date", "country")
        .agg(
            count("*").alias("measurement_records"),
            avg("download_speed").alias("download_speed"),
            avg("upload_speed").alias("upload_speed"),
            avg("latency").alias("latency_meter"),
            *(avg(volume).alias(f"avg_{volume}") for volume in volume_columns),
            *(F.sum(volume).alias(f"total_{volume}") for volume in volume_columns),
            *(
                count_if(notes == trigger).alias(f"notes_{trigger}_count")
                for trigger in TRIGGERS
            ),
            count_if(~notes.isin(*TRIGGERS)).alias("notes_other_count"),
        )
        .withColumns(version_parts("app_version"))
    )


def ping_speed_daily(
    ping_daily_uptime: DataFrame,
    device_daily_speed: DataFrame,
    registered_versions: DataFrame,
    run_date: date,
) -> DataFrame:
    """Join each device's daily uptime and speed metrics, starting from its school's first ping.

    The join key is device and date. Ping metrics are duplicated on days with multiple app
    versions, so they must not be summed across rows.
    """
    local_date = col("local_date")
    inputs = (
        df.filter(local_date <= run_date)
        for df in (ping_daily_uptime, device_daily_speed)
    )
    uptime, speed = parallel_map(ping_daily_uptime.sparkSession, materialize, inputs)
    dimension_columns = {*DAY_KEY, "country", "app_version"}
    metric_columns = [
        name for name in uptime.columns + speed.columns if name not in dimension_columns
    ]

    first_pings = uptime.groupBy("school_uid").agg(
        F.min(local_date).alias("first_ping")
    )
    daily_metrics = join_lookup(
        _join_by_device_and_day(uptime, speed), first_pings, "school_uid", "inner"
    )
    versions = registered_versions.select(*DEVICE_KEY, "current_app_version").distinct()
    expected_pings = PINGS_PER_HOUR * HOURS_PER_DAYTIME
    return join_lookup(
        daily_metrics.filter(local_date >= col("first_ping")), versions, DEVICE_KEY
    ).select(
        *DAY_KEY,
        "test_school_uid",
        "country",
        coalesce("app_version", "current_app_version").alias("app_version"),
        when(isnull("ping_records"), "yes").otherwise("no").alias("ping_records_null"),
        (expected_pings - coalesce("day_pings", lit(0))).alias("missing_pings"),
        *metric_columns,
    )


def silent_hours(
    pings: DataFrame,
    school_lookup: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Count online, offline and silent (no pings) daytime hours per device and weekday.

    Hourly uptime omits hours without pings, which overstates uptime for devices that are mostly
    off. This table has a row for every weekday between a device's first and last ping.
    """
    recent_pings = filter_pings_since(
        pings.filter(all_not_null("browser_id")), run_date - timedelta(lookback_days)
    )
    daily_bitmasks = materialize(
        with_local_hour(recent_pings, school_lookup)
        .withColumn("local_date", to_date("local_date_hour"))
        .filter(col("local_date") <= run_date)
        .groupBy(*DAY_KEY)
        .agg(
            build_hour_bitmask(_is_daytime()).alias("heard"),
            build_hour_bitmask(_is_daytime() & col("is_connected")).alias("online"),
        )
    )
    weekday_spine = (
        daily_bitmasks.groupBy(*DEVICE_KEY)
        .agg(sequence(F.min("local_date"), F.max("local_date")).alias("dates"))
        .select(*DEVICE_KEY, explode("dates").alias("local_date"))
        .filter(is_weekday("local_date"))
    )
    # Splitting the daytime bit string on "1" yields the runs of consecutive hours without pings.
    daytime_bits = lpad(
        F.bin(shiftright("heard", DAYTIME_HOURS[0])), HOURS_PER_DAYTIME, "0"
    )
    return (
        weekday_spine.join(daily_bitmasks, list(DAY_KEY), "left")
        .fillna(0, ["heard", "online"])
        .select(
            *DAY_KEY,
            bit_count("online").alias("online_hours"),
            (bit_count("heard") - bit_count("online")).alias("offline_hours"),
            (HOURS_PER_DAYTIME - bit_count("heard")).alias("silent_hours"),
            length(array_max(split(daytime_bits, "1"))).alias("longest_silence"),
        )
    )


def school_weekly_uptime(pings: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Compute the fraction of observed school hours spent online, per live school and local week.

    Each hour counts once and is online if any device had a connected ping in it, so one laptop
    with broken Wi-Fi does not lower the school's uptime.
    """
    return (
        with_local_hour(pings.filter(all_not_null("is_connected")), school_lookup)
        .filter(is_weekday("local_date_hour") & _is_daytime())
        .groupBy("school_uid", to_date("local_date_hour").alias("local_date"))
        .agg(
            bit_count(build_hour_bitmask(lit(True))).alias("heard"),
            bit_count(build_hour_bitmask(col("is_connected"))).alias("online"),
        )
        .groupBy("school_uid", week_start("local_date").alias("week_start"))
        .agg(
            count("*").alias("observed_days"),
            count_if(col("online") == 0).alias("offline_days"),
            F.sum("heard").alias("observed_hours"),
            F.sum("online").alias("online_hours"),
            (F.sum("online") / F.sum("heard")).alias("uptime"),
        )
    )


def build_hour_bitmask(condition: Column) -> Column:
    """Aggregate a local day to a bitmask with bit h set if a ping in hour h meets ``condition``.

    This allows counting distinct hours in a single aggregation, without deduplicating pings.
    """
    hour_bit = call_function("shiftleft", lit(1), F.hour("local_date_hour"))
    return bit_or(when(condition, hour_bit).otherwise(0))


def _is_daytime() -> Column:
    return F.hour("local_date_hour").between(*DAYTIME_HOURS)


def _join_by_device_and_day(uptime: DataFrame, speed: DataFrame) -> DataFrame:
    """Full outer join uptime and speed, preferring the school and country from ``uptime``.

    An installation cloned to many schools creates a skewed key on both sides. Spark can split
    skewed keys across tasks in inner and anti joins, but not in a full outer join.
    """
    join_key = ("browser_id", "local_date")
    tests = speed.withColumnsRenamed(
        {"school_uid": "test_school_uid", "country": "test_country"}
    )

    def anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return join_lookup(
            left, right.select(*join_key).distinct(), join_key, "left_anti"
        )

    return (
        join_lookup(uptime, tests, join_key, "inner")
        .unionByName(anti_join(uptime, tests), allowMissingColumns=True)
        .unionByName(anti_join(tests, uptime), allowMissingColumns=True)
        .withColumn("school_uid", coalesce("school_uid", "test_school_uid"))
        .withColumn("country", coalesce("country", "test_country"))
    )
