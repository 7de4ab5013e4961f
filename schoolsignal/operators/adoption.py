"""App adoption metrics: registrations and ongoing usage by school and device."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_date,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import top_value_lists, top_values
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.dates import parse_date_prefix, midnight, whole_days_between
from schoolsignal.functions.labels import install_status, yes_if_not_null
from schoolsignal.operators.app_versions import (
    highest_version,
    latest_version,
    registered_versions,
)
from schoolsignal.operators.schools import TAG_LIST_COLUMNS
from schoolsignal.operators.speed_tests import is_app_test, is_in_school_hours
from schoolsignal.sources.schemas import DEVICE_KEY
from schoolsignal.sources.scratch import materialize

TOP_K = 5
# Test attributes whose most frequent values are reported, mapped to their source columns.
NETWORK_COLUMNS = {"server": "server_location", "isp": "isp_name", "asn": "isp_asn"}
SOURCE_AND_NETWORK_COLUMNS = {"source": "rt_source", **NETWORK_COLUMNS}
# Identifies one installation on one machine. A cloned installation has multiple keys.
MACHINE_KEY = (*DEVICE_KEY, "device_id")


def usage(tests: DataFrame) -> DataFrame:
    """Select and materialize the columns of ``tests`` needed by this module's summaries.

    Each summary runs several aggregations over the tests, and would otherwise recompute the school
    lookup for each one.
    """
    id_cols = ("measurement_id", "rt_source", *MACHINE_KEY, "app_version")
    time_cols = (
        "created_timestamp",
        "local_created_timestamp",
        "local_hour",
        "is_weekday",
    )
    return materialize(tests.select(*id_cols, *time_cols, *NETWORK_COLUMNS.values()))


def registration_stats(registrations: DataFrame) -> DataFrame:
    """Count each school's distinct MAC addresses, attempts and devices, and its logged-in rows."""
    return registrations.groupBy("school_uid").agg(
        count_distinct("mac_address").alias("num_mac_addresses"),
        count_distinct("created").alias("num_registration_attempts"),
        count_distinct("user_id").alias("num_devices_registered"),
        F.min("created_at").alias("first_registration_attempt"),
        F.max("created_at").alias("latest_registration_attempt"),
        count_if(coalesce("is_active", lit(True))).alias("devices_still_logged_in"),
    )


def latest_login_state(registrations: DataFrame) -> DataFrame:
    """Return each school's latest registration per login state, flagging its most recent."""
    state_latest = F.max("created_at")
    school_latest = F.max(state_latest).over(Window.partitionBy("school_uid"))
    return registrations.groupBy("school_uid", "is_active").agg(
        state_latest.alias("latest_registration_attempt"),
        is_true(state_latest == school_latest).alias("is_newest"),
    )


def school_top_networks(tests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return each school's most frequent sources, servers, ISPs and ASNs during school hours."""
    ranked = top_values(
        tests.filter(is_in_school_hours()),
        ["school_uid"],
        SOURCE_AND_NETWORK_COLUMNS,
        k,
    )
    return ranked.select(
        "school_uid",
        "attribute",
        "value_rank",
        "attribute_value",
        col("occurrences").alias("tests"),
    )


def school_adoption(
    master: DataFrame, tests: DataFrame, registrations: DataFrame, run_date: date
) -> DataFrame:
    """Enrich the school master with registration stats, school-hour activity and install status."""
    activity = (
        tests.filter(is_in_school_hours())
        .groupBy("school_uid")
        .agg(
            F.min("local_created_timestamp").alias("first_measurement_date"),
            F.max("created_timestamp").alias("last_measurement_date"),
            count_distinct("device_id").alias("num_devices_measured"),
        )
    )
    schools = (
        master.join(activity, "school_uid", "left")
        .join(registration_stats(registrations), "school_uid", "left")
        .withColumn("registered", yes_if_not_null("first_registration_attempt"))
        .withColumn("sending_data", yes_if_not_null("first_measurement_date"))
    )
    return with_install_status(schools, "last_measurement_date", run_date)


def registered_schools(
    master: DataFrame,
    tests: DataFrame,
    registrations: DataFrame,
    school_tags: DataFrame,
    run_date: date,
) -> DataFrame:
    """Enrich ``school_adoption`` with each school's top networks, highest app version and tags."""
    networks = _collect_top_values(
        tests.filter(is_in_school_hours()), ["school_uid"], SOURCE_AND_NETWORK_COLUMNS
    )
    return (
        school_adoption(master, tests, registrations, run_date)
        .join(networks, "school_uid", "left")
        .join(_get_highest_app_version(tests), "school_uid", "left")
        .join(school_tags, "school_uid", "left")
        .select(
            "school_uid",
            "country",
            "iso3_code",
            "school_name",
            "school_id_govt",
            "admin1",
            "admin2",
            "connectivity",
            "registered",
            "sending_data",
            "first_measurement_date",
            "last_measurement_date",
            "days_since_last",
            "install_status",
            "num_devices_registered",
            "devices_still_logged_in",
            "num_devices_measured",
            "max_app_version",
            "top_sources",
            "top_servers",
            "top_isps",
            "top_asns",
            *TAG_LIST_COLUMNS,
        )
    )


def device_activity(tests: DataFrame, run_date: date) -> DataFrame:
    """Return test history, last test, networks and status per school, installation and machine."""
    local_ts_col = "local_created_timestamp"
    test_struct = struct(
        "created_timestamp", "measurement_id", local_ts_col, "app_version", "rt_source"
    )
    # Re-sent tests share a timestamp. Deduplicate on it so counting tests needs no distinct count.
    deduplicated = tests.groupBy(*MACHINE_KEY, local_ts_col).agg(
        F.max(test_struct).alias("test")
    )
    last_test = F.max("test")
    history = deduplicated.groupBy(*MACHINE_KEY).agg(
        count(local_ts_col).alias("num_measurements"),
        count_distinct(to_date(local_ts_col)).alias("num_days_measured"),
        F.min(local_ts_col).alias("first_measurement_date"),
        last_test[local_ts_col].alias("last_measurement_date"),
        last_test["app_version"].alias("last_app_version"),
        last_test["rt_source"].alias("last_source"),
    )
    with_status = with_install_status(history, "last_measurement_date", run_date)
    return join_lookup(
        with_status,
        _collect_top_values(tests, MACHINE_KEY, NETWORK_COLUMNS),
        MACHINE_KEY,
        null_safe=True,
    )


def versions_in_use(registrations: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute ``registered_versions`` from the materialized ``usage`` instead of the raw tests."""
    return registered_versions(registrations, usage.filter(is_app_test()))


def registered_devices(
    registrations: DataFrame,
    device_activity: DataFrame,
    registered_versions: DataFrame,
    live_schools: DataFrame,
    master: DataFrame,
    school_tags: DataFrame,
    keep_silent: bool = False,
) -> DataFrame:
    """Enrich each distinct registration with device activity, current version and school tags.

    Devices that never sent a test are excluded unless ``keep_silent`` is set.
    """
    detail_cols = (
        "installed_path",
        "is_active",
        "windows_username",
        "wifi_connections",
    )
    distinct_registrations = registrations.select(
        "school_uid",
        col("user_id").alias("browser_id"),
        "device_hardware_id",
        col("created").alias("initial_registration_date"),
        col("app_version").alias("initial_app_version"),
        *detail_cols,
    ).distinct()
    devices = (
        join_lookup(
            distinct_registrations,
            device_activity,
            DEVICE_KEY,
            "left" if keep_silent else "inner",
        )
        .withColumn("device_id", coalesce("device_hardware_id", "device_id"))
        .drop("device_hardware_id")
        .distinct()
    )
    versions = registered_versions.select(*DEVICE_KEY, "current_app_version").distinct()
    schools = _resolve_school_countries(live_schools, master).join(
        school_tags, "school_uid", "full"
    )
    return join_lookup(
        join_lookup(devices, versions, DEVICE_KEY), schools, "school_uid"
    ).select(
        *MACHINE_KEY,
        "country",
        "iso3_code",
        "initial_registration_date",
        "initial_app_version",
        *detail_cols,
        "current_app_version",
        *(name for name in device_activity.columns if name not in MACHINE_KEY),
        yes_if_not_null("initial_registration_date").alias("registered"),
        yes_if_not_null("initial_app_version").alias("installed"),
        yes_if_not_null("first_measurement_date").alias("sending_data"),
        "canton",
        coalesce("credit_status", lit("not included")).alias("credit_status"),
        "province",
    )


def app_school_summary(
    registrations: DataFrame, master: DataFrame, tests: DataFrame
) -> DataFrame:
    """Aggregate each registered school's tests across all hours and add its top two networks."""
    registered = (
        registrations.filter(all_not_null("school_uid"))
        .groupBy("school_uid")
        .agg(
            F.min(parse_date_prefix("created")).alias("initial_registration_date"),
            count_distinct("created").alias("num_registration_attempts"),
        )
    )
    tests = tests.filter(all_not_null("school_uid"))
    activity = tests.groupBy("school_uid").agg(
        count("*").alias("num_measurements"),
        count_distinct(to_date("local_created_timestamp")).alias("num_days_measured"),
        F.min("created_timestamp").alias("first_measurement_date"),
        F.max("created_timestamp").alias("last_measurement_date"),
        latest_version().alias("last_version"),
    )
    versions = _get_highest_app_version(tests).withColumnRenamed(
        "max_app_version", "highest_version"
    )
    return (
        master.select("school_uid", "country")
        .join(registered, "school_uid", "right")
        .join(activity, "school_uid", "left")
        .join(versions, "school_uid", "left")
        .join(_get_top_two_networks(tests), "school_uid", "left")
    )


def with_install_status(df: DataFrame, last_test_col: str, run_date: date) -> DataFrame:
    """Add ``days_since_last`` and ``install_status`` from the timestamp in ``last_test_col``."""
    days = whole_days_between(last_test_col, midnight(run_date))
    return df.withColumns(
        {"days_since_last": days, "install_status": install_status(days)}
    )


def _collect_top_values(
    tests: DataFrame, keys: Sequence[str], attributes: Mapping[str, str]
) -> DataFrame:
    """Collect each attribute's most frequent values per key into a column such as ``top_isps``."""
    column_mapping = {f"top_{name}s": column for name, column in attributes.items()}
    return top_value_lists(tests, keys, column_mapping, TOP_K)


def _get_top_two_networks(tests: DataFrame) -> DataFrame:
    """Return each school's ``primary_`` and ``secondary_`` values for ``NETWORK_COLUMNS``."""
    ranks = {"primary": 1, "secondary": 2}
    agg_exprs = []
    for name in NETWORK_COLUMNS:
        for prefix, rank in ranks.items():
            is_match = (col("attribute") == name) & (col("value_rank") == rank)
            value = F.max(when(is_match, col("attribute_value")))
            agg_exprs.append(value.alias(f"{prefix}_{name}"))
    ranked = top_values(tests, ["school_uid"], NETWORK_COLUMNS, len(ranks))
    return ranked.groupBy("school_uid").agg(*agg_exprs)


def _get_highest_app_version(tests: DataFrame) -> DataFrame:
    return highest_version(tests.filter(is_app_test())).select(
        "school_uid", "max_app_version"
    )


def _resolve_school_countries(live_schools: DataFrame, master: DataFrame) -> DataFrame:
    """Return each school's country and ISO3 code from the registry, falling back to the master."""
    fields = ("country", "iso3_code")
    fallback = master.select("school_uid", struct(*fields).alias("master"))
    return live_schools.join(fallback, "school_uid", "full").select(
        "school_uid", *(coalesce(name, f"master.{name}").alias(name) for name in fields)
    )
