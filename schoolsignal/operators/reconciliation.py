"""Reconcile app and router data for a country that monitors schools with both sources."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    when,
)

from schoolsignal.distributed.joins import join_lookup, full_join
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import midnight, whole_days_between
from schoolsignal.functions.labels import apply_overrides
from schoolsignal.operators.adoption import app_school_summary, usage
from schoolsignal.operators.routers import provider_feed_daily
from schoolsignal.operators.schools import with_master_attributes
from schoolsignal.sources.scratch import materialize

SCHOOL_DETAIL_COLUMNS = (
    "school_id_govt",
    "school_name",
    "admin1",
    "admin2",
    "connectivity",
)
APP_SUMMARY_COLUMNS = (
    "initial_registration_date",
    "num_registration_attempts",
    "first_measurement_date",
    "last_measurement_date",
    "last_version",
    "highest_version",
    "num_measurements",
    "num_days_measured",
    "primary_server",
    "primary_isp",
    "secondary_isp",
)
ROUTER_KEY = ("school_uid", "router_id", "router_school_id_govt")
ROUTER_SUMMARY_COLUMNS = (
    "router_first",
    "router_last",
    "router_measurements",
    "router_days",
)
ROUTER_DAILY_COLUMNS = (
    "num_measurements",
    "speed_download_mean",
    "speed_download_max",
    "speed_upload_mean",
    "speed_upload_max",
    "inbound_traffic_sum",
    "outbound_traffic_sum",
)
# Default last measurement date for a source with no measurements.
SENTINEL_DATE = date(1970, 1, 1)


def monitoring_sources(
    qos_raw: DataFrame,
    registrations: DataFrame,
    master: DataFrame,
    tests: DataFrame,
    run_date: date,
    first_test_corrections: Mapping[str, datetime] | None = None,
    country: str = "Mongolia",
    iso3_code: str = "MNG",
) -> DataFrame:
    """Report each school's monitoring source (app, router or both) and measurement recency.

    Schools with routers get one row per router. ``first_test_corrections`` overrides the timestamp
    of a school's first app test. Naive datetimes are treated as UTC.
    """
    app_summary = _summarise_app_schools(
        registrations,
        master.filter(col("country") == country),
        tests,
        first_test_corrections,
    )
    router_summary = _summarise_routers(qos_raw.filter(col("iso3_code") == iso3_code))
    last_seen_cols = ("app_last_measurement_date", "router_last")
    last_seen = greatest(
        *(coalesce(name, midnight(SENTINEL_DATE)) for name in last_seen_cols)
    )
    sources = full_join(router_summary, materialize(app_summary), "school_uid").select(
        *ROUTER_KEY,
        _source_label("app_initial_registration_date", "router_measurements").alias(
            "rtm_source"
        ),
        *(f"app_{name}" for name in APP_SUMMARY_COLUMNS),
        *ROUTER_SUMMARY_COLUMNS,
        whole_days_between(last_seen, midnight(run_date)).alias("days_since_last"),
    )
    return _with_school_details(sources, master, iso3_code)


def daily_comparison(
    qos: DataFrame,
    tests: DataFrame,
    school_master: DataFrame,
    country: str = "Mongolia",
    iso3_code: str = "MNG",
) -> DataFrame:
    """Join speed test and router metrics per school and day. Test metrics repeat per provider."""
    join_keys = ["school_uid", "report_date"]
    app_metrics = {
        "app_tests": count("*"),
        "app_devices": count_distinct("device_id"),
        "app_download": avg("download_speed"),
        "app_upload": avg("upload_speed"),
        "app_latency": avg("latency"),
        "detected_isp": F.max("isp_name"),
        "detected_server": F.max("server_location"),
        "app_version": F.max("app_version"),
    }
    app_daily = (
        tests.filter(col("country") == country)
        .groupBy("school_uid", col("test_date").alias("report_date"))
        .agg(*(metric.alias(name) for name, metric in app_metrics.items()))
    )
    router_aliases = {name: f"router_{name}" for name in ROUTER_DAILY_COLUMNS}
    router_daily = (
        provider_feed_daily(qos.filter(col("iso3_code") == iso3_code))
        .select(*join_keys, *ROUTER_DAILY_COLUMNS, lit(True).alias("has_router"))
        .withColumnsRenamed(router_aliases)
        .distinct()
    )
    comparison = app_daily.join(router_daily, join_keys, "full").select(
        *join_keys,
        _source_label("app_tests", "has_router").alias("data_source"),
        *app_metrics,
        *router_aliases.values(),
    )
    return _with_school_details(comparison, school_master, iso3_code)


def _summarise_app_schools(
    registrations: DataFrame,
    master: DataFrame,
    tests: DataFrame,
    first_test_corrections: Mapping[str, datetime] | None,
) -> DataFrame:
    """Compute ``APP_SUMMARY_COLUMNS`` for schools in ``master`` that have a registration date."""
    school_uids = master.select("school_uid")
    registrations = join_lookup(registrations, school_uids, "school_uid", "left_semi")
    tests = join_lookup(
        tests, school_uids, "school_uid", "left_semi", salt_by="measurement_id"
    )
    corrections = {
        school_uid: timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
        for school_uid, timestamp in (first_test_corrections or {}).items()
    }
    first_test_at = apply_overrides("first_measurement_date", "school_uid", corrections)
    return (
        app_school_summary(registrations, master, usage(tests))
        .filter(all_not_null("initial_registration_date"))
        .withColumn("first_measurement_date", first_test_at)
        .select(
            "school_uid",
            *(col(name).alias(f"app_{name}") for name in APP_SUMMARY_COLUMNS),
        )
    )


def _summarise_routers(qos_raw: DataFrame) -> DataFrame:
    """Compute ``ROUTER_SUMMARY_COLUMNS`` per router from samples with a non-null download speed."""
    return (
        qos_raw.filter(all_not_null("speed_download"))
        .withColumnsRenamed(
            {"device_id": "router_id", "school_id_govt": "router_school_id_govt"}
        )
        .groupBy(*ROUTER_KEY)
        .agg(
            F.min("sampled_at").alias("router_first"),
            F.max("sampled_at").alias("router_last"),
            count("*").alias("router_measurements"),
            count_distinct("report_date").alias("router_days"),
        )
    )


def _source_label(app_col: str, router_col: str) -> Column:
    """Label the source of an outer-joined row, using a non-nullable column from each side."""
    return (
        when(isnull(router_col), "app").when(isnull(app_col), "libre").otherwise("both")
    )


def _with_school_details(df: DataFrame, master: DataFrame, iso3_code: str) -> DataFrame:
    schools = master.filter(col("iso3_code") == iso3_code)
    return with_master_attributes(df, schools, *SCHOOL_DETAIL_COLUMNS)
