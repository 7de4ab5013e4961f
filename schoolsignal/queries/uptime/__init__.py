"""Uptime and outage metrics derived from device connectivity checks (pings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import outages, uptime
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def ping_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write uptime and availability per school, device and local hour within the lookback window."""
    return build_table(spark, "ping_hourly", data_dir, output_dir, settings)


def ping_speed_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each device's daily uptime joined with its daily speed test metrics."""
    return build_table(spark, "ping_speed_daily", data_dir, output_dir, settings)


def ping_daily_uptime(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return uptime per school, device and local day, during and outside school hours."""
    return Datasets(spark, data_dir, settings)["ping_daily_uptime"]


def device_daily_speed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate app tests by school, device, app version and local day."""
    return Datasets(spark, data_dir, settings)["device_daily_speed"]


def ping_silent_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each device's online, offline and silent (no pings) school hours on each weekday."""
    datasets = Datasets(spark, data_dir)
    return uptime.silent_hours(
        datasets["pings"],
        datasets["school_lookup"],
        settings.run_date,
        settings.lookback_days,
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's outages with their duration and recovery time."""
    return outages.outage_episodes(Datasets(spark, data_dir)["pings"])


def area_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag concurrent outages across multiple schools, per province and hour."""
    datasets = Datasets(spark, data_dir)
    return outages.area_outage_hours(datasets["pings"], datasets["live_schools"])


def ping_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ping failure causes per country and week, classified by error message."""
    datasets = Datasets(spark, data_dir)
    return outages.failure_causes(datasets["pings"], datasets["live_schools"])


def ping_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each app test with the connection state from its device's latest preceding ping."""
    datasets = Datasets(spark, data_dir)
    return outages.ping_context(datasets["app_tests"], datasets["pings"])


def school_weekly_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's weekly uptime during school hours, aggregated across its devices."""
    datasets = Datasets(spark, data_dir)
    return uptime.school_weekly_uptime(datasets["pings"], datasets["school_lookup"])
