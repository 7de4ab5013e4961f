"""Country summaries: mapping, connectivity, adoption and monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import adoption, countries
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def funnel_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the adoption funnel per country, along with the ``provider_coverage`` table."""
    return build_table(spark, "funnel_summary", data_dir, output_dir, settings)


def realtime_connectivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write counts of added, connected and newly monitored schools per country and day."""
    return build_table(spark, "realtime_connectivity", data_dir, output_dir, settings)


def connectivity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of schools with connected, unconnected and unknown status per country."""
    return Datasets(spark, data_dir)["connectivity_shares"]


def connectivity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools whose map status changed to online or offline, per country and week."""
    datasets = Datasets(spark, data_dir)
    return countries.connectivity_changes(
        datasets["schools"], datasets["school_status"], datasets["countries"]
    )


def provider_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider feed's school coverage and start date."""
    return Datasets(spark, data_dir)["provider_coverage"]


def unconnected_school_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mapped schools with unconnected or unknown status per country."""
    datasets = Datasets(spark, data_dir)
    return countries.unconnected_school_counts(
        datasets["schools"], datasets["countries"]
    )


def monitoring_growth_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a gap-filled daily time series of mapped, connected and monitored schools per country."""
    daily_additions = Datasets(spark, data_dir, settings)["realtime_connectivity"]
    return countries.growth_timeline(daily_additions, settings.run_date)


def connectivity_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up connectivity and app adoption at every geographic level, from district to global."""
    datasets = Datasets(spark, data_dir)
    schools = adoption.school_adoption(
        datasets["school_master"],
        datasets["located_tests"],
        datasets["registrations"],
        settings.run_date,
    )
    return countries.connectivity_rollup(schools)
