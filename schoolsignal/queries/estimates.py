"""Approximate aggregations with bounded error, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import estimates
from schoolsignal.plans.datasets import Datasets
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def approx_top_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each school's five most frequent servers, ISPs and ASNs."""
    return estimates.estimate_top_networks(Datasets(spark, data_dir)["tests"])


def approx_distinct_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ping and device counts per country and day."""
    datasets = Datasets(spark, data_dir)
    return estimates.estimate_distinct_pings(
        datasets["pings"], datasets["live_schools"]
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of valid download speeds per country and month."""
    return estimates.estimate_speed_percentiles(Datasets(spark, data_dir)["tests"])


def approx_rolling_active_devices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate rolling 7-day and 31-day active device counts per country and day."""
    datasets = Datasets(spark, data_dir)
    activity_dfs = datasets["pings"], datasets["app_tests"]
    return estimates.estimate_rolling_active_devices(
        *activity_dfs,
        datasets["live_schools"],
        settings.first_snapshot,
        settings.run_date,
    )
