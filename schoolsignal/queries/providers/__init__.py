"""Provider feed and router queries, including the national reports for Brazil and Mongolia."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import benchmarks, routers
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table, rebuild_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def bra_registered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each Brazilian school's monitoring status and start date in the national feed."""
    return build_table(spark, "bra_registered", data_dir, output_dir, settings)


def bra_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each Brazilian school's daily speed compared with its benchmark."""
    return build_table(spark, "bra_daily", data_dir, output_dir, settings)


def bra_benchmark_wow(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write school counts and week-over-week changes per class, from the stored ``bra_daily`` table."""
    return rebuild_table(
        Datasets(spark, data_dir, settings), "bra_benchmark_wow", output_dir
    )


def mng_registered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the monitoring sources of Mongolian schools: app, router or both."""
    return build_table(spark, "mng_registered", data_dir, output_dir, settings)


def mng_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write speed tests joined with router metrics per Mongolian school and day."""
    return build_table(spark, "mng_measurements", data_dir, output_dir, settings)


def bra_programme_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Brazil's school master merged with the connectivity fund's list, with size bands."""
    return Datasets(spark, data_dir)["bra_programme_schools"]


def bra_below_benchmark_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive weeks in which a Brazilian school was below its benchmark."""
    return benchmarks.below_benchmark_streaks(Datasets(spark, data_dir)["bra_daily"])


def bra_funding_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly speeds of Brazilian schools with and without a funded installation."""
    return benchmarks.funding_comparison(Datasets(spark, data_dir)["bra_daily"])


def provider_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provider summaries to one row per school, day and provider."""
    return routers.provider_feed_daily(Datasets(spark, data_dir)["qos"])


def provider_feed_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find date ranges missing from each provider's feed, so a backfill can be requested."""
    return routers.feed_gaps(Datasets(spark, data_dir)["qos"], settings.run_date)


def router_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw router samples into daily speed and traffic statistics per school."""
    return routers.router_daily_stats(Datasets(spark, data_dir)["qos_raw"])


def router_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate router traffic and speed by school and local hour to identify congestion."""
    datasets = Datasets(spark, data_dir)
    return routers.busy_hours(datasets["qos_raw"], datasets["school_lookup"])


def app_router_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each school's app tests and router samples."""
    datasets = Datasets(spark, data_dir)
    return routers.app_router_agreement(datasets["measurements"], datasets["qos_raw"])
