"""Speed test normalisation, consolidation and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import payload_fields, validity
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table, rebuild_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def app_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write app tests with school, local time and payload fields, partitioned by test date."""
    return build_table(spark, "app_measurements", data_dir, output_dir, settings)


def mlab_measurements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write server-side tests, joined to schools on government id and country, partitioned by test date."""
    return build_table(spark, "mlab_measurements", data_dir, output_dir, settings)


def measurement_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the fact table of all tests, with areas and provider names, partitioned by test date."""
    return build_table(spark, "measurement_data", data_dir, output_dir, settings)


def valid_test_checker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each test's validation results and reasons, from the two stored normalised test tables."""
    return rebuild_table(
        Datasets(spark, data_dir, settings), "valid_test_checker", output_dir
    )


def network_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the server, provider and Wi-Fi fields from each raw test."""
    return payload_fields.extract_network_fields(
        Datasets(spark, data_dir)["measurements"]
    )


def transfer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract durations, byte counts, loss counters and final snapshots from each raw test."""
    return payload_fields.extract_transfer_fields(
        Datasets(spark, data_dir)["measurements"]
    )


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test validation failure rates and reasons by country and app version."""
    return validity.failure_rates(Datasets(spark, data_dir)["tests"])
