"""Data quality checks for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import quality
from schoolsignal.plans.datasets import Datasets
from schoolsignal.settings import DEFAULT_SETTINGS, Settings
from schoolsignal.sources.scratch import new_scratch_path
from schoolsignal.sources.tables import Table

AUDITED_TABLES = (
    "measurements",
    "pings",
    "registrations",
    "schools",
    "school_status",
    "school_master",
    "qos",
    "qos_raw",
    "countries",
)


def source_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw table schemas, then write the number of rows violating each key constraint."""
    datasets = Datasets(spark, data_dir)
    datasets.inputs.check(AUDITED_TABLES)
    output_dir = output_dir or new_scratch_path(spark, "tables")
    audit_table = Table(spark, f"{output_dir}/source_integrity_audit")
    audit_table.replace(
        quality.audit_integrity(**{name: datasets[name] for name in AUDITED_TABLES})
    )
    return audit_table.read()


def master_quality_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all school master records with flags for implausible values."""
    master = Datasets(spark, data_dir)["school_master"]
    return quality.master_quality_flags(master, settings.run_date.year)


def registry_master_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the registry and school master, reporting missing schools and mismatched fields."""
    datasets = Datasets(spark, data_dir)
    return quality.registry_master_diff(
        datasets["live_schools"], datasets["school_master"]
    )


def school_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test-to-school match rate per source, with reasons for unmatched tests."""
    datasets = Datasets(spark, data_dir)
    return quality.school_match_rate(
        datasets["measurements"], datasets["school_lookup"]
    )


def resent_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tests resent under a new id, which most reports double-count."""
    return quality.find_duplicate_tests(Datasets(spark, data_dir)["measurements"])


def ping_upload_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ping ingestion delay, which determines the lookback window a refresh needs."""
    return quality.upload_delay(Datasets(spark, data_dir)["pings"])
