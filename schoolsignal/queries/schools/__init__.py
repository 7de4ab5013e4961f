"""Queries on the school registry, school master and school tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import identity, master
from schoolsignal.parallel import parallel_map
from schoolsignal.plans import dashboards
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings
from schoolsignal.sources.scratch import new_scratch_path


def country_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the latest version and the first and last commit of each country's school master."""
    return build_table(spark, "country_versions", data_dir, output_dir, settings)


def school_master_enriched(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write all school master records, enriched with corrected geography and source versions."""
    return build_table(spark, "school_master_enriched", data_dir, output_dir, settings)


def school_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-deleted school with its country and time zone."""
    return Datasets(spark, data_dir)["school_lookup"]


def school_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed school's canton, credit status and province."""
    return Datasets(spark, data_dir)["school_tags"]


def duplicate_school_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster master records that share a government id or are within 100 metres of each other."""
    return identity.find_duplicate_schools(Datasets(spark, data_dir)["school_master"])


def master_realtime_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master school's measurement sources and whether its real-time flag reflects them."""
    datasets = Datasets(spark, data_dir)
    feeds = datasets["qos"], datasets["qos_raw"]
    return master.realtime_status(
        datasets["school_master"], datasets["located_tests"], *feeds
    )


def school_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools within 1, 2 and 3 km of each school and find its nearest connected neighbour."""
    return master.school_proximity(Datasets(spark, data_dir)["school_master"])


def dashboard_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the school reports, register them as denormalised views and return their filter values."""
    output_dir = output_dir or new_scratch_path(spark, "tables")
    tables = (dashboards.MASTER_TABLE, *dashboards.REPORTS)
    parallel_map(
        spark,
        lambda name: build_table(spark, name, data_dir, output_dir, settings),
        tables,
    )
    return master.filter_values(dashboards.register_dashboard_views(spark, output_dir))
