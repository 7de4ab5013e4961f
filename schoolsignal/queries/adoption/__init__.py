"""App adoption queries: registrations, activity, versions and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import adoption, app_versions, identity, retention
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def app_version_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each registered device's initial, first measured and current app version."""
    return build_table(spark, "app_version_funnel", data_dir, output_dir, settings)


def registered_schools(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write registrations, activity, networks and install status for each school in the master."""
    return build_table(spark, "registered_schools", data_dir, output_dir, settings)


def registered_devices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write activity and install status for each registered device that has sent data."""
    return build_table(spark, "registered_devices", data_dir, output_dir, settings)


def school_registration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registration attempts, devices and logins per school."""
    return adoption.registration_stats(Datasets(spark, data_dir)["registrations"])


def latest_login_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login state of each school's latest registration."""
    return adoption.latest_login_state(Datasets(spark, data_dir)["registrations"])


def school_top_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's five most frequent sources, servers, ISPs and ASNs."""
    return adoption.school_top_networks(Datasets(spark, data_dir)["tests"])


def school_highest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest app version each school has used."""
    return app_versions.highest_version(Datasets(spark, data_dir)["located_tests"])


def device_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each device's test history, latest test, most frequent networks and install status."""
    return Datasets(spark, data_dir, settings)["device_activity"]


def app_school_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered school's app usage and its primary and secondary networks."""
    datasets = Datasets(spark, data_dir)
    return adoption.app_school_summary(
        datasets["registrations"], datasets["master"], datasets["usage"]
    )


def install_status_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count weekly school transitions between the live, at-risk and drop-off statuses."""
    tests = Datasets(spark, data_dir)["located_tests"]
    return retention.install_status_transitions(
        tests, settings.first_snapshot, settings.run_date
    )


def adoption_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the schools in each monthly registration cohort that continue to send tests."""
    datasets = Datasets(spark, data_dir)
    return retention.cohort_retention(
        datasets["school_master"],
        datasets["registrations"],
        datasets["app_tests"],
        settings.run_date,
    )


def device_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's app version history as date ranges, flagging upgrades and rollbacks."""
    return app_versions.version_history(Datasets(spark, data_dir)["app_tests"])


def version_share_weekly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each app version's weekly share of active devices by country."""
    tests = Datasets(spark, data_dir)["located_app_tests"]
    return app_versions.version_share_weekly(
        tests, settings.first_snapshot, settings.run_date
    )


def device_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster installations into physical devices by shared hardware ids and network addresses."""
    return identity.cluster_devices(Datasets(spark, data_dir)["registrations"])


def installation_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count installations per monthly cohort that never tested, tested at once or were retained."""
    datasets = Datasets(spark, data_dir)
    return retention.installation_funnel(
        datasets["school_master"],
        datasets["registrations"],
        datasets["app_tests"],
        settings.run_date,
    )
