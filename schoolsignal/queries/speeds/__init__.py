"""Speed metrics by school, provider and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import speeds, uptime
from schoolsignal.plans.datasets import Datasets


def school_weekly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's weekly median speeds during school hours, rated against its benchmark."""
    datasets = Datasets(spark, data_dir)
    return speeds.school_weekly_speed(datasets["tests"], datasets["school_master"])


def school_service_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the connection met both speed and uptime targets, per school and week."""
    datasets = Datasets(spark, data_dir)
    return speeds.service_levels(
        speeds.school_weekly_speed(datasets["tests"], datasets["school_master"]),
        uptime.school_weekly_uptime(datasets["pings"], datasets["school_lookup"]),
        datasets["school_tags"],
    )


def isp_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's ISPs by the speeds measured at their schools."""
    return speeds.isp_scorecard(Datasets(spark, data_dir)["tests"])


def isp_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weeks in which a school changed its main provider."""
    return speeds.isp_switches(Datasets(spark, data_dir)["tests"])


def speed_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's daily speed, flagged when it falls below half of its recent baseline."""
    return speeds.speed_drop_alerts(Datasets(spark, data_dir)["tests"])


def wifi_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate speed by Wi-Fi band and signal quality to distinguish Wi-Fi from internet link issues."""
    return speeds.wifi_speed_profile(Datasets(spark, data_dir)["app_measurements"])
