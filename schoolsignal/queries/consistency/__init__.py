"""Queries for the weekly testing-consistency score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.operators import consistency
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import build_table, get_output_table
from schoolsignal.settings import DEFAULT_SETTINGS, Settings


def consistency_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backfill weekly scores, ranks and trends into a new table partitioned by snapshot date.

    Published scores must not change, so an existing history raises ``FileExistsError``. Use
    ``plans.snapshots.append_snapshot`` to add snapshots for later Mondays.
    """
    if (
        output_dir
        and get_output_table(spark, output_dir, "consistency_history").exists()
    ):
        raise FileExistsError(f"{output_dir} already holds a consistency history")
    return build_table(spark, "consistency_history", data_dir, output_dir, settings)


def consistency_window_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each school's testing activity over the 31-day window ending on each Monday."""
    metrics = _load_window_metrics(spark, data_dir, settings)
    return metrics.select(*consistency.SCHOOL_SNAPSHOT_KEY, *consistency.METRIC_COLUMNS)


def consistency_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each school's weekly score, score class and rank within its country."""
    scores = consistency.with_scores(_load_window_metrics(spark, data_dir, settings))
    return scores.select(*consistency.SCHOOL_SNAPSHOT_KEY, *consistency.SCORE_COLUMNS)


def consistency_target_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare schools' score classes under the legacy (2 tests) and configured daily targets."""
    tests = Datasets(spark, data_dir)["located_app_tests"]
    return consistency.compare_daily_targets(
        tests, settings.first_snapshot, settings.run_date, settings.daily_target
    )


def _load_window_metrics(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    tests = Datasets(spark, data_dir)["located_app_tests"]
    return consistency.compute_window_metrics(
        tests, settings.first_snapshot, settings.run_date, settings.daily_target
    )
