"""Append weekly (Monday) snapshots to the consistency history table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from schoolsignal.functions.dates import require_monday
from schoolsignal.operators.consistency import (
    build_next_snapshot,
    compute_window_metrics,
)
from schoolsignal.settings import DAILY_TARGET, Settings
from schoolsignal.sources.scratch import materialize, scratch_scope
from schoolsignal.sources.tables import Table, get_partition_values


def append_snapshot(
    history: Table,
    app_measurements: DataFrame,
    monday: date,
    daily_target: int = DAILY_TARGET,
) -> bool:
    """Score ``monday`` against the history, append the snapshot and return whether it was added.

    Existing snapshots are never modified, so reruns are idempotent, and an interrupted run commits
    nothing. Backfilling a gap raises ``ValueError``, since it would invalidate later trends.
    """
    require_monday(monday)
    partitions = history.partitions()
    if monday.isoformat() in partitions:
        return False
    if partitions and monday.isoformat() < max(partitions):
        raise ValueError(
            f"The history already reaches {max(partitions)}, so {monday} cannot be added"
        )
    _append_next_snapshot(
        history, compute_window_metrics(app_measurements, monday, monday, daily_target)
    )
    return True


def append_due_snapshots(
    history: Table, app_measurements: DataFrame, settings: Settings
) -> None:
    """Append a snapshot for each Monday after the latest stored one, through the run date.

    Tests are scanned once for all pending snapshots, and Mondays with no tests in their window
    are skipped.
    """
    start_date = date.fromisoformat(max(history.partitions())) + timedelta(weeks=1)
    if start_date > settings.run_date:
        return
    metrics = compute_window_metrics(
        app_measurements, start_date, settings.run_date, settings.daily_target
    )
    with scratch_scope(history.spark):
        metrics = materialize(metrics)
        for monday in sorted(get_partition_values(metrics, "snapshot_date")):
            _append_next_snapshot(
                history, metrics.filter(col("snapshot_date") == monday)
            )


def _append_next_snapshot(history: Table, snapshot_metrics: DataFrame) -> None:
    with scratch_scope(history.spark):
        history.append(build_next_snapshot(snapshot_metrics, history.read()))
