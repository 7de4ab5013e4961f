"""Build and write the reporting tables."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from schoolsignal.parallel import run_all_settled, parallel_map
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.definitions import (
    DEFINITIONS,
    REPORTING_TABLES,
    build_stages,
    get_dependencies,
    raw_inputs,
    get_upstream_tables,
)
from schoolsignal.plans.snapshots import append_due_snapshots
from schoolsignal.settings import DEFAULT_SETTINGS, Settings
from schoolsignal.sources.files import Folder
from schoolsignal.sources.scratch import materialize, new_scratch_path, scratch_scope
from schoolsignal.sources.tables import CommitMetadata, Table

log = logging.getLogger(__name__)

# The only table that holds published scores, which a rerun must not change.
HISTORY_TABLE = "consistency_history"


def get_output_table(spark: SparkSession, output_dir: str, name: str) -> Table:
    """Return the ``Table`` for ``name`` under ``output_dir``."""
    return Table(spark, f"{output_dir}/{name}", DEFINITIONS[name].partition_by)


def build_table(
    spark: SparkSession,
    name: str,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one reporting table, overwriting any existing version, and return the stored rows.

    Upstream tables are computed on the fly from raw input, only to the extent this table needs
    them. ``output_dir`` defaults to a new scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "tables")
    datasets = Datasets(spark, input_dir, settings)
    datasets.inputs.check(raw_inputs(name))
    _write_table(datasets, output_dir, name)
    return get_output_table(spark, output_dir, name).read()


def rebuild_table(
    datasets: Datasets, name: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild one reporting table from its stored upstream tables and return the stored rows.

    Existing upstream tables are reused even if stale; only missing ones are built and written
    first. ``output_dir`` defaults to a new scratch directory.
    """
    output_dir = output_dir or new_scratch_path(datasets.spark, "tables")
    stages, to_build = build_stages([name]), {name}
    outputs = {
        table: get_output_table(datasets.spark, output_dir, table)
        for stage in stages
        for table in stage
    }
    for table in reversed(outputs):
        if table in to_build:
            to_build |= {
                upstream
                for upstream in get_upstream_tables(table)
                if not outputs[upstream].exists()
            }
    with scratch_scope(datasets.spark):
        datasets = _prepare_datasets(datasets, to_build)
        for stage in stages:
            ready = to_build.intersection(stage)
            for upstream in get_upstream_tables(*ready):
                datasets.use(upstream, outputs[upstream].read())
            parallel_map(
                datasets.spark,
                lambda table: _write_table(datasets, output_dir, table),
                ready,
            )
    return outputs[name].read()


def refresh_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    tables: Iterable[str] = tuple(REPORTING_TABLES),
    keep_existing: bool = False,
    replace_history: bool = False,
) -> DataFrame:
    """Write ``tables`` and their upstream tables in order, each reading its stored dependencies.

    Input schemas are validated before anything is written. Independent tables are written
    concurrently. If a table fails, its downstream tables are skipped and the error is raised once
    the others have finished. Retrying with the same arguments resumes the run, skipping completed
    tables, whereas a call after a successful run starts a new one.

    Args:
        spark: The Spark session.
        input_dir: Directory containing the raw tables.
        output_dir: Directory for the reporting tables. Defaults to a new scratch directory.
        settings: The run date and other parameters.
        tables: The tables to refresh. Defaults to all reporting tables.
        keep_existing: Skip tables that already exist instead of overwriting them.
        replace_history: Recompute all weekly snapshots. Otherwise an existing consistency history
            is preserved and newer snapshots are appended.

    Returns:
        One row per table with ``table_name``, ``row_count`` as read back from storage, and
        ``build_order``, the order in which completed tables were made available downstream.
    """
    datasets = Datasets(spark, input_dir, settings)
    output_dir = output_dir or new_scratch_path(spark, "tables")
    stages = build_stages(tables)
    with scratch_scope(spark):
        datasets = _prepare_datasets(
            datasets, [name for stage in stages for name in stage]
        )
        completed = _run_stages(
            datasets, output_dir, stages, keep_existing, replace_history
        )
    summaries = (
        datasets[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(order).alias("build_order"),
        )
        for order, name in enumerate(completed, start=1)
    )
    return reduce(DataFrame.unionByName, summaries)


def _run_stages(
    datasets: Datasets,
    output_dir: str,
    stages: list[list[str]],
    keep_existing: bool,
    replace_history: bool,
) -> list[str]:
    """Run the stages sequentially and return the completed table names in build order."""
    completed_runs = Folder(datasets.spark, f"{output_dir}/_runs")
    run_id = _compute_run_id(
        completed_runs,
        (datasets.inputs.folder, datasets.settings, stages, replace_history),
    )

    def build(name: str) -> DataFrame:
        table = get_output_table(datasets.spark, output_dir, name)
        if table.notes().get("run_id") == run_id or (keep_existing and table.exists()):
            log.info("Keeping %s", name)
        else:
            log.info("Building %s", name)
            _write_table(
                datasets, output_dir, name, {"run_id": run_id}, replace_history
            )
        return table.read()

    completed: list[str] = []
    errors: list[BaseException] = []
    for stage in stages:
        ready = [
            name for name in stage if get_upstream_tables(name).issubset(completed)
        ]
        for name in sorted(set(stage) - set(ready)):
            log.error("Skipping %s: a table it is built from has failed", name)
        for name, future in zip(
            ready, run_all_settled(datasets.spark, build, ready), strict=True
        ):
            if error := future.exception():
                log.error("Could not build %s: %s", name, error)
                errors.append(error)
            else:
                datasets.use(name, future.result())
                completed.append(name)
    if errors:
        raise errors[0]
    completed_runs.create_text(run_id, "\n".join(completed))
    return completed


def _compute_run_id(completed_runs: Folder, run_params: object) -> str:
    """Return a run id that is stable across retries of ``run_params`` until the run completes."""
    digest = hashlib.sha256(repr(run_params).encode()).hexdigest()[:16]
    previous_runs = completed_runs.names(f"{digest}-*")
    return f"{digest}-{len(previous_runs)}"


def _prepare_datasets(datasets: Datasets, tables: Iterable[str]) -> Datasets:
    """Validate the raw inputs of ``tables`` and return a copy of ``datasets`` to build them from.

    If the school lookup is needed, it is materialized once and shared between the tables.
    """
    dependencies = get_dependencies(*tables)
    prepared = datasets.copy()
    datasets.inputs.check(dependencies - DEFINITIONS.keys())
    if "school_lookup" in dependencies:
        prepared.use("school_lookup", materialize(datasets["school_lookup"]))
    return prepared


def _write_table(
    datasets: Datasets,
    output_dir: str,
    name: str,
    metadata: CommitMetadata | None = None,
    replace_history: bool = False,
) -> None:
    """Write a table after its companions, so that a completed table implies they are complete."""
    for table_name in (*REPORTING_TABLES[name].companions, name):
        table = get_output_table(datasets.spark, output_dir, table_name)
        with scratch_scope(datasets.spark):
            if (
                table_name == HISTORY_TABLE
                and table.partitions()
                and not replace_history
            ):
                append_due_snapshots(
                    table, datasets["located_app_tests"], datasets.settings
                )
            else:
                table.replace(datasets[table_name], metadata)
