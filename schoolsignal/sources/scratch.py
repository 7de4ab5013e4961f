"""Intermediate results written to shared storage, so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from schoolsignal.sources.files import resolve_hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's folder under the checkpoint directory."""
    app_folder = f"schoolsignal-{spark.sparkContext.applicationId}"
    return f"{_get_scratch_root(spark)}/{app_folder}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, lets several consumers share one computation, and gives Spark
    accurate size statistics for planning downstream joins.
    """
    return _write(df, _scope_paths.get([]))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then delete the intermediate results it wrote."""
    outer_scope_paths = _scope_paths.get([])
    with scratch_scope(spark):
        return _write(build_df(), outer_scope_paths)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders that ``materialize`` created inside the block.

    Intended for jobs that persist their output and then no longer need the intermediate results.
    """
    scratch_paths: list[str] = []
    token = _scope_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scope_paths.reset(token)
        for scratch_path in scratch_paths:
            file_system, path = resolve_hadoop_path(spark, scratch_path)
            file_system.delete(path, True)


def _write(df: DataFrame, tracked_paths: list[str]) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    tracked_paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory[str]:
    """Return a process-wide temporary directory that is deleted on exit."""
    return tempfile.TemporaryDirectory(
        prefix="schoolsignal-", ignore_cleanup_errors=True
    )
