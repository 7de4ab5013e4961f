"""Load ``master_history`` from the transaction logs of the per-country Delta tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, timestamp_millis

from schoolsignal.sources.files import Folder, percent_decode
from schoolsignal.sources.tables import Table

DELTA_LOG_GLOB = "*/_delta_log"
# Commit file names are the version number, zero-padded to this many digits.
VERSION_DIGITS = 20
COUNTRY_AND_VERSION_PATTERN = r"/([^/]+)/_delta_log/([0-9]+)\.json$"


def load_commit_logs(spark: SparkSession, masters_dir: str, lake_dir: str) -> DataFrame:
    """Overwrite the lake's ``master_history`` table with the commits in the Delta logs."""
    history_table = Table(spark, f"{lake_dir}/master_history")
    history_table.replace(read_commit_logs(spark, masters_dir))
    return history_table.read()


def read_commit_logs(spark: SparkSession, masters_dir: str) -> DataFrame:
    """Return one row per commit retained in ``<masters_dir>/<iso3>/_delta_log``.

    A single scan covers all countries, so adding a country needs no code change. No Delta library
    is required.
    """
    has_logs = Folder(spark, str(masters_dir)).last_name(DELTA_LOG_GLOB) is not None
    actions = spark.read.schema("commitInfo struct<timestamp: bigint>").json(
        [f"{masters_dir}/{DELTA_LOG_GLOB}"] if has_logs else [],
        pathGlobFilter=f"{'[0-9]' * VERSION_DIGITS}.json",
    )
    path = col("_metadata.file_path")
    timestamp_ms = col("commitInfo.timestamp")
    return actions.filter(timestamp_ms.isNotNull()).select(
        percent_decode(regexp_extract(path, COUNTRY_AND_VERSION_PATTERN, 1)).alias(
            "country_code"
        ),
        regexp_extract(path, COUNTRY_AND_VERSION_PATTERN, 2)
        .cast("bigint")
        .alias("commit_version"),
        timestamp_millis(timestamp_ms).alias("committed_at"),
    )
