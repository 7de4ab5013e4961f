"""Ingest JSON Lines exports of raw speed tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, least, lit, to_date, when

from schoolsignal.functions.columns import any_of, is_true, all_not_null
from schoolsignal.functions.payloads import is_malformed
from schoolsignal.session import configure
from schoolsignal.sources.schemas import PAYLOAD_COLUMNS, SCHEMAS, TEST_SOURCES, to_ddl
from schoolsignal.sources.scratch import materialize, scratch_scope
from schoolsignal.sources.tables import Table, build_min_max_filter

MEASUREMENT_SCHEMA = SCHEMAS["measurements"]


def get_export_tables(spark: SparkSession, lake_dir: str) -> tuple[Table, Table]:
    """Return the measurements table, partitioned by test date, and its quarantine table."""
    return (
        Table(spark, f"{lake_dir}/measurements", "test_date"),
        Table(spark, f"{lake_dir}/measurements_quarantine"),
    )


def load_measurement_exports(
    spark: SparkSession, source_path: str, lake_dir: str
) -> None:
    """Append the tests at ``source_path`` (a file, directory or glob) to the lake's ``measurements``.

    Invalid rows are quarantined in full, with ``reject_reason`` and ``source_file``. The load is
    idempotent: both tables skip existing rows, so files can be reloaded under any name and an
    interrupted load can be completed by rerunning it.
    """
    reader = configure(spark).read.schema(
        to_ddl(MEASUREMENT_SCHEMA | {"raw_line": "string"})
    )
    raw_df = reader.json(
        str(source_path), columnNameOfCorruptRecord="raw_line"
    ).withColumns(
        {"reject_reason": _reject_reason(), "source_file": col("_metadata.file_path")}
    )
    measurements_table, quarantine_table = get_export_tables(spark, lake_dir)
    with scratch_scope(spark):
        df = materialize(raw_df)
        # Ids increase with arrival order, so filtering on their range skips nearly all existing files.
        id_filter = isnull("id") | build_min_max_filter(df, "id")
        is_rejected = all_not_null("reject_reason")
        valid_df = df.filter(~is_rejected).select(
            *MEASUREMENT_SCHEMA, to_date("created_at").alias("test_date")
        )
        measurements_table.append_new(valid_df, ["id"], id_filter)
        quarantine_table.append_new(
            df.filter(is_rejected), [*MEASUREMENT_SCHEMA, "raw_line"], id_filter
        )


def get_load_outcomes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return every stored test with its ``outcome`` ('loaded' or 'quarantined') and ``reject_reason``."""
    measurements_table, quarantine_table = get_export_tables(spark, lake_dir)
    accepted_df = measurements_table.read().withColumn("outcome", lit("loaded"))
    rejected_df = quarantine_table.read().withColumn("outcome", lit("quarantined"))
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def _reject_reason() -> Column:
    """Return the reject reason for the first failed validation rule, or null for a valid row."""
    return (
        when(all_not_null("raw_line"), "unreadable line")
        .when(isnull("id"), "missing id")
        .when(~is_true(col("test_source").isin(*TEST_SOURCES)), "unknown source")
        .when(isnull("created_at"), "missing time")
        .when(least("download", "upload") < 0, "negative speed")
        .when(any_of(map(is_malformed, PAYLOAD_COLUMNS)), "malformed payload")
    )
