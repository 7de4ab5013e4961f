"""Ingest provider CSV feeds, delivered in one directory per country."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    regexp_replace,
    when,
)

from schoolsignal.functions.columns import all_not_null
from schoolsignal.session import configure
from schoolsignal.sources.files import extract_top_level_folder, percent_decode
from schoolsignal.sources.schemas import SCHEMAS, to_ddl
from schoolsignal.sources.scratch import materialize, materialize_and_clean_up
from schoolsignal.sources.tables import NULL_VALUE, Table, build_min_max_filter

FEED_SCHEMA = SCHEMAS["qos"]
FILE_SCHEMA = {
    name: sql_type for name, sql_type in FEED_SCHEMA.items() if name != "iso3_code"
}
PARTITION_PREFIX = "iso3_code="

CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "escape": '"',
    # An empty field is null and "" is an empty string. Spark only distinguishes them when
    # nullValue is a sentinel that never occurs in the data.
    "nullValue": "\0",
    "columnNameOfCorruptRecord": "raw_line",
    "recursiveFileLookup": True,
}


def get_feed_tables(spark: SparkSession, lake_dir: str) -> tuple[Table, Table]:
    """Return the feed table, partitioned by country, and its quarantine table."""
    return Table(spark, f"{lake_dir}/qos", "iso3_code"), Table(
        spark, f"{lake_dir}/qos_quarantine"
    )


def load_provider_feeds(
    spark: SparkSession, landing_dir: str, lake_dir: str
) -> DataFrame:
    """Load ``<landing_dir>/<ISO3>/`` into the lake's ``qos`` table and return a report per country.

    Country directories may also be named ``iso3_code=<ISO3>`` and may have subdirectories. The load
    fails if a file's header does not match the schema. Rows missing a country, school or date are
    quarantined. The feed has no primary key, so rows are deduplicated on all columns, both within
    and across loads.
    """
    feed_table, quarantine_table = get_feed_tables(spark, lake_dir)
    is_rejected = all_not_null("reject_reason")

    def load_batch() -> DataFrame:
        batch_df = materialize(_read_deliveries(spark, str(landing_dir)))
        valid_df = batch_df.filter(~is_rejected).select(*FEED_SCHEMA)
        feed_table.append_new(
            valid_df, list(FEED_SCHEMA), build_min_max_filter(valid_df, "report_date")
        )
        quarantine_table.append_new(
            batch_df.filter(is_rejected), [*FEED_SCHEMA, "raw_line"]
        )
        return _build_load_report(batch_df, feed_table.read())

    return materialize_and_clean_up(spark, load_batch)


def _read_deliveries(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read all delivered rows, adding the country code, source file and reject reason, if any."""
    reader = configure(spark).read.schema(to_ddl(FILE_SCHEMA | {"raw_line": "string"}))
    path = col("_metadata.file_path")
    country = _parse_country_code(extract_top_level_folder(spark, landing_dir, path))
    reject_reason = (
        when(all_not_null("raw_line"), "unreadable line")
        .when(country.isNull(), "missing country")
        .when(isnull("school_uid"), "missing school")
        .when(isnull("report_date"), "missing date")
    )
    raw_df = reader.options(**CSV_OPTIONS).csv(landing_dir)
    return raw_df.withColumns(
        {"iso3_code": country, "reject_reason": reject_reason, "source_file": path}
    )


def _parse_country_code(dir_name: Column) -> Column:
    """Parse the country code from a plain or Hive-style partition directory name."""
    value = regexp_replace(dir_name, f"^{PARTITION_PREFIX}({NULL_VALUE})?", "")
    return when(dir_name.startswith(PARTITION_PREFIX), percent_decode(value)).otherwise(
        dir_name
    )


def _build_load_report(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join the batch's delivered, rejected and duplicate row counts with current table stats by country."""
    row_count = col("count")
    is_rejected = all_not_null("reject_reason")
    batch_stats = (
        batch_df.groupBy(*FEED_SCHEMA, "reject_reason")
        .count()
        .groupBy("iso3_code")
        .agg(
            F.sum(row_count).alias("delivered_rows"),
            F.sum(when(is_rejected, row_count).otherwise(0)).alias("rejected_rows"),
            F.sum(when(is_rejected, 0).otherwise(row_count - 1)).alias("repeated_rows"),
        )
    )
    table_stats = stored_df.groupBy("iso3_code").agg(
        count("*").alias("stored_rows"),
        count_distinct("school_uid").alias("schools"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.sum("sample_count").alias("samples"),
    )
    return batch_stats.join(table_stats, "iso3_code", "left").fillna(
        0, ["stored_rows", "schools"]
    )
