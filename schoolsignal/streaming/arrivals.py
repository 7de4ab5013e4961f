"""Streaming file sources for the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.session import configure
from schoolsignal.sources.schemas import SCHEMAS, to_ddl


def read_file_stream(
    spark: SparkSession, table_name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table's Parquet files from ``folder``, using its declared schema."""
    reader = configure(spark).readStream.schema(to_ddl(SCHEMAS[table_name]))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(str(folder))


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
