"""Exactly-once micro-batch writes to stored tables.

A table commits each batch ID atomically with that batch's rows. When Spark replays a batch after
a restart, every table that has already committed it skips the write.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_trunc, lit, to_date
from pyspark.sql.streaming import DataStreamWriter

from schoolsignal.functions.columns import ColumnOrName
from schoolsignal.sources.scratch import materialize, scratch_scope
from schoolsignal.sources.tables import (
    Table,
    build_min_max_filter,
    get_partition_values,
)

# Partition granularity of a job's tables.
Period = Literal["day", "week", "month", "quarter"]
# Returns the current school lookup. Called for every batch to pick up new schools.
LookupProvider = Callable[[], DataFrame]
# Merges partial results into as few rows as possible, preserving the columns.
MergeFunction = Callable[[DataFrame], DataFrame]

PARTITION_COLUMN = "period"
# Each batch that appends to a partition adds a folder. Exceeding this limit triggers compaction.
MAX_FOLDERS_PER_PARTITION = 32
# How long a running job retains folders superseded by compaction, so active readers can finish.
READER_GRACE = timedelta(hours=1)


def truncate_to_period(time_column: ColumnOrName, period: Period) -> Column:
    """Truncate ``time_column`` to the start date of its period."""
    return to_date(date_trunc(period, time_column))


def with_partition_column(
    rows: DataFrame, time_column: str, period: Period
) -> DataFrame:
    """Add the partition column to ``rows``, derived from ``time_column``."""
    return rows.withColumn(PARTITION_COLUMN, truncate_to_period(time_column, period))


def foreach_batch_writer(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    *tables: BatchTable,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` for each micro-batch.

    After each batch, it compacts ``tables`` and expires their superseded folders. The checkpoint
    is stored under ``folder``.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)
            for table in tables:
                table.compact(MAX_FOLDERS_PER_PARTITION, table.merge)
                table.expire(READER_GRACE)

    writer = stream.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.foreachBatch(process_and_compact)


class BatchTable(Table):
    """A micro-batch sink table in a job's folder. ``merge`` combines the appended results."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        merge: MergeFunction | None = None,
        partition_by: str | None = PARTITION_COLUMN,
    ) -> None:
        super().__init__(spark, f"{folder}/{name}", partition_by)
        self.merge = merge

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch is already committed.

        Raise if it precedes the last committed batch, which means the checkpoint was lost.
        """
        last_batch_id = self.notes().get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} holds batch {last_batch_id}, but the stream is at {batch_id}"
            )
        return batch_id == last_batch_id

    def apply(self, batch_id: int, rows: DataFrame) -> None:
        """Append ``rows`` as the output of a batch, unless that batch is already committed."""
        if not self.holds(batch_id):
            self.append(rows, {"batch_id": batch_id})

    def merged(self) -> DataFrame:
        """Return the merged results of all committed batches, without the partition column."""
        return (self.merge(self.read()) if self.merge else self.read()).drop(
            PARTITION_COLUMN
        )


class DeduplicationStore(BatchTable):
    """The distinct rows seen on a stream, each tagged with the batch it first arrived in."""

    def admit(self, batch_id: int, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Store and return the rows with an unseen key. A replay returns the same rows.

        Rows with the same ``id`` and ``extra_keys`` must be exact duplicates. They therefore share
        a partition, so only the batch's partitions and ID range are scanned.
        """
        if not self.holds(batch_id):
            rows = materialize(rows.distinct())
            periods = get_partition_values(rows, PARTITION_COLUMN)
            if self.exists():
                existing_df = self.read(periods).filter(
                    build_min_max_filter(rows, "id")
                )
                rows = rows.join(existing_df, ["id", *extra_keys], "left_anti").select(
                    *rows.columns
                )
            tagged_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
            self.append(tagged_df, {"batch_id": batch_id, "periods": periods})
        return self.read(self.notes()["periods"]).filter(col("batch_id") == batch_id)
