"""Parquet tables with atomic commits.

Spark writes every change to a new folder, which is then committed by a small JSON manifest listing
the folders a reader should use::

    <table>/write_id=w3f9c/test_date=2025-11-03/part-0.parquet
    <table>/_published/0000000007.json

An interrupted write commits nothing, so readers never see partial data and a restart begins from
a consistent version. A job may also read the table that it is about to overwrite. A long-running
job can ``expire`` the folders it wrote; ``superseded_folders`` lists the remaining unreferenced
folders for a retention job. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.functions.columns import ColumnOrName, as_column
from schoolsignal.sources.files import Folder, resolve_hadoop_path

# Partition path placeholders for null and for the empty string, which Spark would treat as null.
NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
EMPTY_TEXT = "__EMPTY_TEXT__"

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class _TableVersion:
    """The contents of one manifest. Version 0 means that the table does not exist."""

    number: int = 0
    schema: dict[str, Any] = field(default_factory=dict)
    folders_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)

    def partition_of(self, folder: str) -> str | None:
        """Parse the partition value from a folder name. Return None for an unpartitioned table."""
        value = unquote(folder.rsplit("=", 1)[-1]) if self.folders_by else NULL_VALUE
        return {NULL_VALUE: None, EMPTY_TEXT: ""}.get(value, value)

    def only(self, partitions: set[str | None]) -> _TableVersion:
        selected_folders = [
            name for name in self.folders if self.partition_of(name) in partitions
        ]
        return replace(self, folders=selected_folders)

    def without(self, partitions: set[str | None]) -> _TableVersion:
        return self.only(set(map(self.partition_of, self.folders)) - partitions)


class Table:
    """A versioned Parquet table, partitioned by at most one column.

    Writes accept commit metadata as ``notes``, such as the last processed input offset. Metadata
    and data are committed atomically, so they are always consistent.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._published = Folder(spark, f"{self.path}/_published")
        # Maps each folder written by this instance to when it was first found unreferenced.
        self._own_folders: dict[str, float | None] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._published.last_name("*.json") is not None

    def notes(self) -> dict[str, Any]:
        """Return the commit metadata of the current version."""
        return self._current().notes

    def partitions(self) -> set[str | None]:
        """Return the partition values of the current version as strings."""
        current = self._current()
        return set(map(current.partition_of, current.folders))

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        current = self._current()
        if not current.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._scan(
            current
            if partitions is None
            else current.only(_stringify_partitions(partitions))
        )

    def create(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Create the table from ``df``. Raise ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"A table already exists at {self.path}")
        self.replace(df, notes)

    def replace(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``df``, discarding the previous commit metadata."""
        self._publish(
            _TableVersion(self._current().number, folders_by=self.partition_by),
            df,
            notes,
        )

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self.replace_partitions([], df, notes)

    def append_new(
        self, df: DataFrame, key: Sequence[str], scan_filter: Column | None = None
    ) -> None:
        """Deduplicate ``df`` by ``key`` and append the rows whose key is not in the table.

        Key comparison is null-safe. ``df`` is read twice. ``scan_filter`` restricts which existing
        rows are checked, so that the scan can skip files.
        """
        # For a single-column key, checking for duplicates first usually avoids a full-row shuffle.
        if (
            len(key) > 1
            or not df.groupBy(*key).count().filter(col("count") > 1).isEmpty()
        ):
            df = df.dropDuplicates(list(key))
        if self.exists():
            existing_df = (
                self.read() if scan_filter is None else self.read().filter(scan_filter)
            )
            df = join_lookup(
                df, existing_df.select(*key), key, "left_anti", null_safe=True
            )
        self.append(df)

    def replace_partitions(
        self,
        partitions: Iterable[Any],
        df: DataFrame,
        notes: CommitMetadata | None = None,
    ) -> None:
        """Drop ``partitions`` and append ``df`` in one commit, leaving other files untouched."""
        current = self._current()
        if current.number:
            expected = (
                StructType.fromJson(current.schema).simpleString(),
                current.folders_by,
            )
            actual = df.schema.simpleString(), self.partition_by
            if expected != actual:
                raise ValueError(
                    f"{self.path} has columns and partitions {expected}, not {actual}"
                )
        self._publish(current.without(_stringify_partitions(partitions)), df, notes)

    def compact(
        self,
        max_folders: int = 1,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the partitions that have more than ``max_folders`` folders.

        Where the limit allows, a folder larger than all later ones combined is skipped, so small
        appends do not repeatedly rewrite a large partition. If given, ``merge`` is applied to the
        rewritten rows.
        """
        current = self._current()
        folders_by_partition = defaultdict(list)
        to_compact = set()
        for name in current.folders:
            folders_by_partition[current.partition_of(name)].append(name)
        for names in folders_by_partition.values():
            if len(names) > max_folders:
                sizes = list(map(Folder(self.spark, self.path).size, names))
                num_skipped = 0
                while num_skipped < max_folders - 1 and sizes[num_skipped] > sum(
                    sizes[num_skipped + 1 :]
                ):
                    num_skipped += 1
                to_compact.update(names[num_skipped:])
        if to_compact:
            df = self._scan(replace(current, folders=sorted(to_compact)))
            df = merge(df) if merge else df
            base = replace(
                current, folders=[n for n in current.folders if n not in to_compact]
            )
            self._publish(
                base, df if current.folders_by else df.hint("rebalance"), None
            )

    def expire(self, grace_period: timedelta) -> None:
        """Delete folders written by this instance that have been unreferenced for ``grace_period``.

        Call this periodically, with a ``grace_period`` long enough for any reader to finish.
        """
        active_folders = set(self._current().folders)
        now = time.monotonic()
        for name in self._own_folders.keys() - active_folders:
            unused_since = self._own_folders[name] = self._own_folders[name] or now
            if now - unused_since >= grace_period.total_seconds():
                del self._own_folders[name]
                write_dir = name.partition("/")[0]
                is_last = not any(
                    other.startswith(write_dir) for other in self._own_folders
                )
                file_system, path = resolve_hadoop_path(
                    self.spark, f"{self.path}/{write_dir if is_last else name}"
                )
                file_system.delete(path, True)

    def superseded_folders(self) -> list[str]:
        """List the folders the current version does not reference. Do not call during a write."""
        write_dirs = Folder(self.spark, self.path).names("write_id=*")
        all_folders = {
            folder
            for write_dir in write_dirs
            for folder in self._partitions_in(write_dir) or [write_dir]
        }
        return sorted(
            f"{self.path}/{name}" for name in all_folders - set(self._current().folders)
        )

    def _current(self) -> _TableVersion:
        latest_manifest = self._published.last_name("*.json")
        if latest_manifest is None:
            return _TableVersion(folders_by=self.partition_by)
        return _TableVersion(**json.loads(self._published.read_text(latest_manifest)))

    def _publish(
        self, base: _TableVersion, df: DataFrame, notes: CommitMetadata | None
    ) -> None:
        """Write ``df`` and commit it on top of ``base`` as the next version."""
        new_folders = self._write(df, base.folders_by)
        self._own_folders |= dict.fromkeys(new_folders)
        new_version = replace(
            base,
            number=base.number + 1,
            schema=df.schema.jsonValue(),
            folders=base.folders + new_folders,
            notes=base.notes | dict(notes or {}),
        )
        self._published.create_text(
            f"{new_version.number:010d}.json", json.dumps(asdict(new_version))
        )

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        if not partition_by:
            df.write.parquet(f"{self.path}/{write_dir}")
            return [write_dir]
        # Rebalancing gives a small partition one file and spreads a large one over many tasks.
        rebalanced_df = df.replace("", EMPTY_TEXT, partition_by).hint(
            "rebalance", partition_by
        )
        rebalanced_df.write.partitionBy(partition_by).parquet(
            f"{self.path}/{write_dir}"
        )
        return self._partitions_in(write_dir)

    def _scan(self, version: _TableVersion) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            null_columns = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in version.folders))
        if version.folders_by:
            df = df.replace(EMPTY_TEXT, "", version.folders_by)
        return df.select(*schema.names)

    def _partitions_in(self, write_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{write_dir}").names("*=*")
        return [f"{write_dir}/{name}" for name in names]


def get_partition_values(df: DataFrame, column: ColumnOrName) -> list[str | None]:
    """Collect a partition column's distinct values as strings: one per folder, e.g. per day."""
    return [
        row[0]
        for row in df.select(as_column(column).cast("string")).distinct().collect()
    ]


def build_partition_filter(column: str, values: Collection[str | None]) -> Column:
    """Build a null-safe filter matching ``values``, as returned by ``get_partition_values``."""
    in_values = col(column).isin([value for value in values if value is not None])
    return in_values | isnull(column) if None in values else in_values


def build_min_max_filter(df: DataFrame, column: str) -> Column:
    """Build a range filter from the min and max of ``column`` in ``df``. Triggers a Spark job.

    The filter matches every non-null value in ``df`` and lets a Parquet scan skip files.
    """
    # Collect the bounds as strings to avoid converting timestamps to the driver's time zone.
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower, upper = (lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    return col(column).between(lower, upper)


def _stringify_partitions(partitions: Iterable[Any]) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}
