"""Incremental upserts into the consolidated speed-test table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from schoolsignal.distributed.joins import join_lookup, prune_lookup
from schoolsignal.functions.columns import is_true
from schoolsignal.operators.speed_tests import (
    CONSOLIDATED_COLUMNS,
    SCHOOL_JOIN_KEY,
    SCHOOL_COLUMNS,
    build_school_directory_with_areas,
    join_school_directory,
    normalise_measurements,
    with_local_time,
    with_isp_fields,
)
from schoolsignal.sources.scratch import materialize, scratch_scope
from schoolsignal.sources.tables import (
    CommitMetadata,
    Table,
    build_partition_filter,
    build_min_max_filter,
    get_partition_values,
)

# Persist each test's school join key, so that it can be rematched later.
STORED_COLUMNS = (*CONSOLIDATED_COLUMNS, "match_id", "match_country", "zone_name")
REGISTRY_COLUMNS = (*SCHOOL_COLUMNS, "zone_name", "admin1", "admin2")


def get_consolidated_table(spark: SparkSession, path: str) -> Table:
    """Return the table maintained by ``upsert_measurements``."""
    return Table(spark, path, "test_date")


def upsert_measurements(
    table: Table,
    measurements: DataFrame,
    school_lookup: DataFrame,
    school_master: DataFrame,
) -> set[str | None]:
    """Upsert raw tests by id and sync stored tests with the current school registry.

    Only partitions with changed rows are rewritten, and their dates are returned, so replaying a
    batch is a no-op. A snapshot of the school directory is stored alongside the table, so existing
    rows are rechecked only for schools that have changed since that snapshot, if any.
    """
    with scratch_scope(table.spark):
        directory = materialize(
            build_school_directory_with_areas(school_lookup, school_master)
        )
        directory_snapshot = Table(table.spark, f"{table.path}/directory")
        notes = {"directory": _compute_checksum(directory)}
        incoming = with_isp_fields(
            normalise_measurements(measurements, directory)
        ).select(*STORED_COLUMNS)
        if table.exists():
            dates = _upsert(
                table, materialize(incoming), directory, directory_snapshot, notes
            )
        else:
            table.create(incoming, notes)
            dates = table.partitions()
        if directory_snapshot.notes() != notes:
            directory_snapshot.replace(directory, notes)
        return dates


def classify_changes(
    before: DataFrame, after: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the id, ``change_type`` and ``columns`` of every test in ``after``.

    ``change_type`` is 'inserted', 'updated' or 'unchanged'. Only ``columns`` are compared.
    """
    value_columns = [name for name in columns if name != "measurement_id"]
    row_values = struct(*value_columns)
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == row_values, "unchanged")
        .otherwise("updated")
    )
    previous = before.select("measurement_id", row_values.alias("earlier"))
    return after.join(previous, "measurement_id", "left").select(
        "measurement_id", change_type.alias("change_type"), *value_columns
    )


def _upsert(
    table: Table,
    incoming: DataFrame,
    directory: DataFrame,
    directory_snapshot: Table,
    notes: CommitMetadata,
) -> set[str | None]:
    stored = table.read()
    changed_dates = _find_changed_dates(stored, incoming)
    dates_to_rewrite = set(changed_dates)
    directory_unchanged = table.notes() == notes
    if not directory_unchanged:
        # A failure between the table and snapshot writes leaves the snapshot stale. In that case,
        # all stored tests must be rechecked.
        if directory_snapshot.exists() and directory_snapshot.notes() == table.notes():
            keys = _find_changed_keys(directory_snapshot.read(), directory)
            stored = join_lookup(stored, keys, SCHOOL_JOIN_KEY, "left_semi")
        else:
            keys = stored.select(*SCHOOL_JOIN_KEY).distinct()
        dates_to_rewrite |= _outdated_dates(stored, directory)
    if dates_to_rewrite or not directory_unchanged:
        upserts = incoming.filter(build_partition_filter("test_date", changed_dates))
        retained = _exclude_redelivered(table.read(dates_to_rewrite), upserts)
        refreshed = (
            retained
            if directory_unchanged
            else _rematch_schools(retained, keys, directory)
        )
        table.replace_partitions(
            dates_to_rewrite, refreshed.unionByName(upserts), notes
        )
    return dates_to_rewrite


def _exclude_redelivered(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored tests whose id is not in ``incoming``.

    The ids are pruned first, so full rows are anti-joined only against ids present on both sides.
    """
    redelivered_ids = prune_lookup(
        incoming.select("measurement_id"), stored, ["measurement_id"]
    )
    return join_lookup(stored, redelivered_ids, "measurement_id", "left_anti")


def _rematch_schools(
    stored: DataFrame, keys: DataFrame, directory: DataFrame
) -> DataFrame:
    """Rematch tests whose school join key is in ``keys``, leaving other rows unchanged.

    The entries for changed keys are usually small enough to broadcast, unlike the full directory.
    """
    entry = col("entry")
    entries = join_school_directory(keys, directory, salt_by=None).select(
        *SCHOOL_JOIN_KEY, struct(*REGISTRY_COLUMNS).alias("entry")
    )
    updated_columns = {
        name: when(entry.isNull(), col(name)).otherwise(entry[name])
        for name in REGISTRY_COLUMNS
    }
    joined = join_lookup(
        stored, materialize(entries), SCHOOL_JOIN_KEY, salt_by="measurement_id"
    )
    return with_local_time(joined.withColumns(updated_columns)).select(*STORED_COLUMNS)


def _hash_row(columns: Sequence[str]) -> Column:
    # xxhash64 ignores nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns))


def _compute_checksum(rows: DataFrame) -> int | None:
    return rows.agg(bit_xor(_hash_row(rows.columns))).first()[0]


def _find_changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the join keys of entries added, removed or modified between two directories."""
    entry_counts = before.unionByName(after).groupBy(*after.columns).count()
    return materialize(
        entry_counts.filter(col("count") == 1).select(*SCHOOL_JOIN_KEY).distinct()
    )


def _find_changed_dates(stored: DataFrame, incoming: DataFrame) -> set[str | None]:
    """Return the partition dates where a test is inserted, updated or moved to another date.

    Tests are compared by row hash to avoid shuffling full rows. Ids increase in arrival order, so
    filtering on the incoming id range lets the scan skip most files. A test stored under a date
    absent from the batch already differs by date, so only its id is read.
    """
    version = struct("test_date", _hash_row(STORED_COLUMNS).alias("fingerprint"))
    date_only = struct("test_date", lit(None).cast("bigint").alias("fingerprint"))
    candidates = stored.filter(build_min_max_filter(incoming, "measurement_id"))
    is_batch_date = is_true(
        build_partition_filter("test_date", get_partition_values(incoming, "test_date"))
    )
    old = candidates.filter(is_batch_date).select(
        "measurement_id", version.alias("old")
    )
    moved = candidates.filter(~is_batch_date).select(
        "measurement_id", date_only.alias("old")
    )
    changed_versions = (
        incoming.select("measurement_id", version.alias("new"))
        .join(old.unionByName(moved), "measurement_id", "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(inline(array_compact(array("new", "old"))))
    )
    return set(get_partition_values(changed_versions, "test_date"))


def _outdated_dates(stored: DataFrame, directory: DataFrame) -> set[str | None]:
    """Return the partition dates with tests whose school has changed in the registry or master.

    Only the date, join key and registry columns are scanned, and they are deduplicated before the
    join, so the registry is looked up once per school and date.
    """
    school_attrs = struct(*REGISTRY_COLUMNS)
    matches = stored.select("test_date", *SCHOOL_JOIN_KEY, *REGISTRY_COLUMNS).distinct()
    rematched = join_school_directory(
        matches.withColumn("stored_as", school_attrs), directory, salt_by=None
    )
    return set(
        get_partition_values(
            rematched.filter(col("stored_as") != school_attrs), "test_date"
        )
    )
