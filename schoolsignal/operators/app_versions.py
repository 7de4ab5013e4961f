"""Which versions of the app devices run, and how new releases spread."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    isnull,
    lead,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import with_row_number
from schoolsignal.distributed.skew import is_known_unskewed
from schoolsignal.distributed.timelines import find_state_runs, with_time_bucket
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import parse_date_prefix, snapshot_dates_covering
from schoolsignal.functions.labels import null_if_empty, yes_if_not_null
from schoolsignal.functions.versions import (
    PARTS,
    is_release,
    version_sort_key,
    version_part,
    version_parts,
)
from schoolsignal.sources.schemas import DEVICE_KEY
from schoolsignal.sources.scratch import materialize

FUNNEL_STAGES = ("initial", "first", "current")
# The funnel compares parts of any length that a decimal can hold.
MAX_DECIMAL_DIGITS = 38


def latest_version() -> Column:
    """An aggregate: the ``app_version`` of the latest test, even if it is null."""
    return max_by("app_version", struct("created_timestamp", "measurement_id"))


def device_versions(app_tests: DataFrame, use_minor: bool = False) -> DataFrame:
    """Per device: its first and last test, its first version and its current one.

    The current version is the highest by major and patch number, dated by its first use. The
    funnel has always skipped the minor number, so 1.0.9 outranks 1.1.0 unless ``use_minor``.
    """
    undated = isnull("created_timestamp").alias("undated")
    uses = (
        app_tests.filter(all_not_null(*DEVICE_KEY))
        .groupBy(*DEVICE_KEY, "app_version")
        .agg(
            F.min(struct(undated, "created_timestamp", "measurement_id")).alias(
                "first_use"
            ),
            F.max("created_timestamp").alias("last_used_at"),
        )
    )
    # Negated, the highest number sorts first, and a part that is no number sorts after 0.
    descending = (
        coalesce(-version_part("app_version", part, MAX_DECIMAL_DIGITS), lit(1)).alias(
            part
        )
        for part in (PARTS if use_minor else ("major", "patch"))
    )
    highest_then_earliest = struct(*descending, "first_use")
    first_used_at = col("first_use.created_timestamp")
    return uses.groupBy(*DEVICE_KEY).agg(
        min_by("app_version", "first_use").alias("first_app_version"),
        min_by("app_version", highest_then_earliest).alias("current_app_version"),
        F.min(first_used_at).alias("first_measurement_date"),
        F.max("last_used_at").alias("last_measurement_date"),
        min_by(first_used_at, highest_then_earliest).alias("version_update_date"),
    )


def registered_versions(
    registrations: DataFrame,
    app_tests: DataFrame,
    use_minor: bool = False,
    keep_silent: bool = False,
) -> DataFrame:
    """Distinct registrations with their ``device_versions``.

    Devices that never sent a test are left out unless ``keep_silent``.
    """
    registered = registrations.select(
        "school_uid",
        col("user_id").alias("browser_id"),
        col("device_hardware_id").alias("device_id"),
        parse_date_prefix("created").alias("initial_registration_date"),
        col("app_version").alias("initial_app_version"),
    ).distinct()
    versions = device_versions(app_tests, use_minor)
    return join_lookup(
        registered, versions, DEVICE_KEY, "left" if keep_silent else "inner"
    )


def app_version_funnel(
    registrations: DataFrame,
    app_tests: DataFrame,
    master: DataFrame,
    use_minor: bool = False,
    keep_silent: bool = False,
) -> DataFrame:
    """Each registered device from registration through its first test to its current version."""

    def label(stage: str) -> Column:
        version = coalesce(null_if_empty(f"{stage}_app_version"), lit("null"))
        return concat(version, lit(f" ({stage})")).alias(f"{stage}_label")

    school = ("country", "world_region", "school_id_govt")
    devices = registered_versions(registrations, app_tests, use_minor, keep_silent)
    server_side = lower("initial_app_version").contains("mlab")
    return join_lookup(
        devices, master.select("school_uid", *school), "school_uid"
    ).select(
        *DEVICE_KEY,
        "device_id",
        *school,
        lower(yes_if_not_null("initial_registration_date")).alias("registered"),
        "initial_registration_date",
        when(server_side, "mlab").otherwise("App").alias("initial_rt_source"),
        *(f"{stage}_app_version" for stage in FUNNEL_STAGES),
        "first_measurement_date",
        "last_measurement_date",
        "version_update_date",
        *map(label, FUNNEL_STAGES),
    )


def highest_version(tests: DataFrame) -> DataFrame:
    """The highest version per source and school, by number; among equals, the one sent first."""
    keys = ("rt_source", "school_uid")
    highest_then_first = struct(version_sort_key("app_version"), -col("first_id"))
    return (
        tests.filter(all_not_null("app_version"))
        .groupBy(*keys, "app_version")
        .agg(F.min("measurement_id").alias("first_id"))
        .groupBy(*keys)
        .agg(max_by("app_version", highest_then_first).alias("max_app_version"))
        .withColumns(version_parts("max_app_version"))
    )


def version_history(app_tests: DataFrame) -> DataFrame:
    """Each device's versions as dated periods, marked as upgrades or rollbacks."""
    tests = app_tests.filter(
        all_not_null(*DEVICE_KEY, "created_timestamp") & is_release("app_version")
    )
    periods = find_state_runs(
        with_time_bucket(_with_duplicate_counts(tests), "created_timestamp"),
        DEVICE_KEY,
        time="created_timestamp",
        state="app_version",
        tiebreak=["measurement_id"],
        weight="copies",
    )
    numbered = with_row_number(
        materialize(periods),
        "period_number",
        DEVICE_KEY,
        section="position.slice",
        order=["position"],
    )
    new = version_sort_key("app_version")
    old = version_sort_key("previous_state")
    change = (
        when(col("period_number") == 1, "first")
        .when(new > old, "upgrade")
        .when(new < old, "rollback")
        .otherwise("same")
    )
    return numbered.select(
        *DEVICE_KEY,
        "period_number",
        "app_version",
        col("first_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("events").alias("tests"),
        change.alias("change_type"),
    )


def version_share_weekly(
    app_measurements: DataFrame,
    first_snapshot: date,
    run_date: date,
    window_days: int = 30,
) -> DataFrame:
    """Per Monday and country, the share of recently active devices on each version."""
    device = ("iso3_code", *DEVICE_KEY)
    mondays = snapshot_dates_covering(
        "test_date", first_snapshot, run_date, window_days
    )
    # A day's last version stands until the device's next day with a test.
    next_date = lead("test_date").over(Window.partitionBy(*device).orderBy("test_date"))
    still_stands = isnull("next_date") | (col("snapshot_date") < col("next_date"))
    in_country = Window.partitionBy("snapshot_date", "iso3_code")
    return (
        app_measurements.filter(all_not_null("iso3_code", "browser_id", "test_date"))
        .groupBy(*device, "test_date")
        .agg(latest_version().alias("app_version"))
        .withColumn("next_date", next_date)
        .withColumn("snapshot_date", explode(mondays))
        .filter(still_stands)
        .groupBy("snapshot_date", "iso3_code", "app_version")
        .agg(count("*").alias("devices"))
        .withColumn("device_share", col("devices") / F.sum("devices").over(in_country))
    )


def _with_duplicate_counts(tests: DataFrame) -> DataFrame:
    """Add ``copies``, merging a device's simultaneous tests into one row if there may be many.

    No slice of time can part a test from its re-sent copies, however many there are. Where
    simultaneous tests differ in version their order matters, so those few stay as they are.
    """
    moment = [*DEVICE_KEY, "created_timestamp"]
    if is_known_unskewed(tests, moment):
        return tests.withColumn("copies", lit(1))
    moments = materialize(
        tests.groupBy(*moment).agg(
            F.min("measurement_id").alias("measurement_id"),
            F.min("app_version").alias("app_version"),
            count("*").alias("copies"),
            (F.min("app_version") != F.max("app_version")).alias("mixed"),
        )
    )
    merged = moments.filter(~col("mixed")).drop("mixed")
    mixed = moments.filter("mixed").select(*moment)
    single = join_lookup(tests, mixed, moment, "left_semi", salt_by="measurement_id")
    return merged.unionByName(
        single.withColumn("copies", lit(1)).select(*merged.columns)
    )
