"""Raw data quality checks: key integrity, implausible records, mismatches and late arrivals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    struct,
    to_date,
    trim,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.percentiles import exact_percentiles
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.dates import month_start, seconds_between
from schoolsignal.functions.labels import (
    matches_answer,
    normalize_text,
    concat_non_null,
)
from schoolsignal.operators.speed_tests import is_app_test, speed_tests
from schoolsignal.sources.schemas import DEVICE_KEY
from schoolsignal.sources.scratch import materialize, materialize_and_clean_up

EARLIEST_PLAUSIBLE_YEAR = 1000
# Fields that should match between the registry and the master.
SHARED_FIELDS = ("iso3_code", "school_id_govt", "school_name", "admin1", "admin2")
# Raw tests that match on all of these columns are duplicates, regardless of their IDs.
TEST_DEDUP_KEY = (
    "test_source",
    "school_uid",
    "school_id_govt",
    "browser_id",
    "created_at",
    "download",
    "upload",
)
# Upload delay bucket boundaries, in seconds.
HOUR, DAY, WEEK = 3600, 86_400, 604_800


def has_valid_coordinates() -> Column:
    """Return true for in-range coordinates other than (0, 0), the value saved for an empty form."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return is_true(in_range & ((latitude != 0) | (longitude != 0)))


def audit_integrity(
    *,
    measurements: DataFrame,
    pings: DataFrame,
    registrations: DataFrame,
    schools: DataFrame,
    school_status: DataFrame,
    school_master: DataFrame,
    qos: DataFrame,
    qos_raw: DataFrame,
    countries: DataFrame,
) -> DataFrame:
    """Count referential integrity and uniqueness violations per table and check."""
    status_fk = "last_weekly_status_id"
    live_uids = schools.select(
        when(isnull("deleted"), col("school_uid")).alias("school_uid")
    )
    school_ids = schools.select(col("id").alias("school_id"))
    country_ids = countries.select(col("id").alias("country_id"))
    weekly_status = school_status.filter(col("cadence") == "weekly").select(
        col("id").alias(status_fk), col("school_id").alias("id")
    )
    checks = {
        ("measurements", "unknown_school"): _count_orphans(
            measurements, live_uids, "school_uid"
        ),
        ("pings", "unknown_school"): _count_orphans(pings, live_uids, "school_uid"),
        ("registrations", "unknown_school"): _count_orphans(
            registrations, live_uids, "school_uid"
        ),
        ("qos", "unknown_school"): _count_orphans(qos, school_master, "school_uid"),
        ("qos_raw", "unknown_school"): _count_orphans(
            qos_raw, school_master, "school_uid"
        ),
        ("school_status", "unknown_school"): _count_orphans(
            school_status, school_ids, "school_id"
        ),
        ("schools", "unknown_country"): _count_orphans(
            schools, country_ids, "country_id"
        ),
        ("schools", "broken_pointer"): _count_orphans(
            schools, weekly_status, "id", status_fk, optional=True
        ),
        ("pings", "repeated_key"): _count_duplicates(pings, "app_local_uuid"),
        ("measurements", "repeated_key"): _count_duplicates(
            measurements, "browser_id", "created_at"
        ),
        ("schools", "repeated_key"): _count_duplicates(live_uids, "school_uid"),
        ("school_master", "repeated_key"): _count_duplicates(
            school_master, "iso3_code", "school_id_govt"
        ),
    }
    totals = (
        key_counts.agg(
            lit(table).alias("table_name"),
            lit(check).alias("check_name"),
            coalesce(F.sum("count"), lit(0)).alias("rows_checked"),
            coalesce(F.sum("failed"), lit(0)).alias("rows_failed"),
        )
        for (table, check), key_counts in checks.items()
    )
    return reduce(DataFrame.unionByName, totals)


def master_quality_flags(school_master: DataFrame, current_year: int) -> DataFrame:
    """Flag master records with inconsistent or invalid values, or a duplicate government ID."""
    govt_key = ["iso3_code", "school_id_govt"]
    is_plausible_year = col("school_establishment_year").between(
        EARLIEST_PLAUSIBLE_YEAR, current_year
    )
    has_no_power = matches_answer("electricity_availability", "no")
    flags = {
        "students_discrepancy": is_true(col("num_students") > col("pop_within_1km")),
        "electricity_discrepancy": has_no_power & matches_answer("connectivity", "yes"),
        "year_out_of_range": is_true(~is_plausible_year),
        "bad_position": ~has_valid_coordinates(),
        "repeated_govt_id": all_not_null("count"),
    }
    duplicate_keys = school_master.groupBy(*govt_key).count().filter(col("count") > 1)
    flag_count = sum(flag.cast("int") for flag in flags.values())
    return (
        join_lookup(school_master, duplicate_keys, govt_key)
        .withColumns(flags)
        .select("school_uid", "iso3_code", *flags, flag_count.alias("flag_count"))
    )


def registry_master_diff(
    live_schools: DataFrame, school_master: DataFrame
) -> DataFrame:
    """Compare the registry and master per school, reporting missing records and field mismatches."""
    registry = col("registry")
    master = col("master")

    def name_if_different(field: str) -> Column:
        registry_value = registry[field]
        master_value = master[field]
        if field == "school_name":
            registry_value = normalize_text(registry_value)
            master_value = normalize_text(master_value)
        return when(~registry_value.eqNullSafe(master_value), field)

    differing_fields = concat_non_null(",", map(name_if_different, SHARED_FIELDS))
    status = (
        when(master.isNull(), "registry only")
        .when(registry.isNull(), "master only")
        .when(differing_fields.isNull(), "same")
        .otherwise("differs")
    )
    record = struct(*SHARED_FIELDS)
    return (
        live_schools.select("school_uid", record.alias("registry"))
        .join(
            school_master.select("school_uid", record.alias("master")),
            "school_uid",
            "full",
        )
        .select(
            "school_uid",
            status.alias("sync_status"),
            when(all_not_null("registry", "master"), differing_fields).alias(
                "differing_fields"
            ),
            registry["school_name"].alias("registry_name"),
            master["school_name"].alias("master_name"),
        )
    )


def school_match_rate(measurements: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Report test-to-school match rates and failure reasons per source, month and client country."""
    is_matched = all_not_null("zone_name")
    is_key_missing = isnull("match_id") | (~is_app_test() & isnull("client_country"))
    return (
        speed_tests(measurements, school_lookup)
        .withColumn("client_country", trim("client_country"))
        .groupBy(
            "rt_source", month_start("test_date").alias("test_month"), "client_country"
        )
        .agg(
            count("*").alias("tests"),
            count_if(is_matched).alias("matched"),
            count_if(is_key_missing).alias("missing_key"),
            count_if(~is_matched & ~is_key_missing).alias("not_found"),
            (count_if(is_matched) / count("*")).alias("match_rate"),
            count_distinct(when(is_matched, col("school_uid"))).alias(
                "matched_schools"
            ),
        )
    )


def find_duplicate_tests(measurements: DataFrame) -> DataFrame:
    """Return tests duplicated under a new ID, with the original ID and total number of ``copies``.

    Most reports double-count these tests; anti-join with this result to deduplicate them. Tests
    without a timestamp cannot be distinguished and are never returned.
    """
    tests = measurements.filter(all_not_null("created_at")).select(
        col("id").alias("measurement_id"), *TEST_DEDUP_KEY
    )
    duplicate_keys = materialize(
        tests.groupBy(*TEST_DEDUP_KEY)
        .agg(F.min("measurement_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        join_lookup(
            tests,
            duplicate_keys,
            TEST_DEDUP_KEY,
            "inner",
            null_safe=True,
            salt_by="measurement_id",
        )
        .filter(col("measurement_id") > col("original_id"))
        .select(
            "measurement_id",
            "original_id",
            "copies",
            "test_source",
            *DEVICE_KEY,
            "created_at",
        )
    )


def upload_delay(pings: DataFrame) -> DataFrame:
    """Summarise ping upload delays and count distinct check dates per receipt date."""
    return materialize_and_clean_up(
        pings.sparkSession, lambda: _aggregate_delays_by_receipt_date(pings)
    )


def _aggregate_delays_by_receipt_date(pings: DataFrame) -> DataFrame:
    delays = materialize(
        pings.filter(all_not_null("checked_at", "created_at"))
        .select("id", "checked_at", "created_at")
        .distinct()
        .select(
            to_date("created_at").alias("receipt_date"),
            to_date("checked_at").alias("check_date"),
            seconds_between("checked_at", "created_at").alias("delay"),
        )
    )
    delay = col("delay")
    buckets = {
        "clock_ahead": delay < 0,
        "within_hour": delay.between(0, HOUR),
        "within_day": (delay > HOUR) & (delay <= DAY),
        "within_week": (delay > DAY) & (delay <= WEEK),
        "later": delay > WEEK,
    }
    counts = delays.groupBy("receipt_date").agg(
        count("*").alias("pings"),
        *(count_if(condition).alias(name) for name, condition in buckets.items()),
        count_distinct("check_date").alias("dates_touched"),
    )
    percentiles = exact_percentiles(
        delays.filter(delay >= 0),
        ["receipt_date"],
        median_delay=("delay", 0.5),
        p95_delay=("delay", 0.95),
    )
    return counts.join(percentiles, "receipt_date", "left").select(
        "receipt_date", "pings", *buckets, "median_delay", "p95_delay", "dates_touched"
    )


def _count_orphans(
    child_df: DataFrame, parent_df: DataFrame, *keys: str, optional: bool = False
) -> DataFrame:
    """Count total and orphaned rows per key. Null keys count as orphans unless ``optional``.

    Aggregating before the join avoids skew from hot keys.
    """
    parent_keys = parent_df.select(*keys).distinct().withColumn("known", lit(True))
    is_orphan = isnull("known") & all_not_null(*keys) if optional else isnull("known")
    key_counts = child_df.groupBy(*keys).count().join(parent_keys, list(keys), "left")
    return key_counts.withColumn("failed", when(is_orphan, col("count")))


def _count_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Count total rows and duplicates beyond the first per key. Keys containing nulls never fail."""
    key_counts = df.groupBy(*keys).count()
    return key_counts.withColumn("failed", when(all_not_null(*keys), col("count") - 1))
