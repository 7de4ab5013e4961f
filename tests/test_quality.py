"""Tests for data quality checks on the raw tables."""

from schoolsignal.operators import quality
from tests.helpers import collect_sorted_values, values
from tests.samples import make_ping, speed_test, create_datasets


def test_duplicate_tests_reference_first_occurrence(spark):
    anonymous = speed_test(browser_id=None)
    undated = speed_test(None)
    measurements = [
        anonymous,
        speed_test(download=1.0),
        anonymous,
        speed_test(),
        anonymous,
        *2 * [undated],
    ]
    duplicates_df = quality.find_duplicate_tests(
        create_datasets(spark, measurements=measurements)["measurements"]
    )
    assert values(duplicates_df, "measurement_id", "original_id", "copies") == [
        (3, 1, 3),
        (5, 1, 3),
    ]


def test_upload_delay_buckets_include_upper_bound(spark):
    check_times = [
        "2025-10-08 00:00:01",
        "2025-10-07 23:00",
        "2025-10-07",
        "2025-10-01",
        "2025-09-30",
    ]
    pings_df = create_datasets(
        spark, pings=[make_ping(ts, created_at="2025-10-08") for ts in check_times]
    )["pings"]
    buckets = "clock_ahead", "within_hour", "within_day", "within_week", "later"
    delays_df = quality.upload_delay(pings_df)
    assert values(delays_df, *buckets, "median_delay", "dates_touched") == [
        (*5 * [1], 345_600.0, 4)
    ]


def test_null_coordinates_are_flagged_but_other_null_numbers_are_not(spark):
    base_row = {"iso3_code": "KEN", "latitude": 0.0, "longitude": 36.8}
    master_rows = [
        base_row | {"school_uid": "a"},
        base_row
        | {"school_uid": "b", "longitude": 0.0, "school_establishment_year": 2026},
        base_row
        | {"school_uid": "c", "electricity_availability": " NO", "connectivity": "yes"},
        base_row | {"school_uid": "d", "latitude": None},
    ]
    flags_df = quality.master_quality_flags(
        create_datasets(spark, school_master=master_rows)["school_master"], 2025
    )
    assert collect_sorted_values(flags_df, "school_uid", "flag_count") == [0, 2, 1, 1]


def test_registry_diff_normalises_names_and_compares_ids_exactly(spark):
    base_row = {"school_uid": "ke", "iso3_code": "KEN", "school_id_govt": "007"}
    master_rows = [
        base_row | {"school_name": " SCHOOL KE "},
        base_row
        | {"school_uid": "np", "school_name": "School np", "school_id_govt": "7"},
        base_row | {"school_uid": "closed"},
    ]
    datasets = create_datasets(spark, school_master=master_rows)
    diff_df = quality.registry_master_diff(
        datasets["live_schools"], datasets["school_master"]
    )
    assert values(diff_df, "school_uid", "sync_status", "differing_fields") == [
        ("closed", "master only", None),
        ("fj", "registry only", None),
        ("ke", "same", None),
        ("mn", "registry only", None),
        ("np", "differs", "iso3_code,school_id_govt"),
    ]
