"""Tests for device registrations, app versions and activity."""

import json
from datetime import date

from schoolsignal.operators import adoption, app_versions, retention
from tests.helpers import collect_sorted_values, values
from tests.samples import speed_test, create_datasets


def make_tests_with_versions(*versions):
    return [
        speed_test(f"2025-10-0{day} 08:00", app_version=version)
        for day, version in enumerate(versions, 1)
    ]


def test_device_versions_ignore_minor_version_by_default(spark):
    datasets = create_datasets(
        spark,
        measurements=make_tests_with_versions(None, "1.0.9", "1.1.0", "1.0.9", "dev"),
    )
    columns = "first_app_version", "current_app_version", "day(version_update_date)"
    tests_df = datasets["app_tests"]
    assert values(app_versions.device_versions(tests_df), *columns) == [
        (None, "1.0.9", 2)
    ]
    assert values(app_versions.device_versions(tests_df, True), *columns) == [
        (None, "1.1.0", 3)
    ]
    assert values(app_versions.highest_version(tests_df), "max_app_version") == [
        "1.1.0"
    ]


def test_funnel_optionally_includes_devices_without_measurements(spark):
    registrations = [
        {"school_uid": "ke", "user_id": user_id, "app_version": ""} for user_id in "bbq"
    ]
    datasets = create_datasets(
        spark,
        measurements=make_tests_with_versions("1.0.9"),
        registrations=registrations,
    )
    inputs = datasets["registrations"], datasets["app_tests"], datasets["master"]
    columns = "browser_id", "initial_label", "current_label"
    reporting_device = ("b", "null (initial)", "1.0.9 (current)")
    assert values(app_versions.app_version_funnel(*inputs), *columns) == [
        reporting_device
    ]
    assert values(
        app_versions.app_version_funnel(*inputs, keep_silent=True), *columns
    ) == [
        reporting_device,
        ("q", "null (initial)", "null (current)"),
    ]


def test_version_history_compares_versions_numerically(spark):
    datasets = create_datasets(
        spark,
        measurements=make_tests_with_versions(
            "1.0.9", "1.2", "1.0.9", "1.0.10", "1.00.10", "1.0.9"
        ),
    )
    periods_df = app_versions.version_history(datasets["app_tests"])
    assert collect_sorted_values(
        periods_df, "period_number", "change_type", "tests", "day(valid_to)"
    ) == [
        ("first", 2, 4),
        ("upgrade", 1, 5),
        ("same", 1, 6),
        ("rollback", 1, None),
    ]


def test_version_history_counts_duplicates_and_breaks_timestamp_ties_by_id(spark):
    duplicates = 3 * [speed_test("2025-10-01", app_version="1.0.0")]
    mixed_versions = [
        speed_test("2025-10-02", app_version=version)
        for version in ("1.0.0", "1.0.1", "1.0.0")
    ]
    periods_df = app_versions.version_history(
        create_datasets(spark, measurements=duplicates + mixed_versions)["app_tests"]
    )
    assert collect_sorted_values(
        periods_df, "period_number", "change_type", "tests"
    ) == [
        ("first", 4),
        ("upgrade", 1),
        ("rollback", 1),
    ]


def test_null_login_state_counts_as_logged_in(spark):
    rows = [
        {"school_uid": "ke", "user_id": "b", "is_active": is_active}
        for is_active in (True, None, False)
    ]
    stats_df = adoption.registration_stats(
        create_datasets(spark, registrations=rows)["registrations"]
    )
    assert values(stats_df, "num_devices_registered", "devices_still_logged_in") == [
        (1, 2)
    ]


def test_resent_tests_are_deduplicated_in_measurement_count_but_not_network_counts(
    spark,
):
    measurements = [
        speed_test(server_info=json.dumps({"City": city}))
        for city in ("b", "a", "b", None)
    ]
    activity_df = create_datasets(spark, measurements=measurements)["device_activity"]
    columns = (
        "num_measurements",
        "top_servers",
        "top_isps",
        "days_since_last",
        "install_status",
    )
    assert values(activity_df, *columns) == [(1, "b=2; a=1", None, 27, "at-risk")]


def test_lists_all_master_schools_and_counts_only_school_hours(spark):
    datasets = create_datasets(
        spark,
        school_master=[("ke", "KEN"), ("np", "NPL")],
        measurements=[
            speed_test("2025-10-31 08:00"),
            speed_test("2025-11-01 08:00", "np"),
        ],
        registrations=[{"school_uid": "np", "created_at": "2025-01-01"}],
    )
    columns = "registered", "sending_data", "install_status", "top_sources"
    assert collect_sorted_values(
        datasets["registered_schools"], "school_uid", *columns
    ) == [
        ("No", "Yes", "live", "App=1"),
        ("Yes", "No", "Unknown", None),
    ]


def test_status_transitions_track_drop_off_and_reactivation(spark):
    datasets = create_datasets(
        spark, measurements=map(speed_test, ["2024-01-01 08:00", "2024-02-07 08:00"])
    )
    transitions_df = retention.install_status_transitions(
        datasets["tests"], date(2024, 1, 1), date(2024, 2, 14)
    )
    assert collect_sorted_values(
        transitions_df, "snapshot_date", "previous_status", "install_status"
    ) == [
        ("new", "live"),
        ("live", "live"),
        ("live", "live"),
        ("live", "at-risk"),
        ("at-risk", "drop-off"),
        ("drop-off", "live"),
    ]
