"""Tests for normalising, consolidating and validating speed tests."""

import json
from datetime import date

import pytest

from schoolsignal.operators.speed_tests import measurement_data
from schoolsignal.operators.validity import ValidityLimits, with_validation_results
from tests.helpers import collect_sorted_values, values
from tests.samples import (
    SCHOOLS,
    make_transfer_result,
    results,
    make_school,
    speed_test,
    create_datasets,
)


def make_mlab_test(govt_id, country_code):
    client_info = json.dumps({"Country": country_code})
    return speed_test(
        uid="mn", test_source="MLab", school_id_govt=govt_id, client_info=client_info
    )


def test_date_uses_utc_and_weekday_uses_local_time(spark):
    tests_df = create_datasets(
        spark, measurements=[speed_test("2024-01-07 21:00", "fj")]
    )["app_measurements"]
    assert values(
        tests_df, "test_date", "local_day_of_week", "local_hour", "is_weekday"
    ) == [(date(2024, 1, 7), "Monday", 9, True)]


def test_school_hours_include_8am_and_exclude_5pm(spark):
    measurements = [
        speed_test(f"2025-10-06 {time}")
        for time in ("04:59", "05:00", "13:59", "14:00")
    ]
    tests_df = create_datasets(spark, measurements=measurements)["app_measurements"]
    in_school_hours = collect_sorted_values(
        tests_df, "measurement_id", "measurement_time_window LIKE '%within%'"
    )
    assert in_school_hours == [False, True, True, False]


def test_closed_school_measurement_keeps_school_uid_but_has_no_local_time(spark):
    measurements = [speed_test(uid="closed"), speed_test(test_source="app")]
    tests_df = create_datasets(spark, measurements=measurements)["app_measurements"]
    assert values(
        tests_df, "school_uid", "school_name", "local_hour", "is_weekday"
    ) == [("closed", None, None, False)]


def test_mlab_tests_join_schools_on_government_id_and_client_country(spark):
    join_keys = [("007", " KE "), ("007", "FJ")]
    join_keys += [("007", "ke"), ("7", "KE"), ("008", "KE"), ("007", None)]
    datasets = create_datasets(
        spark,
        measurements=[make_mlab_test(*key) for key in join_keys],
        schools=[*SCHOOLS, make_school(9, "aa")],
    )
    tests_df = datasets["mlab_measurements"]
    assert collect_sorted_values(tests_df, "measurement_id", "school_uid") == [
        "ke",
        "fj",
        None,
        None,
        None,
        None,
    ]
    assert set(values(tests_df, "rt_source", "app_version")) == {("Mlab", "mlab")}


def test_admin_areas_use_source_specific_join_keys(spark):
    master_rows = [
        {
            "school_uid": uid,
            "iso3_code": "KEN",
            "school_id_govt": govt_id,
            "admin1": uid.upper(),
        }
        for uid, govt_id in [("ke", "other"), ("y", "007"), ("x", "007")]
    ]
    datasets = create_datasets(
        spark,
        measurements=[speed_test(), make_mlab_test("007", "KE")],
        school_master=master_rows,
    )
    assert collect_sorted_values(
        datasets["measurement_data"], "measurement_id", "admin1"
    ) == ["KE", "X"]


def test_asn_is_extracted_from_isp_name(spark):
    cases = [
        ({"ISP": "AS64500  Example Net "}, ("Example Net", "AS64500")),
        ({"ISP": "AS64500", "ASN": "AS1"}, (None, "AS1")),
        ({"ISP": "AS64500x Net"}, ("AS64500x Net", None)),
        ({"ISP": " AS64500 Net"}, ("AS64500 Net", None)),
    ]
    measurements = [
        speed_test(client_info=json.dumps(client_info)) for client_info, _ in cases
    ]
    tests_df = create_datasets(spark, measurements=measurements)["tests"]
    actual = collect_sorted_values(tests_df, "measurement_id", "isp_name", "isp_asn")
    assert actual == [expected for _, expected in cases]


def test_sources_with_mismatched_columns_are_rejected(spark):
    datasets = create_datasets(spark)
    app_df = datasets["app_measurements"]
    with pytest.raises(ValueError, match="notes"):
        measurement_data(app_df, app_df.drop("notes"), datasets["school_master"])


def test_validity_boundaries(spark):
    cases = [
        (make_transfer_result(9, 8192), None),
        (make_transfer_result(60), None),
        (make_transfer_result(None, None), None),
        ({"LastServerMeasurement": None}, None),
        (make_transfer_result(size=8191), "insufficient data (<8192 bytes)"),
        (make_transfer_result(8.99), "test too short (<9s)"),
        (make_transfer_result(60.01), "test too long (>60s)"),
    ]
    measurements = [speed_test(results=results(download)) for download, _ in cases]
    validated_df = create_datasets(spark, measurements=measurements)[
        "valid_test_checker"
    ]
    assert collect_sorted_values(
        validated_df, "measurement_id", "reasons_failed_download", "pass_fail_overall"
    ) == [(reason, "fail" if reason else "pass") for _, reason in cases]


def test_overall_failure_reasons_include_transfer_direction(spark):
    incomplete_transfers = [
        {"LastClientMeasurement": {"ElapsedTime": seconds}} for seconds in (10, 5)
    ]
    tests_df = create_datasets(
        spark, measurements=[speed_test(results=results(*incomplete_transfers))]
    )["tests"]
    assert values(with_validation_results(tests_df), "reasons_failed_overall") == [
        "test incomplete (download & upload), test too short (upload)"
    ]
    assert values(
        with_validation_results(tests_df, ValidityLimits(min_seconds=12)),
        "reasons_failed_download",
    ) == ["test incomplete, test too short (<12s)"]
