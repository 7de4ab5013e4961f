"""Tests for speed metrics per school and ISP."""

import json

from schoolsignal.operators import speeds, uptime
from tests.helpers import collect_sorted_values, values
from tests.samples import make_ping, speed_test, create_datasets


def make_measurement(
    mbps, timestamp="2025-10-06 08:00", uid="ke", asn="AS1", **overrides
):
    client_info = json.dumps({"ASN": asn})
    return speed_test(
        timestamp, uid, download=mbps * 1000.0, client_info=client_info, **overrides
    )


def test_weekly_speed_uses_valid_school_hour_tests_only(spark):
    included = [make_measurement(49.99), make_measurement(50.01, "2025-10-07 08:00")]
    excluded = [
        make_measurement(1, results="{}"),
        make_measurement(1, "2025-10-06 20:00"),
        make_measurement(-1),
    ]
    datasets = create_datasets(spark, measurements=included + excluded)
    weekly_df = speeds.school_weekly_speed(datasets["tests"], datasets["school_master"])
    assert values(
        weekly_df, "tests", "test_days", "median_download", "benchmark_status"
    ) == [(2, 2, 50.0, "good")]


def test_isps_with_equal_medians_share_a_rank(spark):
    measurements = [
        make_measurement(0.1),
        make_measurement(0.2),
        make_measurement(0.15, asn="AS2"),
        make_measurement(0.01, asn="AS3"),
    ]
    scorecard_df = speeds.isp_scorecard(
        create_datasets(spark, measurements=measurements)["tests"]
    )
    assert collect_sorted_values(scorecard_df, "isp_asn", "speed_rank") == [1, 1, 3]


def test_isp_switch_compares_against_previous_week_with_tests(spark):
    before = [
        make_measurement(10, "2025-09-01"),
        make_measurement(99, "2025-09-02", asn="AS2"),
    ]
    after = [make_measurement(mbps, asn="AS2") for mbps in (30, 50)] + [
        make_measurement(1)
    ]
    switches_df = speeds.isp_switches(
        create_datasets(spark, measurements=before + after)["tests"]
    )
    assert values(
        switches_df, "old_asn", "new_asn", "old_download", "new_download"
    ) == [("AS1", "AS2", 10.0, 40.0)]


def test_drop_alert_requires_five_prior_days_and_speed_below_half_of_baseline(spark):
    daily_mbps = [10, 10, 10, 10, 1, 5, 4.99]
    measurements = [
        make_measurement(mbps, f"2025-10-0{day} 08:00")
        for day, mbps in enumerate(daily_mbps, start=1)
    ]
    alerts_df = speeds.speed_drop_alerts(
        create_datasets(spark, measurements=measurements)["tests"]
    )
    assert collect_sorted_values(alerts_df, "local_date", "is_drop") == [False] * 6 + [
        True
    ]


def test_service_level_is_met_only_when_speed_and_uptime_are_both_measured(spark):
    weekly_cases = {
        1: (60, True),
        8: (5, False),
        15: (5, None),
        22: (None, False),
        29: (60, None),
    }
    format_timestamp = "2025-09-{:02} 08:00".format
    datasets = create_datasets(
        spark,
        measurements=[
            make_measurement(mbps, format_timestamp(day))
            for day, (mbps, _) in weekly_cases.items()
            if mbps
        ],
        pings=[
            make_ping(format_timestamp(day), is_connected)
            for day, (_, is_connected) in weekly_cases.items()
        ],
    )
    levels_df = speeds.service_levels(
        speeds.school_weekly_speed(datasets["tests"], datasets["school_master"]),
        uptime.school_weekly_uptime(datasets["pings"], datasets["school_lookup"]),
        datasets["school_tags"],
    )
    expected = ["met", "slow and unreliable", "slow", "unreliable", "partly measured"]
    assert collect_sorted_values(levels_df, "week_start", "service_level") == expected
