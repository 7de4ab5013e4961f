"""Tests for uptime metrics and outage detection."""

from datetime import date, datetime

from schoolsignal.operators import outages, uptime
from schoolsignal.settings import DEFAULT_SETTINGS
from tests.helpers import collect_sorted_values, utc, values
from tests.samples import SCHOOLS, make_ping, make_school, speed_test, create_datasets


def test_ping_hourly_drops_exact_duplicates_but_counts_resent_pings(spark):
    first = make_ping("2025-10-06 02:15", uid="np", id=100, latency=10.0)
    resent = make_ping("2025-10-06 02:15", uid="np", latency=20.0)
    data = create_datasets(
        spark, pings=[first, first, resent, make_ping("2025-10-06 03:14", None, "np")]
    )
    columns = (
        "local_date_hour",
        "missing_pings",
        "availability",
        "uptime",
        "latency_ping",
    )
    assert values(data["ping_hourly"], *columns) == [
        (datetime(2025, 10, 6, 8), 1, 0.75, 0.67, 15.0)
    ]


def test_ping_hourly_groups_unmatched_pings_by_device_and_excludes_old_pings(spark):
    unmatched_pings = [
        make_ping("2025-10-06", uid="closed"),
        make_ping("2025-08-05", uid=None),
    ]
    data = create_datasets(
        spark, pings=[*unmatched_pings, make_ping("2025-08-04 23:59")]
    )
    assert values(data["ping_hourly"], "school_uid", "local_hour", "ping_records") == [
        (None, None, 2)
    ]


def test_8pm_is_a_school_hour_only_in_hourly_table(spark):
    data = create_datasets(
        spark, pings=[make_ping(f"2025-10-06 17:{n}0") for n in range(5)]
    )
    hourly_df = data["ping_hourly"]
    daily_df = data["ping_daily_uptime"]
    assert values(hourly_df, "is_school_hours", "missing_pings", "availability") == [
        (True, -1, 1.25)
    ]
    assert values(daily_df, "day_pings", "night_pings", "day_uptime") == [(0, 5, None)]


def test_ping_speed_daily_includes_speed_test_only_days_after_first_ping(spark):
    test_without_pings = speed_test(uid="np", browser_id="other")
    tests = [
        speed_test("2025-10-05 08:00"),
        speed_test("2025-10-07 08:00"),
        test_without_pings,
    ]
    tests += [speed_test(app_version=version) for version in ("1.0.8", "1.0.9")]
    data = create_datasets(
        spark,
        pings=[make_ping("2025-10-06 08:00")],
        measurements=tests,
        registrations=[("ke", "b")],
    )
    assert values(
        data["ping_speed_daily"], "day(local_date)", "app_version", "missing_pings"
    ) == [
        (6, "1.0.8", 47),
        (6, "1.0.9", 47),
        (7, "1.0.9", 48),
    ]


def test_silent_hours_includes_weekdays_without_pings(spark):
    friday_pings = [make_ping("2025-10-03 05:00"), make_ping("2025-10-03 05:15", False)]
    data = create_datasets(
        spark,
        pings=[
            *friday_pings,
            make_ping("2025-10-03 09:00", None),
            make_ping("2025-10-07 20:00"),
        ],
    )
    daily_df = uptime.silent_hours(
        data["pings"], data["school_lookup"], DEFAULT_SETTINGS.run_date
    )
    assert values(
        daily_df, "local_date", "online_hours", "offline_hours", "longest_silence"
    ) == [
        (date(2025, 10, 3), 1, 1, 7),
        (date(2025, 10, 6), 0, 0, 12),
        (date(2025, 10, 7), 0, 0, 12),
    ]


def test_outage_episode_ends_on_recovery_or_ping_gap(spark):
    failure_times = ["08:45", "09:15", "09:30", "10:00", "10:30:01"]
    pings = [make_ping(f"2025-10-06 {time}", False) for time in failure_times] + [
        make_ping("2025-10-06 09:30")
    ]
    episodes_df = outages.outage_episodes(create_datasets(spark, pings=pings)["pings"])
    columns = "failed_checks", "recovered_at", "duration_seconds"
    assert collect_sorted_values(episodes_df, "started_at", *columns) == [
        (2, utc("2025-10-06 09:30"), 2700.0),
        (1, None, 0.0),
        (1, None, 0.0),
    ]


def test_area_outage_requires_at_least_two_and_half_of_schools_offline(spark):
    states_by_time = {"08:00": [False, False, True, True], "09:00": [False, True]}
    pings = [
        make_ping(f"2025-10-06 {time}", is_connected, f"s{n}")
        for time, states in states_by_time.items()
        for n, is_connected in enumerate(states)
    ]
    data = create_datasets(
        spark,
        pings=pings,
        schools=SCHOOLS + [make_school(9 + n, f"s{n}") for n in range(4)],
    )
    hourly_df = outages.area_outage_hours(data["pings"], data["live_schools"])
    assert values(hourly_df, "schools_down", "is_area_outage") == [
        (1, False),
        (2, True),
    ]


def test_failure_cause_is_classified_from_full_error_message(spark):
    # These error messages are synthetic.
    messages = [
        "retrying\n" * 500 + "Timed Out",
        "DNS timeout",
        "DNS timeout",
        " ",
        None,
        "?",
    ]
    failed_pings = [
        make_ping("2025-10-06", False, id=n, error_message=m)
        for n, m in enumerate(messages)
    ]
    data = create_datasets(
        spark,
        pings=[*failed_pings, failed_pings[0], make_ping("2025-10-06", None, id=9)],
    )
    causes_df = outages.failure_causes(data["pings"], data["live_schools"])
    assert values(causes_df, "cause", "failed_checks") == [
        ("name lookup", 2),
        ("not given", 2),
        ("other", 1),
        ("timeout", 1),
    ]
