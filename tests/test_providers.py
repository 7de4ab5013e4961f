"""Tests for provider benchmarks, router data and their reconciliation with app data."""

from datetime import date

from schoolsignal import Settings
from schoolsignal.operators import benchmarks, routers
from tests.helpers import collect_sorted_values, utc, values
from tests.samples import speed_test, create_datasets


def brazilian(uid, **columns):
    return {"school_uid": uid, "iso3_code": "BRA"} | columns


def make_report(uid, report_date, mbps):
    return brazilian(uid, report_date=report_date, speed_download_mean=mbps)


def test_student_bands_and_funded_schools_missing_from_master(spark):
    master_rows = [
        brazilian(f"s{n:03}", num_students=n) for n in (0, 100, 101, 300, 301)
    ]
    funding_rows = [
        ("funding", "s000", "1"),
        ("funding", "x", "2"),
        ("funding", None, "3"),
    ]
    schools_df = create_datasets(
        spark, school_master=master_rows, school_lists=funding_rows
    )["bra_programme_schools"]
    assert collect_sorted_values(
        schools_df, "school_uid", "student_band", "in_master"
    ) == [
        ("Unknown", True),
        ("1-100", True),
        ("101-200", True),
        ("201-300", True),
        ("300+", True),
        ("Unknown", False),
    ]


def test_daily_status_boundaries(spark):
    speeds = [50.0, 2.0, 1.0, 0.5, None]
    feed = [
        make_report("a", f"2025-10-0{n}", mbps)
        for n, mbps in enumerate(speeds, start=1)
    ]
    daily_df = create_datasets(
        spark, school_master=[brazilian("a", num_students=100)], qos=feed
    )["bra_daily"]
    assert collect_sorted_values(
        daily_df, "report_date", "benchmark_status", "target_pass_fail"
    ) == [
        ("1 - good", "fail"),
        ("2 - moderate", "fail"),
        ("unknown", "fail"),
        ("3 - bad", "fail"),
        ("unknown", "pass"),
    ]


def test_week_over_week_change_uses_previous_week_with_data(spark):
    speeds_by_week = {
        "2025-09-01": [1.0],
        "2025-09-08": [50.0, 60.0],
        "2025-10-06": [50.0, 60.0, 70.0],
    }
    feed = [
        make_report(uid, week, mbps)
        for week, speeds in speeds_by_week.items()
        for uid, mbps in zip("abc", speeds)
    ]
    data = create_datasets(spark, school_master=map(brazilian, "abc"), qos=feed)
    columns = "cw_moderate", "cw_good", "change_good", "relative_good"
    assert collect_sorted_values(data["bra_benchmark_wow"], "week_start", *columns) == [
        (1, 0, None, None),
        (0, 2, 2, None),
        (0, 3, 1, 0.5),
    ]


def test_week_without_data_ends_streak(spark):
    feed = [make_report("a", f"2025-09-{n:02}", float(n)) for n in (1, 8, 22)]
    daily_df = create_datasets(spark, school_master=[brazilian("a")], qos=feed)[
        "bra_daily"
    ]
    streaks_df = benchmarks.below_benchmark_streaks(daily_df)
    assert collect_sorted_values(
        streaks_df, "first_week", "weeks", "worst_speed", "is_open"
    ) == [
        (2, 1.0, False),
        (1, 22.0, True),
    ]


def test_app_school_has_one_row_per_router_with_corrections_applied(spark):
    samples = [
        {
            "iso3_code": "MNG",
            "school_uid": uid,
            "device_id": router_id,
            "speed_download": 5.0,
        }
        for uid, router_id in [("mn", "r1"), ("mn", "r2"), ("other", "r3")]
    ]
    data = create_datasets(
        spark,
        Settings(first_test_corrections={"mn": utc("2024-05-05")}),
        qos_raw=samples,
        school_master=[("mn", "MNG")],
        registrations=[{"school_uid": "mn", "created": "2024-01-01"}],
        measurements=[speed_test("2025-11-01", "mn")],
    )
    columns = "rtm_source", "app_first_measurement_date", "days_since_last"
    assert collect_sorted_values(data["mng_registered"], "router_id", *columns) == [
        ("both", utc("2024-05-05"), 2),
        ("both", utc("2024-05-05"), 2),
        ("libre", None, 20_395),
    ]


def test_daily_comparison_uses_lexicographic_max_version(spark):
    data = create_datasets(
        spark,
        measurements=[speed_test(uid="mn", app_version=v) for v in ("1.0.9", "1.0.10")],
        qos=[
            ("MNG", "mn", None, provider, "2025-10-06") for provider in ("One", "Two")
        ],
    )
    columns = "data_source", "app_tests", "app_version"
    assert values(data["mng_measurements"], *columns) == [("both", 2, "1.0.9")]


def test_feed_has_gap_only_when_no_school_reports(spark):
    school_days = [("a", 1), ("b", 4), ("a", 8), ("b", 8), ("a", 25)]
    rows = [
        brazilian(uid, provider="p", report_date=date(2025, 10, day))
        for uid, day in school_days
    ]
    gaps_df = routers.feed_gaps(
        create_datasets(spark, qos=rows)["qos"], date(2025, 10, 20)
    )
    columns = "day(first_missing)", "missing_days", "schools_before", "is_open"
    assert values(gaps_df, *columns) == [(5, 3, 1, False), (9, 11, 2, True)]
