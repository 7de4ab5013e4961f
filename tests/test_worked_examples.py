"""End-to-end query tests on small synthetic inputs with hand-calculated expected results.

The run date is Monday 2025-11-03. 2025-10-06 is a Monday too, and local time at "ke" is UTC+3.
"""

import json
from datetime import date

import pytest

from schoolsignal.queries import (
    adoption,
    consistency,
    countries,
    providers,
    quality,
    speed_tests,
    speeds,
    uptime,
)
from tests.helpers import (
    collect_sorted_values,
    get_query_plan,
    utc,
    values,
    without_broadcasts,
    write_inputs,
)
from tests.samples import (
    REFERENCE_TABLES,
    make_transfer_result,
    with_sequential_ids,
    make_ping,
    results,
    make_school,
    speed_test,
    create_datasets,
)

OCTOBER = date(2025, 10, 1)


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the sample reference tables and given raw rows."""

    def run_query(query, measurements=(), pings=(), **tables):
        events = {
            "measurements": with_sequential_ids(measurements),
            "pings": with_sequential_ids(pings),
        }
        return query(
            spark, write_inputs(tmp_path, **(REFERENCE_TABLES | events | tables))
        )

    return run_query


def collect_rows(df):
    return values(df, *df.columns)


def network(isp=None, city=None):
    return {
        "client_info": json.dumps({"ISP": isp}),
        "server_info": json.dumps({"City": city}),
    }


def make_mlab_test(govt_id, country, at="2025-10-06 08:00", **columns):
    school_match_fields = {
        "school_id_govt": govt_id,
        "client_info": json.dumps({"Country": country}),
    }
    return speed_test(at, None, test_source="MLab", **school_match_fields, **columns)


def make_registration(uid="ke", at=None, **columns):
    return {"school_uid": uid, "user_id": "b", "created_at": at} | columns


def listed(uid, country="BRA", **columns):
    """Build a school master or provider feed row."""
    return {"school_uid": uid, "iso3_code": country} | columns


def test_registered_devices(ask):
    registration = make_registration(
        created="2025-01-05T10", app_version="1.0.1", device_hardware_id="own"
    )
    devices_df = ask(
        adoption.registered_devices,
        registrations=[
            registration,
            registration,
            make_registration(),
            make_registration(user_id="silent"),
        ],
        measurements=[
            speed_test(
                "2025-10-06 08:00", device_hardware_id="seen", **network("AS1 Zed")
            ),
            speed_test(
                "2025-10-11 21:00", device_hardware_id="seen", **network("AS2 Abe")
            ),
        ],
        school_lists=[{"list_name": "canton", "school_uid": "ke", "tag_value": "East"}],
    )
    device_columns = (
        "device_id",
        "initial_registration_date",
        "registered",
        "installed",
        "sending_data",
    )
    assert values(devices_df, *device_columns) == [
        ("own", "2025-01-05T10", "Yes", "Yes", "Yes"),
        ("seen", None, "No", "No", "Yes"),
    ]
    shared_columns = (
        "num_measurements",
        "days_since_last",
        "install_status",
        "top_isps",
        "top_servers",
    )
    assert set(
        values(devices_df, *shared_columns, "country", "canton", "credit_status")
    ) == {(2, 22, "at-risk", "Abe=1; Zed=1", None, "Kenya", "East", "not included")}


def test_bra_registered(ask):
    feed_row = listed(
        "a", school_id_govt="01", report_date="2025-10-01", reported_at="2025-10-01"
    )
    result_df = ask(
        providers.bra_registered,
        school_master=[
            listed("a", school_id_govt="1", num_students=100),
            listed("quiet"),
        ],
        school_lists=[
            {"list_name": "funding", "school_id_govt": "1", "fund_install": "TRUE"}
        ],
        qos=[
            *(
                feed_row,
                feed_row,
                feed_row | {"report_date": None, "reported_at": "2025-11-01 00:00:01"},
            ),
            listed(None, school_id_govt="9"),
            listed("a", "KEN", reported_at="2025-11-02"),
        ],
    )
    columns = (
        "school_uid",
        "feed_school_id_govt",
        "school_id_govt",
        "student_band",
        "fund_install",
    )
    assert values(
        result_df, *columns, "num_days_measured", "days_since_last", "registered"
    ) == [
        (None, "9", "9", None, "FALSE", 0, None, "no"),
        ("a", "01", "1", "1-100", "TRUE", 1, 1, "yes"),
        ("quiet", None, None, "Unknown", "FALSE", None, None, "no"),
    ]


def test_failure_rates(ask):
    tests = [
        speed_test(
            results=results(make_transfer_result(9, 8192), make_transfer_result(60))
        ),
        speed_test(
            results=results(make_transfer_result(8.9, 8191), make_transfer_result(8.9))
        ),
        speed_test(results=results(upload=make_transfer_result(60.1))),
        speed_test(results=None),
        speed_test(uid=None, results=None, app_version="1.0"),
    ]
    assert collect_rows(ask(speed_tests.failure_rates, tests)) == [
        (None, "App", "1.0", 1, 1, 1, 0, 0, 0, 1.0, 0),
        ("KEN", "App", None, 4, 3, 1, 1, 1, 1, 0.75, 1),
    ]


def test_wifi_speed_profile(ask):
    def make_wifi_test(mbps, frequency, signal):
        wifi = json.dumps([{"frequency": frequency, "quality": signal}])
        return speed_test(download=1000.0 * mbps, wifi_connections=wifi)

    tests = [
        make_wifi_test(2, 2999, 40),
        make_wifi_test(6, 2400, 69),
        make_wifi_test(16, 3000, 70),
    ]
    tests += [
        make_wifi_test(8, None, 39),
        make_wifi_test(0, 5000, None),
        speed_test(uid="closed"),
    ]
    assert collect_rows(ask(speeds.wifi_speed_profile, tests)) == [
        ("KEN", "2.4 GHz", "fair", 2, 1, 4.0, 0.5),
        ("KEN", "5 GHz", "strong", 1, 1, 16.0, 2.0),
        ("KEN", "none", "weak", 1, 1, 8.0, 1.0),
    ]


def test_device_daily_speed(ask):
    beta = {"app_version": "2.0.1-beta"}
    tests = [
        speed_test("2025-05-01 20:59", **beta),
        speed_test(
            "2025-05-01 21:00", **beta, download=10_000.0, notes="daily", latency=7.0
        ),
        speed_test("2025-05-02 20:59", **beta, notes="Daily", data_usage=2**20 * 1000),
        speed_test("2025-05-02 08:00", download=None),
        speed_test(None),
    ]
    metric_columns = (
        "measurement_records",
        "download_speed",
        "latency_meter",
        "total_data_usage_gb",
    )
    note_columns = "notes_daily_count", "notes_other_count"
    columns = "day(local_date)", "major", "patch", *metric_columns, *note_columns
    assert values(ask(uptime.device_daily_speed, tests), *columns) == [
        (2, None, None, 1, None, None, None, 0, 0),
        (2, 2, None, 2, 15.0, 7.0, 1.0, 1, 1),
    ]


def test_ping_context(ask):
    times = [
        *(f"2025-10-06 {at}" for at in ("08:00", "08:30", "08:30:00.5", "07:59")),
        None,
    ]
    result_df = ask(
        uptime.ping_context,
        [*map(speed_test, times), speed_test(browser_id=None)],
        [
            make_ping(times[0], latency=5.0),
            make_ping(times[0], None),
            make_ping(times[0], browser_id=None),
        ],
    )
    assert collect_sorted_values(result_df, *result_df.columns) == [
        (2, None, None, 0.0),
        (2, None, None, 1800.0),
        *[(None,) * 4] * 4,
    ]


def test_latest_login_state(ask):
    attempts = [(True, "2025-01-01"), (None, "2025-02-01")]
    attempts += [(True, "2025-03-01"), (False, "2025-03-01")]
    rows = [
        *(make_registration(at=at, is_active=state) for state, at in attempts),
        make_registration(None),
    ]
    assert collect_rows(ask(adoption.latest_login_state, registrations=rows)) == [
        (None, None, None, False),
        ("ke", None, utc("2025-02-01"), False),
        ("ke", False, utc("2025-03-01"), True),
        ("ke", True, utc("2025-03-01"), True),
    ]


def test_school_top_networks(ask):
    tests = [
        speed_test("2025-10-06 13:59", **network(city=city))
        for city in [*"ffdcbaZ", None]
    ]
    outside_school_hours = ("2025-10-06 14:00", "2025-10-05 08:00")
    tests += [speed_test(at, **network(city="d")) for at in outside_school_hours]
    assert collect_rows(
        ask(adoption.school_top_networks, tests).drop("school_uid")
    ) == [
        ("server", 1, "f", 2),
        *(("server", rank, city, 1) for rank, city in enumerate("Zabc", 2)),
        ("source", 1, "App", 8),
    ]


def test_app_school_summary(ask):
    date_strings = ("2025-02-30", "2025-03-02 10:00", "2025-03-02 10:00", None)
    summary_df = ask(
        adoption.app_school_summary,
        [
            speed_test("2025-10-05 20:59", app_version="1.10.0", **network("AS9 Zed")),
            speed_test("2025-10-05 21:00", app_version="1.9.0", **network("AS9 Abe")),
            speed_test("2025-10-05 21:00", app_version="1.2.0"),
            make_mlab_test("007", "KE", None),
        ],
        registrations=[
            *(make_registration(created=date_string) for date_string in date_strings),
            make_registration("np"),
        ],
        school_master=[listed("ke", "KEN")],
    )
    times = utc("2025-10-05 20:59"), utc("2025-10-05 21:00")
    networks = None, None, "Abe", "Zed", "AS9", None
    assert collect_rows(summary_df) == [
        (
            "ke",
            "Kenya",
            date(2025, 3, 2),
            2,
            4,
            2,
            *times,
            "1.2.0",
            "1.10.0",
            *networks,
        ),
        ("np", None, None, 0, *[None] * 12),
    ]


def test_adoption_cohort_retention(ask):
    registration_times = [
        ("a", "2025-09-30 23:59"),
        ("a", "2025-10-02"),
        ("b", "2025-09-01"),
        ("c", None),
    ]
    test_times = [
        ("a", "2025-09-01"),
        ("a", "2025-09-02"),
        ("a", "2025-11-01"),
        ("b", "2025-11-30"),
    ]
    cohorts_df = ask(
        adoption.adoption_cohort_retention,
        [
            speed_test(at, uid)
            for uid, at in [*test_times, ("b", "2025-08-31"), ("b", None)]
        ],
        registrations=[
            make_registration(*row)
            for row in [*registration_times, ("d", "2025-12-01")]
        ],
        school_master=[listed(uid) for uid in "abcd"],
    )
    assert collect_rows(cohorts_df) == [
        ("BRA", date(2025, 9, 1), months, 2, active, active / 2)
        for months, active in [(0, 1), (1, 0), (2, 2)]
    ]


def test_installation_funnel_counts_tests_within_seven_days_of_registration(ask):
    test_times_by_browser = {
        "long before": ["2024-06-01"],
        "before and at once": ["2024-06-01", "2025-10-01"],
        "just in time": ["2025-10-07 23:59"],
        "just outside": ["2025-09-30 23:59", "2025-10-08"],
        "never": [],
    }
    funnel_df = ask(
        adoption.installation_funnel,
        [
            speed_test(at, browser_id=browser_id)
            for browser_id, times in test_times_by_browser.items()
            for at in times
        ],
        registrations=[
            make_registration(at="2025-10-01", user_id=browser_id)
            for browser_id in test_times_by_browser
        ],
    )
    assert values(funnel_df, "registered", "never_tested", "tested_in_first_week") == [
        (5, 1, 2)
    ]


def test_version_share_weekly(ask):
    tests = [
        speed_test("2025-10-03", browser_id="lapsing", app_version="1"),
        speed_test("2025-10-04", browser_id="old", app_version="1"),
        speed_test("2025-10-27", app_version="2"),
        speed_test("2025-11-03 23:00", app_version="3"),
        speed_test("2025-11-03 23:00"),
        speed_test("2025-11-03", browser_id=None, app_version="4"),
    ]
    shares_df = ask(adoption.version_share_weekly, tests).filter(
        "snapshot_date >= '2025-10-27'"
    )
    assert values(
        shares_df, "day(snapshot_date)", "app_version", "devices", "device_share"
    ) == [
        (3, None, 1, 1 / 2),
        (3, "1", 1, 1 / 2),
        (27, "1", 2, 2 / 3),
        (27, "2", 1, 1 / 3),
    ]


def test_consistency_target_comparison(ask):
    week = [
        f"2025-{day} 08:00" for day in ("10-28", "10-29", "10-30", "10-31", "11-03")
    ]
    # Each school has tests on every weekday since its first test.
    # "mn" is one day short of the minimum required for a score.
    test_times_by_school = {
        "ke": 2 * week,
        "np": week,
        "mn": 4 * week[1:],
        "stateless": 4 * week,
    }
    tests = [
        speed_test(at, uid)
        for uid, times in test_times_by_school.items()
        for at in times
    ]
    registry = [*REFERENCE_TABLES["schools"], make_school(9, "stateless", 99)]
    comparison_df = ask(
        consistency.consistency_target_comparison, tests, schools=registry
    )
    assert collect_rows(comparison_df.drop("snapshot_date")) == [
        (None, "Excellent", "Excellent", 1, 100.0, 100.0),
        ("KEN", "Excellent", "Moderate", 1, 100.0, 50.0),
        ("NPL", "Moderate", "Low", 1, 50.0, 25.0),
    ]


def test_provider_coverage(ask):
    reports = [
        ("a", "P", "2025-10-02"),
        ("a", "P", None),
        ("a", "p", OCTOBER),
        (None, None, None),
    ]
    feed = [
        listed(uid, provider=provider, report_date=day)
        for uid, provider, day in reports
    ]
    assert collect_rows(ask(countries.provider_coverage, qos=feed)) == [
        ("BRA", False, None, 0, None),
        ("BRA", False, "P", 1, date(2025, 10, 2)),
        ("BRA", False, "p", 1, OCTOBER),
        ("BRA", True, None, 1, OCTOBER),
    ]


def test_provider_feed_gaps_with_null_provider(ask):
    feed = [listed("a", report_date=f"2025-10-{day}") for day in (23, 26, 30)]
    assert collect_rows(ask(providers.provider_feed_gaps, qos=feed)) == [
        ("BRA", None, date(2025, 10, 27), date(2025, 10, 29), 3, 1, False),
        ("BRA", None, date(2025, 10, 31), date(2025, 11, 2), 3, 1, True),
    ]


def test_unconnected_school_counts(ask):
    states = [(1, "no"), (1, "no"), (1, "No"), (2, None), (99, "unknown"), (None, "no")]
    registry = [
        make_school(school_id, "a", country, connectivity_status=state)
        for school_id, (country, state) in enumerate(states)
    ]
    registry.append(
        make_school(9, "b", connectivity_status="unknown", deleted="2025-01-01")
    )
    counts_df = ask(countries.unconnected_school_counts, schools=registry)
    assert collect_rows(counts_df) == [(None, 1, 1), ("Kenya", 2, 0)]


def test_connectivity_rollup(ask):
    rollup_df = ask(
        countries.connectivity_rollup,
        [speed_test("2025-10-13 08:00"), speed_test("2025-10-10 08:00", "np")],
        registrations=[make_registration(at="2025-01-01", created="2025-01-01")],
        school_master=[
            listed(
                "ke",
                "KEN",
                admin1="A",
                admin2="x",
                connectivity=" YES ",
                num_students=10,
            ),
            listed("other", "KEN", admin1="A", connectivity="Yes", num_students=-5),
            listed("np", "NPL", num_students=7),
        ],
    )
    assert collect_rows(rollup_df) == [
        ("admin1", "KEN", "A", None, 2, 2, 10, 10, 1, 1, 1),
        ("admin1", "NPL", None, None, 1, 0, 7, 0, 0, 1, 0),
        ("admin2", "KEN", "A", None, 1, 1, 0, 0, 0, 0, 0),
        ("admin2", "KEN", "A", "x", 1, 1, 10, 10, 1, 1, 1),
        ("admin2", "NPL", None, None, 1, 0, 7, 0, 0, 1, 0),
        ("country", "KEN", None, None, 2, 2, 10, 10, 1, 1, 1),
        ("country", "NPL", None, None, 1, 0, 7, 0, 0, 1, 0),
        ("world", None, None, None, 3, 2, 17, 10, 1, 2, 1),
    ]


def test_bra_funding_comparison(ask):
    daily_speeds = [
        ("a", 1, 40.0),
        ("a", 31, 60.0),
        ("b", 1, 49.0),
        ("c", 1, 80.0),
        ("c", 2, None),
    ]
    comparison_df = ask(
        providers.bra_funding_comparison,
        school_master=[
            listed(uid, school_id_govt=uid, num_students=101) for uid in "abc"
        ],
        school_lists=[
            {"list_name": "funding", "school_id_govt": uid, "fund_install": flag}
            for uid, flag in [("a", "true"), ("b", "TRUE")]
        ],
        qos=[
            listed(uid, report_date=date(2025, 10, day), speed_download_mean=speed)
            for uid, day, speed in daily_speeds
        ],
    )
    assert collect_rows(comparison_df) == [
        (OCTOBER, "101-200", False, 1, 1, 1.0, 80.0),
        (OCTOBER, "101-200", True, 2, 1, 0.5, 49.5),
    ]


def test_provider_feed_daily(ask):
    def make_feed_row(sample_count, min_speed, mean_speed, max_speed):
        speed_stats = {
            "speed_download_min": min_speed,
            "speed_download_mean": mean_speed,
            "speed_download_max": max_speed,
        }
        return listed(
            "a",
            provider="P",
            sample_count=sample_count,
            inbound_traffic_sum=512.0,
            **speed_stats,
        )

    feed = [make_feed_row(1, 2.0, 3.0, 4.0)] * 2 + [
        make_feed_row(98, None, 9.0, 20.0),
        listed("a"),
    ]
    daily_df = ask(providers.provider_feed_daily, qos=feed)
    assert values(daily_df, *daily_df.columns[4:]) == [
        (None,) * 10,
        ("P", 100, 2.0, 5.0, 20.0, None, None, None, 1.5, None),
    ]


def test_router_busy_hours(ask):
    def make_router_sample(at, traffic, speed, uid="ke"):
        return listed(uid, sampled_at=at, inbound_traffic=traffic, speed_download=speed)

    samples = [
        *[make_router_sample("2025-10-06 05:00", 0.0, 4.0)] * 2,
        make_router_sample("2025-10-06 05:59", 100.0, None),
        make_router_sample("2025-10-05 21:00", None, 16.0),
        make_router_sample("2025-10-05 20:59", 1.0, 99.0),
        make_router_sample("2025-10-06 05:00", 1.0, 1.0, "closed"),
        make_router_sample(None, 1.0, 1.0),
    ]
    assert collect_rows(ask(providers.router_busy_hours, qos_raw=samples)) == [
        ("ke", 0, 1, None, None, 16.0, 1.0),
        ("ke", 8, 2, 50.0, 95.0, 4.0, 0.25),
    ]


def test_app_router_agreement(ask):
    samples = [("ke", "07:50", 30.0), ("ke", "07:50", 12.0), ("ke", "08:10", 24.0)]
    samples += [("ke", "08:00", None), ("np", "01:00", 1.0)]
    tests = [speed_test(f"2025-10-06 {at}") for at in ("08:00", "08:40", "08:40:01")]
    agreement_df = ask(
        providers.app_router_agreement,
        [*tests, speed_test(download=None), speed_test(uid="np"), speed_test(uid="fj")],
        qos_raw=[
            listed(uid, sampled_at=f"2025-10-06 {at}", speed_download=speed)
            for uid, at, speed in samples
        ],
    )
    assert collect_rows(agreement_df) == [
        ("ke", 3, 2, 20.0, 18.0, 6.0),
        ("np", 1, 0, None, None, None),
    ]


def test_source_integrity_audit(ask):
    audit_df = ask(
        quality.source_integrity_audit,
        [
            speed_test(),
            speed_test(uid="closed"),
            speed_test(None, None),
            speed_test(None),
        ],
        [make_ping(None, id=1, app_local_uuid="x")] * 3,
        schools=[
            make_school(1, "ke", last_weekly_status_id=1),
            make_school(2, "ke", 99, last_weekly_status_id=1),
            make_school(3, "ke", None, deleted="2025-01-01", last_weekly_status_id=2),
            make_school(4, "closed", deleted="2025-01-01"),
        ],
        school_status=[(1, 1, "weekly"), (2, 3, "daily"), (3, None, "daily")],
        school_master=[
            *(listed(uid, school_id_govt="1") for uid in "ab"),
            *map(listed, "cd"),
        ],
        qos=[listed("a"), listed("A")],
    )
    assert collect_rows(audit_df) == [
        ("measurements", "repeated_key", 4, 1),
        ("measurements", "unknown_school", 4, 2),
        ("pings", "repeated_key", 3, 2),
        ("pings", "unknown_school", 3, 0),
        ("qos", "unknown_school", 2, 1),
        ("qos_raw", "unknown_school", 0, 0),
        ("registrations", "unknown_school", 0, 0),
        ("school_master", "repeated_key", 4, 1),
        ("school_status", "unknown_school", 3, 1),
        ("schools", "broken_pointer", 4, 2),
        ("schools", "repeated_key", 4, 1),
        ("schools", "unknown_country", 4, 2),
    ]


def test_school_match_rate(ask):
    app_tests = [speed_test(uid=uid) for uid in ("ke", "ke", "closed", "", None)]
    mlab_tests = [
        make_mlab_test(govt_id, " KE ") for govt_id in ("007", "008", "", None)
    ]
    mlab_tests.append(make_mlab_test("007", None, None))
    assert collect_rows(ask(quality.school_match_rate, app_tests + mlab_tests)) == [
        ("App", OCTOBER, None, 5, 2, 1, 2, 0.4, 1),
        ("Mlab", None, None, 1, 0, 1, 0, 0.0, 0),
        ("Mlab", OCTOBER, "KE", 4, 1, 1, 2, 0.25, 1),
    ]


def test_installation_shared_by_many_schools_avoids_full_outer_join(spark):
    school_uids = [f"s{school_id}" for school_id in range(30)]
    data = create_datasets(
        spark,
        schools=[
            make_school(school_id, uid) for school_id, uid in enumerate(school_uids)
        ],
        pings=[
            make_ping(f"2025-10-0{day} 08:00", uid=uid)
            for uid in school_uids
            for day in (5, 6)
        ],
        measurements=[
            speed_test(f"2025-10-0{day} 08:00", uid)
            for uid in school_uids
            for day in (6, 7)
        ],
    )
    with without_broadcasts(spark):
        daily_df = data["ping_speed_daily"]
        assert "FullOuter" not in get_query_plan(daily_df)
        counts = values(
            daily_df.groupBy("local_date").count(), "day(local_date)", "count"
        )
    assert counts == [(5, 30), (6, 30 * 30), (7, 30)]
