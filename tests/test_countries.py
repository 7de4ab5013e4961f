"""Tests for country summaries."""

from datetime import date

from schoolsignal.operators.countries import connectivity_changes, growth_timeline
from schoolsignal.queries.countries import connectivity_rollup
from tests.helpers import collect_sorted_values, utc, values, write_inputs
from tests.samples import make_school, create_datasets


def make_registration_rows(registered_at):
    return [
        {
            "rt_registered": True,
            "rt_registration_date": utc(registered_at),
            "deleted": None,
        }
    ]


def test_school_with_conflicting_statuses_is_unclassified(spark):
    states = [("good", None), ("no", False), ("no", None)]
    schools = [
        make_school(
            n, f"s{n}", connectivity_status=status, last_weekly_status_id=10 + n
        )
        for n, (status, _) in enumerate(states)
    ]
    statuses = [
        (10 + n, n, "weekly", 2025, 1, is_connected)
        for n, (_, is_connected) in enumerate(states)
    ]
    mismatched_school = make_school(
        5, "np", 2, connectivity_status="good", last_weekly_status_id=10
    )
    datasets = create_datasets(
        spark, schools=[*schools, mismatched_school], school_status=statuses
    )
    columns = (
        "mapped_schools",
        "connected_pct",
        "not_connected_schools",
        "unknown_schools",
    )
    assert collect_sorted_values(
        datasets["connectivity_shares"], "country", *columns
    ) == [
        (3, 33.33, 1, 0),
        (1, None, None, None),
    ]


def test_realtime_count_is_separate_row_on_day_without_connected_schools(spark):
    schools = [
        make_school(
            1,
            "a",
            created="2025-11-01",
            rt_registrations=make_registration_rows("2025-11-02 23:59"),
        ),
        make_school(
            2,
            "b",
            created="2025-11-01",
            rt_registrations=make_registration_rows("2025-11-03 00:00"),
        ),
    ]
    daily_statuses = [
        {"id": n, "school_id": n, "cadence": "daily", "created": "2025-11-01"}
        for n in (1, 2)
    ]
    daily_df = create_datasets(spark, schools=schools, school_status=daily_statuses)[
        "realtime_connectivity"
    ]
    assert values(
        daily_df, "schools_added", "connected_schools", "realtime_schools"
    ) == [
        (0, 0, 1),
        (2, 0, 0),
    ]
    totals_df = growth_timeline(daily_df, date(2025, 11, 3))
    assert values(totals_df, "day(status_date)", "monitored_share") == [
        (1, 0.5),
        (2, 0.5),
        (3, 0.5),
    ]


def test_missing_funnel_stage_is_null_and_feed_can_be_filtered_by_provider(spark):
    qos_rows = [
        ("MNG", "a", None, "Mongolia"),
        ("MNG", "b", None, "Other"),
        ("KEN", None),
    ]
    summary_df = create_datasets(spark, qos=qos_rows)["funnel_summary"]
    assert values(summary_df, "country", "feed_schools", "app_schools") == [
        ("Fiji", None, None),
        ("Kenya", 0, None),
        ("Mongolia", 1, None),
        ("Nepal", None, None),
    ]


def test_connectivity_changes_compare_with_last_known_weekly_status(spark):
    records = [
        (2024, 52, False, None),
        (2025, 1, None, None),
        (2025, 2, False, None),
        (2025, 2, True, None),
        (2025, 3, True, "2025-02-01"),
        (2025, 9, False, None),
    ]
    fields = ("iso_year", "iso_week", "connectivity", "deleted")
    statuses = [
        {"id": n, "school_id": 1, "cadence": "weekly"} | dict(zip(fields, record))
        for n, record in enumerate(records)
    ]
    datasets = create_datasets(spark, school_status=statuses)
    changes_df = connectivity_changes(
        datasets["schools"], datasets["school_status"], datasets["countries"]
    )
    assert values(
        changes_df, "iso_year", "iso_week", "came_online", "went_offline"
    ) == [
        (2024, 52, 0, 0),
        (2025, 2, 1, 0),
        (2025, 9, 0, 1),
    ]


def test_rollup_includes_world_total_for_empty_input(spark, tmp_path):
    totals_df = connectivity_rollup(spark, write_inputs(tmp_path))
    assert values(totals_df, "area_level", "schools", "students") == [("world", 0, 0)]
