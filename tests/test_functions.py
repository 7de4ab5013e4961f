"""Tests for row-level column expressions."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from schoolsignal.functions import dates, labels, numbers, versions
from tests.helpers import create_df, collect_records


def evaluate(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["x"]
        for row in collect_records(
            create_df(spark, schema, rows).select(expression.alias("x"))
        )
    ]


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-60, 61)
        for denominator in (1, 3, 8, 40, 200)
    ]
    expected = [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in pairs
    ]
    undefined_pairs = [(1, 0), (None, 2), (2, None)]
    actual = evaluate(
        spark,
        numbers.rounded_ratio("a", "b", 2),
        "a int, b int",
        pairs + undefined_pairs,
    )
    assert actual == expected + [None] * 3


def test_unit_conversions(spark):
    speeds = evaluate(
        spark,
        numbers.kilobits_to_megabits("v"),
        "v double",
        [12_340.0, 1005.0, -1005.0, None],
    )
    assert speeds == [12.34, 1.01, -1.01, None]
    assert evaluate(
        spark, numbers.bytes_to_gigabytes("v"), "v bigint", [1_048_576_999, 999]
    ) == [1.0, 0.0]


def test_count_weekdays_between_matches_brute_force(spark):
    start_dates = [date(2023, 12, 25) + timedelta(offset) for offset in range(7)]
    date_ranges = [
        (start, start + timedelta(length))
        for start in start_dates
        for length in range(32)
    ]
    expected = [
        sum((start + timedelta(n)).weekday() < 5 for n in range((end - start).days + 1))
        for start, end in date_ranges
    ]
    assert (
        evaluate(
            spark, dates.count_weekdays_between("a", "b"), "a date, b date", date_ranges
        )
        == expected
    )


def test_snapshot_dates_covering_matches_range_join(spark):
    start_date = date(2024, 1, 1)
    end_date = date(2024, 3, 6)
    mondays = [start_date + timedelta(weeks=n) for n in range(10)]
    days = [start_date + timedelta(n) for n in range(-40, 80)]
    expected = [[m for m in mondays if 0 <= (m - d).days <= 30] or None for d in days]
    snapshot_dates = dates.snapshot_dates_covering("d", start_date, end_date, 30)
    assert evaluate(spark, snapshot_dates, "d date", days) == expected


def test_whole_days_between_uses_elapsed_time_not_calendar_days(spark):
    elapsed_days = dates.whole_days_between("t", dates.midnight(date(2024, 1, 23)))
    timestamps = [
        "2024-01-01 23:00",
        "2024-01-01 00:00",
        "2024-01-23 23:00",
        "2024-01-24 00:00",
        None,
    ]
    assert evaluate(spark, elapsed_days, "t timestamp", timestamps) == [
        21,
        22,
        0,
        -1,
        None,
    ]


def test_parse_date_prefix_requires_valid_iso_date(spark):
    strings = [
        "2024-02-29T08:00",
        "2025-02-29",
        "0000-01-01",
        "2024-2-9",
        "31/10/2025",
        "",
        None,
    ]
    actual = evaluate(spark, dates.parse_date_prefix("t"), "t string", strings)
    assert actual == [date(2024, 2, 29)] + [None] * 6


def test_version_sort_key_parses_numeric_parts(spark):
    cases = {
        "1.0.10": [1, 0, 10],
        "1.2": [1, 2, None],
        "2.0.1-beta": [2, 0, None],
        "+1. 2.3\n": [None, None, None],
        "1234567890.0.1.9": [None, 0, 1],
        "mlab": [None, None, None],
    }
    assert evaluate(spark, versions.version_sort_key("v"), "v string", cases) == list(
        cases.values()
    )


def test_install_status_boundaries(spark):
    actual = evaluate(
        spark, labels.install_status("d"), "d int", [-1, 21, 22, 30, 31, None]
    )
    assert actual == ["live", "live", "at-risk", "at-risk", "drop-off", "Unknown"]


def test_overrides_handle_special_characters_and_skip_unmatched_keys(spark):
    strings = [
        "Côte d'Ivoire",
        "back\\slash\\",
        "') OR true --",
        "${spark.app.name}",
        "",
    ]
    overridden = labels.apply_overrides("v", "k", {text: text for text in strings})
    rows = [(key, "old") for key in [*strings, "other", None]]
    assert evaluate(spark, overridden, "k string, v string", rows) == [
        *strings,
        "old",
        "old",
    ]
