"""Tests for the consistency score and its append-only weekly snapshots."""

from datetime import date

import pytest

from schoolsignal import Settings
from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.refresh import get_output_table
from schoolsignal.plans.snapshots import append_due_snapshots, append_snapshot
from schoolsignal.queries.consistency import consistency_history
from tests.helpers import assert_same_rows, collect_sorted_values, values, write_inputs
from tests.samples import REFERENCE_TABLES, with_sequential_ids, make_school, speed_test


def make_january_tests(uid, days, tests_per_day):
    return [
        speed_test(f"2024-01-{day:02} 08:00", uid)
        for day in days
        for _ in range(tests_per_day)
    ]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Write inputs where one school tests frequently for a week and stops, while two others ramp up."""
    measurements = make_january_tests("a", range(1, 6), 4)
    for uid in "bc":
        measurements += make_january_tests(uid, range(1, 6), 1) + make_january_tests(
            uid, range(9, 13), 4
        )
    schools = [make_school(n, uid) for n, uid in enumerate("abc")]
    tables = REFERENCE_TABLES | {
        "schools": schools,
        "measurements": with_sequential_ids(measurements),
    }
    return write_inputs(tmp_path_factory.mktemp("january"), **tables)


@pytest.fixture(scope="module")
def history(spark, inputs):
    return consistency_history(
        spark, inputs, settings=Settings(run_date=date(2024, 1, 15))
    )


def test_score_deteriorates_when_school_stops_reporting(history):
    columns = (
        "school_weekdays",
        "consistency_score",
        "classification",
        "classification_rank",
    )
    trend_columns = "score_delta", "deterioration_reason_short"
    assert collect_sorted_values(
        history.filter("school_uid = 'a'"), "snapshot_date", *columns, *trend_columns
    ) == [
        (1, None, None, 0, None, None),
        (6, 83.3, "Excellent", 5, None, None),
        (11, 45.5, "Moderate", 3, -37.8, "both"),
    ]


def test_tied_schools_share_biggest_gainer_flag_but_not_rank(history):
    columns = (
        "country_rank",
        "country_rank_delta",
        "is_biggest_gainer",
        "is_biggest_decliner",
    )
    assert collect_sorted_values(
        history.filter("snapshot_date = '2024-01-15'"), "school_uid", *columns
    ) == [
        (3, -2, False, True),
        (1, 1, True, False),
        (2, 1, True, False),
    ]
    assert values(history.filter("NOT data_sufficient"), "country_rank") == [None] * 3


def test_append_matches_backfill_without_rewriting_files(
    spark, inputs, history, tmp_path
):
    consistency_history(
        spark, inputs, str(tmp_path), Settings(run_date=date(2024, 1, 8))
    )
    table = get_output_table(spark, str(tmp_path), "consistency_history")
    tests_df = Datasets(spark, inputs)["located_app_tests"]
    original_files = set(table.read().inputFiles())

    assert append_snapshot(table, tests_df, date(2024, 1, 15))
    assert not append_snapshot(table, tests_df, date(2024, 1, 15))
    assert_same_rows(table.read(), history)
    assert original_files < set(table.read().inputFiles())

    with pytest.raises(ValueError, match="Tuesday"):
        append_snapshot(table, tests_df, date(2024, 1, 23))
    with pytest.raises(ValueError, match="already reaches"):
        append_snapshot(table, tests_df, date(2023, 12, 25))
    with pytest.raises(FileExistsError):
        consistency_history(spark, inputs, str(tmp_path))


def test_append_due_snapshots_scans_input_once_and_matches_backfill(
    spark, inputs, history, tmp_path
):
    table = get_output_table(spark, str(tmp_path), "consistency_history")
    table.create(history.filter("snapshot_date = '2024-01-01'"))
    tests_df = Datasets(spark, inputs)["located_app_tests"]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = tests_df.mapInArrow(count_rows, tests_df.schema)
    for day in (15, 21):
        append_due_snapshots(
            table, instrumented_df, Settings(run_date=date(2024, 1, day))
        )
    assert rows_read.value == tests_df.count()
    assert_same_rows(table.read(), history)
