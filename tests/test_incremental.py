"""Incremental updates must match a full rebuild while processing only the affected data."""

import re
from datetime import date

import pytest

from schoolsignal.distributed.sizes import BROADCAST_LIMIT_SETTING
from schoolsignal.operators.speed_tests import CONSOLIDATED_COLUMNS
from schoolsignal.operators.uptime import ping_hourly
from schoolsignal.plans import uptime_refresh, upsert
from schoolsignal.settings import DEFAULT_SETTINGS
from schoolsignal.sources.tables import Table
from tests.helpers import (
    assert_same_rows,
    collect_sorted_values,
    get_query_plan,
    session_conf,
    values,
)
from tests.samples import SCHOOLS, make_ping, make_school, speed_test, create_datasets


def test_upsert_applies_redeliveries_and_registry_changes(spark, tmp_path):
    table = upsert.get_consolidated_table(spark, tmp_path)

    def run_upsert(measurements, schools):
        data = create_datasets(spark, measurements=measurements, schools=schools)
        inputs = data["measurements"], data["school_lookup"], data["school_master"]
        return upsert.upsert_measurements(table, *inputs)

    mlab_fields = {
        "test_source": "MLab",
        "school_id_govt": "9",
        "client_info": '{"Country":"KE"}',
    }
    initial_batch = [
        speed_test("2025-09-01", id=1),
        speed_test("2025-09-02", "np", id=2),
        speed_test("2025-09-03", id=3, **mlab_fields),
        speed_test("2025-09-04", id=4),
    ]
    run_upsert(initial_batch, SCHOOLS)
    before_df = table.read()

    # Remove one school, add the one measurement 3 references, and change measurement 4's timestamp.
    registry = [row for row in SCHOOLS if row["school_uid"] != "np"]
    registry.append(make_school(9, "new", external_id="9"))
    new_batch = [
        initial_batch[0],
        speed_test("2025-09-05", id=4),
        speed_test(None, id=5),
    ]
    assert run_upsert(new_batch, registry) == {
        f"2025-09-0{n}" for n in (2, 3, 4, 5)
    } | {None}

    rebuilt = create_datasets(
        spark, measurements=initial_batch[1:3] + new_batch, schools=registry
    )
    assert_same_rows(
        table.read().select(*CONSOLIDATED_COLUMNS), rebuilt["measurement_data"]
    )
    changes_df = upsert.classify_changes(before_df, table.read(), CONSOLIDATED_COLUMNS)
    change_types = collect_sorted_values(changes_df, "measurement_id", "change_type")
    assert change_types == ["unchanged", "updated", "updated", "updated", "inserted"]
    assert run_upsert(new_batch, registry) == set()


def test_upsert_detects_value_moved_to_adjacent_column(spark, tmp_path):
    table = upsert.get_consolidated_table(spark, tmp_path)
    for column in ("installed_path", "windows_username"):
        data = create_datasets(
            spark, measurements=[speed_test("2025-09-01", **{column: "x"})]
        )
        inputs = data["measurements"], data["school_lookup"], data["school_master"]
        assert upsert.upsert_measurements(table, *inputs) == {"2025-09-01"}
    assert values(table.read(), "installed_path", "windows_username") == [(None, "x")]


def test_upsert_scans_history_only_for_changed_schools(spark, tmp_path, monkeypatch):
    table = upsert.get_consolidated_table(spark, tmp_path)
    scanned_uids = []
    original_outdated_dates = upsert._outdated_dates

    def spy_outdated_dates(stored, directory):
        scanned_uids.append(values(stored, "school_uid"))
        return original_outdated_dates(stored, directory)

    def run_upsert(measurements, schools):
        data = create_datasets(spark, measurements=measurements, schools=schools)
        inputs = data["measurements"], data["school_lookup"], data["school_master"]
        upsert.upsert_measurements(table, *inputs)

    monkeypatch.setattr(upsert, "_outdated_dates", spy_outdated_dates)
    run_upsert([speed_test(id=1)], SCHOOLS)
    run_upsert([speed_test(uid="np", id=2)], SCHOOLS)
    assert scanned_uids == []

    # Fail the job before it saves the new school directory, then revert the registry change.
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "replace", None)
        run_upsert([], SCHOOLS[1:])
    run_upsert([], SCHOOLS)
    assert scanned_uids == [["ke"], ["ke", "np"]]
    assert values(table.read(), "country") == ["Kenya", "Nepal"]


def test_upsert_updates_existing_rows_without_shuffling_by_school(
    spark, tmp_path, monkeypatch
):
    table = upsert.get_consolidated_table(spark, tmp_path)
    plans = []
    original_replace_partitions = Table.replace_partitions

    def spy_replace_partitions(self, dates, df, notes):
        plans.append(get_query_plan(df))
        original_replace_partitions(self, dates, df, notes)

    def run_upsert(measurements, schools):
        data = create_datasets(spark, measurements=measurements, schools=schools)
        inputs = data["measurements"], data["school_lookup"], data["school_master"]
        upsert.upsert_measurements(table, *inputs)

    run_upsert([speed_test(id=1), speed_test(uid="np", id=2)], SCHOOLS)
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    small_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        BROADCAST_LIMIT_SETTING: "400",
    }
    with session_conf(spark, small_broadcast_conf):
        run_upsert([speed_test(uid="np", id=3)], SCHOOLS[1:])
    (plan,) = plans
    assert not re.search(r"hashpartitioning\(.*match_id", plan)
    assert collect_sorted_values(table.read(), "measurement_id", "country") == [
        None,
        "Nepal",
        "Nepal",
    ]


def test_incremental_refresh_from_new_batches_counts_each_ping_once(spark, tmp_path):
    table = uptime_refresh.get_hourly_table(spark, tmp_path)
    lookup_df = create_datasets(spark)["school_lookup"]

    def run_refresh(pings, run_date):
        pings_df = create_datasets(spark, pings=pings)["pings"]
        uptime_refresh.refresh_hourly_incrementally(
            table, pings_df, lookup_df, run_date
        )
        return values(table.read(), "local_hour", "ping_records")

    first_batch = [
        make_ping("2025-10-20 06:00", id=1),
        make_ping("2025-10-20 07:00", id=2),
    ]
    second_batch = [
        make_ping("2025-10-20 08:00", id=3, created_at="2025-10-28"),
        make_ping("2025-10-20 07:15", id=4, created_at=None),
        make_ping("2025-10-20 08:15", id=5, created_at="2025-11-04"),
    ]
    third_batch = [make_ping("2025-10-20 09:00", id=6, created_at="2025-11-05")]
    assert run_refresh(first_batch, date(2025, 10, 27)) == [(9, 1), (10, 1)]
    for batch in (second_batch, second_batch, []):
        assert run_refresh(batch, date(2025, 11, 3)) == [(9, 1), (10, 2), (11, 2)]
    assert run_refresh(second_batch[2:] + third_batch, date(2025, 11, 10)) == [
        (9, 1),
        (10, 2),
        (11, 2),
        (12, 1),
    ]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    initial_pings = [
        make_ping("2025-07-30 08:00"),
        # The new lookback cutoff splits both this local hour and the aggregate of unmatched pings.
        make_ping("2025-08-04 23:30", uid="np"),
        make_ping("2025-08-05 00:05", uid="np"),
        make_ping("2025-08-01", uid="closed"),
        make_ping("2025-09-01", uid="closed"),
        make_ping("2025-09-10 08:00"),
        make_ping("2025-09-20 08:00"),
        make_ping("2025-10-20 08:00"),
    ]
    late_pings = [
        make_ping("2025-09-10 08:15", False, created_at="2025-10-30"),
        make_ping("2025-09-10 08:30", created_at=None),
        make_ping("2025-10-21 08:00"),
        make_ping("2025-07-30 08:15", created_at="2025-10-30"),
        make_ping("2025-12-24 08:00", created_at="2025-11-04"),
    ]
    table = uptime_refresh.get_hourly_table(spark, tmp_path)
    current_data = create_datasets(spark, pings=initial_pings + late_pings)
    lookup_df = current_data["school_lookup"]
    initial_df = create_datasets(spark, pings=initial_pings)["pings"]
    uptime_refresh.refresh_hourly_incrementally(
        table, initial_df, lookup_df, date(2025, 10, 27)
    )
    unaffected_files = table.read(["2025-09-20"]).inputFiles()

    for _ in range(2):
        uptime_refresh.refresh_hourly_incrementally(
            table, current_data["pings"], lookup_df, DEFAULT_SETTINGS.run_date
        )
        assert_same_rows(table.read().drop("parts"), current_data["ping_hourly"])
    assert table.read(["2025-09-20"]).inputFiles() == unaffected_files
    assert "2025-07-30" not in table.partitions()

    for run_date, lookback_days in [
        (date(2025, 11, 10), 60),
        (date(2025, 11, 10), 120),
    ]:
        uptime_refresh.refresh_hourly_incrementally(
            table, current_data["pings"], lookup_df, run_date, lookback_days
        )
        rebuilt_df = ping_hourly(
            current_data["pings"], lookup_df, run_date, lookback_days
        )
        assert_same_rows(table.read().drop("parts"), rebuilt_df)


def test_rebuild_country_preserves_other_partitions(spark, tmp_path):
    table = uptime_refresh.get_daily_table(spark, tmp_path)

    def make_inputs(uids, run_number):
        pings = [make_ping("2025-10-06", uid=uid) for uid in uids]
        data = create_datasets(
            spark, pings=pings, schools=[*SCHOOLS, make_school(9, "stateless", 99)]
        )
        return (
            data["pings"],
            data["registry_zones"],
            DEFAULT_SETTINGS.ping_start,
            run_number,
        )

    all_uids = ["ke", "np", "stateless"]
    uptime_refresh.store_daily_uptime(table, *make_inputs(all_uids, 1))
    unaffected_files = set(table.read(["Nepal", None]).inputFiles())
    for _ in range(2):
        uptime_refresh.rebuild_country(table, "Kenya", *make_inputs(2 * all_uids, 2))
        assert values(table.read(), "country", "ping_records", "run_number") == [
            (None, 1, 1),
            ("Kenya", 2, 2),
            ("Nepal", 1, 1),
        ]
    uptime_refresh.rebuild_country(table, "Kenya", *make_inputs([], 3))
    assert set(table.read().inputFiles()) == unaffected_files
