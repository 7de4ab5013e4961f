"""Tests that streaming jobs match batch results despite late-arriving data and restarts."""

import uuid
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from schoolsignal.operators import consistency
from schoolsignal.operators.routers import router_daily_stats
from schoolsignal.settings import DEFAULT_SETTINGS
from schoolsignal.sources.scratch import materialize
from schoolsignal.streaming import heartbeats, pings, routers, sinks, speed_tests
from schoolsignal.streaming.arrivals import run_available_now, read_file_stream
from schoolsignal.streaming.sinks import BatchTable
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted_values,
    utc,
    values,
)
from tests.samples import SCHOOLS, make_ping, make_school, speed_test, create_datasets


@pytest.fixture(scope="module")
def lookup(spark):
    lookup_df = materialize(create_datasets(spark)["school_lookup"])
    return lambda: lookup_df


def write_source_file(base_dir, table_name, rows):
    (base_dir / table_name).mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        base_dir / table_name / f"{uuid.uuid4().hex}.parquet",
    )


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a job on two batches of raw tables and returns its directory.

    The second batch fails twice: before its output is written, and again after the write but
    before Spark commits the batch. Every append is compacted immediately.
    """
    monkeypatch.setattr(sinks, "MAX_FOLDERS_PER_PARTITION", 1)
    original_apply = BatchTable.apply

    def make_failing_apply(fail_after_write):
        def failing_apply(table, *args):
            if fail_after_write:
                original_apply(table, *args)
            raise RuntimeError("stopped")

        return failing_apply

    def run_with_failures(job, first_batch, second_batch, *job_args):
        def write_batch(batch):
            for table_name, rows in batch.items():
                write_source_file(tmp_path, table_name, rows)

        def run_job():
            streams = [
                read_file_stream(spark, table_name, tmp_path / table_name)
                for table_name in first_batch
            ]
            run_available_now(job(*streams, *job_args, tmp_path / "job"))

        write_batch(first_batch)
        run_job()
        write_batch(second_batch)
        for fail_after_write in (False, True):
            with monkeypatch.context() as patch:
                patch.setattr(BatchTable, "apply", make_failing_apply(fail_after_write))
                with pytest.raises(StreamingQueryException, match="stopped"):
                    run_job()
        run_job()
        return tmp_path / "job"

    return run_with_failures


def test_each_measurement_is_validated_exactly_once(spark, run, lookup):
    first_batch = [speed_test(id=1), speed_test(id=2, test_source="other")]
    # The JSON payload is deliberately truncated.
    second_batch = [
        speed_test(None, None, id=3, results='{"NDTResult.S2C":'),
        speed_test(id=4),
    ]
    batches = {"measurements": first_batch}, {"measurements": second_batch}
    job_dir = run(speed_tests.validate_tests, *batches, lookup)
    validated_df = speed_tests.validated_tests(spark, job_dir)
    assert values(validated_df, "measurement_id", "iso3_code", "pass_fail_overall") == [
        (1, "KEN", "pass"),
        (3, None, "fail"),
        (4, "KEN", "pass"),
    ]


def test_late_measurement_does_not_overwrite_latest_app_version(spark, run):
    first_batch = [
        speed_test("2025-11-01", id=1),
        speed_test("2025-01-01", id=2, browser_id="quiet"),
    ]
    second_batch = [
        speed_test("2025-10-01", id=3, app_version="1.0.0"),
        speed_test(None, id=4),
    ]
    job_dir = run(
        speed_tests.track_devices,
        {"measurements": first_batch},
        {"measurements": second_batch},
    )
    devices_df = speed_tests.device_status(spark, job_dir, DEFAULT_SETTINGS.run_date)
    columns = "tests", "first_seen", "last_app_version", "install_status"
    assert collect_sorted_values(devices_df, "browser_id", *columns) == [
        (2, utc("2025-10-01"), None, "live"),
        (1, utc("2025-01-01"), None, "drop-off"),
    ]


def test_window_counts_match_batch_metrics(spark, run, lookup):
    first_batch = [speed_test(id=i) for i in range(3)] + [
        speed_test("2025-10-30 08:00", id=3)
    ]
    second_batch = [
        speed_test(id=4, notes="manual"),
        speed_test("2023-12-29 08:00", "np", id=5),
    ]
    batches = {"measurements": first_batch}, {"measurements": second_batch}
    job_dir = run(speed_tests.count_window_activity, *batches, lookup)
    windows_df = speed_tests.window_activity(spark, job_dir, DEFAULT_SETTINGS.run_date)
    tests_df = create_datasets(spark, measurements=first_batch + second_batch)[
        "located_app_tests"
    ]
    expected_df = consistency.compute_window_metrics(
        tests_df, date(2024, 1, 1), DEFAULT_SETTINGS.run_date
    )
    assert_same_rows(windows_df, expected_df.select(*windows_df.columns))
    assert max(values(windows_df, "days_meeting_target")) == 1


def test_hourly_uptime_includes_late_pings_and_ignores_duplicates(spark, run, lookup):
    original = make_ping("2025-10-06 02:15", uid="np", id=1, latency=10.0)
    first_batch = [
        original,
        make_ping("2031-01-01", id=2),
        make_ping("2025-10-06", uid="closed", id=3),
    ]
    second_batch = [
        original,
        original,
        make_ping("2025-10-06 03:00", False, "np", id=4, latency=30.0),
    ]
    job_dir = run(
        pings.count_hourly_uptime,
        {"pings": first_batch},
        {"pings": second_batch},
        lookup,
    )
    hourly_df = pings.hourly_uptime(spark, job_dir)
    assert collect_sorted_values(
        hourly_df, "local_date_hour", "ping_records", "uptime", "latency_ping"
    ) == [
        (2, 0.5, 20.0),
        (1, 1.0, None),
    ]


def test_late_ping_merges_two_sessions_across_midnight(spark, run):
    timestamps = [
        "2025-10-05 23:40",
        "2025-10-06 00:40",
        "2025-10-06 01:10:01",
        "2025-10-01 08:00",
    ]
    first_batch = [make_ping(ts, id=i) for i, ts in enumerate(timestamps)]
    first_batch.append(make_ping("2025-10-06 00:10", id=8, browser_id="other"))
    second_batch = [first_batch[0], make_ping("2025-10-06 00:10", False, id=9)]
    job_dir = run(pings.track_sessions, {"pings": first_batch}, {"pings": second_batch})
    assert values(
        pings.sessions(spark, job_dir), "session_end", "pings", "failed_pings"
    ) == [
        (utc("2025-10-01 08:00"), 1, 0),
        (utc("2025-10-06 00:10"), 1, 0),
        (utc("2025-10-06 00:40"), 3, 1),
        (utc("2025-10-06 01:10:01"), 1, 0),
    ]


def test_late_pings_merge_into_multi_day_session(spark, run):
    continuous_pings = [
        make_ping(utc("2025-10-01") + timedelta(minutes=30 * i), id=i)
        for i in range(200)
    ]
    late_pings = [
        make_ping("2025-09-30 23:45", id=-1),
        make_ping("2025-10-02 12:10", id=-2),
    ]
    job_dir = run(
        pings.track_sessions, {"pings": continuous_pings}, {"pings": late_pings}
    )
    actual = values(pings.sessions(spark, job_dir), "session_start", "pings")
    assert actual == [(utc("2025-09-30 23:45"), 202)]


def test_outage_join_matches_late_rows_from_either_stream(spark, run):
    failed_ping = make_ping("2025-10-05 23:50", False, id=1)
    first_batch = {
        "measurements": [speed_test("2025-10-05 23:55", id=1)],
        "pings": [failed_ping],
    }
    second_batch = {
        "measurements": [speed_test("2025-10-06 00:05", id=2)],
        "pings": [
            failed_ping,
            make_ping("2025-10-06 00:10", False, id=2),
            make_ping("2025-10-06 00:20:01", False, id=3),
            make_ping("2025-10-06 00:00", id=4),
        ],
    }
    matches_df = pings.outage_matches(
        spark, run(pings.match_tests_to_outages, first_batch, second_batch)
    )
    assert values(matches_df, "measurement_id", "ping_id", "offset_seconds") == [
        (1, 1, -300.0),
        (1, 2, 900.0),
        (2, 1, -900.0),
        (2, 2, 300.0),
    ]


def test_router_daily_stats_match_batch_results(spark, run):
    def make_samples(**speeds_by_school):
        return [
            {"school_uid": uid, "speed_download": speed, "inbound_traffic": speed}
            | {
                "iso3_code": "MNG",
                "report_date": None if uid == "undated" else "2025-10-06",
            }
            for uid in speeds_by_school
            for speed in speeds_by_school[uid]
        ]

    first_batch = make_samples(
        both=[1.0, 2.5, None], steady=[1e8] * 2, blank=[None], undated=[1.0], old=[4.0]
    )
    second_batch = make_samples(
        both=[9.0, 9.0, 7.5], steady=[1e8], blank=[3.0, 5.0], undated=[None]
    )
    job_dir = run(
        routers.summarise_router_days,
        {"qos_raw": first_batch},
        {"qos_raw": second_batch},
    )
    expected_df = router_daily_stats(
        create_df(spark, "qos_raw", first_batch + second_batch)
    )
    assert_same_rows(routers.router_days(spark, job_dir), expected_df)


@pytest.mark.parametrize("order", [1, -1])
def test_heartbeats_count_every_ping_regardless_of_arrival_order(spark, run, order):
    later_pings = [
        make_ping("2025-10-06 10:40"),
        make_ping("2025-10-06 10:01", False),
        make_ping("2025-10-06 10:03", None, "mn"),
    ]
    earlier_pings = [
        make_ping("2025-10-06 10:05", False, "np"),
        make_ping("2025-10-06 10:14"),
        make_ping("2025-09-01", uid="fj", created_at="2025-10-06 10:10"),
        make_ping("1969-12-31 23:50", uid="old"),
    ]
    batches = [{"pings": later_pings}, {"pings": earlier_pings}][::order]
    windows_df = heartbeats.school_heartbeats(
        spark, run(heartbeats.record_heartbeats, *batches)
    )
    minute_exprs = "minute(window_start)", "minute(last_received_at)"
    assert values(windows_df, "school_uid", *minute_exprs, "state") == [
        ("fj", 0, 10, "backlog"),
        ("ke", 0, 14, "online"),
        ("ke", 30, 40, "online"),
        ("mn", 0, 3, "unknown"),
        ("np", 0, 5, "failing"),
        ("old", 45, 50, "online"),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (pings.count_hourly_uptime, "pings"),
        (pings.track_sessions, "pings"),
        (speed_tests.track_devices, "measurements"),
        (speed_tests.count_window_activity, "measurements"),
        (routers.summarise_router_days, "qos_raw"),
    ],
)
def test_single_row_batch_has_bounded_write_amplification(spark, tmp_path, job, table):
    def make_row(row_id):
        uid = f"s{row_id % 10_000}"
        return {
            "pings": make_ping("2025-10-06 08:00", uid=uid, id=row_id),
            "measurements": speed_test(uid=uid, id=row_id),
            "qos_raw": {"school_uid": uid, "report_date": "2025-10-06"},
        }[table]

    datasets = create_datasets(
        spark, schools=[make_school(i, f"s{i}") for i in range(10_000)]
    )
    needs_lookup = job in (pings.count_hourly_uptime, speed_tests.count_window_activity)
    job_args = [lambda: datasets["school_lookup"]] * needs_lookup
    stored_row_counts = []
    for row_ids in (range(10_000), [10_000]):
        write_source_file(tmp_path, table, map(make_row, row_ids))
        run_available_now(
            job(
                read_file_stream(spark, table, tmp_path / table),
                *job_args,
                tmp_path / "job",
            )
        )
        files = (tmp_path / "job").rglob("*.parquet")
        stored_row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert stored_row_counts[0] >= 10_000
    assert 1 <= stored_row_counts[1] - stored_row_counts[0] <= 5


def test_running_job_compacts_rows_and_removes_superseded_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(sinks, "READER_GRACE", timedelta(0))
    for speed in (1.0, 2.0, 6.0):
        write_source_file(tmp_path, "qos_raw", [{"speed_download": speed}])
    stream_df = read_file_stream(
        spark, "qos_raw", tmp_path / "qos_raw", files_per_batch=1
    )
    run_available_now(routers.summarise_router_days(stream_df, tmp_path / "job"))
    (file,) = (tmp_path / "job").rglob("*.parquet")
    assert pq.read_metadata(file).num_rows == 1
    daily_df = routers.router_days(spark, tmp_path / "job")
    assert values(daily_df, "speed_download_mean", "speed_download_stdev") == [
        (3.0, 7**0.5)
    ]


def test_running_job_picks_up_newly_registered_school(spark, tmp_path):
    registry_snapshots = iter([SCHOOLS, [*SCHOOLS, make_school(9, "new")]])
    for ping_id in range(2):
        write_source_file(
            tmp_path, "pings", [make_ping("2025-10-06", uid="new", id=ping_id)]
        )
    stream_df = read_file_stream(spark, "pings", tmp_path / "pings", files_per_batch=1)

    def load_lookup():
        return create_datasets(spark, schools=next(registry_snapshots))["school_lookup"]

    run_available_now(
        pings.count_hourly_uptime(stream_df, load_lookup, tmp_path / "job")
    )
    hourly_df = pings.hourly_uptime(spark, tmp_path / "job")
    assert values(hourly_df, "school_uid", "ping_records") == [("new", 1)]


def test_batch_table_rejects_stream_with_lost_checkpoint(spark, tmp_path):
    table = BatchTable(spark, tmp_path, "hours")
    table.apply(5, create_df(spark, "period date, n int"))
    with pytest.raises(RuntimeError, match="holds batch 5"):
        table.holds(0)
