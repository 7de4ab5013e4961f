"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from schoolsignal.cli import main
from schoolsignal.sources.tables import Table
from tests.helpers import arrow_table, utc, values, write_inputs
from tests.samples import REFERENCE_TABLES, with_sequential_ids, make_ping, speed_test


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on sample input and reads one of its output tables."""
    input_dir = write_inputs(
        tmp_path / "in",
        **REFERENCE_TABLES,
        pings=with_sequential_ids(
            [make_ping("2025-10-06"), make_ping("2025-10-20", uid="np")]
        ),
        measurements=with_sequential_ids([speed_test()]),
        school_master=[("mn", "MNG")],
        registrations=[{"school_uid": "mn", "created": "2024-05-01"}],
    )

    def run_and_read(table_name, *args):
        main([*map(str, args), "--input", input_dir, "--output", str(tmp_path / "out")])
        return Table(spark, tmp_path / "out" / table_name).read()

    return run_and_read


def test_refresh_applies_cli_settings(run, capsys):
    options = (
        "--tables",
        "ping_hourly",
        "--run-date",
        "2025-10-21",
        "--lookback-days",
        "7",
    )
    assert values(run("ping_hourly", "refresh", *options), "school_uid") == ["np"]
    assert "ping_hourly" in capsys.readouterr().out


def test_reads_corrections_from_file(run, tmp_path):
    corrections_path = tmp_path / "corrections.json"
    corrections_path.write_text('{"mn": "2024-05-05 09:30"}')
    output_df = run(
        "mng_registered",
        "query",
        "mng_registered",
        "--first-test-corrections",
        corrections_path,
    )
    assert values(output_df, "app_first_measurement_date") == [utc("2024-05-05 09:30")]


def test_query_command_writes_output_table(run):
    assert run("school_lookup", "query", "school_lookup").count() == 4
    assert run("country_versions", "query", "country_versions").isEmpty()


def test_sql_command_queries_output_tables(run, tmp_path, capsys):
    run("school_lookup", "query", "school_lookup")
    run("ping_hourly", "refresh", "--tables", "ping_hourly", "--run-date", "2025-10-21")
    capsys.readouterr()
    statement = (
        "SELECT max(zone_name) FROM ping_hourly JOIN school_lookup USING (school_uid)"
    )
    main(["sql", statement, "--tables", str(tmp_path / "out")])
    assert "Asia/Kathmandu" in capsys.readouterr().out


def test_incremental_jobs(run, tmp_path):
    batch_path = tmp_path / "in" / "measurements.parquet"
    assert run("measurement_data_current", "merge-tests", batch_path).count() == 1
    assert (
        run("ping_hourly_current", "roll-hourly", "--run-date", "2025-11-03").count()
        == 2
    )
    nepal_args = "daily-uptime", "--country", "Nepal", "--run-number", 3
    assert values(
        run("ping_daily_by_country", *nepal_args), "country", "run_number"
    ) == [("Nepal", 3)]


def test_stream_processes_available_files_and_stops(run, tmp_path):
    (tmp_path / "pings").mkdir()
    pq.write_table(
        arrow_table("pings", [make_ping("2025-10-06", id=1)]),
        tmp_path / "pings/a.parquet",
    )
    assert (
        run(
            "ping-uptime/hours", "stream", "ping-uptime", "--arrivals", tmp_path
        ).count()
        == 1
    )


def test_missing_input_table_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="table school_lists is missing"):
        main(
            [
                "query",
                "school_tags",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )


def test_rejects_unknown_query_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--input", "in", "--output", "out"])
    assert "invalid choice" in capsys.readouterr().err


def test_help_lists_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "isp_switches\n    The weeks in which a school changed"
        in capsys.readouterr().out
    )
