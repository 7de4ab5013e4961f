"""Tests for building and refreshing the reporting tables."""

from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from schoolsignal.plans.datasets import Datasets
from schoolsignal.plans.definitions import DEFINITIONS
from schoolsignal.plans.refresh import (
    build_table,
    rebuild_table,
    refresh_tables,
    get_output_table,
)
from schoolsignal.settings import Settings
from schoolsignal.sources.inputs import SchemaError
from tests.helpers import values, write_inputs
from tests.samples import REFERENCE_TABLES, with_sequential_ids, speed_test

SMALL_RUN = ["country_versions", "bra_benchmark_wow"]


def test_failure_blocks_downstream_tables_and_restart_skips_completed_ones(
    spark, tmp_path, monkeypatch
):
    input_dir = write_inputs(tmp_path / "in")
    output_dir = tmp_path / "out"
    versions_table = get_output_table(spark, output_dir, "country_versions")

    def failing_operator(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(
            DEFINITIONS,
            "bra_daily",
            replace(DEFINITIONS["bra_daily"], operator=failing_operator),
        )
        refresh_tables(spark, input_dir, output_dir, tables=SMALL_RUN)
    assert not get_output_table(spark, output_dir, "bra_benchmark_wow").exists()
    completed_files = versions_table.read().inputFiles()

    summary_df = refresh_tables(spark, input_dir, output_dir, tables=SMALL_RUN)
    assert values(summary_df, "row_count") == [0, 0, 0]
    assert versions_table.read().inputFiles() == completed_files


def test_refresh_overwrites_tables_unless_keep_existing_is_set(spark, tmp_path):
    def run_refresh(version, **options):
        input_dir = write_inputs(
            tmp_path / "in", master_history=[("ken", version, "2025-01-01")]
        )
        refresh_tables(
            spark, input_dir, tmp_path / "out", tables=["country_versions"], **options
        )
        table = get_output_table(spark, tmp_path / "out", "country_versions")
        return values(table.read(), "max_version")

    assert [run_refresh(1), run_refresh(2), run_refresh(3, keep_existing=True)] == [
        [1],
        [2],
        [2],
    ]


def test_nothing_is_written_when_input_validation_fails(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in")
    pq.write_table(pa.table({"iso3_code": [1]}), f"{input_dir}/qos.parquet")
    expected_errors = "iso3_code is bigint, expected string.*provider is missing"
    with pytest.raises(SchemaError, match=expected_errors):
        refresh_tables(spark, input_dir, tmp_path / "out", tables=SMALL_RUN)
    with pytest.raises(SchemaError, match="table master_history is missing"):
        refresh_tables(
            spark, tmp_path / "elsewhere", tmp_path / "out", tables=SMALL_RUN
        )
    with pytest.raises(ValueError, match="no_such_table"):
        refresh_tables(spark, input_dir, tmp_path / "out", tables=["no_such_table"])
    assert not (tmp_path / "out").exists()


def test_small_measurement_table_supports_date_partition_overwrite(spark, tmp_path):
    measurements = with_sequential_ids(
        speed_test(ts) for ts in ("2025-10-06", "2025-10-07", None)
    )
    input_dir = write_inputs(
        tmp_path / "in", **REFERENCE_TABLES, measurements=measurements
    )
    assert build_table(spark, "app_measurements", input_dir, tmp_path).count() == 3
    table = get_output_table(spark, tmp_path, "app_measurements")
    assert table.partitions() == {"2025-10-06", "2025-10-07", None}
    table.replace_partitions(["2025-10-06"], table.read().limit(0))
    assert values(table.read(), "measurement_id") == [2, 3]


def test_rebuild_reuses_existing_upstream_tables_and_builds_missing_ones(
    spark, tmp_path
):
    def create_input_dir(name, tests_per_source):
        measurements = [speed_test(), speed_test(test_source="MLab")] * tests_per_source
        return write_inputs(
            tmp_path / name,
            **REFERENCE_TABLES,
            measurements=with_sequential_ids(measurements),
        )

    stale_files = build_table(
        spark, "app_measurements", create_input_dir("early", 1), tmp_path
    ).inputFiles()
    validated_df = rebuild_table(
        Datasets(spark, create_input_dir("late", 2)), "valid_test_checker", tmp_path
    )
    assert values(validated_df, "rt_source") == ["App", "Mlab", "Mlab"]
    assert (
        get_output_table(spark, tmp_path, "app_measurements").read().inputFiles()
        == stale_files
    )
    without_raw_tables = Datasets(spark, tmp_path / "nowhere")
    assert (
        rebuild_table(without_raw_tables, "valid_test_checker", tmp_path).count() == 3
    )


def test_refresh_appends_to_history_unless_replace_history_is_set(spark, tmp_path):
    def run_refresh(num_tests, day, **options):
        measurements = with_sequential_ids([speed_test()] * num_tests)
        input_dir = write_inputs(
            tmp_path / "in", **REFERENCE_TABLES, measurements=measurements
        )
        settings = Settings(run_date=date(2025, 10, day))
        refresh_tables(
            spark, input_dir, tmp_path, settings, ["consistency_history"], **options
        )
        history_df = get_output_table(spark, tmp_path, "consistency_history").read()
        return values(history_df, "day(snapshot_date)", "total_measurements")

    assert run_refresh(1, 6) == [(6, 1)]
    assert run_refresh(2, 21) == [(6, 1), (13, 2), (20, 2)]
    assert run_refresh(3, 13, replace_history=True) == [(6, 3), (13, 3)]


def test_school_lookup_is_computed_once_per_refresh(spark, tmp_path, monkeypatch):
    lookup_definition = DEFINITIONS["school_lookup"]
    calls = []

    def recording_operator(*tables):
        calls.append(tables)
        return lookup_definition.operator(*tables)

    monkeypatch.setitem(
        DEFINITIONS,
        "school_lookup",
        replace(lookup_definition, operator=recording_operator),
    )
    target_tables = ["ping_hourly", "valid_test_checker"]
    refresh_tables(
        spark,
        write_inputs(tmp_path / "in", **REFERENCE_TABLES),
        tmp_path / "out",
        tables=target_tables,
    )
    assert len(calls) == 1
