"""Tests that compare queries with their reference SQL and check their physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from schoolsignal.distributed import sizes
from schoolsignal.plans.datasets import Datasets
from schoolsignal.queries import estimates, speed_tests, uptime
from schoolsignal.queries.catalog import get_all_queries
from schoolsignal.queries.consistency import consistency_window_metrics
from schoolsignal.queries.plain_sql import load_sql
from schoolsignal.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    get_query_plan,
    run_sql,
    session_conf,
    without_broadcasts,
)
from tests.samples import SCHOOLS, make_school, speed_test, create_datasets

# These queries are verified against hand-computed cases and brute-force results instead.
QUERIES_WITHOUT_SQL = ("master_realtime_status", "school_proximity", "dashboard_views")
EXACT_QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if query.__module__ not in (estimates.__name__,) and name not in QUERIES_WITHOUT_SQL
}


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written during the test, including intermediate results."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return written_dfs


@pytest.mark.parametrize(
    "name", ["measurement_data", "ping_hourly", "registered_devices"]
)
def test_results_do_not_depend_on_broadcasting(spark, rough_data, name):
    with without_broadcasts(spark):
        assert_same_rows(
            Datasets(spark, rough_data)[name], run_sql(rough_data, load_sql(name))
        )


@pytest.mark.parametrize(
    "name",
    [
        "ping_daily_uptime",
        "outage_episodes",
        "ping_context",
        "app_router_agreement",
        "device_version_history",
    ],
)
def test_plan_for_large_unskewed_input_matches_reference_sql(
    spark, rough_data, monkeypatch, name
):
    monkeypatch.setattr(sizes, "BYTES_PER_CORE", 0)
    assert_same_rows(
        EXACT_QUERIES[name](spark, rough_data), run_sql(rough_data, load_sql(name))
    )


def test_consistency_metrics_prune_payload_columns(spark, rough_data):
    plan = get_query_plan(consistency_window_metrics(spark, rough_data))
    assert "EqualTo(test_source,App)" in plan
    for payload_column in ("results", "client_info", "server_info", "wifi_connections"):
        assert payload_column not in plan


def test_validation_parses_results_once_without_serialising_snapshots(
    spark, rough_data
):
    for query in (estimates.approx_speed_percentiles, speed_tests.failure_rates):
        plan = get_query_plan(query(spark, rough_data))
        assert plan.count("concat([, results") == 1
        assert "StructsToJson" not in plan and "to_json" not in plan


def test_measurement_data_scans_parses_and_shuffles_measurements_once(
    spark, rough_data, monkeypatch
):
    monkeypatch.setattr(sizes, "BYTES_PER_CORE", 0)
    with without_broadcasts(spark):
        plan = get_query_plan(Datasets(spark, rough_data)["measurement_data"])
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert len(re.findall(r"ReadSchema: .*test_source", plan)) == 1
    assert plan.count("concat([, results") == 1
    assert sum("measurement_id" in columns for columns in shuffle_inputs) == 1


def test_school_join_does_not_shuffle_raw_results(spark, rough_data, monkeypatch):
    monkeypatch.setattr(sizes, "BYTES_PER_CORE", 0)
    with without_broadcasts(spark):
        plan = get_query_plan(speed_tests.failure_rates(spark, rough_data))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert any("s2c_has_snapshot" in columns for columns in shuffle_inputs)
    assert not any(
        "results" in columns or "final_snapshot" in columns
        for columns in shuffle_inputs
    )


def test_schools_without_measurements_do_not_force_sort_merge_join(spark):
    schools = [
        *SCHOOLS,
        *(make_school(school_id, f"idle-{school_id}") for school_id in range(100, 200)),
    ]
    master_rows = [
        {"school_uid": row["school_uid"], "admin1": "North"} for row in schools
    ]
    measurements = [
        speed_test(id=1),
        speed_test(uid="unknown", id=2),
        speed_test(uid=None, id=3),
    ]
    datasets = create_datasets(
        spark, measurements=measurements, schools=schools, school_master=master_rows
    )
    expected = datasets["measurement_data"].toArrow()
    low_broadcast_limits = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        sizes.BROADCAST_LIMIT_SETTING: "1000",
    }
    with session_conf(spark, low_broadcast_limits):
        for name in ("app_measurements", "mlab_measurements", "measurement_data"):
            df = datasets[name]
            assert "SortMergeJoin" not in get_query_plan(df)
            datasets.use(name, materialize(df))
    assert_same_rows(datasets["measurement_data"], expected)


def test_start_date_filter_is_pushed_down_to_ping_scan(spark, rough_data):
    plan = get_query_plan(uptime.ping_daily_uptime(spark, rough_data))
    assert "GreaterThanOrEqual(checked_at,2025-05-01" in plan
    assert "error_message" not in plan
