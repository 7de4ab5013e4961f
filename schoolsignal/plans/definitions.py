"""Dataset definitions and the dependency graph of the reporting tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from schoolsignal.operators import (
    adoption,
    app_versions,
    benchmarks,
    consistency,
    countries,
    reconciliation,
    schools,
    speed_tests,
    uptime,
    validity,
)
from schoolsignal.sources.schemas import TEST_SOURCES


@dataclass(frozen=True)
class DatasetDefinition:
    """The operator, inputs and storage options that define a dataset.

    Attributes:
        operator: The function that computes the dataset.
        reads: Names of the input raw tables and datasets, in the operator's argument order.
        settings: The ``Settings`` fields passed to the operator as keyword arguments.
        partition_by: The partition column of the stored table.
        companions: Intermediate datasets written alongside the table.
        stands_in_for: A reporting table with everything consumers need from this dataset. Once
            stored, it is read instead; until then this dataset is cheaper to compute.
        in_one_pass: An equivalent dataset computed directly from raw input. Used when none of
            the reporting tables in ``reads`` is stored.
    """

    operator: Callable[..., DataFrame]
    reads: tuple[str, ...]
    settings: tuple[str, ...] = ()
    partition_by: str | None = None
    companions: tuple[str, ...] = ()
    stands_in_for: str | None = None
    in_one_pass: str | None = None


# Intermediate datasets shared by several tables and queries.
INTERMEDIATE_DATASETS = {
    "live_schools": DatasetDefinition(schools.live_schools, ("schools", "countries")),
    "school_lookup": DatasetDefinition(
        schools.school_lookup, ("schools", "countries", "country_timezones")
    ),
    "registry_zones": DatasetDefinition(
        schools.registry_zones, ("schools", "countries", "country_timezones")
    ),
    "school_tags": DatasetDefinition(schools.school_tags, ("school_lists",)),
    "master": DatasetDefinition(
        schools.with_geography,
        ("school_master", "countries"),
        stands_in_for="school_master_enriched",
    ),
    "app_tests": DatasetDefinition(
        speed_tests.raw_tests, ("measurements",), stands_in_for="app_measurements"
    ),
    "located_app_tests": DatasetDefinition(
        speed_tests.located_tests,
        ("measurements", "school_lookup"),
        stands_in_for="app_measurements",
    ),
    "located_tests": DatasetDefinition(
        partial(speed_tests.located_tests, sources=TEST_SOURCES),
        ("measurements", "school_lookup"),
        stands_in_for="measurement_data",
    ),
    "tests": DatasetDefinition(
        speed_tests.speed_tests,
        ("measurements", "school_lookup"),
        stands_in_for="measurement_data",
    ),
    "consolidated_tests": DatasetDefinition(
        speed_tests.consolidated_tests,
        ("measurements", "school_lookup", "school_master"),
    ),
    "usage": DatasetDefinition(
        adoption.usage, ("tests",), stands_in_for="measurement_data"
    ),
    "registered_versions": DatasetDefinition(
        app_versions.registered_versions,
        ("registrations", "app_tests"),
        stands_in_for="app_version_funnel",
    ),
    "versions_in_use": DatasetDefinition(
        adoption.versions_in_use,
        ("registrations", "usage"),
        stands_in_for="app_version_funnel",
    ),
    "ping_daily_uptime": DatasetDefinition(
        uptime.ping_daily_uptime, ("pings", "registry_zones"), ("ping_start",)
    ),
    "device_daily_speed": DatasetDefinition(
        uptime.device_daily_speed, ("located_app_tests",), ("ping_start",)
    ),
    "device_activity": DatasetDefinition(
        adoption.device_activity, ("usage",), ("run_date",)
    ),
    "connectivity_shares": DatasetDefinition(
        countries.connectivity_shares, ("schools", "school_status", "countries")
    ),
    "provider_coverage": DatasetDefinition(countries.provider_coverage, ("qos",)),
    "bra_programme_schools": DatasetDefinition(
        benchmarks.programme_schools, ("school_master", "school_lists")
    ),
}

# Stored tables, in topological order: each must be listed after its dependencies.
REPORTING_TABLES = {
    "country_versions": DatasetDefinition(
        schools.country_versions, ("master_history",)
    ),
    "school_master_enriched": DatasetDefinition(
        schools.school_master_enriched,
        ("school_master", "countries", "country_versions"),
    ),
    "app_measurements": DatasetDefinition(
        speed_tests.app_measurements,
        ("measurements", "school_lookup"),
        partition_by="test_date",
    ),
    "mlab_measurements": DatasetDefinition(
        speed_tests.mlab_measurements,
        ("measurements", "school_lookup"),
        partition_by="test_date",
    ),
    "measurement_data": DatasetDefinition(
        speed_tests.measurement_data,
        ("app_measurements", "mlab_measurements", "school_master"),
        partition_by="test_date",
        in_one_pass="consolidated_tests",
    ),
    "valid_test_checker": DatasetDefinition(
        validity.valid_test_checker, ("app_measurements", "mlab_measurements")
    ),
    "ping_hourly": DatasetDefinition(
        uptime.ping_hourly, ("pings", "school_lookup"), ("run_date", "lookback_days")
    ),
    "app_version_funnel": DatasetDefinition(
        app_versions.app_version_funnel, ("registrations", "app_tests", "master")
    ),
    "ping_speed_daily": DatasetDefinition(
        uptime.ping_speed_daily,
        ("ping_daily_uptime", "device_daily_speed", "registered_versions"),
        ("run_date",),
    ),
    "registered_schools": DatasetDefinition(
        adoption.registered_schools,
        ("master", "usage", "registrations", "school_tags"),
        ("run_date",),
    ),
    "registered_devices": DatasetDefinition(
        adoption.registered_devices,
        (
            "registrations",
            "device_activity",
            "versions_in_use",
            "live_schools",
            "master",
            "school_tags",
        ),
    ),
    "consistency_history": DatasetDefinition(
        consistency.consistency_history,
        ("located_app_tests",),
        ("first_snapshot", "run_date", "daily_target"),
        partition_by="snapshot_date",
    ),
    "funnel_summary": DatasetDefinition(
        countries.funnel_summary,
        (
            "connectivity_shares",
            "countries",
            "registrations",
            "master",
            "located_tests",
            "qos",
        ),
        companions=("provider_coverage",),
    ),
    "realtime_connectivity": DatasetDefinition(
        countries.realtime_connectivity,
        ("schools", "school_status", "countries"),
        ("run_date",),
    ),
    "bra_registered": DatasetDefinition(
        benchmarks.feed_registration, ("qos", "bra_programme_schools"), ("run_date",)
    ),
    "bra_daily": DatasetDefinition(
        benchmarks.daily_benchmark, ("qos", "bra_programme_schools")
    ),
    "bra_benchmark_wow": DatasetDefinition(benchmarks.weekly_benchmark, ("bra_daily",)),
    "mng_registered": DatasetDefinition(
        reconciliation.monitoring_sources,
        ("qos_raw", "registrations", "master", "tests"),
        ("run_date", "first_test_corrections"),
    ),
    "mng_measurements": DatasetDefinition(
        reconciliation.daily_comparison, ("qos", "tests", "school_master")
    ),
}

DEFINITIONS = INTERMEDIATE_DATASETS | REPORTING_TABLES


def raw_inputs(name: str) -> set[str]:
    """Return all raw tables that ``name`` depends on, directly or transitively."""
    if name not in DEFINITIONS:
        return {name}
    return set().union(*map(raw_inputs, DEFINITIONS[name].reads))


def get_dependencies(*names: str) -> set[str]:
    """Return the intermediate datasets, raw tables and reporting tables read by ``names``.

    Reporting tables are assumed to be stored, so their own dependencies are not traversed.
    """
    dependencies: set[str] = set()
    for source in (source for name in names for source in DEFINITIONS[name].reads):
        if source not in INTERMEDIATE_DATASETS:
            dependencies.add(source)
        elif replacement := INTERMEDIATE_DATASETS[source].stands_in_for:
            dependencies.add(replacement)
        else:
            dependencies |= {source} | get_dependencies(source)
    return dependencies


def get_upstream_tables(*names: str) -> set[str]:
    """Return only the reporting tables from ``get_dependencies``."""
    return get_dependencies(*names) & REPORTING_TABLES.keys()


def build_stages(tables: Iterable[str]) -> list[list[str]]:
    """Group ``tables`` and their upstream tables into stages that depend only on earlier stages."""
    required = set(tables)
    unknown = required - set(REPORTING_TABLES)
    if unknown or not required:
        raise ValueError(
            f"Choose among {list(REPORTING_TABLES)}, not {sorted(unknown)}"
        )
    for name in reversed(REPORTING_TABLES):
        if name in required:
            required |= get_upstream_tables(name)
    stages: dict[int, list[str]] = {}
    for name in REPORTING_TABLES:
        if name in required:
            stages.setdefault(_get_stage_number(name), []).append(name)
    return [stages[number] for number in sorted(stages)]


def _get_stage_number(name: str) -> int:
    return max(map(_get_stage_number, get_upstream_tables(name)), default=0) + 1
