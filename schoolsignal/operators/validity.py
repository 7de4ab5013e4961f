"""Validate speed tests and report failure reasons."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from schoolsignal.functions.columns import any_of, is_true, filter_without_pushdown
from schoolsignal.functions.labels import concat_non_null
from schoolsignal.operators.payload_fields import has_final_snapshot

DIRECTIONS = {"s2c": "download", "c2s": "upload"}
ID_COLUMNS = (
    "measurement_id",
    "rt_source",
    "created_timestamp",
    "school_uid",
    "school_id_govt",
    "device_id",
)


@dataclass(frozen=True)
class ValidityLimits:
    """Size and duration thresholds that each direction of a valid test must satisfy."""

    min_bytes: int = 8192
    min_seconds: float = 9
    max_seconds: float = 60


DEFAULT_LIMITS = ValidityLimits()


@dataclass(frozen=True)
class _ValidationCheck:
    """A validation rule with its failure message and per-direction failure conditions."""

    flag: str
    phrase: str
    detail: str
    fails_in: Mapping[str, Column]

    @property
    def fails(self) -> Column:
        return any_of(self.fails_in.values())


def valid_test_checker(
    app_measurements: DataFrame,
    mlab_measurements: DataFrame,
    limits: ValidityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each test's identifiers, check flags, pass/fail results and failure reasons."""
    tests = app_measurements.unionByName(mlab_measurements)
    validation_columns = _build_validation_columns(_build_checks(tests, limits))
    return tests.withColumns(validation_columns).select(
        *ID_COLUMNS, *validation_columns
    )


def with_validation_results(
    tests: DataFrame, limits: ValidityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Add 'pass' or 'fail' per check and direction, plus overall results and failure reasons."""
    return tests.withColumns(_build_validation_columns(_build_checks(tests, limits)))


def filter_valid_tests(
    tests: DataFrame,
    also: Column | None = None,
    limits: ValidityLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return tests that pass every check and have a non-negative download speed.

    Pass any additional predicate on payload fields as ``also`` instead of filtering afterwards;
    see ``filter_without_pushdown``.
    """
    is_valid = ~any_of(check.fails for check in _build_checks(tests, limits))
    tests_with_speed = tests.filter(col("download_speed") >= 0)
    return filter_without_pushdown(
        tests_with_speed, is_valid if also is None else is_valid & also
    )


def failure_rates(
    tests: DataFrame, limits: ValidityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute failure rates and per-check failure counts by country, source and app version."""
    is_incomplete, is_small, is_short, is_long = (
        check.fails for check in _build_checks(tests, limits)
    )
    failed = is_incomplete | is_small | is_short | is_long
    return tests.groupBy("iso3_code", "rt_source", "app_version").agg(
        count("*").alias("tests"),
        count_if(failed).alias("failed_tests"),
        count_if(is_incomplete).alias("incomplete_tests"),
        count_if(is_small).alias("small_tests"),
        count_if(is_short).alias("short_tests"),
        count_if(is_long).alias("long_tests"),
        (count_if(failed) / count("*")).alias("failure_rate"),
        count_distinct(when(failed, col("school_uid"))).alias("failing_schools"),
    )


def _build_checks(tests: DataFrame, limits: ValidityLimits) -> list[_ValidationCheck]:
    """Build the checks in the order failures are reported. Null sizes and durations pass."""
    is_incomplete = {}
    is_small = {}
    is_short = {}
    is_long = {}
    for direction in DIRECTIONS:
        bytes_acked = col(f"{direction}_bytes_acked")
        elapsed_seconds = col(f"{direction}_elapsed_time")
        is_incomplete[direction] = ~has_final_snapshot(tests, direction)
        is_small[direction] = is_true(bytes_acked < limits.min_bytes)
        is_short[direction] = is_true(elapsed_seconds < limits.min_seconds)
        is_long[direction] = is_true(elapsed_seconds > limits.max_seconds)
    return [
        _ValidationCheck("is_complete", "test incomplete", "", is_incomplete),
        _ValidationCheck(
            "is_small", "insufficient data", f" (<{limits.min_bytes} bytes)", is_small
        ),
        _ValidationCheck(
            "is_short", "test too short", f" (<{limits.min_seconds}s)", is_short
        ),
        _ValidationCheck(
            "is_long", "test too long", f" (>{limits.max_seconds}s)", is_long
        ),
    ]


def _build_validation_columns(checks: list[_ValidationCheck]) -> dict[str, Column]:
    columns = {
        f"{direction}_{check.flag}": _label_pass_fail(check.fails_in[direction])
        for direction in DIRECTIONS
        for check in checks
    }
    for direction, label in DIRECTIONS.items():
        failures = {
            check.phrase + check.detail: check.fails_in[direction] for check in checks
        }
        reasons = (when(failed, reason) for reason, failed in failures.items())
        columns[f"pass_fail_{label}"] = _label_pass_fail(any_of(failures.values()))
        columns[f"reasons_failed_{label}"] = concat_non_null(", ", reasons)
    columns["pass_fail_overall"] = _label_pass_fail(
        any_of(check.fails for check in checks)
    )
    columns["reasons_failed_overall"] = concat_non_null(
        ", ", map(_format_failure_reason, checks)
    )
    return columns


def _label_pass_fail(failed: Column) -> Column:
    return when(failed, "fail").otherwise("pass")


def _format_failure_reason(check: _ValidationCheck) -> Column:
    """Return a reason like "test too short (download & upload)", or null if the check passes."""
    failed_directions = (
        when(check.fails_in[direction], label)
        for direction, label in DIRECTIONS.items()
    )
    return concat(
        lit(f"{check.phrase} ("), concat_non_null(" & ", failed_directions), lit(")")
    )
