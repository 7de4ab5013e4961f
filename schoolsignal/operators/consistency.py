"""Weekly consistency scores measuring how regularly each school runs speed tests.

Each Monday snapshot covers a 31-day lookback window. The score is coverage (the share of weekdays
with a test) multiplied by quality (how close those days came to the daily target).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    elt,
    explode,
    greatest,
    lag,
    least,
    lit,
    max_by,
    rint,
    struct,
    substring,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import with_row_number
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.dates import (
    require_monday,
    snapshot_dates_covering,
    count_weekdays_between,
)
from schoolsignal.functions.labels import concat_non_null
from schoolsignal.functions.numbers import percentage, rounded_ratio
from schoolsignal.operators.speed_tests import is_in_school_hours
from schoolsignal.settings import DAILY_TARGET
from schoolsignal.sources.scratch import materialize

WINDOW_DAYS = 30
MIN_ACTIVE_DAYS = 5
SCORE_DROP_THRESHOLD = 10
LEGACY_DAILY_TARGET = 2
# Test triggers, as recorded by the app in the notes column.
TRIGGERS = ("startup", "daily", "manual", "first")
# Minimum score for each class, in ascending order from rank 1.
CLASS_THRESHOLDS = {
    "Minimal": 0,
    "Low": 20,
    "Moderate": 40,
    "Good": 60,
    "Excellent": 80,
}

SCHOOL_SNAPSHOT_KEY = ("snapshot_date", "school_uid", "iso3_code")
# Partition key for ranking schools.
COUNTRY_SNAPSHOT_KEY = ("snapshot_date", "iso3_code")
METRIC_COLUMNS = (
    "school_first_date",
    "school_weekdays",
    "active_days",
    "days_meeting_target",
    "total_measurements",
    *(f"{trigger}_count" for trigger in TRIGGERS),
    "tests_per_active_day",
    "quality_pct",
    "coverage_pct",
    "readiness_pct",
)
SCORE_COLUMNS = (
    "data_sufficient",
    "consistency_score",
    "classification",
    "classification_rank",
    "country_rank",
    "manual_engagement",
    "is_one_shot",
)
PREVIOUS_SNAPSHOT_COLUMNS = (
    "snapshot_date",
    "consistency_score",
    "classification",
    "classification_rank",
    "country_rank",
)
TREND_COLUMNS = (
    *(f"prev_{column}" for column in PREVIOUS_SNAPSHOT_COLUMNS),
    "score_delta",
    "country_rank_delta",
    "deterioration_flag",
    "deterioration_reason",
    "deterioration_reason_short",
    "is_biggest_gainer",
    "is_biggest_decliner",
)


def compute_window_metrics(
    app_measurements: DataFrame,
    first_snapshot: date,
    run_date: date,
    daily_target: int = DAILY_TARGET,
) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` and ``is_one_shot`` per snapshot and school active in its window."""
    window_totals = _aggregate_windows(
        _assign_days_to_windows(app_measurements, first_snapshot, run_date),
        count_if(col("tests") >= daily_target).alias("days_meeting_target"),
        F.sum("tests").alias("total_measurements"),
        _target_attainment_pct(daily_target).alias("quality_pct"),
        *(F.sum(f"{trigger}_count").alias(f"{trigger}_count") for trigger in TRIGGERS),
    )
    ratios = {
        "tests_per_active_day": rounded_ratio("total_measurements", "active_days", 2),
        "coverage_pct": percentage("active_days", "school_weekdays", 1),
        "readiness_pct": percentage("days_meeting_target", "active_days", 1),
    }
    return window_totals.withColumns(ratios).select(
        *SCHOOL_SNAPSHOT_KEY, *METRIC_COLUMNS, "is_one_shot"
    )


def with_scores(window_metrics: DataFrame) -> DataFrame:
    """Add ``SCORE_COLUMNS``: the score, its class and the school's rank within its country."""
    manual_count = col("manual_count")
    class_rank = _class_rank("quality_pct")
    engagement = (
        when(manual_count > 10, "High")
        .when(manual_count >= 3, "Moderate")
        .when(manual_count >= 1, "Low")
        .otherwise("None")
    )
    scored = window_metrics.withColumns(
        {
            "data_sufficient": _has_enough_days(),
            "consistency_score": _compute_rounded_score("quality_pct"),
            "classification": _class_name(class_rank),
            "classification_rank": coalesce(class_rank, lit(0)),
            "manual_engagement": engagement,
        }
    )
    # Many schools share a score, so also bucket by the first character of the ID to reduce skew.
    ranked = with_row_number(
        materialize(scored),
        "country_rank",
        [*COUNTRY_SNAPSHOT_KEY, "data_sufficient"],
        section=struct(-col("consistency_score"), substring("school_uid", 1, 1)),
        order=["school_uid"],
    )
    country_rank = when(col("data_sufficient"), col("country_rank"))
    return ranked.withColumn("country_rank", country_rank)


def consistency_history(
    app_measurements: DataFrame,
    first_snapshot: date,
    run_date: date,
    daily_target: int = DAILY_TARGET,
) -> DataFrame:
    """Compute all weekly metrics and scores, with trends against each school's previous snapshot."""
    scores = with_scores(
        compute_window_metrics(app_measurements, first_snapshot, run_date, daily_target)
    )
    school_window = Window.partitionBy("school_uid").orderBy("snapshot_date")
    lag_columns = {
        f"prev_{name}": lag(name).over(school_window)
        for name in PREVIOUS_SNAPSHOT_COLUMNS
    }
    return _with_trends(scores.withColumns(lag_columns))


def build_next_snapshot(
    snapshot_metrics: DataFrame, prior_history: DataFrame
) -> DataFrame:
    """Build one snapshot incrementally from ``compute_window_metrics`` output and stored history."""
    scores = with_scores(snapshot_metrics)
    previous_scores = prior_history.groupBy("school_uid").agg(
        *(
            max_by(name, "snapshot_date").alias(f"prev_{name}")
            for name in PREVIOUS_SNAPSHOT_COLUMNS
        )
    )
    return _with_trends(scores.join(previous_scores, "school_uid", "left"))


def compare_daily_targets(
    app_measurements: DataFrame,
    first_snapshot: date,
    run_date: date,
    daily_target: int = DAILY_TARGET,
    legacy_target: int = LEGACY_DAILY_TARGET,
) -> DataFrame:
    """Count schools per pair of classes under the legacy and current daily targets, in one pass."""
    window_metrics = _aggregate_windows(
        _assign_days_to_windows(app_measurements, first_snapshot, run_date),
        _target_attainment_pct(legacy_target).alias("legacy_quality"),
        _target_attainment_pct(daily_target).alias("current_quality"),
    )
    return (
        window_metrics.filter(_has_enough_days())
        .groupBy(
            *COUNTRY_SNAPSHOT_KEY,
            _class_name(_class_rank("legacy_quality")).alias("legacy_class"),
            _class_name(_class_rank("current_quality")).alias("current_class"),
        )
        .agg(
            count("*").alias("schools"),
            avg(_compute_rounded_score("legacy_quality")).alias("mean_legacy_score"),
            avg(_compute_rounded_score("current_quality")).alias("mean_current_score"),
        )
    )


def _assign_days_to_windows(
    tests: DataFrame, first_snapshot: date, run_date: date
) -> DataFrame:
    """Explode each school's days with a school-hours test into one row per covering window.

    Tests are first aggregated to one row per school and day. The lifetime metrics reuse that
    aggregate, so each school's partition is bounded by the number of calendar days.
    """
    require_monday(first_snapshot)
    in_school_hours = is_in_school_hours()
    notes = col("notes")
    is_active = col("tests") > 0
    school_window = Window.partitionBy("school_uid")
    snapshot_dates = snapshot_dates_covering(
        "test_date", first_snapshot, run_date, WINDOW_DAYS
    )
    return (
        tests.filter(all_not_null("school_uid", "test_date"))
        .groupBy("school_uid", "iso3_code", "test_date")
        .agg(
            count_if(in_school_hours).alias("tests"),
            *(
                count_if(in_school_hours & (notes == name)).alias(f"{name}_count")
                for name in TRIGGERS
            ),
        )
        .withColumn("school_first_date", F.min("test_date").over(school_window))
        .withColumn("is_one_shot", count_if(is_active).over(school_window) == 1)
        .filter(is_active)
        .withColumn("snapshot_date", explode(snapshot_dates))
    )


def _aggregate_windows(daily_counts: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Compute ``agg_exprs``, active days and eligible weekdays per school and snapshot window."""
    start_date = greatest("school_first_date", date_sub("snapshot_date", WINDOW_DAYS))
    return (
        daily_counts.groupBy(*SCHOOL_SNAPSHOT_KEY, "school_first_date", "is_one_shot")
        .agg(count("*").alias("active_days"), *agg_exprs)
        .withColumn(
            "school_weekdays", count_weekdays_between(start_date, "snapshot_date")
        )
    )


def _target_attainment_pct(target: int) -> Column:
    """Return an aggregate for the percentage of the daily target reached on active days."""
    return percentage(F.sum(least("tests", lit(target))), count("*") * target, 1)


def _has_enough_days() -> Column:
    return col("active_days") >= MIN_ACTIVE_DAYS


def _compute_score_fraction(quality_col: str) -> tuple[Column, Column]:
    """Return the score as an exact fraction, with a null numerator if too few days are active."""
    quality_tenths = rint(col(quality_col) * 10).cast("bigint")
    return (
        when(_has_enough_days(), col("active_days") * quality_tenths),
        col("school_weekdays") * 10,
    )


def _compute_rounded_score(quality_col: str) -> Column:
    return rounded_ratio(*_compute_score_fraction(quality_col), 1)


def _class_rank(quality_col: str) -> Column:
    """Count the class thresholds the unrounded score meets, so a rounded 80.0 can be 'Good'."""
    numerator, denominator = _compute_score_fraction(quality_col)
    return sum(
        (numerator >= denominator * threshold).cast("int")
        for threshold in CLASS_THRESHOLDS.values()
    )


def _class_name(rank: Column) -> Column:
    return elt(rank, *map(lit, CLASS_THRESHOLDS))


def _with_trends(scores_with_previous: DataFrame) -> DataFrame:
    deltas = {
        "score_delta": F.round(
            col("consistency_score") - col("prev_consistency_score"), 1
        ),
        "country_rank_delta": col("prev_country_rank") - col("country_rank"),
    }
    trends = _with_deterioration_flags(
        _with_top_mover_flags(scores_with_previous.withColumns(deltas))
    )
    return trends.select(
        *SCHOOL_SNAPSHOT_KEY, *METRIC_COLUMNS, *SCORE_COLUMNS, *TREND_COLUMNS
    )


def _with_top_mover_flags(changes: DataFrame) -> DataFrame:
    """Flag the largest gain and drop per country and snapshot, joining to avoid a window sort."""
    changes = materialize(changes)
    delta = col("score_delta")
    max_delta = col("best")
    min_delta = col("worst")
    # Materialize the extremes so their size is known: one row per snapshot and country.
    extremes = materialize(
        changes.groupBy(*COUNTRY_SNAPSHOT_KEY).agg(
            F.max(delta).alias("best"), F.min(delta).alias("worst")
        )
    )
    return join_lookup(
        changes, extremes, COUNTRY_SNAPSHOT_KEY, null_safe=True
    ).withColumns(
        {
            "is_biggest_gainer": is_true((delta == max_delta) & (max_delta > 0)),
            "is_biggest_decliner": is_true((delta == min_delta) & (min_delta < 0)),
        }
    )


def _with_deterioration_flags(changes: DataFrame) -> DataFrame:
    score_dropped = is_true(col("score_delta") <= -SCORE_DROP_THRESHOLD)
    is_lower_class = col("classification_rank") < col("prev_classification_rank")
    downgraded = all_not_null("score_delta") & is_lower_class
    reasons = [
        when(score_dropped, f"Score drop >={SCORE_DROP_THRESHOLD}pts"),
        when(downgraded, "Band downgrade"),
    ]
    short_reason = (
        when(score_dropped & downgraded, "both")
        .when(score_dropped, "Score drop")
        .when(downgraded, "Band drop")
    )
    return changes.withColumns(
        {
            "deterioration_flag": score_dropped | downgraded,
            "deterioration_reason": concat_non_null("; ", reasons),
            "deterioration_reason_short": short_reason,
        }
    )
