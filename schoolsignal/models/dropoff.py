"""Drop-off (churn) prediction for active schools that may stop sending tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    sqrt,
    to_date,
    when,
)

from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.models.logistic import fit_logistic_regression
from schoolsignal.sources.scratch import materialize

# A school is active if it has a test within this many days before a cutoff. It has dropped off if
# it has none in a window of the same length starting on the cutoff date.
HORIZON_DAYS = 31


def predict_dropoff_risk(
    app_tests: DataFrame,
    registrations: DataFrame,
    cutoff: date,
    num_train_cutoffs: int = 12,
) -> DataFrame:
    """Return ``recent_tests``, ``dropped_off`` and ``risk`` for each school active at ``cutoff``.

    The model is trained on earlier weekly cutoffs whose outcomes were all known by ``cutoff``, so
    later data cannot leak into the predicted risk.
    """
    train_cutoffs = (
        cutoff - timedelta(HORIZON_DAYS, weeks=weeks)
        for weeks in range(num_train_cutoffs)
    )
    cutoffs = [cutoff, *train_cutoffs]
    school_stats = _aggregate_test_activity(app_tests, cutoffs).join(
        _aggregate_registrations(registrations, cutoffs),
        ["school_uid", "cutoff"],
        "left",
    )
    examples = materialize(_with_features(school_stats))
    predict_risk = fit_logistic_regression(
        examples.filter(col("cutoff") < cutoff), "risk"
    )
    # Round off floating-point differences caused by nondeterministic summation order across tasks.
    return predict_risk(examples.filter(col("cutoff") == cutoff)).select(
        "school_uid", "recent_tests", "dropped_off", F.round("risk", 6).alias("risk")
    )


def _with_features(school_stats: DataFrame) -> DataFrame:
    features = {
        "silence": sqrt("days_silent"),
        "volume": log1p("recent_tests"),
        "last_week": log1p("days_in_week"),
        "last_fortnight": log1p("days_in_fortnight"),
        "last_month": log1p("days_in_month"),
        "month_before": log1p("days_in_month_before"),
        "manual_share": col("manual_tests") / col("recent_tests"),
        "tenure": log1p(coalesce("days_registered", lit(0))),
        "newly_registered": is_true("registered_recently").cast("double"),
    }
    labelled = school_stats.withColumns(
        features | {"label": col("dropped_off").cast("double")}
    )
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    return assembled.select(
        "school_uid", "cutoff", "recent_tests", "dropped_off", "features", "label"
    )


def _aggregate_test_activity(
    app_tests: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Aggregate prior test activity and derive the drop-off label per cutoff and active school."""
    daily_counts = (
        app_tests.filter(all_not_null("school_uid", "test_date"))
        .groupBy("school_uid", "test_date")
        .agg(
            count("*").alias("tests"),
            count_if(col("notes") == "manual").alias("manual"),
        )
    )
    age = col("age")
    is_recent = age.between(1, HORIZON_DAYS)
    return (
        _expand_by_cutoff(daily_counts, "test_date", cutoffs)
        .filter((age > -HORIZON_DAYS) & (age <= 2 * HORIZON_DAYS))
        .groupBy("school_uid", "cutoff")
        .agg(
            F.sum(when(is_recent, col("tests"))).alias("recent_tests"),
            F.sum(when(is_recent, col("manual"))).alias("manual_tests"),
            F.min(when(is_recent, age)).alias("days_silent"),
            count_if(age.between(1, 7)).alias("days_in_week"),
            count_if(age.between(1, 14)).alias("days_in_fortnight"),
            count_if(is_recent).alias("days_in_month"),
            count_if(age > HORIZON_DAYS).alias("days_in_month_before"),
            (F.min(age) > 0).alias("dropped_off"),
        )
        .filter(col("recent_tests") > 0)
    )


def _aggregate_registrations(
    registrations: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Compute days since first registration and flag recent ones, per school and cutoff."""
    registration_dates = registrations.select(
        "school_uid", to_date("created_at").alias("day")
    ).distinct()
    return (
        _expand_by_cutoff(registration_dates, "day", cutoffs)
        .filter(col("age") > 0)
        .groupBy("school_uid", "cutoff")
        .agg(
            F.max("age").alias("days_registered"),
            (F.min("age") <= HORIZON_DAYS).alias("registered_recently"),
        )
    )


def _expand_by_cutoff(
    df: DataFrame, date_col: str, cutoffs: Sequence[date]
) -> DataFrame:
    """Repeat each row per ``cutoff`` and add ``age``: 1 the day before it, 0 on the cutoff date."""
    exploded = df.withColumn("cutoff", explode(array(*map(lit, cutoffs))))
    return exploded.withColumn("age", datediff("cutoff", date_col))
