"""Tests for model accuracy on held-out data and behaviour with insufficient training data."""

from datetime import date

import pytest
from pyspark.sql.functions import col, when

from schoolsignal.models import connectivity, dropoff
from schoolsignal.plans.datasets import Datasets
from tests.helpers import create_df, collect_sorted_values, values
from tests.samples import speed_test, create_datasets

CUTOFF = date(2025, 10, 1)


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Datasets(spark, str(data_root / "sf0.1"))


def area_under_curve(labelled_scores):
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    positives = [score for label, score in labelled_scores if label]
    negatives = [score for label, score in labelled_scores if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))


def test_dropoff_risk_is_accurate_without_temporal_leakage(data):
    tests_df = data["app_tests"]
    registrations_df = data["registrations"]
    risks_df = dropoff.predict_dropoff_risk(tests_df, registrations_df, CUTOFF)
    assert area_under_curve(values(risks_df, "dropped_off", "risk")) >= 0.75

    pre_cutoff_inputs = (
        df.filter(f"created_at < '{CUTOFF}'") for df in (tests_df, registrations_df)
    )
    pre_cutoff_risks_df = dropoff.predict_dropoff_risk(*pre_cutoff_inputs, CUTOFF)
    assert values(pre_cutoff_risks_df, "school_uid", "risk") == values(
        risks_df, "school_uid", "risk"
    )


def test_dropoff_risk_is_constant_with_insufficient_history(spark):
    timestamps = {
        "stays": ["2025-09-30 23:59", "2025-09-30 23:59", "2025-10-31 23:59"],
        "leaves": ["2025-08-31 00:00", "2025-11-01 00:00", None],
        "too early": ["2025-08-30 23:59"],
        "too late": ["2025-10-01 00:00"],
        None: ["2025-09-15"],
    }
    small_data = create_datasets(
        spark,
        measurements=[
            speed_test(ts, uid) for uid in timestamps for ts in timestamps[uid]
        ],
    )
    risks_df = dropoff.predict_dropoff_risk(
        small_data["app_tests"], small_data["registrations"], CUTOFF
    )
    # The only training example is "too early", which dropped off, so 1/1 is smoothed to 2/3.
    assert values(risks_df, "school_uid", "recent_tests", "dropped_off", "risk") == [
        ("leaves", 1, True, 0.666667),
        ("stays", 2, False, 0.666667),
    ]


def test_connection_probability_is_accurate_and_calibrated_without_label_leakage(data):
    master_df = data["school_master"]
    columns = "school_uid", "known_connected", "probability"
    predictions = values(
        connectivity.predict_connection_probability(master_df), *columns
    )
    assert len(predictions) == master_df.count() and all(
        0 <= row[2] <= 1 for row in predictions
    )
    labelled_scores = [
        (label, score) for _, label, score in predictions if label is not None
    ]
    assert area_under_curve(labelled_scores) >= 0.75
    assert abs(sum(score - label for label, score in labelled_scores)) <= 0.02 * len(
        labelled_scores
    )

    uid, _, probability = next(row for row in predictions if row[1])
    flipped_label = when(col("school_uid") == uid, "No").otherwise(col("connectivity"))
    flipped_df = master_df.withColumn("connectivity", flipped_label)
    rescored_df = connectivity.predict_connection_probability(flipped_df).filter(
        f"school_uid = '{uid}'"
    )
    assert values(rescored_df, "probability") == [pytest.approx(probability)]


def test_connection_probability_scores_schools_with_invalid_features(spark):
    master_rows = [
        {"school_uid": "a", "connectivity": " YES ", "num_students": -1},
        {"school_uid": "b", "connectivity": "no", "fiber_node_distance": float("nan")},
        {"school_uid": "c", "connectivity": "Unknown"},
    ]
    predictions_df = connectivity.predict_connection_probability(
        create_df(spark, "school_master", master_rows)
    )
    assert collect_sorted_values(
        predictions_df, "school_uid", "known_connected", "probability BETWEEN 0 AND 1"
    ) == [
        (True, True),
        (False, True),
        (None, True),
    ]
