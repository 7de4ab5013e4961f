"""School connectivity prediction based on nearby infrastructure."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log1p, pmod, when, xxhash64

from schoolsignal.functions.labels import matches_answer, normalize_text
from schoolsignal.models.logistic import fit_logistic_regression
from schoolsignal.parallel import parallel_map
from schoolsignal.sources.scratch import materialize

CATEGORICAL_FEATURES = (
    "iso3_code",
    "school_area_type",
    "education_level",
    "electricity_availability",
    "cellular_coverage_type",
)
NUMERIC_FEATURES = (
    "fiber_node_distance",
    "nearest_lte_distance",
    "pop_within_1km",
    "num_students",
)
# Feature hashing keeps the vector size fixed, regardless of spelling variants in the categories.
NUM_HASH_BUCKETS = 256


def predict_connection_probability(
    school_master: DataFrame, num_folds: int = 4
) -> DataFrame:
    """Return each school's reported ``known_connected`` status and predicted ``probability``.

    Predictions are out-of-fold: schools are assigned to folds by a hash of their id, and each fold
    is scored by a model trained on the others. This prevents label leakage, so performance on
    labelled schools estimates performance on unlabelled ones.
    """
    schools = materialize(_build_features(school_master, num_folds))

    def score_fold(fold: int) -> DataFrame:
        is_held_out = col("fold") == fold
        train_df = schools.filter(~is_held_out & col("label").isNotNull())
        return fit_logistic_regression(train_df, "probability")(
            schools.filter(is_held_out)
        )

    scored = reduce(
        DataFrame.unionByName,
        parallel_map(schools.sparkSession, score_fold, range(num_folds)),
    )
    known_connected = (col("label") == 1).alias("known_connected")
    return scored.select("school_uid", known_connected, "probability")


def _build_features(school_master: DataFrame, num_folds: int) -> DataFrame:
    """Hash categorical features and log-transform numeric ones, flagging null or invalid values."""
    numeric_exprs = {}
    for name in NUMERIC_FEATURES:
        is_valid = (col(name) >= 0) & (col(name) < math.inf)
        numeric_exprs[name] = when(is_valid, log1p(name)).otherwise(0)
        numeric_exprs[f"{name}_missing"] = when(is_valid, 0).otherwise(1)
    label = when(matches_answer("connectivity", "yes"), 1.0).when(
        matches_answer("connectivity", "no"), 0.0
    )
    cleaned = school_master.select(
        "school_uid",
        pmod(xxhash64("school_uid"), lit(num_folds)).alias("fold"),
        label.alias("label"),
        *(
            coalesce(normalize_text(name), lit("")).alias(name)
            for name in CATEGORICAL_FEATURES
        ),
        *(expr.alias(name) for name, expr in numeric_exprs.items()),
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES],
        outputCol="kinds",
        numFeatures=NUM_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=["kinds", *numeric_exprs], outputCol="features"
    )
    assembled = assembler.transform(hasher.transform(cleaned))
    return assembled.select("school_uid", "fold", "label", "features")
