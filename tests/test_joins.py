"""Tests for joining lookup tables to fact tables with a skewed join key."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, repeat, spark_partition_id

from schoolsignal.distributed import skew
from schoolsignal.distributed.joins import join_lookup, full_join
from schoolsignal.distributed.sizes import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    measure_uncompressed_bytes,
)
from schoolsignal.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_query_plan,
    session_conf,
    values,
    without_broadcasts,
)

ROWS = 240_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows have join key 0."""
    return spark.range(ROWS, numPartitions=24).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 999) AS k"
    )


def build_lookup(ids_df):
    return ids_df.groupBy((col("id") % 900).alias("k")).agg(F.min("id").alias("label"))


@pytest.fixture
def lookup(spark):
    return build_lookup(spark.range(2000))


def test_lookup_is_broadcast_only_if_it_passes_size_check(spark, facts, lookup):
    assert "BroadcastHashJoin" in get_query_plan(join_lookup(facts, lookup, "k"))
    large_lookup_df = build_lookup(spark.range(10**10))
    assert not fits_broadcast(large_lookup_df)
    assert "Broadcast" not in get_query_plan(
        join_lookup(facts, large_lookup_df.limit(10**9), "k", "left")
    )


def test_lookup_from_large_sources_is_broadcast_if_measured_size_fits(
    spark, facts, lookup
):
    def uses_sort_merge_join(limit_bytes):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            BROADCAST_LIMIT_SETTING: str(limit_bytes),
        }
        with session_conf(spark, conf):
            return "SortMergeJoin" in get_query_plan(
                join_lookup(facts, lookup, "k", salt_by="id")
            )

    size_bytes = measure_uncompressed_bytes(lookup)
    assert [uses_sort_merge_join(size_bytes), uses_sort_merge_join(size_bytes - 1)] == [
        False,
        True,
    ]


def test_measured_size_counts_uncompressed_string_bytes(spark):
    compressible_df = spark.range(100).select(repeat(lit("é"), 5000).alias("text"))
    assert 10**6 < measure_uncompressed_bytes(compressible_df) < 1.01 * 10**6
    assert measure_uncompressed_bytes(compressible_df.limit(0)) == 0


@pytest.mark.parametrize("salt_by", [None, "k"])
def test_null_keys_match_only_in_null_safe_join(spark, salt_by):
    left_df = create_df(spark, "k string", [("a",), (None,), ("z",)])
    right_df = create_df(spark, "k string, n int", [("a", 1), (None, 2)])
    with without_broadcasts(spark):
        default_df = join_lookup(left_df, right_df, "k", salt_by=salt_by)
        null_safe_df = join_lookup(
            left_df, right_df, "k", "inner", null_safe=True, salt_by=salt_by
        )
        unmatched_df = join_lookup(left_df, right_df, "k", "left_anti", salt_by=salt_by)
        assert values(default_df, "k", "n") == [(None, None), ("a", 1), ("z", None)]
        assert values(null_safe_df, "k", "n") == [(None, 2), ("a", 1)]
        assert values(unmatched_df, "k") == [None, "z"]


def test_mismatched_join_key_types_raise_type_error(spark, facts):
    with without_broadcasts(spark), pytest.raises(TypeError, match="same types"):
        join_lookup(facts, create_df(spark, "k int, label int", [(1, 1)]), "k")


def test_full_join_matches_native_full_outer_join(spark):
    left_df = create_df(
        spark, "k string, m int", [("a", 1), ("a", 2), ("b", 3), (None, 4)]
    )
    right_df = create_df(spark, "k string, n int", [("a", 5), ("c", 6), (None, 7)])
    assert_same_rows(
        full_join(left_df, right_df, "k"), left_df.join(right_df, "k", "full")
    )


@pytest.mark.parametrize("identical", [False, True])
def test_salting_distributes_hot_key_and_preserves_rows(
    spark, facts, lookup, monkeypatch, identical
):
    if identical:
        facts = materialize(facts.withColumn("id", col("k")))
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 3000)
    aggregates = (
        count("*").alias("rows"),
        F.sum("label").alias("sum"),
        count("label").alias("hits"),
    )
    expected = join_lookup(facts, lookup, "k").agg(*aggregates).first()
    with without_broadcasts(spark), session_conf(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = join_lookup(facts, lookup, "k", salt_by="id")
        by_partition = joined_df.select(
            "label", spark_partition_id().alias("task")
        ).groupBy("task")
        partition_totals = values(by_partition.agg(*aggregates), "rows", "sum", "hits")
    assert tuple(map(sum, zip(*partition_totals))) == tuple(expected)
    assert max(partition_totals)[0] < ROWS / 4


def test_aqe_splits_skewed_partition_in_unsalted_join(spark, facts, lookup):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB",
    }
    with without_broadcasts(spark), session_conf(spark, skew_join_conf):
        totals_df = (
            join_lookup(facts, lookup, "k")
            .groupBy("k")
            .agg(F.sum(col("id") + col("label")))
        )
        totals_df.collect()
        assert "skew=true" in get_query_plan(totals_df)
