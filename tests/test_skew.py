"""Tests for query plan selection based on data skew."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from schoolsignal.distributed import sizes
from schoolsignal.distributed.skew import find_skewed_groups, is_known_unskewed
from schoolsignal.operators.outages import outage_episodes
from schoolsignal.operators.uptime import ping_daily_uptime
from schoolsignal.sources.scratch import materialize
from tests.helpers import create_df, get_query_plan, values

ROWS = 1_200_000


def generate_checks(spark, with_duplicates):
    """Generate checks for 1,000 devices. If ``with_duplicates``, a third of the rows are identical."""
    row_id = col("id")
    if with_duplicates:
        row_id = when(row_id % 3 == 0, 0).otherwise(row_id)
    return spark.range(ROWS).select(
        (row_id % 10).cast("string").alias("school_uid"),
        (row_id % 1000).cast("string").alias("browser_id"),
        timestamp_seconds(row_id).alias("checked_at"),
        (row_id % 7 > 0).alias("is_connected"),
    )


def test_finds_only_skewed_groups(spark):
    assert values(
        find_skewed_groups(generate_checks(spark, True), ["browser_id"]), "browser_id"
    ) == ["0"]
    assert find_skewed_groups(generate_checks(spark, False), ["browser_id"]).isEmpty()


def test_skew_detection_is_skipped_for_small_input(spark):
    assert not is_known_unskewed(spark.range(10), ["id"])


@pytest.mark.parametrize("with_copies, shuffles", [(False, 2), (True, 3)])
def test_deduplication_adds_shuffle_only_for_skewed_input(
    spark, monkeypatch, with_copies, shuffles
):
    monkeypatch.setattr(sizes, "BYTES_PER_CORE", 0)
    plan = get_query_plan(outage_episodes(generate_checks(spark, with_copies)))
    assert len(re.findall(r"\) Exchange\n", plan)) == shuffles


def get_fixed_partition_counts(df):
    """Return the partition count of each shuffle that AQE will not coalesce."""
    return [
        int(count)
        for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", get_query_plan(df))
    ]


def generate_school_pings(spark, num_source_rows):
    """Generate pings for ten schools from the first 100 rows of a source with ``num_source_rows`` rows."""
    row_id = col("id")
    return (
        spark.range(num_source_rows, numPartitions=1)
        .limit(100)
        .select(
            (row_id % 10).cast("string").alias("school_uid"),
            lit("device").alias("browser_id"),
            row_id.cast("string").alias("app_local_uuid"),
            timestamp_seconds(row_id).alias("checked_at"),
            (row_id >= 50).alias("is_connected"),
            lit(1.0).alias("latency"),
        )
    )


def test_partition_count_is_not_fixed_when_source_size_is_unknown(spark):
    df = spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id long")
    assert get_fixed_partition_counts(sizes.partition_by_size(df, "id")) == []


def test_daily_uptime_partition_count_scales_with_input_size(spark):
    zones_df = create_df(
        spark,
        "school_uid string, country string, zone_name string",
        [("0", "A", "UTC")],
    )
    smaller_df, larger_df = (
        ping_daily_uptime(
            generate_school_pings(spark, num_rows),
            materialize(zones_df),
            date(1970, 1, 1),
        )
        for num_rows in (2**28, 2**30)
    )
    assert (
        get_fixed_partition_counts(smaller_df),
        get_fixed_partition_counts(larger_df),
    ) == ([257], [1025])
    assert values(smaller_df, "distinct_checks", "uptime") == [(10, 0.5)]


def test_partition_counts_of_both_outage_sorts_scale_with_input_size(spark):
    assert get_fixed_partition_counts(
        outage_episodes(generate_school_pings(spark, 2**28))
    ) == [257, 257]
    assert get_fixed_partition_counts(
        outage_episodes(generate_school_pings(spark, 2**30))
    ) == [1025, 1025]
