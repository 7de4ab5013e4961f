"""Approximate aggregations using mergeable sketches whose size is independent of row count."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import unpivot_attributes
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import midnight, month_start
from schoolsignal.operators.adoption import NETWORK_COLUMNS, TOP_K
from schoolsignal.operators.speed_tests import is_in_school_hours
from schoolsignal.operators.validity import filter_valid_tests
from schoolsignal.sources.schemas import DEVICE_KEY

# 2^14 registers give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# Enough counters to keep the frequency error below 3% of the group size.
MAX_ITEMS_TRACKED = 128
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = (10, 50, 90, 99)
# Rolling window lengths for active device counts, in days, including the current day.
ACTIVITY_WINDOW_DAYS = (7, 31)


def estimate_top_networks(tests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Estimate each school's ``k`` most frequent servers, providers and networks in school hours."""
    top_k = call_function(
        "approx_top_k", "attribute_value", lit(k), lit(MAX_ITEMS_TRACKED)
    )
    return (
        unpivot_attributes(
            tests.filter(is_in_school_hours()), ["school_uid"], NETWORK_COLUMNS
        )
        .groupBy("school_uid", "attribute")
        .agg(
            count("*").alias("tests"),
            top_k["item"].alias("top_values"),
            top_k["count"].alias("top_counts"),
        )
    )


def estimate_distinct_pings(pings: DataFrame, live_schools: DataFrame) -> DataFrame:
    """Count ping rows and estimate distinct checks and devices per country and UTC day."""
    country_lookup = live_schools.select("school_uid", "iso3_code")
    return (
        join_lookup(
            pings.filter(all_not_null("checked_at")),
            country_lookup,
            "school_uid",
            salt_by="checked_at",
        )
        .groupBy("iso3_code", to_date("checked_at").alias("ping_date"))
        .agg(
            count("*").alias("ping_rows"),
            hll_sketch_estimate(_build_hll_sketch("app_local_uuid")).alias(
                "distinct_checks"
            ),
            hll_sketch_estimate(_build_hll_sketch("browser_id")).alias(
                "distinct_devices"
            ),
        )
    )


def estimate_speed_percentiles(tests: DataFrame) -> DataFrame:
    """Estimate download speed percentiles of valid tests per country and month."""
    fractions = [percent / 100 for percent in PERCENTILES]
    estimates = percentile_approx("download_speed", fractions, PERCENTILE_ACCURACY)
    return (
        filter_valid_tests(tests.filter(all_not_null("iso3_code", "test_date")))
        .groupBy("iso3_code", month_start("test_date").alias("test_month"))
        .agg(
            count("*").alias("tests"),
            *(
                estimates[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_rolling_active_devices(
    pings: DataFrame,
    app_tests: DataFrame,
    live_schools: DataFrame,
    start_date: date,
    run_date: date,
) -> DataFrame:
    """Estimate active devices per country and day for each window in ``ACTIVITY_WINDOW_DAYS``.

    One HLL sketch is built per country and day. The rolling windows hold one row per calendar day
    and merge these sketches instead of rescanning the activity data.
    """
    lookback_days = max(ACTIVITY_WINDOW_DAYS) - 1
    event_ts = col("at")
    start_ts = midnight(start_date - timedelta(lookback_days))
    end_ts = midnight(run_date + timedelta(1))
    device_days = (
        pings.select(*DEVICE_KEY, col("checked_at").alias("at"))
        .unionByName(
            app_tests.select(*DEVICE_KEY, col("created_timestamp").alias("at"))
        )
        .filter(
            all_not_null("browser_id") & (event_ts >= start_ts) & (event_ts < end_ts)
        )
        .select(*DEVICE_KEY, to_date(event_ts).alias("active_on"))
        .distinct()
    )
    country_lookup = live_schools.select("school_uid", "iso3_code").filter(
        all_not_null("iso3_code")
    )
    sketches = (
        join_lookup(device_days, country_lookup, "school_uid", "inner")
        .groupBy("iso3_code", "active_on")
        .agg(_build_hll_sketch("browser_id").alias("devices"))
    )

    # Fill date gaps with null sketches while the last active day is within the lookback period.
    activity_date = col("activity_date")
    country_window = Window.partitionBy("iso3_code")
    next_active_date = lead("active_on").over(country_window.orderBy("active_on"))
    fill_end_date = least(
        date_sub(next_active_date, 1), date_add("active_on", lookback_days)
    )
    filled_sketches = (
        sketches.withColumn("dates", sequence("active_on", fill_end_date))
        .withColumn("activity_date", explode("dates"))
        .withColumn("devices", when(activity_date == col("active_on"), col("devices")))
    )

    def estimate_devices(days: int) -> Column:
        rolling_window = country_window.orderBy(unix_date(activity_date)).rangeBetween(
            1 - days, Window.currentRow
        )
        merged_sketch = hll_union_agg("devices").over(rolling_window)
        return hll_sketch_estimate(merged_sketch).alias(f"devices_{days}d")

    estimates = filled_sketches.select(
        "iso3_code", activity_date, *map(estimate_devices, ACTIVITY_WINDOW_DAYS)
    )
    return estimates.filter(activity_date.between(start_date, run_date))


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL distinct-count sketch, hashing values so that empty strings are not skipped."""
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), HLL_LG_CONFIG_K)
