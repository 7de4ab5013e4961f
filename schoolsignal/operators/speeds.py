"""Speed metrics by school and ISP, including ISP switches and speed drop alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    lag,
    min_by,
    rank,
    size,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.percentiles import exact_percentiles
from schoolsignal.functions.columns import (
    is_true,
    all_not_null,
    filter_without_pushdown,
)
from schoolsignal.functions.dates import week_start
from schoolsignal.functions.numbers import to_hundredths
from schoolsignal.functions.payloads import integer_at, with_parsed_json
from schoolsignal.operators.benchmarks import benchmark_or_default, classify_speed
from schoolsignal.operators.speed_tests import is_in_school_hours
from schoolsignal.operators.validity import filter_valid_tests
from schoolsignal.sources.scratch import materialize

ISP_KEY = ["iso3_code", "isp_asn"]

# Inclusive lower bounds of the Wi-Fi profile's frequency and signal quality bands.
FIVE_GHZ_THRESHOLD_MHZ = 3000
FAIR_FROM, STRONG_FROM = 40, 70


def school_weekly_speed(tests: DataFrame, school_master: DataFrame) -> DataFrame:
    """Compute each school's weekly medians and benchmark status from valid school-hour tests."""
    keys = ["school_uid", "week_start"]
    valid_tests = materialize(
        filter_valid_tests(tests.filter(is_in_school_hours())).select(
            "school_uid",
            week_start("local_created_timestamp").alias("week_start"),
            to_date("local_created_timestamp").alias("local_date"),
            "download_speed",
            "upload_speed",
            "latency",
        )
    )
    counts = valid_tests.groupBy(*keys).agg(
        F.count("*").alias("tests"), count_distinct("local_date").alias("test_days")
    )
    medians = exact_percentiles(
        valid_tests,
        keys,
        median_download=("download_speed", 0.5),
        median_upload=("upload_speed", 0.5),
        median_latency=("latency", 0.5),
    )
    benchmarks = school_master.select("school_uid", "download_speed_benchmark")
    return (
        join_lookup(counts.join(medians, keys), benchmarks, "school_uid")
        .withColumn("benchmark", benchmark_or_default())
        .withColumn(
            "benchmark_status", classify_speed(col("median_download"), col("benchmark"))
        )
        .drop("download_speed_benchmark")
    )


def service_levels(
    weekly_speed: DataFrame,
    weekly_uptime: DataFrame,
    school_tags: DataFrame,
    min_uptime: float = 0.9,
) -> DataFrame:
    """Classify each school's weekly service level against its speed and uptime targets.

    A missed target is reported even if the other metric is missing; 'met' requires both.
    The credit status identifies connections funded by a connectivity credit.
    """
    is_slow = col("benchmark_status") != "good"
    is_unreliable = col("uptime") < min_uptime
    service_level = (
        when(is_slow & is_unreliable, "slow and unreliable")
        .when(is_slow, "slow")
        .when(is_unreliable, "unreliable")
        .when(all_not_null("benchmark_status", "uptime"), "met")
        .otherwise("partly measured")
    )
    weekly_metrics = weekly_speed.join(
        weekly_uptime, ["school_uid", "week_start"], "full"
    )
    return join_lookup(weekly_metrics, school_tags, "school_uid").select(
        "school_uid",
        "week_start",
        "credit_status",
        "tests",
        "median_download",
        "benchmark",
        "observed_hours",
        "uptime",
        service_level.alias("service_level"),
    )


def isp_scorecard(tests: DataFrame) -> DataFrame:
    """Rank each country's ISPs by the median of their per-school median download speeds.

    Using a median of medians weights schools equally, regardless of how many tests they ran.
    """
    valid_tests = filter_valid_tests(
        tests.filter(all_not_null("iso3_code")), also=all_not_null("isp_asn")
    )
    test_metrics = materialize(
        with_parsed_json(valid_tests, "snapshot", "s2c_final_snapshot").select(
            *ISP_KEY,
            "school_uid",
            "isp_name",
            to_hundredths("download_speed").alias("speed"),
            integer_at("snapshot", "$.TCPInfo.BytesRetrans")
            .cast("double")
            .alias("resent"),
            integer_at("snapshot", "$.TCPInfo.BytesSent").cast("double").alias("sent"),
        )
    )
    has_byte_counts = (col("sent") > 0) & all_not_null("resent")
    bytes_retransmitted, bytes_sent = (
        F.sum(when(has_byte_counts, col(name))) for name in ("resent", "sent")
    )
    isp_stats = test_metrics.groupBy(*ISP_KEY).agg(
        F.count("*").alias("tests"),
        count_distinct("school_uid").alias("schools"),
        (bytes_retransmitted / bytes_sent).alias("retransmission_rate"),
    )
    isp_names = (
        test_metrics.filter(all_not_null("isp_name"))
        .groupBy(*ISP_KEY, "isp_name")
        .count()
        .groupBy(*ISP_KEY)
        .agg(min_by("isp_name", struct(-col("count"), "isp_name")).alias("isp_name"))
    )
    school_medians = exact_percentiles(
        test_metrics, [*ISP_KEY, "school_uid"], speed=("speed", 0.5)
    )
    isp_medians = exact_percentiles(
        materialize(school_medians), ISP_KEY, speed=("speed", 0.5)
    )
    rank_window = Window.partitionBy("iso3_code").orderBy(desc("speed"))
    return (
        isp_stats.join(isp_medians, ISP_KEY)
        .join(isp_names, ISP_KEY, "left")
        .select(
            *ISP_KEY,
            "isp_name",
            "tests",
            "schools",
            (col("speed") / 100).alias("median_download"),
            rank().over(rank_window).alias("speed_rank"),
            "retransmission_rate",
        )
    )


def isp_switches(tests: DataFrame) -> DataFrame:
    """Return the weeks when a school's most frequent ISP changed, with speeds before and after."""
    dated_tests = tests.filter(all_not_null("school_uid", "test_date"))
    isp_sort_key = struct(-col("tests"), "isp_asn", "download", "week_start")
    school_window = Window.partitionBy("school_uid").orderBy("week_start")
    previous, current = col("old"), col("new")
    return (
        filter_without_pushdown(dated_tests, all_not_null("isp_asn"))
        .groupBy("school_uid", week_start("test_date").alias("week_start"), "isp_asn")
        .agg(F.count("*").alias("tests"), avg("download_speed").alias("download"))
        .groupBy("school_uid", "week_start")
        .agg(F.min(isp_sort_key).alias("new"))
        .withColumn("old", lag(current).over(school_window))
        .filter(previous["isp_asn"] != current["isp_asn"])
        .select(
            "school_uid",
            "week_start",
            previous["week_start"].alias("previous_week"),
            previous["isp_asn"].alias("old_asn"),
            current["isp_asn"].alias("new_asn"),
            previous["download"].alias("old_download"),
            current["download"].alias("new_download"),
        )
    )


def speed_drop_alerts(
    tests: DataFrame, baseline_span: int = 28, min_days: int = 5
) -> DataFrame:
    """Compute each school's daily median speed and flag days below half its rolling median."""
    valid_tests = filter_valid_tests(
        tests.filter(all_not_null("local_created_timestamp"))
    ).select(
        "school_uid",
        to_date("local_created_timestamp").alias("local_date"),
        to_hundredths("download_speed").alias("speed"),
    )
    daily_medians = exact_percentiles(
        materialize(valid_tests), ["school_uid", "local_date"], speed=("speed", 0.5)
    )
    # The window frame has at most one row per day, so the collected list stays small.
    baseline_window = (
        Window.partitionBy("school_uid")
        .orderBy(unix_date("local_date"))
        .rangeBetween(-baseline_span, -1)
    )
    speed = col("speed")
    recent_speeds = col("recent")
    baseline = when(
        size(recent_speeds) >= min_days, _sorted_array_median(recent_speeds)
    )
    return daily_medians.withColumn(
        "recent", sort_array(collect_list(speed).over(baseline_window))
    ).select(
        "school_uid",
        "local_date",
        (speed / 100).alias("day_download"),
        size(recent_speeds).cast("bigint").alias("baseline_days"),
        (baseline / 100).alias("baseline_download"),
        is_true(speed < baseline / 2).alias("is_drop"),
    )


def wifi_speed_profile(app_measurements: DataFrame) -> DataFrame:
    """Aggregate speed by Wi-Fi band and signal quality, absolute and relative to the school mean.

    A relative speed well below 1 suggests the bottleneck is Wi-Fi, not the school's connection.
    """
    keys = ["iso3_code", "wifi_band", "quality_band"]
    tests = app_measurements.filter(
        all_not_null("iso3_code") & (col("download_speed") > 0)
    )
    banded_tests = materialize(
        _with_wifi_bands(tests).select(*keys, "school_uid", "download_speed")
    )
    school_window = Window.partitionBy("school_uid")
    band_stats = (
        banded_tests.groupBy(*keys, "school_uid")
        .agg(F.count("*").alias("tests"), F.sum("download_speed").alias("total"))
        .withColumn(
            "school_mean",
            F.sum("total").over(school_window) / F.sum("tests").over(school_window),
        )
        .groupBy(*keys)
        .agg(
            F.sum("tests").alias("tests"),
            F.count("*").alias("schools"),
            (F.sum(col("total") / col("school_mean")) / F.sum("tests")).alias(
                "relative_speed"
            ),
        )
    )
    medians = exact_percentiles(
        banded_tests, keys, median_download=("download_speed", 0.5)
    )
    return band_stats.join(medians, keys).select(
        *keys, "tests", "schools", "median_download", "relative_speed"
    )


def _sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for even lengths."""
    count = size(sorted_values)
    lower_index = ((count - 1) / 2).cast("int")
    upper_index = (count / 2).cast("int")
    return (get(sorted_values, lower_index) + get(sorted_values, upper_index)) / 2


def _with_wifi_bands(tests: DataFrame) -> DataFrame:
    frequency = col("detected_wifi_frequency")
    quality = col("detected_wifi_quality")
    wifi_band = (
        when(frequency.isNull(), "none")
        .when(frequency < FIVE_GHZ_THRESHOLD_MHZ, "2.4 GHz")
        .otherwise("5 GHz")
    )
    quality_band = (
        when(quality.isNull(), "unknown")
        .when(quality < FAIR_FROM, "weak")
        .when(quality < STRONG_FROM, "fair")
        .otherwise("strong")
    )
    return tests.withColumns({"wifi_band": wifi_band, "quality_band": quality_band})
