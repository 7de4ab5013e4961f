"""Evaluate a national provider feed against each school's speed benchmark and funding status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    lag,
    lit,
    lower,
    row_number,
    try_divide,
    upper,
    when,
)

from schoolsignal.distributed.joins import join_lookup, full_join
from schoolsignal.distributed.percentiles import exact_percentiles
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.dates import (
    midnight,
    month_start,
    week_start,
    whole_days_between,
)
from schoolsignal.functions.labels import yes_if_not_null
from schoolsignal.functions.numbers import rounded_ratio
from schoolsignal.sources.scratch import materialize

DEFAULT_BENCHMARK_MBPS = 50.0
USABLE_MBPS = 1
TARGET_MBPS_PER_STUDENT = 1
SPEED_CLASSES = ("good", "moderate", "bad")
FUND_FLAGS = ["fund_tax_exempt", "fund_install"]
NOT_FUNDED = "FALSE"
FEED_MEAN_COLUMNS = (
    "speed_download_mean",
    "speed_upload_mean",
    "roundtrip_time_mean",
    "rtt_packet_loss_pct_mean",
)


def programme_schools(
    school_master: DataFrame, school_lists: DataFrame, iso3_code: str = "BRA"
) -> DataFrame:
    """Return one row per school in a country's master, plus funded schools missing from it."""
    master = school_master.filter(col("iso3_code") == iso3_code)
    funding_rows = school_lists.filter(col("list_name") == "funding")

    def build_max_aggs(*columns: str) -> list[Column]:
        return [F.max(column).alias(column) for column in columns]

    funding = funding_rows.groupBy("school_id_govt").agg(
        F.max("school_name").alias("listed_name"), *build_max_aggs(*FUND_FLAGS)
    )
    enriched_master = join_lookup(master, funding, "school_id_govt").withColumns(
        {"in_master": lit(True), "school_name": coalesce("school_name", "listed_name")}
    )
    govt_ids = master.select("school_id_govt").distinct()
    unmatched_schools = (
        join_lookup(
            funding_rows.filter(all_not_null("school_uid")),
            govt_ids,
            "school_id_govt",
            "left_anti",
        )
        .groupBy("school_uid")
        .agg(*build_max_aggs("school_id_govt", "school_name", *FUND_FLAGS))
        .join(master, "school_uid", "left_anti")
        .withColumn("in_master", lit(False))
    )
    schools = enriched_master.unionByName(unmatched_schools, allowMissingColumns=True)
    return schools.fillna(NOT_FUNDED, FUND_FLAGS).select(
        "school_uid",
        "in_master",
        "school_id_govt",
        "school_name",
        "admin1",
        "admin2",
        "connectivity",
        "num_students",
        _bucket_student_count().alias("student_band"),
        benchmark_or_default().alias("download_speed_benchmark"),
        *FUND_FLAGS,
    )


def benchmark_or_default() -> Column:
    """Return a school's ``download_speed_benchmark``, or the default if it is null."""
    return coalesce("download_speed_benchmark", lit(DEFAULT_BENCHMARK_MBPS))


def classify_speed(speed: Column, benchmark: Column) -> Column:
    """Classify a speed as 'good' (>= benchmark), 'moderate' (>= 1 Mbps), 'bad' or 'unknown'."""
    return (
        when(speed >= benchmark, "good")
        .when(speed < USABLE_MBPS, "bad")
        .when(speed < benchmark, "moderate")
        .otherwise("unknown")
    )


def feed_registration(
    qos: DataFrame, programme_schools: DataFrame, run_date: date, iso3_code: str = "BRA"
) -> DataFrame:
    """Return the reporting status and date range of every school in the master or the feed."""
    feed_key = ("school_uid", "feed_school_id_govt")
    monitored = (
        qos.filter(col("iso3_code") == iso3_code)
        .withColumnRenamed("school_id_govt", "feed_school_id_govt")
        .groupBy(*feed_key)
        .agg(
            F.min("reported_at").alias("first_measurement_date"),
            F.max("reported_at").alias("last_measurement_date"),
            count_distinct("report_date").alias("num_days_measured"),
            whole_days_between(F.max("reported_at"), midnight(run_date)).alias(
                "days_since_last"
            ),
        )
    )
    master = programme_schools.filter("in_master").drop("in_master")
    return (
        full_join(monitored, master, "school_uid")
        .fillna(NOT_FUNDED, FUND_FLAGS)
        .withColumn("school_id_govt", coalesce("school_id_govt", "feed_school_id_govt"))
        .select(
            *feed_key,
            *(
                name
                for name in master.columns + monitored.columns
                if name not in feed_key
            ),
            lower(yes_if_not_null("first_measurement_date")).alias("registered"),
        )
    )


def daily_benchmark(
    qos: DataFrame, programme_schools: DataFrame, iso3_code: str = "BRA"
) -> DataFrame:
    """Compare each school's daily mean speed with its benchmark and the per-student target.

    Two legacy edge cases are preserved: a speed of exactly 1 Mbps that misses the benchmark is
    'unknown', and a day with a null speed passes the per-student target.
    """
    daily_metrics = (
        qos.filter(col("iso3_code") == iso3_code)
        .groupBy("school_uid", "school_id_govt", "report_date")
        .agg(
            *(avg(name).alias(name) for name in FEED_MEAN_COLUMNS),
            F.sum("sample_count").alias("num_measurements"),
        )
    )
    speed = col("speed_download_mean")
    benchmark = col("download_speed_benchmark")
    speed_class = classify_speed(speed, benchmark)
    status = (
        when(speed_class == "good", "1 - good")
        .when((speed_class == "moderate") & (speed != USABLE_MBPS), "2 - moderate")
        .when(speed_class == "bad", "3 - bad")
        .otherwise("unknown")
    )
    has_students = col("num_students") > 0
    mbps_per_student = when(has_students, speed / col("num_students"))
    misses_target = is_true(mbps_per_student < TARGET_MBPS_PER_STUDENT)
    ratings = {
        "benchmark_status": status,
        "benchmark_pass_fail": _label_pass_fail(speed >= benchmark),
        "benchmark_gap": speed - benchmark,
        "benchmark_ratio": when(benchmark > 0, speed / benchmark),
        "mbps_per_student": mbps_per_student,
        "mbps_per_student_gap": mbps_per_student - TARGET_MBPS_PER_STUDENT,
        "target_pass_fail": _label_pass_fail(when(has_students, ~misses_target)),
    }
    schools = programme_schools.drop(
        "in_master", "school_id_govt", "admin2", "connectivity"
    )
    return (
        join_lookup(daily_metrics, schools, "school_uid")
        .fillna(NOT_FUNDED, FUND_FLAGS)
        .withColumns(ratings)
    )


def weekly_benchmark(daily_benchmark: DataFrame) -> DataFrame:
    """Count schools per speed class in each week (``cw_``) and the prior week with data (``pw_``)."""
    speed = avg("speed_download_mean")
    conditions = {name: col("status") == name for name in (*SPEED_CLASSES, "unknown")}
    conditions["above_target"] = col("per_student") >= TARGET_MBPS_PER_STUDENT
    weekly_metrics = (
        daily_benchmark.groupBy(
            "school_uid", week_start("report_date").alias("week_start")
        )
        .agg(
            classify_speed(speed, avg("download_speed_benchmark")).alias("status"),
            try_divide(speed, avg("num_students")).alias("per_student"),
        )
        .groupBy("week_start")
        .agg(
            count("school_uid").alias("cw_total"),
            *(
                count_if(all_not_null("school_uid") & condition).alias(f"cw_{name}")
                for name, condition in conditions.items()
            ),
            avg("per_student").alias("cw_per_student"),
        )
    )

    def compute_delta(name: str) -> Column:
        return col(f"cw_{name}") - col(f"pw_{name}")

    # An unpartitioned window is safe here because there is only one row per week.
    week_window = Window.orderBy(asc_nulls_last("week_start"))
    metric_names = (*conditions, "per_student")
    lag_columns = {
        f"pw_{name}": lag(f"cw_{name}").over(week_window) for name in metric_names
    }
    deltas = {
        **{f"change_{name}": compute_delta(name) for name in SPEED_CLASSES},
        **{
            f"relative_{name}": rounded_ratio(compute_delta(name), f"pw_{name}", 2)
            for name in conditions
        },
        "relative_per_student": try_divide(
            compute_delta("per_student"), F.round("pw_per_student", 2)
        ),
    }
    return weekly_metrics.withColumns(lag_columns).withColumns(deltas)


def below_benchmark_streaks(daily_benchmark: DataFrame) -> DataFrame:
    """Find runs of consecutive weeks in which a school's mean speed was below its benchmark."""
    school_window = Window.partitionBy("school_uid")
    # Gaps and islands: subtracting row_number weeks maps consecutive weeks to the same date.
    streak_key = date_sub("week", row_number().over(school_window.orderBy("week")) * 7)
    return (
        _aggregate_speed_by_period(
            daily_benchmark, week_start("report_date").alias("week")
        )
        .withColumn("latest_week", F.max("week").over(school_window))
        .filter(col("speed") < col("benchmark"))
        .withColumn("streak", streak_key)
        .groupBy("school_uid", "streak")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("weeks"),
            F.min("speed").alias("worst_speed"),
            (F.max("week") == F.max("latest_week")).alias("is_open"),
        )
        .drop("streak")
    )


def funding_comparison(daily_benchmark: DataFrame) -> DataFrame:
    """Compare monthly speeds of schools with and without a funded installation, by school size."""
    keys = ["report_month", "student_band", "funded"]
    daily_metrics = daily_benchmark.withColumns(
        {
            "report_month": month_start("report_date"),
            "funded": upper("fund_install") == "TRUE",
        }
    )
    monthly_speeds = materialize(_aggregate_speed_by_period(daily_metrics, *keys))
    at_benchmark_count = count_if(col("speed") >= col("benchmark"))
    counts = monthly_speeds.groupBy(*keys).agg(
        count("*").alias("schools"),
        at_benchmark_count.alias("schools_at_benchmark"),
        (at_benchmark_count / count("*")).alias("benchmark_share"),
    )
    return counts.join(
        exact_percentiles(monthly_speeds, keys, median_speed=("speed", 0.5)), keys
    )


def _bucket_student_count() -> Column:
    num_students = col("num_students")
    return (
        when(num_students > 300, "300+")
        .when(num_students > 200, "201-300")
        .when(num_students > 100, "101-200")
        .when(num_students > 0, "1-100")
        .otherwise("Unknown")
    )


def _aggregate_speed_by_period(
    daily_benchmark: DataFrame, *period_keys: Column | str
) -> DataFrame:
    """Compute mean ``speed`` and max ``benchmark`` per school and period, over days with both."""
    speed_col = "speed_download_mean"
    benchmark_col = "download_speed_benchmark"
    return (
        daily_benchmark.filter(
            all_not_null("school_uid", "report_date", speed_col, benchmark_col)
        )
        .groupBy("school_uid", *period_keys)
        .agg(avg(speed_col).alias("speed"), F.max(benchmark_col).alias("benchmark"))
    )


def _label_pass_fail(condition: Column) -> Column:
    return when(condition, "pass").when(~condition, "fail").otherwise("unknown")
