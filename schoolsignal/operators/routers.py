"""Aggregate router and provider measurements, which are collected independently of the app."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    hour,
    isnull,
    lead,
    lit,
    stddev_samp,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.percentiles import exact_percentiles
from schoolsignal.distributed.timelines import join_nearest
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import is_weekday, to_local_time
from schoolsignal.sources.schemas import APP
from schoolsignal.sources.scratch import materialize

SCHOOL_DAY_KEY = ("iso3_code", "school_uid", "school_id_govt", "report_date")
SPEED_COLUMNS = ("speed_download", "speed_upload")
TRAFFIC_COLUMNS = ("inbound_traffic", "outbound_traffic")
MB_PER_GB = 1024


def provider_feed_daily(qos: DataFrame) -> DataFrame:
    """Roll up provider period summaries by school, day and provider, with traffic in GB."""
    agg_funcs = {"min": F.min, "mean": avg, "max": F.max}
    return qos.groupBy(*SCHOOL_DAY_KEY, "provider").agg(
        F.sum("sample_count").alias("num_measurements"),
        *(
            agg_func(f"{speed_col}_{name}").alias(f"{speed_col}_{name}")
            for speed_col in SPEED_COLUMNS
            for name, agg_func in agg_funcs.items()
        ),
        *(
            (F.sum(f"{name}_sum") / MB_PER_GB).alias(f"{name}_sum")
            for name in TRAFFIC_COLUMNS
        ),
    )


def feed_gaps(qos: DataFrame, run_date: date, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` consecutive days in which a provider reported no data.

    In the weekly tables these gaps look like school churn. A gap is open if it extends to the day
    before ``run_date``. ``schools_before`` counts the schools that reported on the day before the
    gap. Rows with a null provider are treated as one provider per country.
    """
    feed_key = ("iso3_code", "provider")
    report_date = col("report_date")
    next_report = lead(report_date).over(
        Window.partitionBy(*feed_key).orderBy(report_date)
    )
    last_missing = date_sub(coalesce("next_report", lit(run_date)), 1)
    return (
        qos.filter(report_date <= run_date)
        .groupBy(*feed_key, report_date)
        .agg(count_distinct("school_uid").alias("schools_before"))
        .withColumn("next_report", next_report)
        .select(
            *feed_key,
            date_add(report_date, 1).alias("first_missing"),
            last_missing.alias("last_missing"),
            datediff(last_missing, report_date).alias("missing_days"),
            "schools_before",
            isnull("next_report").alias("is_open"),
        )
        .filter(col("missing_days") >= min_days)
    )


def router_daily_stats(qos_raw: DataFrame) -> DataFrame:
    """Compute daily speed statistics and traffic in GB per school, across all of its routers."""
    agg_funcs = {"min": F.min, "mean": avg, "max": F.max, "stdev": stddev_samp}
    return qos_raw.groupBy(*SCHOOL_DAY_KEY).agg(
        count("*").alias("num_measurements"),
        *(
            agg_func(speed_col).alias(f"{speed_col}_{name}")
            for speed_col in SPEED_COLUMNS
            for name, agg_func in agg_funcs.items()
        ),
        *((F.sum(name) / MB_PER_GB).alias(f"{name}_sum") for name in TRAFFIC_COLUMNS),
    )


def busy_hours(qos_raw: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Aggregate weekday traffic and speed per school and local hour.

    ``speed_ratio`` is the mean download speed relative to the school's fastest hour.
    """
    keys = ["school_uid", "local_hour"]
    time_zones = school_lookup.select("school_uid", "zone_name")
    timestamped = qos_raw.filter(all_not_null("sampled_at"))
    samples = materialize(
        join_lookup(
            timestamped, time_zones, "school_uid", "inner", salt_by="sampled_at"
        )
        .withColumn("local_time", to_local_time("sampled_at", "zone_name"))
        .filter(is_weekday("local_time"))
        .drop("zone_name")
        .distinct()
        .withColumn("local_hour", hour("local_time"))
        .select(*keys, "inbound_traffic", "speed_download")
    )
    mean_speed = avg("speed_download")
    max_hourly_speed = F.max(mean_speed).over(Window.partitionBy("school_uid"))
    hourly_stats = samples.groupBy(*keys).agg(
        count("*").alias("samples"),
        avg("inbound_traffic").alias("mean_inbound"),
        mean_speed.alias("mean_download"),
        when(max_hourly_speed > 0, mean_speed / max_hourly_speed).alias("speed_ratio"),
    )
    percentiles = exact_percentiles(
        samples, keys, p95_inbound=("inbound_traffic", 0.95)
    )
    return hourly_stats.join(percentiles, keys, "left").select(
        *keys, "samples", "mean_inbound", "p95_inbound", "mean_download", "speed_ratio"
    )


def app_router_agreement(
    measurements: DataFrame,
    qos_raw: DataFrame,
    tolerance: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Compare app download speeds with the router samples nearest in time, per school."""
    samples = qos_raw.filter(
        all_not_null("school_uid", "sampled_at", "speed_download")
    ).select("school_uid", "sampled_at", col("speed_download").alias("router"))
    tests = measurements.filter(
        (col("test_source") == APP)
        & all_not_null("school_uid", "created_at", "download")
    ).select("school_uid", "created_at", (col("download") / 1000).alias("app"))
    router_schools = samples.select("school_uid").distinct()
    app_speed = col("app")
    router_speed = col("router")
    paired = join_nearest(
        join_lookup(
            tests, router_schools, "school_uid", "left_semi", salt_by="created_at"
        ),
        samples,
        ["school_uid"],
        probe_time="created_at",
        reading_time="sampled_at",
        tolerance=tolerance,
        priority=-router_speed,
        look_ahead=True,
    )
    return paired.groupBy("school_uid").agg(
        count("*").alias("tests"),
        count(router_speed).alias("paired_tests"),
        avg(when(router_speed.isNotNull(), app_speed)).alias("app_mean"),
        avg(router_speed).alias("router_mean"),
        avg(F.abs(app_speed - router_speed)).alias("mean_abs_difference"),
    )
