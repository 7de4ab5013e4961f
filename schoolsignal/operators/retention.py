"""App retention metrics: status transitions, cohort retention and the installation funnel."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    months_between,
    next_day,
    sequence,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.functions.columns import ColumnOrName, all_not_null
from schoolsignal.functions.dates import (
    midnight,
    mondays_between,
    month_start,
    whole_days_between,
)
from schoolsignal.functions.labels import install_status
from schoolsignal.operators.speed_tests import is_in_school_hours
from schoolsignal.sources.schemas import DEVICE_KEY

COHORT_KEY = ("iso3_code", "cohort_month")


def install_status_transitions(
    tests: DataFrame, first_snapshot: date, run_date: date
) -> DataFrame:
    """Count schools by previous and current install status, per Monday snapshot and country."""
    school_key = ("school_uid", "iso3_code")
    school_window = Window.partitionBy(*school_key).orderBy("known_from")
    # Forward-fill each week's last test to the following Mondays until a later test supersedes it.
    snapshot_dates = mondays_between(
        greatest("known_from", lit(first_snapshot)),
        least(date_sub("superseded_on", 1), lit(run_date)),
    )
    snapshots = (
        tests.filter(is_in_school_hours())
        .groupBy(*school_key, next_day("test_date", "Mon").alias("known_from"))
        .agg(F.max("created_timestamp").alias("last_test"))
        .withColumn("test_before", lag("last_test").over(school_window))
        .withColumn("superseded_on", lead("known_from").over(school_window))
        .withColumn("snapshot_date", explode(snapshot_dates))
    )

    snapshot_date = col("snapshot_date")
    last_test = col("last_test")
    has_new_test = snapshot_date == col("known_from")
    prev_last_test = when(has_new_test, col("test_before")).otherwise(last_test)
    prev_status = install_status(
        whole_days_between(prev_last_test, date_sub(snapshot_date, 7))
    )
    return snapshots.groupBy(
        snapshot_date,
        "iso3_code",
        when(prev_last_test.isNull(), "new")
        .otherwise(prev_status)
        .alias("previous_status"),
        install_status(whole_days_between(last_test, snapshot_date)).alias(
            "install_status"
        ),
    ).agg(count("*").alias("schools"))


def cohort_retention(
    school_master: DataFrame,
    registrations: DataFrame,
    app_tests: DataFrame,
    run_date: date,
) -> DataFrame:
    """Compute the share of schools testing each month, by country and first registration month."""
    school_cohorts = (
        registrations.groupBy("school_uid")
        .agg(month_start(F.min("created_at")).alias("cohort_month"))
        .filter(col("cohort_month") <= run_date)
        .join(school_master.select("school_uid", "iso3_code"), "school_uid")
    )
    month_offsets = sequence(lit(0), _months_since_cohort(lit(run_date.replace(day=1))))
    month_spine = (
        school_cohorts.groupBy(*COHORT_KEY)
        .agg(count("*").alias("cohort_schools"))
        .withColumn("months_since", explode(month_offsets))
    )
    active_months = app_tests.select(
        "school_uid", month_start("test_date").alias("month")
    ).distinct()
    active_counts = (
        school_cohorts.join(active_months, "school_uid")
        .groupBy(*COHORT_KEY, _months_since_cohort("month").alias("months_since"))
        .agg(count("*").alias("active_schools"))
    )
    return (
        month_spine.join(active_counts, [*COHORT_KEY, "months_since"], "left")
        .fillna(0, ["active_schools"])
        .withColumn("retention", col("active_schools") / col("cohort_schools"))
    )


def installation_funnel(
    school_master: DataFrame,
    registrations: DataFrame,
    app_tests: DataFrame,
    run_date: date,
) -> DataFrame:
    """Count installations at each funnel stage, per country and registration month.

    Unlike the version funnel, this includes installations that never sent a test. The first week
    is the seven days starting at an installation's first registration.
    """
    installations = (
        registrations.filter(all_not_null("school_uid", "user_id", "created_at"))
        .groupBy("school_uid", col("user_id").alias("browser_id"))
        .agg(F.min("created_at").alias("registered_at"))
    )
    tested_at = col("created_timestamp")
    registered_at = col("registered_at")
    in_first_week = (tested_at >= registered_at) & (
        whole_days_between(registered_at, tested_at) < 7
    )
    activity = (
        join_lookup(
            app_tests.select(*DEVICE_KEY, tested_at), installations, DEVICE_KEY, "inner"
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            bool_or(in_first_week).alias("in_first_week"),
            F.max(tested_at).alias("last_test"),
        )
    )
    country_codes = school_master.select("school_uid", "iso3_code")
    days_to_last_test = whole_days_between("registered_at", "last_test")
    status = install_status(whole_days_between("last_test", midnight(run_date)))
    return (
        join_lookup(
            installations.join(activity, list(DEVICE_KEY), "left"),
            country_codes,
            "school_uid",
        )
        .groupBy("iso3_code", month_start("registered_at").alias("cohort_month"))
        .agg(
            count("*").alias("registered"),
            count_if(isnull("last_test")).alias("never_tested"),
            count_if("in_first_week").alias("tested_in_first_week"),
            count_if(days_to_last_test >= 30).alias("tested_after_a_month"),
            count_if(status == "live").alias("still_live"),
        )
    )


def _months_since_cohort(month: ColumnOrName) -> Column:
    return months_between(month, "cohort_month").cast("int")
