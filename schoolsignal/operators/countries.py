"""Country summaries: how many schools are mapped, connected, registered and monitored."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    elt,
    exists,
    explode,
    greatest,
    grouping,
    grouping_id,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    sequence,
    to_date,
    try_divide,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import first_per_key
from schoolsignal.functions.columns import all_not_null
from schoolsignal.functions.dates import parse_date_prefix, midnight
from schoolsignal.functions.labels import matches_answer
from schoolsignal.functions.numbers import percentage
from schoolsignal.operators.schools import REGION_COLUMNS
from schoolsignal.operators.speed_tests import is_app_test

# The values of schools.connectivity_status that mean a school is online.
CONNECTED_STATUSES = ("good", "moderate")
# Rollup columns from coarsest to finest, and level labels from finest to coarsest.
AREA_COLUMNS = ("iso3_code", "admin1", "admin2")
AREA_LEVELS = ("admin2", "admin1", "country", "world")


class ProviderFeed(NamedTuple):
    """A country's provider feed, optionally restricted to a single provider."""

    iso3_code: str
    provider: str | None = None


# The feed used for each country in the funnel.
COUNTRY_FEEDS: Mapping[str, ProviderFeed] = {
    "Brazil": ProviderFeed("BRA"),
    "Kenya": ProviderFeed("KEN"),
    "Mongolia": ProviderFeed("MNG", provider="Mongolia"),
    "Saint Vincent and the Grenadines": ProviderFeed("VCT"),
}


def connectivity_shares(
    schools: DataFrame, school_status: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count connected, unconnected and unknown schools per country by their latest weekly status.

    The last two classes require the registry and the status record to agree, so a school can be
    unclassified and the percentages may not sum to 100.
    """
    weekly_status = school_status.filter(col("cadence") == "weekly").select(
        col("id").alias("last_weekly_status_id"),
        col("school_id").alias("id"),
        "connectivity",
        lit(True).alias("rated"),
    )
    status = col("connectivity_status")
    is_rated = col("rated")
    class_conditions = {
        "connected": _is_connected(),
        "not_connected": (status == "no") & ~col("connectivity"),
        "unknown": (status == "unknown") & isnull("connectivity"),
    }
    school_flags = (
        _get_mapped_schools(schools, countries)
        .filter("has_country")
        .join(weekly_status, ["id", "last_weekly_status_id"], "left")
        .groupBy("country", "school_uid")
        .agg(
            bool_or(is_rated).alias("rated"),
            *(
                bool_or(is_rated & condition).alias(name)
                for name, condition in class_conditions.items()
            ),
        )
    )
    mapped_count = count("school_uid")
    has_ratings = bool_or(is_rated) & all_not_null("country")
    agg_exprs = [mapped_count.alias("mapped_schools")]
    for name in class_conditions:
        school_count = when(
            has_ratings, count_if(all_not_null("school_uid") & col(name))
        )
        share = percentage(school_count, mapped_count, 2)
        agg_exprs += [school_count.alias(f"{name}_schools"), share.alias(f"{name}_pct")]
    return school_flags.groupBy("country").agg(*agg_exprs)


def unconnected_school_counts(schools: DataFrame, countries: DataFrame) -> DataFrame:
    """Count non-deleted registry rows with an unconnected or unknown status, per country."""
    status = col("connectivity_status")
    return (
        _get_mapped_schools(schools.filter(status.isin("no", "unknown")), countries)
        .groupBy("country")
        .agg(
            count_if(status == "no").alias("not_connected"),
            count_if(status == "unknown").alias("unknown_status"),
        )
    )


def connectivity_changes(
    schools: DataFrame, school_status: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count non-deleted schools that came online or went offline, per country and ISO week.

    Each status is compared with the school's previous one, however old. Deleted records and those
    with null connectivity are skipped. Each week is deduplicated to the school's latest record.
    """
    week_key = ("iso_year", "iso_week")
    is_valid = isnull("deleted") & all_not_null("school_id", "connectivity", *week_key)
    is_online = col("online")
    was_online = col("was_online")
    school_window = Window.partitionBy("school_id").orderBy(*week_key)
    history = (
        school_status.filter((col("cadence") == "weekly") & is_valid)
        .groupBy("school_id", *week_key)
        .agg(max_by("connectivity", "id").alias("online"))
        .withColumn("was_online", lag(is_online).over(school_window))
    )
    country_lookup = _get_mapped_schools(schools, countries).select(
        col("id").alias("school_id"), "country"
    )
    return (
        history.join(country_lookup, "school_id")
        .groupBy("country", *week_key)
        .agg(
            count("*").alias("schools_rated"),
            count_if(is_online).alias("connected_schools"),
            count_if(is_online & ~was_online).alias("came_online"),
            count_if(~is_online & was_online).alias("went_offline"),
        )
    )


def provider_coverage(qos: DataFrame) -> DataFrame:
    """Return each feed's school count and first report date, per provider and per country."""
    feed_key = ["iso3_code", "provider"]
    return (
        qos.groupBy(*feed_key, "school_uid")
        .agg(F.min("report_date").alias("first_date"))
        .groupingSets([feed_key, ["iso3_code"]], *feed_key)
        .agg(
            (grouping("provider") == 1).alias("is_total"),
            count_distinct("school_uid").alias("schools"),
            F.min("first_date").alias("first_date"),
        )
        .select("iso3_code", "is_total", "provider", "schools", "first_date")
    )


def funnel_summary(
    connectivity_shares: DataFrame,
    countries: DataFrame,
    registrations: DataFrame,
    master: DataFrame,
    tests: DataFrame,
    qos: DataFrame,
    feeds: Mapping[str, ProviderFeed] = COUNTRY_FEEDS,
) -> DataFrame:
    """Build each country's funnel of mapped, registered and measuring schools.

    A stage with no data for a country is null rather than 0.
    """
    region_lookup = first_per_key(countries, ["country_name"], "id").select(
        col("country_name").alias("country"), *REGION_COLUMNS
    )
    return (
        connectivity_shares.join(region_lookup, "country", "left")
        .join(_count_registered_schools(registrations, master), "country", "left")
        .join(_count_measuring_schools(tests), "country", "left")
        .join(_summarise_feed_coverage(qos, feeds), "country", "left")
    )


def realtime_connectivity(
    schools: DataFrame, school_status: DataFrame, countries: DataFrame, run_date: date
) -> DataFrame:
    """Count schools added, those of them connected, and newly monitored ones per country and day.

    Monitoring counts join to the additions only on days when a connected school was added, so a
    country and day can have two rows.
    """
    mapped_schools = _get_mapped_schools(schools, countries)
    connected_count = count_if(_is_connected() & all_not_null("country", "created"))
    additions = mapped_schools.groupBy(
        to_date("created").alias("status_date"), "country"
    ).agg(
        count("*").alias("schools_added"),
        connected_count.alias("connected_schools"),
        (connected_count > 0).alias("shares_row"),
    )
    first_status = (
        school_status.filter(col("cadence") == "daily")
        .groupBy(col("school_id").alias("id"))
        .agg(to_date(F.min("created")).alias("status_date"))
    )
    current_week_start = run_date - timedelta(run_date.weekday())
    monitored = (
        mapped_schools.filter(
            col("has_country") & _is_enrolled_before(current_week_start)
        )
        .join(first_status, "id", "left")
        .groupBy("status_date", "country")
        .agg(count("*").alias("realtime_schools"), lit(True).alias("shares_row"))
    )
    timeline = additions.join(
        monitored, ["status_date", "country", "shares_row"], "full"
    )
    return timeline.drop("shares_row").fillna(0)


def growth_timeline(realtime_connectivity: DataFrame, run_date: date) -> DataFrame:
    """Compute running totals of ``realtime_connectivity`` for every day up to ``run_date``."""
    totals = {
        "total_mapped": "schools_added",
        "total_connected": "connected_schools",
        "total_monitored": "realtime_schools",
    }
    country_window = Window.partitionBy("country").orderBy("status_date")
    valid_to = coalesce(
        date_sub(lead("status_date").over(country_window), 1), lit(run_date)
    )
    return (
        realtime_connectivity.filter(
            all_not_null("country") & (col("status_date") <= run_date)
        )
        .groupBy("country", "status_date")
        .agg(
            *(
                F.sum(F.sum(column)).over(country_window).alias(name)
                for name, column in totals.items()
            )
        )
        .withColumn("dates", sequence("status_date", valid_to))
        .select(
            "country",
            explode("dates").alias("status_date"),
            *totals,
            try_divide("total_monitored", "total_mapped").alias("monitored_share"),
        )
    )


def connectivity_rollup(school_adoption: DataFrame) -> DataFrame:
    """Roll up connectivity and app adoption to district, province, country and world level."""
    is_connected = matches_answer("connectivity", "yes")
    num_students = greatest("num_students", lit(0))
    metrics = {
        "schools": count("*"),
        "connected_schools": count_if(is_connected),
        "students": F.sum(num_students),
        "connected_students": F.sum(when(is_connected, num_students).otherwise(0)),
        "app_registered": count_if(col("registered") == "Yes"),
        "app_sending": count_if(col("sending_data") == "Yes"),
        "app_live": count_if(col("install_status") == "live"),
    }
    rollup_depth = bit_count(grouping_id())
    level = elt(rollup_depth + 1, *map(lit, AREA_LEVELS))
    # An all-zero placeholder guarantees a world total row even when the input is empty.
    placeholder = school_adoption.sparkSession.range(1).select(
        *(lit(0).alias(n) for n in metrics)
    )
    # Pre-aggregate by district so the rollup expands district rows rather than school rows.
    return (
        school_adoption.groupBy(*AREA_COLUMNS)
        .agg(*(agg_expr.alias(name) for name, agg_expr in metrics.items()))
        .unionByName(placeholder, allowMissingColumns=True)
        .rollup(*AREA_COLUMNS)
        .agg(level.alias("area_level"), *(F.sum(name).alias(name) for name in metrics))
        .filter((col("schools") > 0) | (col("area_level") == "world"))
        .select("area_level", *AREA_COLUMNS, *metrics)
    )


def _get_mapped_schools(schools: DataFrame, countries: DataFrame) -> DataFrame:
    """Return non-deleted registry rows, with ``country`` and ``has_country`` set where matched."""
    country_lookup = countries.select(
        col("id").alias("country_id"),
        col("country_name").alias("country"),
        lit(True).alias("has_country"),
    )
    return join_lookup(schools.filter(isnull("deleted")), country_lookup, "country_id")


def _is_connected() -> Column:
    return col("connectivity_status").isin(*CONNECTED_STATUSES)


def _is_enrolled_before(cutoff_date: date) -> Column:
    """Check for an active real-time monitoring enrolment dated before ``cutoff_date``."""

    def is_eligible(enrolment: Column) -> Column:
        is_before_cutoff = enrolment["rt_registration_date"] < midnight(cutoff_date)
        return (
            enrolment["deleted"].isNull()
            & enrolment["rt_registered"]
            & is_before_cutoff
        )

    return exists("rt_registrations", is_eligible)


def _count_registered_schools(registrations: DataFrame, master: DataFrame) -> DataFrame:
    return (
        registrations.groupBy("school_uid")
        .agg(F.min(parse_date_prefix("created")).alias("since"))
        .join(master.select("school_uid", "country"), "school_uid")
        .groupBy("country")
        .agg(
            count("*").alias("registered_schools"),
            F.min("since").alias("initial_registration_date"),
        )
    )


def _count_measuring_schools(tests: DataFrame) -> DataFrame:
    """Count schools per country with app tests (by global ID) and M-Lab tests (by government ID)."""
    school_id = when(is_app_test(), col("school_uid")).otherwise(col("school_id_govt"))
    has_id_flag = all_not_null("school").cast("bigint")
    return (
        tests.select("country", "rt_source", school_id.alias("school"))
        .distinct()
        .groupBy("country")
        .agg(
            F.sum(when(is_app_test(), has_id_flag)).alias("app_schools"),
            F.sum(when(~is_app_test(), has_id_flag)).alias("mlab_schools"),
        )
    )


def _summarise_feed_coverage(
    qos: DataFrame, feeds: Mapping[str, ProviderFeed]
) -> DataFrame:
    country = lit(None).cast("string")
    for name, feed in feeds.items():
        matches_feed = col("iso3_code") == feed.iso3_code
        if feed.provider is not None:
            matches_feed &= col("provider") == feed.provider
        country = when(matches_feed, name).otherwise(country)
    return qos.groupBy(country.alias("country")).agg(
        count_distinct("school_uid").alias("feed_schools"),
        F.min("report_date").alias("feed_first_date"),
    )
