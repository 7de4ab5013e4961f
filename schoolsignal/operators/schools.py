"""Build school dimension tables from the school registry, school master and tag lists."""

from __future__ import annotations

import zoneinfo
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    find_in_set,
    isnull,
    lit,
    lower,
    trim,
    try_to_timestamp,
    upper,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.ranking import first_per_key
from schoolsignal.functions.columns import any_of, is_true, all_not_null
from schoolsignal.functions.labels import apply_overrides

REGION_COLUMNS = ("world_region", "telecom_region", "continent")
GEOGRAPHY_COLUMNS = ("country", *REGION_COLUMNS)
DEFAULT_TIMEZONE = "UTC"

# Overrides for countries whose name or regions are missing or outdated in the countries table.
# Values follow the order of GEOGRAPHY_COLUMNS.
GEOGRAPHY_CORRECTIONS: Mapping[str, tuple[str, str, str, str]] = {
    "AGO": ("Angola", "Eastern and Southern Africa", "Africa", "Africa"),
    "ALB": ("Albania", "Eastern Europe and Central Asia", "Europe", "Europe"),
    "DJI": ("Djibouti", "Eastern and Southern Africa", "Africa", "Africa"),
    "MNE": ("Montenegro", "Eastern Europe and Central Asia", "Europe", "Europe"),
    "NAM": ("Namibia", "Eastern and Southern Africa", "Africa", "Africa"),
    "SWZ": ("Eswatini", "Eastern and Southern Africa", "Africa", "Africa"),
    "TCA": (
        "Turks and Caicos Islands",
        "Latin America and Caribbean",
        "The Americas",
        "South America",
    ),
    "URY": ("Uruguay", "Latin America and Caribbean", "The Americas", "South America"),
}

# Maps each tag column to the manually maintained list that populates it.
TAG_LIST_COLUMNS = {
    "canton": "canton",
    "credit_status": "credit",
    "province": "province",
}


def live_schools(schools: DataFrame, countries: DataFrame) -> DataFrame:
    """Return non-deleted schools with their country, keeping the lowest row id per school."""
    return _get_live_schools_with_country(schools, countries)


def school_lookup(
    schools: DataFrame, countries: DataFrame, country_timezones: DataFrame
) -> DataFrame:
    """Add ``zone_name`` to ``live_schools`` by country code, falling back to name, then UTC."""
    name_key = lower("country_name").alias("name")
    timezones_by_name = _select_timezone_per_key(
        country_timezones, name_key, "zone_by_name"
    )
    countries_with_tz = join_lookup(
        _with_timezone(countries, country_timezones).select("*", name_key),
        timezones_by_name,
        "name",
    )
    return (
        _get_live_schools_with_country(
            schools, countries_with_tz, "zone_name", "zone_by_name"
        )
        .withColumn(
            "zone_name", coalesce("zone_name", "zone_by_name", lit(DEFAULT_TIMEZONE))
        )
        .drop("zone_by_name")
    )


def registry_zones(
    schools: DataFrame, countries: DataFrame, country_timezones: DataFrame
) -> DataFrame:
    """Return the country and time zone of every registered school, including deleted ones.

    Daily uptime retains the history of closed schools and joins countries on the two-letter code.
    """
    countries_with_tz = _with_timezone(
        first_per_key(countries, ["iso2"], "id"), country_timezones
    ).select(
        col("iso2").alias("country_code"),
        col("country_name").alias("country"),
        "zone_name",
    )
    registered_schools = first_per_key(
        schools.filter(all_not_null("school_uid")).select(
            "school_uid", "id", "country_code"
        ),
        ["school_uid"],
        "id",
    )
    return join_lookup(registered_schools, countries_with_tz, "country_code").select(
        "school_uid",
        "country",
        coalesce("zone_name", lit(DEFAULT_TIMEZONE)).alias("zone_name"),
    )


def country_versions(master_history: DataFrame) -> DataFrame:
    """Return each country's latest master version and its first and last commit timestamps."""
    return master_history.groupBy("country_code").agg(
        F.max("commit_version").alias("max_version"),
        F.max("committed_at").alias("max_date"),
        F.min("committed_at").alias("min_date"),
    )


def with_geography(
    school_master: DataFrame,
    countries: DataFrame,
    corrections: Mapping[str, tuple[str, str, str, str]] = GEOGRAPHY_CORRECTIONS,
) -> DataFrame:
    """Add the country name and regions to the school master, preserving all master columns."""
    countries_by_code = first_per_key(countries, ["iso3_format"], "id").select(
        col("iso3_format").alias("iso3_code"),
        col("country_name").alias("country"),
        *REGION_COLUMNS,
    )
    geography_columns = []
    for index, column in enumerate(GEOGRAPHY_COLUMNS):
        overrides = {code: values[index] for code, values in corrections.items()}
        geography_columns.append(
            apply_overrides(column, "iso3_code", overrides).alias(column)
        )
    keys = ("school_uid", "iso3_code")
    attributes = (column for column in school_master.columns if column not in keys)
    return join_lookup(school_master, countries_by_code, "iso3_code").select(
        *keys, *geography_columns, *attributes
    )


def school_master_enriched(
    school_master: DataFrame, countries: DataFrame, country_versions: DataFrame
) -> DataFrame:
    """Enrich the school master with geography and source version metadata."""
    versions = country_versions.groupBy(upper("country_code").alias("iso3_code")).agg(
        F.max("max_version").alias("master_latest_version"),
        F.min("min_date").alias("master_first_updated"),
        F.max("max_date").alias("master_last_updated"),
    )
    return join_lookup(with_geography(school_master, countries), versions, "iso3_code")


def with_master_attributes(
    df: DataFrame, master: DataFrame, *attributes: str
) -> DataFrame:
    """Join master columns onto ``df`` by ``school_uid``, defaulting to all that it lacks.

    Reporting tables include only a few, to avoid storing wide descriptive columns on every row.
    """
    attributes = attributes or tuple(
        name for name in master.columns if name not in df.columns
    )
    return join_lookup(df, master.select("school_uid", *attributes), "school_uid")


def school_tags(school_lists: DataFrame) -> DataFrame:
    """Pivot tags to one row per school, flagging conflicts and keeping the maximum value."""
    list_name = col("list_name")
    tags = {
        tag: when(list_name == name, col("tag_value"))
        for tag, name in TAG_LIST_COLUMNS.items()
    }
    has_conflict = is_true(
        any_of(F.min(value) < F.max(value) for value in tags.values())
    )
    return (
        school_lists.filter(
            all_not_null("school_uid") & list_name.isin(*TAG_LIST_COLUMNS.values())
        )
        .groupBy("school_uid")
        .agg(
            *(F.max(value).alias(tag) for tag, value in tags.items()),
            has_conflict.alias("has_conflict"),
        )
    )


def _get_live_schools_with_country(
    schools: DataFrame, countries: DataFrame, *extra_columns: str
) -> DataFrame:
    active_schools = schools.filter(
        isnull("deleted") & all_not_null("school_uid")
    ).select(
        "school_uid",
        col("id").alias("school_row_id"),
        col("external_id").alias("school_id_govt"),
        "school_name",
        col("admin_1_name").alias("admin1"),
        col("admin_2_name").alias("admin2"),
        "country_id",
    )
    country_lookup = countries.select(
        col("id").alias("country_id"),
        col("country_name").alias("country"),
        col("iso2").alias("iso2_code"),
        upper(trim("iso3_format")).alias("iso3_code"),
        *extra_columns,
    )
    deduplicated = first_per_key(active_schools, ["school_uid"], "school_row_id")
    return join_lookup(deduplicated, country_lookup, "country_id").drop("country_id")


def _with_timezone(countries: DataFrame, country_timezones: DataFrame) -> DataFrame:
    """Add ``zone_name`` by country code, or null if there is no match."""
    timezones_by_code = _select_timezone_per_key(
        country_timezones, col("iso3").alias("iso3_format"), "zone_name"
    )
    return join_lookup(countries, timezones_by_code, "iso3_format")


def _select_timezone_per_key(
    country_timezones: DataFrame, key: Column, output_column: str
) -> DataFrame:
    """Select one Spark-supported IANA time zone per key. Unsupported names would fail the job."""
    is_iana = find_in_set("zone_name", lit(_get_iana_timezone_names())) > 0
    is_supported = try_to_timestamp(
        concat(lit("2000-01-01 00:00:00 "), "zone_name")
    ).isNotNull()
    # There are only a few rows per country, so coalesce to one partition to avoid a shuffle.
    valid_timezones = country_timezones.filter(is_iana & is_supported).coalesce(1)
    return valid_timezones.groupBy(key).agg(F.min("zone_name").alias(output_column))


@cache
def _get_iana_timezone_names() -> str:
    return ",".join(sorted(zoneinfo.available_timezones()))
