"""Derived fields and column profiling for the school master."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    lower,
    sort_array,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.neighbours import (
    COORDINATE_COLUMNS,
    count_neighbours_within,
    find_nearest_neighbour_distance,
)
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.labels import normalize_text
from schoolsignal.operators.quality import has_valid_coordinates
from schoolsignal.parallel import parallel_map

RADII_KM = (1, 2, 3)
# School master columns that dashboards expose as filters.
FILTER_COLUMNS = (
    "world_region",
    "education_level",
    "electricity_availability",
    "school_area_type",
    "school_funding_type",
    "connectivity_type_govt",
    "cellular_coverage_type",
)


def realtime_status(
    school_master: DataFrame, tests: DataFrame, qos: DataFrame, qos_raw: DataFrame
) -> DataFrame:
    """List the sources that ever measured each master school and flag conflicts with the master."""
    feeds = (qos, "reported_at", "speed_download_mean"), (
        qos_raw,
        "sampled_at",
        "speed_download",
    )
    events = tests.selectExpr("school_uid", "rt_source", "created_timestamp AS at")
    for feed, time_col, speed_col in feeds:
        with_speed = feed.filter(all_not_null(speed_col))
        events = events.union(with_speed.select("school_uid", lit("QoS"), time_col))
    source_summary = events.groupBy("school_uid").agg(
        array_join(sort_array(collect_set("rt_source")), ",").alias("rt_sources"),
        F.min("at").alias("first_measured_at"),
        F.max("at").alias("last_measured_at"),
    )
    is_measured = all_not_null("rt_sources")
    is_offline = is_true(normalize_text("connectivity") == "no")
    status = when(is_measured, "Yes").otherwise("No")
    return school_master.join(source_summary, "school_uid", "left").select(
        "school_uid",
        "iso3_code",
        status.alias("measured_rt"),
        *source_summary.columns[1:],
        (~normalize_text("connectivity_rt").eqNullSafe(lower(status))).alias(
            "rt_differs"
        ),
        (is_measured & is_offline).alias("measured_but_reported_offline"),
    )


def school_proximity(school_master: DataFrame) -> DataFrame:
    """Count neighbours within ``RADII_KM`` and find the distance to the nearest connected school.

    The nearest connected school must be in the same country. Schools without valid coordinates
    get nulls and are excluded from both searches.
    """
    is_connected = is_true(normalize_text("connectivity") == "yes").alias(
        "is_connected"
    )
    schools = school_master.select(
        "school_uid", "iso3_code", *COORDINATE_COLUMNS, is_connected
    )
    geolocated = schools.filter(has_valid_coordinates())
    radii = {f"schools_within_{km}km": 1000 * km for km in RADII_KM}
    searches = (
        lambda: count_neighbours_within(geolocated, radii),
        lambda: find_nearest_neighbour_distance(
            geolocated, "iso3_code", "is_connected"
        ),
    )
    counts, nearest = parallel_map(
        schools.sparkSession, lambda search: search(), searches
    )
    with_counts = join_lookup(schools, counts, COORDINATE_COLUMNS)
    enriched = join_lookup(
        with_counts, nearest, ["iso3_code", *COORDINATE_COLUMNS, "is_connected"]
    )
    distance_km = (col("metres") / 1000).alias("nearest_connected_km")
    return enriched.select("school_uid", "iso3_code", *radii, distance_km)


def field_completeness(
    master: DataFrame, deliveries: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Report delivery status, non-null count and distinct count per country and field.

    ``deliveries`` has ``iso3_code`` and ``delivered``, the column names of each row's source table.
    """
    # Adding zero normalises -0.0 to 0.0, so both cast to the same string.
    string_cols = [
        (col(name) + 0.0 if dtype == "double" else col(name)).cast("string").alias(name)
        for name, dtype in master.select(*fields).dtypes
    ]
    schemas = deliveries.select("iso3_code", "delivered").distinct()
    delivered = schemas.select(
        "iso3_code", explode("delivered").alias("column_name")
    ).distinct()
    stats = (
        master.select(col("iso3_code").alias("of_country"), *string_cols)
        .unpivot("of_country", list(fields), "column_name", "value")
        .groupBy(col("of_country").alias("iso3_code"), "column_name")
        .agg(
            count("*").alias("schools"),
            count("value").alias("filled_schools"),
            count_distinct("value").alias("distinct_values"),
        )
    )
    join_keys = ["iso3_code", "column_name"]
    joined = stats.join(delivered.withColumn("delivered", lit(True)), join_keys, "left")
    return joined.select(
        *join_keys, is_true("delivered").alias("delivered"), *stats.columns[2:]
    )


def filter_values(views: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and schools for each ``FILTER_COLUMNS`` value in each named dashboard view."""

    def count_by_school(name: str, view: DataFrame) -> DataFrame:
        group_cols = lit(name).alias("report_name"), all_not_null(
            *COORDINATE_COLUMNS
        ).alias("is_located")
        return view.groupBy(*group_cols, "school_uid", *FILTER_COLUMNS).count()

    school_counts = reduce(
        DataFrame.unionByName, (count_by_school(*item) for item in views.items())
    )
    id_cols = [name for name in school_counts.columns if name not in FILTER_COLUMNS]
    return (
        school_counts.unpivot(
            id_cols, list(FILTER_COLUMNS), "filter_name", "filter_value"
        )
        .groupBy("report_name", "filter_name", "filter_value")
        .agg(
            F.sum("count").alias("row_count"),
            count("school_uid").alias("schools"),
            count_if("is_located").alias("located_schools"),
        )
    )
