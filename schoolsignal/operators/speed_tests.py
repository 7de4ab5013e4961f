"""Normalise raw speed tests into one table, enriched with school, local time and ISP."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    hour,
    lit,
    regexp_extract,
    regexp_replace,
    to_date,
    trim,
    when,
)

from schoolsignal.distributed.joins import join_lookup, prune_lookup
from schoolsignal.distributed.ranking import first_per_key
from schoolsignal.distributed.sizes import repartition_if_small
from schoolsignal.functions.columns import is_true, all_not_null
from schoolsignal.functions.dates import is_weekday, to_local_time
from schoolsignal.functions.labels import null_if_empty
from schoolsignal.functions.numbers import bytes_to_gigabytes, kilobits_to_megabits
from schoolsignal.functions.payloads import text_at, with_parsed_json
from schoolsignal.operators.payload_fields import (
    NETWORK_FIELDS,
    TRANSFER_FIELDS,
    with_connection_fields,
    with_transfer_fields,
    with_wifi_fields,
)
from schoolsignal.sources.schemas import APP, SERVER_SIDE, TEST_SOURCES
from schoolsignal.sources.scratch import materialize

# The rt_source label that reports use for each source.
SOURCE_LABELS = {APP: "App", SERVER_SIDE: "Mlab"}
# First and last local hour of the school day, inclusive.
SCHOOL_HOURS = (8, 16)
# The autonomous system number (ASN) that prefixes most ISP names.
AS_TOKEN_PATTERN = r"^AS[0-9]+(?= |\z)"

DATA_VOLUME_COLUMNS = ("data_downloaded", "data_uploaded", "data_usage")
SCHOOL_COLUMNS = ("school_uid", "school_name", "school_id_govt", "country", "iso3_code")
# App tests join to schools on global id; other tests join on government id and country.
SCHOOL_JOIN_KEY = ("rt_source", "match_id", "match_country")

NORMALISED_COLUMNS = (
    "measurement_id",
    "rt_source",
    *SCHOOL_COLUMNS,
    "created_timestamp",
    "test_date",
    "local_created_timestamp",
    "local_hour",
    "local_day_of_week",
    "is_weekday",
    "measurement_time_window",
    "download_speed",
    "upload_speed",
    "latency",
    *(f"{volume}_gb" for volume in DATA_VOLUME_COLUMNS),
    "app_version",
    "notes",
    "browser_id",
    "device_id",
    "installed_path",
    "windows_username",
    *NETWORK_FIELDS,
    *TRANSFER_FIELDS,
)
CONSOLIDATED_COLUMNS = (*NORMALISED_COLUMNS, "admin1", "admin2", "isp_name", "isp_asn")


def is_app_test() -> Column:
    """Return whether a normalised test came from the installed app."""
    return col("rt_source") == SOURCE_LABELS[APP]


def is_in_school_hours() -> Column:
    """Return whether a test ran on a weekday within ``SCHOOL_HOURS``, in local time."""
    return col("is_weekday") & col("local_hour").between(*SCHOOL_HOURS)


def app_measurements(measurements: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Normalise app tests. Tests with no matching school keep their ``school_uid``."""
    return _normalise_source(measurements, school_lookup, APP)


def mlab_measurements(measurements: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Normalise server-side tests to the ``app_measurements`` schema."""
    return _normalise_source(measurements, school_lookup, SERVER_SIDE)


def measurement_data(
    app_measurements: DataFrame, mlab_measurements: DataFrame, school_master: DataFrame
) -> DataFrame:
    """Union the tests from both sources and add administrative areas and ISP fields."""
    if app_measurements.dtypes != mlab_measurements.dtypes:
        schema_diff = sorted(
            set(app_measurements.dtypes) ^ set(mlab_measurements.dtypes)
        )
        raise ValueError(
            f"The two test sources differ in: {schema_diff or 'column order'}"
        )
    tests = app_measurements.unionByName(mlab_measurements)
    return with_isp_fields(
        with_admin_areas(tests, school_master, salt_by="measurement_id")
    )


def consolidated_tests(
    measurements: DataFrame, school_lookup: DataFrame, school_master: DataFrame
) -> DataFrame:
    """Build the same rows as ``measurement_data`` with one scan of the raw tests and one join."""
    directory = materialize(
        build_school_directory_with_areas(school_lookup, school_master)
    )
    return with_isp_fields(normalise_measurements(measurements, directory)).select(
        *CONSOLIDATED_COLUMNS
    )


def speed_tests(measurements: DataFrame, school_lookup: DataFrame) -> DataFrame:
    """Build ``measurement_data`` without administrative areas in one pass over the raw tests."""
    return with_isp_fields(
        normalise_measurements(measurements, build_school_directory(school_lookup))
    )


def normalise_measurements(
    measurements: DataFrame, directory: DataFrame, sources: Sequence[str] = TEST_SOURCES
) -> DataFrame:
    """Add ``NORMALISED_COLUMNS`` and the school directory columns to tests from ``sources``.

    Fields are extracted from the large payloads before the join to avoid shuffling raw payloads.
    The two small payloads are parsed after the join, only for rows that pass downstream filters.
    """
    tests = raw_tests(repartition_if_small(measurements, "id"), sources)
    directory = prune_lookup(
        directory, raw_tests(measurements, sources), SCHOOL_JOIN_KEY
    )
    tests_with_school = join_school_directory(
        with_transfer_fields(with_wifi_fields(tests)), directory
    )
    return with_connection_fields(with_local_time(tests_with_school))


def located_tests(
    measurements: DataFrame, school_lookup: DataFrame, sources: Sequence[str] = (APP,)
) -> DataFrame:
    """Add school and local time to ``raw_tests``, for callers that need no payload fields."""
    directory = build_school_directory(school_lookup, sources)
    return with_local_time(
        join_school_directory(raw_tests(measurements, sources), directory)
    )


def raw_tests(measurements: DataFrame, sources: Sequence[str] = (APP,)) -> DataFrame:
    """Convert raw tests to the reporting column names and units, without joining to schools."""
    source = col("test_source")
    version = col("app_version")
    tests = measurements.filter(source.isin(*sources)).withColumns(
        {
            "measurement_id": col("id"),
            "created_timestamp": col("created_at"),
            "test_date": to_date("created_at"),
            "download_speed": kilobits_to_megabits("download"),
            "upload_speed": kilobits_to_megabits("upload"),
            "device_id": col("device_hardware_id"),
            **{
                f"{volume}_gb": bytes_to_gigabytes(volume)
                for volume in DATA_VOLUME_COLUMNS
            },
        }
    )
    app_columns = _build_join_key(APP, col("school_uid"), lit("")) | {
        "app_version": version
    }
    if SERVER_SIDE not in sources:
        return tests.withColumns(app_columns)
    client_country = trim(text_at("_client", "$.Country"))
    server_columns = _build_join_key(SERVER_SIDE, col("school_id_govt"), client_country)
    server_columns["app_version"] = coalesce(version, lit("mlab"))
    columns = {
        name: when(source == APP, app_columns[name]).otherwise(server_columns[name])
        for name in app_columns
    }
    parsed = with_parsed_json(tests, "_client", when(source != APP, col("client_info")))
    return parsed.withColumns(columns).drop("_client")


def build_school_directory(
    school_lookup: DataFrame, sources: Sequence[str] = TEST_SOURCES
) -> DataFrame:
    """Build a lookup table with one school and its ``zone_name`` per ``SCHOOL_JOIN_KEY``."""
    source_dfs = (_build_directory_entries(school_lookup, source) for source in sources)
    columns = (*SCHOOL_JOIN_KEY, *SCHOOL_COLUMNS, "zone_name")
    return reduce(DataFrame.unionByName, (df.select(*columns) for df in source_dfs))


def build_school_directory_with_areas(
    school_lookup: DataFrame, school_master: DataFrame
) -> DataFrame:
    """Build the school directory with ``admin1`` and ``admin2``, so tests need only one join.

    Schools found only in the master are included, with areas but no other attributes.
    """
    schools = school_lookup.join(
        school_master.select("school_uid"), "school_uid", "full"
    )
    return with_admin_areas(build_school_directory(schools), school_master)


def join_school_directory(
    tests: DataFrame, directory: DataFrame, salt_by: str | None = "measurement_id"
) -> DataFrame:
    """Add or overwrite the directory columns on tests from both sources in a single join.

    The resulting ``zone_name`` is null if and only if the test has no live school.
    """
    base_tests = tests.drop(
        *(name for name in directory.columns if name not in SCHOOL_JOIN_KEY)
    )
    joined = join_lookup(base_tests, directory, SCHOOL_JOIN_KEY, salt_by=salt_by)
    school_uid = when(is_app_test(), col("match_id")).otherwise(col("school_uid"))
    return joined.withColumn("school_uid", school_uid)


def with_local_time(tests: DataFrame) -> DataFrame:
    """Add local time columns using ``zone_name``. Null times count as outside school hours."""
    local_time = col("local_created_timestamp")
    window_label = when(
        hour(local_time).between(*SCHOOL_HOURS), "8am-4pm(within school hrs)"
    )
    return tests.withColumn(
        "local_created_timestamp", to_local_time("created_timestamp", "zone_name")
    ).withColumns(
        {
            "local_hour": hour(local_time),
            "local_day_of_week": date_format(local_time, "EEEE"),
            "is_weekday": is_true(is_weekday(local_time)),
            "measurement_time_window": window_label.otherwise(
                "5pm-7am(outside school hrs)"
            ),
        }
    )


def with_admin_areas(
    tests: DataFrame, school_master: DataFrame, salt_by: str | None = None
) -> DataFrame:
    """Set ``admin1`` and ``admin2`` from the school master.

    App tests join on global id. Other tests join on government id and country, using the
    smallest global id when several schools match.
    """
    govt_key = ["school_id_govt", "iso3_code"]
    area_columns = ["admin1", "admin2"]

    def with_join_key(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "_id": when(is_app_test(), col("school_uid")).otherwise(
                    col("school_id_govt")
                ),
                "_scope": when(is_app_test(), "").otherwise(col("iso3_code")),
            }
        )

    master = school_master.select("school_uid", *govt_key, *area_columns)
    master_by_govt_id = first_per_key(
        master.filter(all_not_null(*govt_key)), govt_key, "school_uid"
    )
    entries = master.withColumn("rt_source", lit(SOURCE_LABELS[APP])).unionByName(
        master_by_govt_id.withColumn("rt_source", lit(SOURCE_LABELS[SERVER_SIDE]))
    )
    join_key = ["rt_source", "_id", "_scope"]
    tests = with_join_key(tests.drop(*area_columns))
    directory = with_join_key(entries).select(*join_key, *area_columns)
    if salt_by:
        directory = prune_lookup(directory, tests, join_key)
    return join_lookup(tests, directory, join_key, salt_by=salt_by).drop(
        "_id", "_scope"
    )


def with_isp_fields(tests: DataFrame) -> DataFrame:
    """Split a provider such as "AS64500 Example Net" into ``isp_name`` and ``isp_asn``."""
    isp_name = trim(regexp_replace("detected_isp_raw", AS_TOKEN_PATTERN, ""))
    asn = regexp_extract("detected_isp_raw", AS_TOKEN_PATTERN, 0)
    return tests.withColumns(
        {
            "isp_name": null_if_empty(isp_name),
            "isp_asn": coalesce("detected_isp_asn", null_if_empty(asn)),
        }
    )


def _normalise_source(
    measurements: DataFrame, school_lookup: DataFrame, source: str
) -> DataFrame:
    directory = build_school_directory(school_lookup, [source])
    return normalise_measurements(measurements, directory, [source]).select(
        *NORMALISED_COLUMNS
    )


def _build_join_key(
    source: str, school_id: Column, country: Column
) -> dict[str, Column]:
    return dict(
        zip(
            SCHOOL_JOIN_KEY,
            (lit(SOURCE_LABELS[source]), school_id, country),
            strict=True,
        )
    )


def _build_directory_entries(school_lookup: DataFrame, source: str) -> DataFrame:
    """Add the join key used by tests from ``source``, returning one school per key."""
    if source == APP:
        return school_lookup.withColumns(
            _build_join_key(APP, col("school_uid"), lit(""))
        )
    keyed_schools = school_lookup.filter(
        all_not_null("school_id_govt", "iso2_code")
    ).withColumns(_build_join_key(source, col("school_id_govt"), trim("iso2_code")))
    return first_per_key(keyed_schools, SCHOOL_JOIN_KEY, "school_row_id")
