"""Tests for the school registry, master data and manually maintained lists."""

from pyspark.sql.functions import lit

from schoolsignal.operators.schools import with_geography, with_master_attributes
from tests.helpers import create_df, utc, values
from tests.samples import SCHOOLS, TIMEZONES, make_school, create_datasets


def test_timezone_falls_back_from_country_code_to_name_to_utc(spark):
    invalid_zones = [
        ("MNG", "Mongolia", zone)
        for zone in ("asia/ulaanbaatar", "+08:00", "PST", None)
    ]
    conflicting_zones = [
        ("KEN", "Kenya", "Indian/Comoro"),
        (None, "Kenya", "Africa/Abidjan"),
    ]
    datasets = create_datasets(
        spark,
        schools=[
            *SCHOOLS,
            make_school(6, "stateless", 99),
            make_school(7, "ke", 2),
            make_school(8, None),
        ],
        country_timezones=2 * TIMEZONES + invalid_zones + conflicting_zones,
    )
    assert values(
        datasets["school_lookup"], "school_uid", "iso3_code", "zone_name"
    ) == [
        ("fj", "FJI", "Pacific/Fiji"),
        ("ke", "KEN", "Africa/Nairobi"),
        ("mn", "MNG", "UTC"),
        ("np", "NPL", "Asia/Kathmandu"),
        ("stateless", None, "UTC"),
    ]


def test_daily_uptime_timezones_include_closed_schools_and_ignore_country_names(spark):
    zone_by_school = dict(
        values(create_datasets(spark)["registry_zones"], "school_uid", "zone_name")
    )
    assert (zone_by_school["closed"], zone_by_school["np"]) == ("Africa/Nairobi", "UTC")


def test_enriched_master_overrides_country_names_and_merges_versions_ignoring_case(
    spark,
):
    datasets = create_datasets(
        spark,
        school_master=[("a", "SWZ"), ("b", "KEN"), ("c", "XXX")],
        countries=[
            (1, "Swaziland", "", "SWZ"),
            (3, "Later", "", "KEN"),
            (2, "Kenya", "", "KEN"),
        ],
        master_history=[("ken", 7, "2024-01-01"), ("KEN", 2, "2025-01-01")],
    )
    columns = "country", "master_latest_version", "master_last_updated"
    assert values(datasets["school_master_enriched"], *columns) == [
        (None, None, None),
        ("Eswatini", None, None),
        ("Kenya", 7, utc("2025-01-01")),
    ]


def test_extra_master_columns_pass_through(spark):
    datasets = create_datasets(spark, school_master=[("a", "KEN")])
    master_df = datasets["school_master"].withColumn("num_teachers", lit(12))
    enriched_df = with_geography(master_df, datasets["countries"], {})
    assert values(enriched_df, "country", "num_teachers") == [("Kenya", 12)]


def test_with_master_attributes_adds_only_missing_columns(spark):
    master_df = create_datasets(
        spark, school_master=[("a", "KEN", "007", "Master name")]
    )["master"]
    df = create_df(
        spark, "school_uid string, school_name string", [("a", "Own"), ("b", "Stray")]
    )
    assert values(with_master_attributes(df, master_df), "school_name", "country") == [
        ("Own", "Kenya"),
        ("Stray", None),
    ]


def test_conflicting_tags_are_flagged(spark):
    entries = [
        ("canton", "a", "North"),
        ("canton", "a", "north"),
        ("funding", "c", "x"),
    ]
    entries += 2 * [("credit", "b", "paused")] + [("credit", "b", None)]
    rows = [
        dict(zip(("list_name", "school_uid", "tag_value"), entry)) for entry in entries
    ]
    tags_df = create_datasets(spark, school_lists=rows)["school_tags"]
    assert values(tags_df, "school_uid", "canton", "credit_status", "has_conflict") == [
        ("a", "north", None, True),
        ("b", None, "paused", False),
    ]
