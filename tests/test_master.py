"""Tests for derived school master fields, master consolidation, and dashboard views."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from schoolsignal.distributed import neighbours
from schoolsignal.operators import master
from schoolsignal.plans.consolidation import consolidate_masters
from schoolsignal.plans.refresh import get_output_table
from schoolsignal.queries import schools
from schoolsignal.sources.scratch import materialize
from tests.helpers import (
    arrow_table,
    create_df,
    collect_sorted_values,
    utc,
    values,
    write_inputs,
)
from tests.samples import (
    REFERENCE_TABLES,
    with_sequential_ids,
    speed_test,
    create_datasets,
)

PROXIMITY_COLUMNS = (
    *(f"schools_within_{km}km" for km in (1, 2, 3)),
    "nearest_connected_km",
)


def collect_proximity(spark, locations):
    columns = ("iso3_code", "latitude", "longitude", "connectivity")
    rows = [
        dict(zip(columns, location), school_uid=f"{i:04}")
        for i, location in enumerate(locations)
    ]
    proximity_df = master.school_proximity(create_df(spark, "school_master", rows))
    return collect_sorted_values(proximity_df, "school_uid", *PROXIMITY_COLUMNS)


def test_proximity_handles_duplicate_cross_border_and_invalid_coordinates(spark):
    locations = [
        ("FJI", 0.0, 179.995, " YES"),
        ("FJI", 0.0, 179.995, "No"),
        ("TUV", 0.0, -179.995, None),
        ("TUV", 90.0, 0.0, "yes"),
        ("FJI", 0.0, 0.0, "yes"),
        ("FJI", float("nan"), 179.995, "yes"),
    ]
    assert collect_proximity(spark, locations) == [
        (1, 2, 2, None),
        (1, 2, 2, 0.0),
        (0, 2, 2, pytest.approx(6371 * np.pi / 2)),
        (0, 0, 0, None),
        *[(None,) * 4] * 2,
    ]


def test_neighbours_in_crowds_of_any_density_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    coords = 10 + rng.normal(size=(900, 2)) * np.repeat([1e-5, 1e-2, 3.0], 300)[:, None]
    countries = rng.choice(["A", "B"], 900)
    is_connected = rng.random(900) < 0.4
    latitude, longitude = np.radians(coords).T
    haversine = np.sin((latitude - latitude[:, None]) / 2) ** 2 + (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin((longitude - longitude[:, None]) / 2) ** 2
    )
    distances_km = 2 * 6371 * np.arcsin(np.sqrt(haversine)) + np.diag([np.inf] * 900)
    nearest_km = np.where(
        is_connected & (countries == countries[:, None]), distances_km, np.inf
    ).min(axis=1)

    actual = np.array(
        collect_proximity(
            spark, zip(countries, *coords.T, np.where(is_connected, "Yes", "No"))
        )
    )
    assert (
        actual[:, :3].tolist()
        == (distances_km[:, :, None] <= [1, 2, 3]).sum(axis=1).tolist()
    )
    assert actual[:, 3] == pytest.approx(nearest_km, abs=1e-9)


def test_proximity_matches_brute_force_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_POINTS", 200)
    test_neighbours_in_crowds_of_any_density_equal_brute_force(spark)


def test_finds_nearest_connected_school_in_another_tile(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_POINTS", 1)
    locations = [
        ("A", 0.0, 10.0, "yes"),
        ("A", 0.0, 14.0, "no"),
        ("A", 0.0, 20.0, "yes"),
    ]
    actual = collect_proximity(
        spark, [*locations, locations[-1], ("B", 0.0, 30.0, "yes")]
    )
    expected = [pytest.approx(6371 * np.radians(degrees)) for degrees in (10, 4, 0, 0)]
    assert [row[-1] for row in actual] == [*expected, None]


def test_materialized_row_counts_do_not_exceed_school_count(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(neighbours, "materialize", materialize_and_count)
    clustered_coords = 10 + 0.1 * np.random.default_rng(0).random((1000, 2))
    collect_proximity(spark, [("A", *coords, "yes") for coords in clustered_coords])
    assert max(row_counts) == len(clustered_coords)


def test_measurement_from_any_source_sets_realtime_status(spark, tmp_path):
    reported_status = {
        "ke": (" YES ", "no"),
        "mn": ("No", "Yes"),
        "np": (None, "no"),
        "fj": ("no", None),
    }
    mlab_fields = {
        "test_source": "MLab",
        "school_id_govt": "007",
        "client_info": '{"Country":"KE"}',
    }
    inputs = write_inputs(
        tmp_path,
        **REFERENCE_TABLES,
        school_master=[
            {
                "school_uid": uid,
                "connectivity_rt": connectivity_rt,
                "connectivity": connectivity,
            }
            for uid, (connectivity_rt, connectivity) in reported_status.items()
        ],
        measurements=with_sequential_ids(
            [speed_test("2025-10-06"), speed_test(None, "np", **mlab_fields)]
        ),
        qos=[
            {
                "school_uid": "ke",
                "reported_at": "2024-01-01",
                "speed_download_mean": 0.0,
            }
        ],
        qos_raw=[{"school_uid": "mn", "speed_download": 1.0}, {"school_uid": "fj"}],
    )
    status_df = schools.master_realtime_status(spark, inputs).drop("iso3_code")
    assert values(status_df, *status_df.columns) == [
        ("fj", "No", None, None, None, False, False),
        (
            "ke",
            "Yes",
            "App,Mlab,QoS",
            utc("2024-01-01"),
            utc("2025-10-06"),
            False,
            True,
        ),
        ("mn", "Yes", "QoS", None, None, True, False),
        ("np", "No", None, None, None, True, False),
    ]


def test_consolidation_merges_different_schemas_with_declared_extra_columns(
    spark, tmp_path
):
    tables = {
        "ken": (
            "latitude double, ward int",
            [("a", "KEN", 0.0, 7), ("b", "KEN", -0.0, None)],
        ),
        "npl": ("undeclared string", [("c", "NPL", "x")]),
    }
    (tmp_path / "masters").mkdir()
    for name, (columns_ddl, rows) in tables.items():
        table = arrow_table(f"school_uid string, iso3_code string, {columns_ddl}", rows)
        pq.write_table(table, tmp_path / "masters" / name)
    report_df = consolidate_masters(
        create_datasets(spark), tmp_path / "masters", tmp_path, {"ward": "int"}
    )
    assert values(
        report_df.filter("column_name IN ('latitude', 'ward')"), *report_df.columns
    ) == [
        ("KEN", "latitude", True, 2, 2, 1),
        ("KEN", "ward", True, 2, 1, 1),
        ("NPL", "latitude", False, 1, 0, 0),
        ("NPL", "ward", False, 1, 0, 0),
    ]
    enriched_df = get_output_table(spark, tmp_path, "school_master_enriched").read()
    assert collect_sorted_values(enriched_df, "school_uid", "country", "ward")[:2] == [
        ("Kenya", 7),
        ("Kenya", None),
    ]
    assert consolidate_masters(
        create_datasets(spark), tmp_path / "none", tmp_path, {}
    ).isEmpty()


def test_country_dashboard_joins_only_master_schools_in_same_country(spark, tmp_path):
    def make_master_row(uid, country, latitude):
        coords = {"latitude": latitude, "longitude": 1.0}
        return {
            "school_uid": uid,
            "iso3_code": country,
            "education_level": "Primary",
        } | coords

    school_days = [
        ("a", "2025-10-06"),
        ("a", "2025-10-07"),
        ("b", None),
        ("ke", None),
        (None, None),
    ]
    inputs = write_inputs(
        tmp_path,
        school_master=[
            make_master_row("a", "BRA", 1.0),
            make_master_row("b", "BRA", None),
            make_master_row("ke", "KEN", 1.0),
        ],
        qos=[
            {"iso3_code": "BRA", "school_uid": uid, "report_date": day}
            for uid, day in school_days
        ],
    )
    levels_df = schools.dashboard_views(spark, inputs).filter(
        "filter_name = 'education_level'"
    )
    assert values(levels_df, "report_name", *levels_df.columns[2:]) == [
        ("bra_daily", None, 2, 1, 0),
        ("bra_daily", "Primary", 3, 2, 1),
        ("bra_registered", None, 2, 1, 0),
        ("bra_registered", "Primary", 2, 2, 1),
        ("registered_schools", "Primary", 3, 3, 2),
    ]
    assert (
        spark.sql("SELECT * FROM bra_daily_dashboard WHERE latitude = 1").count() == 2
    )
