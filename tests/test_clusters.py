"""Tests for connected components, spatial proximity and device and school entity resolution."""

import math
import random

from schoolsignal.distributed.components import with_cluster_id
from schoolsignal.distributed.proximity import (
    EARTH_RADIUS_METRES,
    build_proximity_edges,
)
from schoolsignal.operators.identity import cluster_devices
from schoolsignal.queries.plain_sql import load_sql
from schoolsignal.queries.schools import duplicate_school_clusters
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_sorted_values,
    run_sql,
    values,
    write_inputs,
)

DEGREES_PER_METRE = math.degrees(1 / EARTH_RADIUS_METRES)


def test_long_shuffled_chain_forms_single_cluster(spark):
    chain = random.Random(3).sample(range(10, 110), 100)
    edges = [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)]
    nodes_df = create_df(spark, "node int", [(n,) for n in [1, 2, 3, 4, *chain]])
    clustered_df = with_cluster_id(
        nodes_df, "node", create_df(spark, "a int, b int", edges)
    )
    assert (
        collect_sorted_values(clustered_df, "node", "cluster_id")
        == [1, 1, 3, 4] + [10] * 100
    )


def test_devices_are_not_linked_by_placeholders_or_across_id_types(spark):
    # The hardware IDs and MAC addresses are fake.
    placeholder_mac = "00:00:00:00:00:00"
    rows = [
        ("s1", "a", "HW-1", None),
        ("s2", "b", " hw-1 ", "02:aa"),
        (None, "c", "", "02:AA"),
        ("s3", "d", "", placeholder_mac),
        ("s3", "e", "02:aa", placeholder_mac),
        ("s4", "", "hw-1", None),
    ]
    clusters_df = cluster_devices(create_df(spark, "registrations", 2 * rows))
    assert collect_sorted_values(
        clusters_df, "user_id", "cluster_id", "cluster_size", "cluster_schools"
    ) == [
        *3 * [("a", 3, 2)],
        ("d", 1, 1),
        ("e", 1, 1),
    ]


def test_duplicate_school_clusters_match_all_pairs_reference(spark, tmp_path):
    rng = random.Random(5)

    def generate_nearby_point(north_metres):
        return (
            north_metres + rng.uniform(0, 20)
        ) * DEGREES_PER_METRE, 10 + rng.uniform(0, 20) * DEGREES_PER_METRE

    points_by_case = {
        "crowds": [
            generate_nearby_point(north_metres)
            for north_metres in (0, 117, 237.5)
            for _ in range(40)
        ],
        "scatter": [
            (45 + rng.random() * 900 * DEGREES_PER_METRE, rng.random() / 80)
            for _ in range(80)
        ],
        "date line": [(0.0, 180 - 49.9 * DEGREES_PER_METRE)]
        + [(0.0, m * DEGREES_PER_METRE - 180) for m in (50, 151)],
        "pole": [
            (90 - 40 * DEGREES_PER_METRE, 0.0),
            (90 - 40 * DEGREES_PER_METRE, 180.0),
        ],
        "unusable": 2 * [(0.0, 0.0), (91.0, 5.0), (None, 5.0)],
        "elsewhere": [(10 * DEGREES_PER_METRE, 10.0)],
    }
    master_rows = [
        {
            "school_uid": f"{rng.random()}",
            "iso3_code": case_name,
            "latitude": lat,
            "longitude": lon,
        }
        for case_name, points in points_by_case.items()
        for lat, lon in points
    ]
    input_dir = write_inputs(tmp_path, school_master=master_rows)
    clusters_df = duplicate_school_clusters(spark, input_dir)
    assert_same_rows(
        clusters_df, run_sql(input_dir, load_sql("duplicate_school_clusters"))
    )
    cluster_sizes = set(values(clusters_df, "iso3_code", "cluster_size"))
    assert {
        ("crowds", 80),
        ("crowds", 40),
        ("date line", 2),
        ("pole", 2),
    } <= cluster_sizes


def test_dense_area_produces_about_one_edge_per_point(spark):
    points_df = spark.range(20_000).selectExpr(
        "id",
        "'one' AS scope",
        f"1 + id % 150 * {DEGREES_PER_METRE}D AS latitude",
        f"1 + id DIV 150 * {DEGREES_PER_METRE}D AS longitude",
    )
    assert build_proximity_edges(points_df, "id", "scope", 100).count() < 21_000
