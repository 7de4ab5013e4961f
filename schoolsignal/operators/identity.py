"""Entity resolution for devices and schools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from schoolsignal.distributed.components import (
    build_edges_by_shared_value,
    with_cluster_id,
)
from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.proximity import build_proximity_edges
from schoolsignal.distributed.ranking import unpivot_attributes
from schoolsignal.functions.labels import normalize_text
from schoolsignal.operators.quality import has_valid_coordinates

MACHINE_IDENTIFIERS = ("device_hardware_id", "mac_address")
# Placeholder values that devices report when they cannot read a hardware ID or MAC address.
PLACEHOLDER_IDS = ("", "00:00:00:00:00:00")


def cluster_devices(registrations: DataFrame) -> DataFrame:
    """Cluster installations into machines, linked transitively by hardware ID or MAC address."""
    installations = registrations.filter(col("user_id") != "")
    identifiers = unpivot_attributes(
        installations,
        ["user_id"],
        {name: normalize_text(name) for name in MACHINE_IDENTIFIERS},
    )
    valid_ids = identifiers.filter(~col("attribute_value").isin(*PLACEHOLDER_IDS))
    edges = build_edges_by_shared_value(
        valid_ids, "user_id", ["attribute", "attribute_value"]
    )
    clustered = with_cluster_id(
        installations.select("user_id", "school_uid").distinct(), "user_id", edges
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count_distinct("user_id").alias("cluster_size"),
        count_distinct("school_uid").alias("cluster_schools"),
    )
    return join_lookup(
        clustered.select("user_id", "cluster_id").distinct(),
        cluster_sizes,
        "cluster_id",
    )


def find_duplicate_schools(
    school_master: DataFrame, radius_metres: float = 100
) -> DataFrame:
    """Cluster each country's master records, linked transitively by government ID or proximity."""
    with_govt_id = school_master.filter(col("school_id_govt") != "")
    id_edges = build_edges_by_shared_value(
        with_govt_id, "school_uid", ["iso3_code", "school_id_govt"]
    )
    proximity_edges = build_proximity_edges(
        school_master.filter(has_valid_coordinates()),
        "school_uid",
        "iso3_code",
        radius_metres,
    )
    clustered = with_cluster_id(
        school_master.select("school_uid", "iso3_code"),
        "school_uid",
        id_edges.unionByName(proximity_edges),
    )
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        count("*").alias("cluster_size")
    )
    return join_lookup(clustered, cluster_sizes, "cluster_id")
