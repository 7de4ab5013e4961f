"""Build a spatial proximity graph without comparing all pairs in dense areas.

Locations are converted to 3D Cartesian points, so the date line and poles need no special handling.
Points are assigned to cubic grid cells small enough that any two points in a cell are within the
distance threshold and can be linked without a distance check. Two neighbouring cells are linked as
soon as one pair of their points is within the threshold, and pruned if their bounding boxes are too
far apart. The few remaining cell pairs are subdivided until resolved, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    explode,
    floor,
    greatest,
    lit,
    min_by,
    radians,
    sequence,
    sin,
    struct,
    when,
)

from schoolsignal.distributed.joins import join_lookup
from schoolsignal.functions.columns import all_of
from schoolsignal.sources.scratch import materialize

EARTH_RADIUS_METRES = 6_371_000
AXES = ("x", "y", "z")
# A cell's diagonal is just under the distance threshold, so matches are at most 2 cells apart.
CELL_SEARCH_RADIUS = 2
# Side length, in cells, of the blocks used as neighbour join keys, regardless of point density.
BLOCK_SIDE = 8
# Spatial partitions with at most this many points are split directly into individual points.
MAX_BRUTE_FORCE_POINTS = 8


def build_proximity_edges(
    locations: DataFrame, node_col: str, scope_col: str, metres: float
) -> DataFrame:
    """Return edges ``(a, b)`` that transitively connect locations at most ``metres`` apart.

    Args:
        locations: One row per node, with a valid ``latitude`` and ``longitude`` in degrees.
        node_col: Column that uniquely identifies a location.
        scope_col: Only locations with the same value in this column are linked.
        metres: Maximum great-circle distance at which two locations are linked.
    """
    max_distance = chord_length(metres)
    points = _assign_grid_cells(
        locations, node_col, scope_col, side=0.999 * max_distance / math.sqrt(3)
    )
    cells = materialize(points.groupBy("scope", "cube").agg(_bounding_box()))
    members = _assign_points_to_partitions(points, cells, ["scope", "cube"])

    edges = members.select(col("node").alias("a"), col("part").alias("b"))
    pairs = _pair_neighbouring_cells(cells)
    while True:
        pairs = materialize(_classify_pairs_by_distance(pairs, max_distance))
        new_edges = pairs.filter("linked").select("a", "b").distinct()
        edges = edges.unionByName(new_edges)
        unresolved = pairs.filter(~col("linked"))
        if unresolved.isEmpty():
            return edges
        members, pairs = _split_unresolved_pairs(
            members, unresolved.join(new_edges, ["a", "b"], "left_anti")
        )


def chord_length(metres: float) -> float:
    """Convert a great-circle distance in metres to the straight-line chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))


def to_cartesian() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``AXES`` coordinates in metres."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_METRES
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": sin(latitude) * EARTH_RADIUS_METRES,
    }


def _assign_grid_cells(
    locations: DataFrame, node_col: str, scope_col: str, side: float
) -> DataFrame:
    """Convert each location to a Cartesian point and add its grid cell."""
    id_cols = col(node_col).alias("node"), col(scope_col).alias("scope")
    points = locations.withColumns(to_cartesian()).select(*id_cols, *AXES)
    cell = struct(*(floor(col(axis) / side).alias(axis) for axis in AXES))
    return points.withColumn("cube", cell)


def _bounding_box() -> Column:
    """Aggregate a spatial partition's point count, bounds and representative point.

    The smallest node serves as both the representative point and the partition ID.
    """
    fields = [F.min("node").alias("node"), count("*").alias("points")]
    for axis in AXES:
        fields += [
            min_by(axis, "node").alias(axis),
            F.min(axis).alias(f"{axis}_min"),
            F.max(axis).alias(f"{axis}_max"),
        ]
    return struct(*fields).alias("box")


def _assign_points_to_partitions(
    points: DataFrame, partitions: DataFrame, keys: list[str]
) -> DataFrame:
    """Label each point with the ID of its spatial partition."""
    return join_lookup(points, partitions, keys, "inner").select(
        "node", col("box.node").alias("part"), *AXES
    )


def _pair_neighbouring_cells(cells: DataFrame) -> DataFrame:
    """Return the unique cell pairs that may contain points within the distance threshold."""

    def block_index(axis: str, offset: int = 0) -> Column:
        return floor((col(f"cube.{axis}") + offset) / BLOCK_SIDE)

    left_cells = cells.withColumns(
        {f"block_{axis}": block_index(axis) for axis in AXES}
    )
    right_cells = cells
    for axis in AXES:
        nearby_blocks = sequence(
            block_index(axis, -CELL_SEARCH_RADIUS),
            block_index(axis, CELL_SEARCH_RADIUS),
        )
        right_cells = right_cells.withColumn(f"block_{axis}", explode(nearby_blocks))
    right_cells = right_cells.withColumnsRenamed({"cube": "other_cube", "box": "other"})
    is_neighbour = all_of(
        F.abs(col(f"cube.{axis}") - col(f"other_cube.{axis}")) <= CELL_SEARCH_RADIUS
        for axis in AXES
    )
    a, b = col("one.node"), col("other.node")
    return (
        left_cells.withColumnRenamed("box", "one")
        .join(right_cells, ["scope", *(f"block_{axis}" for axis in AXES)])
        .filter((a < b) & is_neighbour)
        .select("one", "other", a.alias("a"), b.alias("b"))
    )


def _classify_pairs_by_distance(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Prune pairs by bounding-box distance and flag those with representative points in range."""
    left_box, right_box = col("one"), col("other")

    def axis_gap(axis: str) -> Column:
        low, high = f"{axis}_min", f"{axis}_max"
        return greatest(
            left_box[low] - right_box[high], right_box[low] - left_box[high], lit(0.0)
        )

    def is_in_range(offsets: Iterable[Column]) -> Column:
        return sum(offset * offset for offset in offsets) <= max_distance**2

    candidates = pairs.filter(is_in_range(map(axis_gap, AXES)))
    return candidates.withColumn(
        "linked", is_in_range(left_box[axis] - right_box[axis] for axis in AXES)
    )


def _split_unresolved_pairs(
    members: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split each partition in an unresolved pair into up to eight children and pair those."""
    box = col("box")

    def in_upper_half(axis: str) -> Column:
        return col(axis) - box[f"{axis}_min"] > box[f"{axis}_max"] - col(axis)

    octant = array(*map(in_upper_half, AXES)).cast("string")
    child_key = when(
        box["points"] <= MAX_BRUTE_FORCE_POINTS, col("node").cast("string")
    ).otherwise(octant)
    partitions = pairs.select(explode(array("one", "other")).alias("box")).distinct()
    unresolved_points = join_lookup(
        members, partitions.withColumn("part", box["node"]), "part", "inner"
    )
    members = materialize(unresolved_points.withColumn("piece", child_key).drop("box"))
    children = members.groupBy("part", "piece").agg(_bounding_box())

    sides = ("one", "other")
    pairs = pairs.select(
        "a", "b", *(col(f"{side}.node").alias(f"{side}_part") for side in sides)
    )
    for side in sides:
        child_boxes = children.select(
            col("part").alias(f"{side}_part"), box.alias(side)
        )
        pairs = pairs.join(child_boxes, f"{side}_part").drop(f"{side}_part")
    return _assign_points_to_partitions(members, children, ["part", "piece"]), pairs
