"""Distributed radius counts and nearest-neighbour search without a cross join.

Space is partitioned recursively until each spatial partition (tile) is small enough for one task.
At each level only the bounding boxes are paired, and pairs that are too far apart are pruned. Each
query point is then compared with the points of the few tiles that the bounds alone cannot resolve.
The result is exact, and most query points are shuffled only to their own tile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from schoolsignal.distributed.distances import (
    find_two_nearest_distances,
    sum_weights_within_radius,
)
from schoolsignal.distributed.joins import join_lookup
from schoolsignal.distributed.proximity import (
    AXES,
    EARTH_RADIUS_METRES,
    chord_length,
    to_cartesian,
)
from schoolsignal.functions.columns import all_of
from schoolsignal.sources.scratch import materialize, materialize_and_clean_up

COORDINATE_COLUMNS = ("latitude", "longitude")
LOCATION_KEY = ("scope", *COORDINATE_COLUMNS, "wanted")
# A tile with more than TILE_POINTS points is split into SLOTS intervals along its longest side.
TILE_POINTS, SLOTS = 2**15, 4


def count_neighbours_within(
    places: DataFrame, radii_metres: Mapping[str, float]
) -> DataFrame:
    """Count the other places near each distinct coordinate pair, with one column per radius."""
    chords = {name: chord_length(radius) for name, radius in radii_metres.items()}
    is_resolved = all_of(
        (_min_box_distance() <= chord) == (_max_box_distance() <= chord)
        for chord in chords.values()
    )

    def prune_by_radius(pairs: DataFrame) -> DataFrame:
        return pairs.filter(_min_box_distance() <= max(chords.values()))

    def count_in_tile(
        queries: pa.StructArray, tile: pa.StructArray
    ) -> list[np.ndarray]:
        arrays = (
            _coordinates(queries),
            _coordinates(tile),
            tile.field("places").to_numpy(),
        )
        return [sum_weights_within_radius(*arrays, chord) for chord in chords.values()]

    def compute_counts() -> DataFrame:
        locations, pairs = _build_tiles(
            _aggregate_locations(places, lit(0), lit(True)), prune_by_radius
        )
        candidates = prune_by_radius(
            _join_candidate_boxes(
                locations.select(*COORDINATE_COLUMNS, *AXES, "part"), pairs
            )
        )
        full_tile_counts = (
            when(_max_box_distance() <= chord, col("box.places"))
            for chord in chords.values()
        )
        result_ddl = ", ".join(f"`{name}` bigint" for name in chords)
        return (
            _apply_per_tile_pair(
                candidates.filter(~is_resolved), locations, count_in_tile, result_ddl
            )
            .union(
                candidates.filter(is_resolved).select(
                    *COORDINATE_COLUMNS, *full_tile_counts
                )
            )
            .groupBy(*COORDINATE_COLUMNS)
            .agg(*((F.sum(name) - 1).alias(name) for name in chords))
        )

    return materialize_and_clean_up(places.sparkSession, compute_counts)


def find_nearest_neighbour_distance(
    places: DataFrame, scope: str, target_col: str
) -> DataFrame:
    """Return the great-circle ``metres`` to the nearest other target, with no distance limit.

    Targets are places where the boolean column ``target_col`` is true. Returns one row per distinct
    ``scope``, ``COORDINATE_COLUMNS`` and ``target_col`` value that has another target in its scope.
    """
    tile_window = Window.partitionBy("own.part")
    is_same_tile = col("own.part") == col("box.part")

    def prune_by_upper_bound(pairs: DataFrame) -> DataFrame:
        # A tile's only target may be the query point itself, so it gives no upper bound.
        upper_bound = when(
            ~is_same_tile | (col("box.places") > 1), _max_box_distance()
        ).otherwise(math.inf)
        bounded = pairs.withColumn("at_most", F.min(upper_bound).over(tile_window))
        return bounded.filter(_min_box_distance() <= col("at_most")).drop("at_most")

    def find_nearest_in_tile(
        queries: pa.StructArray, tile: pa.StructArray
    ) -> list[np.ndarray]:
        points = _coordinates(tile).repeat(
            tile.field("places").to_numpy().clip(max=2), axis=1
        )
        first, second = find_two_nearest_distances(_coordinates(queries), points)
        return [np.where(np.asarray(queries.field("is_among")), second, first)]

    def compute_distances() -> DataFrame:
        locations, pairs = _build_tiles(
            _aggregate_locations(places, col(scope), col(target_col)),
            prune_by_upper_bound,
        )

        def search_tiles(queries: DataFrame, *extra_cols: str) -> DataFrame:
            flagged = queries.withColumn(
                "is_among", col("wanted").eqNullSafe(True) & is_same_tile
            )
            return _apply_per_tile_pair(
                flagged,
                locations,
                find_nearest_in_tile,
                "distance double",
                (*LOCATION_KEY, *extra_cols),
            )

        # Search the top-ranked tile first: the distance found there prunes nearly all the others.
        rank = row_number().over(
            tile_window.orderBy(~is_same_tile, _max_box_distance(), "box.part")
        )
        ranked = pairs.withColumn("rank", rank)
        first_pass = materialize(
            search_tiles(
                _join_candidate_boxes(locations, ranked.filter("rank = 1")),
                *AXES,
                "part",
            )
        )
        remaining = _join_candidate_boxes(first_pass, ranked.filter("rank > 1")).filter(
            _min_box_distance() < col("distance")
        )
        half_angle = asin(
            least(F.min("distance") / (2 * EARTH_RADIUS_METRES), lit(1.0))
        )
        return (
            search_tiles(remaining)
            .unionByName(first_pass.select(*LOCATION_KEY, "distance"))
            .filter(col("distance") < math.inf)
            .groupBy(*LOCATION_KEY)
            .agg(2 * EARTH_RADIUS_METRES * half_angle)
            .toDF(scope, *COORDINATE_COLUMNS, target_col, "metres")
        )

    return materialize_and_clean_up(places.sparkSession, compute_distances)


def _aggregate_locations(
    places: DataFrame, scope: Column, is_target: Column
) -> DataFrame:
    """Count ``places`` per ``LOCATION_KEY`` and assign one initial tile (``part``) per scope."""
    location_counts = places.groupBy(
        scope.alias("scope"), *COORDINATE_COLUMNS, is_target.alias("wanted")
    ).agg(count("*").alias("places"))
    return materialize(
        location_counts.withColumns({**to_cartesian(), "part": xxhash64("scope")})
    )


def _build_tiles(
    locations: DataFrame, prune_pairs: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the locations with their tile id (``part``) and the tile pairs left after pruning.

    Each pair holds two bounding boxes: ``own`` covers all locations in the query tile, and ``box``
    covers the target locations in the candidate tile.
    """
    locations = locations.withColumn("parent", col("part"))
    parent_pairs = locations.selectExpr("part AS own_parent", "parent").distinct()
    boxes = _bounding_box(lit(True)).alias("own"), _bounding_box(col("wanted")).alias(
        "box"
    )
    needs_split = (col("own.points") > TILE_POINTS) & (_longest_side() > 0)
    while True:
        tiles = materialize(locations.groupBy("parent", "part").agg(*boxes))
        pairs = parent_pairs.join(
            tiles.selectExpr("parent AS own_parent", "own"), "own_parent"
        )
        pairs = pairs.join(
            tiles.filter("box.points > 0").select("parent", "box"), "parent"
        )
        pairs = materialize(prune_pairs(pairs.select("own", "box")))
        oversized_tiles = tiles.filter(needs_split).select("part", "own")
        if oversized_tiles.isEmpty():
            return materialize(locations.drop("parent")), pairs
        child_cols = {"parent": col("part"), "part": _child_partition_id()}
        locations = (
            join_lookup(locations, materialize(oversized_tiles), "part")
            .withColumns(child_cols)
            .drop("own")
        )
        parent_pairs = pairs.selectExpr("own.part AS own_parent", "box.part AS parent")


def _join_candidate_boxes(queries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each query point, as a zero-size ``own`` box, to its tile's candidate boxes."""
    bounds = (
        col(axis).alias(f"{axis}_{bound}") for axis in AXES for bound in ("min", "max")
    )
    candidates = join_lookup(queries, pairs.select("own.part", "box"), "part", "inner")
    return candidates.withColumn("own", struct("part", *bounds))


def _apply_per_tile_pair(
    queries: DataFrame,
    locations: DataFrame,
    measure: Callable[[pa.StructArray, pa.StructArray], list[np.ndarray]],
    result_ddl: str,
    passthrough_cols: tuple[str, ...] = COORDINATE_COLUMNS,
) -> DataFrame:
    """Apply ``measure`` to the query points and the targets of each candidate tile.

    Returns ``passthrough_cols`` plus the columns in ``result_ddl``. Query points are grouped by
    their own tile, so each call holds at most two tiles however many queries share a candidate.
    """
    query_struct = struct(*queries.drop("own", "box").columns)
    points = collect_list(struct(*AXES, "places")).alias("points")
    tiles = locations.filter("wanted").groupBy(col("part").alias("tile")).agg(points)
    query_groups = queries.groupBy("part", col("box.part").alias("tile")).agg(
        collect_list(query_struct).alias("seekers")
    )
    output_schema = StructType(
        [*queries.select(*passthrough_cols).schema, *StructType.fromDDL(result_ddl)]
    )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_group, tile in zip(*batch.columns):
                results = measure(query_group.values, tile.values)
                yield pa.record_batch(
                    [*map(query_group.values.field, passthrough_cols), *results],
                    output_schema.names,
                )

    tile_pairs = join_lookup(query_groups, tiles, "tile", "inner")
    return tile_pairs.select("seekers", "points").mapInArrow(
        process_batches, output_schema
    )


def _coordinates(points: pa.StructArray) -> np.ndarray:
    return np.stack([points.field(axis).to_numpy() for axis in AXES])


def _bounding_box(condition: Column) -> Column:
    """Aggregate the counts and bounds of a tile's locations that satisfy ``condition``."""
    bounds = (
        agg_func(when(condition, col(axis))).alias(f"{axis}_{agg_func.__name__}")
        for axis in AXES
        for agg_func in (F.min, F.max)
    )
    places = F.sum(when(condition, col("places")))
    return struct(
        "part", count_if(condition).alias("points"), places.alias("places"), *bounds
    )


def _child_partition_id() -> Column:
    """Return the id of a point's child tile. A tile with a null ``own`` box is not split."""
    relative_offsets = (
        try_divide(col(x) - col(f"own.{x}_min"), _longest_side()) for x in AXES
    )
    return xxhash64("part", *(floor(SLOTS * offset) for offset in relative_offsets))


def _longest_side() -> Column:
    return greatest(*(expr(f"own.{x}_max - own.{x}_min") for x in AXES))


def _min_box_distance() -> Column:
    """Return the minimum Euclidean distance between the bounding boxes ``own`` and ``box``."""
    gaps = (
        f"greatest(box.{x}_min - own.{x}_max, own.{x}_min - box.{x}_max, 0)"
        for x in AXES
    )
    return sqrt(sum(gap * gap for gap in map(expr, gaps)))


def _max_box_distance() -> Column:
    spans = (
        f"greatest(own.{x}_max - box.{x}_min, box.{x}_max - own.{x}_min)" for x in AXES
    )
    return sqrt(sum(span * span for span in map(expr, spans)))
