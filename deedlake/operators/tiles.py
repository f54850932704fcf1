"""Spatially partition groups of geographic points into rectangular tiles with similar point counts.

An oversized tile is split at its longitude quantiles, its child tiles at their latitude quantiles,
and so on. The splits adapt to the data, so tiles stay balanced however skewed the points are.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    percentile_approx,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from deedlake import scratch
from deedlake.functions import geo
from deedlake.functions.literals import number_array

POINTS_PER_TILE = 1000
# Split a tile only if it exceeds the target size by this factor, since each level costs a pass.
_SPLIT_THRESHOLD_FACTOR = 8
_MAX_PARTS = 128
# Points closer than this, about a tenth of a millimetre, are not separated.
_RESOLUTION_DEGREES = 1e-9

# The inclusive start and end days of a row's search range.
DayRange = tuple[Column, Column]


@dataclass(frozen=True)
class Tiling:
    """A tile hierarchy. Each level holds its axis and each split tile's `cuts` and `extents`."""

    levels: list[tuple[str, DataFrame]]

    @classmethod
    def fit(cls, points: DataFrame) -> Tiling:
        """Fit a tiling to points with `lon`, `lat` and `day`, grouped by the string `tile`."""
        levels: list[tuple[str, DataFrame]] = []
        for axis in itertools.cycle(("lon", "lat")):
            oversized_tiles = scratch.materialize_with_metrics(
                _find_oversized_tiles(points)
            )
            if not oversized_tiles.count:
                break
            points = scratch.materialize(
                points.join(oversized_tiles.lookup, "tile").select(
                    "tile", "lon", "lat", "day"
                )
            )
            splits_df = scratch.lookup(_compute_split_points(points, axis))
            levels.append(
                (axis, scratch.lookup(_with_extents(splits_df, points, axis)))
            )
            points = cls(levels[-1:]).locate(points)
        return cls(levels)

    def locate(self, points: DataFrame) -> DataFrame:
        """Set each row's `tile` to the leaf tile that contains its point."""
        return self._descend(points, lambda axis: _part(col(axis)))

    def around(
        self, points: DataFrame, radius_km: Column, day_range: DayRange
    ) -> DataFrame:
        """Repeat each row for every `tile` that may have a point in the radius and day range."""
        radius_degrees = geo.radius_to_degrees(col("lon"), col("lat"), radius_km)

        def select_parts(axis: str) -> Column:
            low, high = (
                _part(col(axis) + sign * col(f"_reach_{axis}")) for sign in (-1, 1)
            )
            overlapping_parts = _filter_parts_by_days(sequence(low, high), day_range)
            return _explode_parts(
                F.filter(
                    overlapping_parts, lambda part: _distance_km(part) <= radius_km
                )
            )

        with_radius_df = points.withColumns(
            {f"_reach_{axis}": value for axis, value in radius_degrees.items()}
        )
        return self._descend(with_radius_df, select_parts).select(*points.columns)

    def nearest(
        self, points: DataFrame, beam_width: int, day_range: DayRange
    ) -> DataFrame:
        """Repeat each row for its nearest tiles overlapping `day_range`, `beam_width` per split."""
        overlapping_parts = _filter_parts_by_days(map_keys("extents"), day_range)
        part_distances = transform(
            overlapping_parts,
            lambda part: struct(_distance_km(part), part.alias("part")),
        )
        nearest_parts = F.slice(sort_array(part_distances)["part"], 1, beam_width)
        return self._descend(points, lambda _: _explode_parts(nearest_parts))

    def _descend(
        self, points: DataFrame, select_parts: Callable[[str], Column]
    ) -> DataFrame:
        for axis, splits_df in self.levels:
            points = (
                points.join(splits_df, "tile", "left")
                .withColumn("_part", select_parts(axis))
                .withColumn("tile", concat_ws("/", "tile", "_part"))
                .select(*points.columns)
            )
        return points


def _find_oversized_tiles(points: DataFrame) -> DataFrame:
    extent = greatest(F.max("lon") - F.min("lon"), F.max("lat") - F.min("lat"))
    return (
        points.groupBy("tile")
        .agg(count("*").alias("points"), extent.alias("extent"))
        .filter(col("points") > _SPLIT_THRESHOLD_FACTOR * POINTS_PER_TILE)
        .filter(col("extent") > 2 * _RESOLUTION_DEGREES)
        .select("tile")
    )


def _compute_split_points(points: DataFrame, axis: str) -> DataFrame:
    """Compute each tile's split points along `axis`.

    A longitude split creates the square root of the tile count needed and leaves the remaining
    factor to the latitude split.
    """
    fractions = number_array([step / _MAX_PARTS for step in range(_MAX_PARTS)])
    tiles_needed = count("*") / POINTS_PER_TILE
    num_parts = ceil(sqrt(tiles_needed) if axis == "lon" else tiles_needed)
    tile_stats_df = points.groupBy("tile").agg(
        least(num_parts, lit(_MAX_PARTS)).alias("parts"),
        percentile_approx(axis, fractions, 4 * _MAX_PARTS).alias("quantiles"),
        (F.max(axis) - _RESOLUTION_DEGREES).alias("last_cut"),
    )

    def get_split_point(index: Column) -> Column:
        # Splitting at the maximum value would leave all points on one side.
        quantile = col("quantiles")[(index * _MAX_PARTS / col("parts")).cast("int")]
        return least(quantile, col("last_cut"))

    split_points = transform(sequence(lit(1), col("parts") - 1), get_split_point)
    return tile_stats_df.select("tile", array_distinct(split_points).alias("cuts"))


def _with_extents(splits_df: DataFrame, points: DataFrame, axis: str) -> DataFrame:
    """Add `extents`, a map from each non-empty part to its points' bounding box and day range."""
    bound_names = {
        "lon": ("west", "east"),
        "lat": ("south", "north"),
        "day": ("first", "last"),
    }
    bounds = [
        agg_fn(column).alias(name)
        for column, names in bound_names.items()
        for agg_fn, name in zip((F.min, F.max), names)
    ]
    return (
        points.join(splits_df, "tile")
        .groupBy("tile", _part(col(axis)).alias("part"))
        .agg(struct(*bounds).alias("extent"))
        .groupBy("tile")
        .agg(map_from_entries(collect_list(struct("part", "extent"))).alias("extents"))
        .join(splits_df, "tile")
    )


def _filter_parts_by_days(parts: Column, day_range: DayRange) -> Column:
    def overlaps(part: Column) -> Column:
        extent = try_element_at("extents", part)
        return (extent["last"] >= day_range[0]) & (extent["first"] <= day_range[1])

    return F.filter(parts, overlaps)


def _distance_km(part: Column) -> Column:
    return geo.min_distance_to_box_km(
        col("lon"), col("lat"), try_element_at("extents", part)
    )


def _explode_parts(parts: Column) -> Column:
    """Explode to one row per part, keeping the row of an unsplit tile, whose `parts` is null."""
    return explode(coalesce(parts, array(lit(None))))


def _part(value: Column) -> Column:
    """Return the part index: the count of split points below `value`; null for an unsplit tile."""
    return array_position(sort_array(array_append("cuts", value)), value) - 1
