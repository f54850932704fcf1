"""Geospatial column expressions based on a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    substring_index,
    trim,
    when,
)

EARTH_RADIUS_KM = 6371.0

_POINT_PATTERN = r"\APOINT \(-?+\d++(?:\.\d++)?+ -?+\d++(?:\.\d++)?+\)\z"
# A tolerance of about 1 cm, enough to absorb rounding error in the bounds of a circle.
_MARGIN_DEGREES = 1e-7
_MARGIN_KM = 1e-5


def parse_coordinates(location: Column) -> Column:
    """Parse a WKT `POINT (lon lat)` into a struct of `lon` and `lat`; null if malformed."""
    wkt = trim(location)
    coords = substring_index(substring_index(wkt, "(", -1), ")", 1)
    return when(
        wkt.rlike(_POINT_PATTERN),
        struct(
            substring_index(coords, " ", 1).try_cast("double").alias("lon"),
            substring_index(coords, " ", -1).try_cast("double").alias("lat"),
        ),
    )


def is_valid_coordinate(lon: Column, lat: Column) -> Column:
    """Return whether the coordinates are in range and are not the placeholder (0 0)."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90) & ((lon != 0) | (lat != 0))


def distance_km(
    lon: Column, lat: Column, other_lon: Column, other_lat: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(sin(radians(other_lat - lat) / 2), 2)
    lon_term = F.pow(sin(radians(other_lon - lon) / 2), 2)
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def min_distance_to_box_km(lon: Column, lat: Column, bbox: Column) -> Column:
    """Return a lower bound on the distance to a bounding box (`west`, `east`, `south`, `north`)."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    lat_term = haversine(greatest(bbox["south"] - lat, lat - bbox["north"], lit(0.0)))
    lon_term = least(haversine(lon - bbox["west"]), haversine(lon - bbox["east"]))
    lon_term = when(lon.between(bbox["west"], bbox["east"]), 0.0).otherwise(lon_term)
    min_cos_lat = cos(radians(greatest(F.abs(bbox["south"]), F.abs(bbox["north"]))))
    chord = (
        2
        * EARTH_RADIUS_KM
        * sqrt(lat_term + cos(radians(lat)) * min_cos_lat * lon_term)
    )
    return chord_to_arc_km(chord - _MARGIN_KM)


def to_cartesian_km(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y`, `z`. Euclidean distance preserves great-circle order."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert the chord length between two points to their great-circle distance."""
    sine = chord_km / (2 * EARTH_RADIUS_KM)
    return 2 * EARTH_RADIUS_KM * asin(when(sine > 1, 1.0).otherwise(sine))


def radius_to_degrees(lon: Column, lat: Column, radius_km: Column) -> dict[str, Column]:
    """Convert a radius to `lon` and `lat` deltas; `lon` is 360 at a pole or the antimeridian."""
    lat_delta = F.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES
    lon_delta = F.degrees(asin(sin(radians(lat_delta)) / cos(radians(lat))))
    is_in_bounds = (F.abs(lat) + lat_delta < 90) & (F.abs(lon) + lon_delta < 180)
    return {"lon": when(is_in_bounds, lon_delta).otherwise(360.0), "lat": lat_delta}
