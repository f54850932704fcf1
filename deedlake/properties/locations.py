"""Validate filing coordinates and use them to resolve address variants to a single property."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    row_number,
    size,
    trim,
    when,
)

from deedlake import scratch
from deedlake.functions import geo
from deedlake.functions.text import is_filled
from deedlake.operators.components import connected_components
from deedlake.operators.quantiles import Quantile, summarize
from deedlake.operators.rows import evaluate_once
from deedlake.properties.resales import filter_with_address_key

MAX_KM_FROM_CENTRE = 25.0
MAX_ADDRESSES_PER_POINT = 4


def with_coordinates(silver: DataFrame) -> DataFrame:
    """Add `lon` and `lat`, both null unless the location parses to valid coordinates."""
    lon = col("coordinates.lon")
    lat = col("coordinates.lat")
    is_valid = geo.is_valid_coordinate(lon, lat)
    return (
        evaluate_once(silver, coordinates=geo.parse_coordinates(col("location")))
        .withColumns({"lon": when(is_valid, lon), "lat": when(is_valid, lat)})
        .drop("coordinates")
    )


def misplaced_locations(
    silver: DataFrame, max_km: float = MAX_KM_FROM_CENTRE
) -> DataFrame:
    """Return rows whose location is 'malformed', or 'far' from their town's median coordinates."""
    parsed_locations = scratch.materialize(
        with_coordinates(
            silver.filter(is_filled("location")).select(
                "serial_number", "town", "location"
            )
        )
    )
    centres = summarize(
        parsed_locations.filter("town != '' AND lon IS NOT NULL"),
        ["town"],
        {"centre_lon": Quantile("lon"), "centre_lat": Quantile("lat")},
    )
    distance = geo.distance_km(*map(col, ("centre_lon", "centre_lat", "lon", "lat")))
    problem = when(col("lon").isNull(), "malformed").when(distance > max_km, "far")
    return (
        parsed_locations.join(scratch.lookup(centres), "town", "left")
        .select(
            "serial_number",
            "town",
            "location",
            problem.alias("problem"),
            distance.alias("distance_km"),
        )
        .filter(col("problem").isNotNull())
    )


def identity_groups(
    silver: DataFrame, max_addresses: int = MAX_ADDRESSES_PER_POINT
) -> DataFrame:
    """Group address variants into connected components linked by shared coordinates.

    A point shared by more than `max_addresses` addresses, such as a town centre, creates no edges.
    Returns each town and `address_key` with its group's alphabetically first address and size.
    """
    address_points = with_coordinates(
        filter_with_address_key(silver.filter("town != ''"))
    ).select(
        "town",
        "address_key",
        when(col("lon").isNotNull(), trim("location")).alias("point"),
    )
    address_points = scratch.materialize(address_points.distinct())

    # Keeping `max_addresses + 1` rows is enough to exclude a point. Spark applies that limit before
    # and after the shuffle, so the rows of a hot key are never all sent to one partition.
    point_window = Window.partitionBy("town", "point").orderBy("address_key")
    edges = (
        address_points.filter(col("point").isNotNull())
        .withColumn("address_no", row_number().over(point_window))
        .filter(col("address_no") <= max_addresses + 1)
        .groupBy("town", "point")
        .agg(collect_list("address_key").alias("addresses"))
        .filter(size("addresses").between(2, max_addresses))
        .selectExpr(
            "town", "array_min(addresses) AS node", "explode(addresses) AS other"
        )
    )

    components = connected_components(edges, scope=["town"])
    groups = components.groupBy("town", "component").agg(
        F.min("node").alias("group_address"), count("*").alias("group_size")
    )
    address_groups = components.join(scratch.lookup(groups), ["town", "component"])
    return (
        address_points.select("town", "address_key")
        .distinct()
        .join(
            address_groups.withColumnRenamed("node", "address_key"),
            ["town", "address_key"],
            "left",
        )
        .select(
            "town",
            "address_key",
            coalesce("group_address", "address_key").alias("group_address"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
