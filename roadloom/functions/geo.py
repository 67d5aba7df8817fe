"""Geospatial functions for a spherical Earth. A point is a struct of ``latitude`` and ``longitude`` in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from roadloom.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000


def make_geo_point(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build a point struct; return null if either coordinate is null or out of range."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return when(
        in_range, struct(latitude.alias("latitude"), longitude.alias("longitude"))
    )


def haversine_distance_m(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Compute the great-circle distance between two points in metres, using the haversine formula."""
    point_a = as_column(point_a)
    point_b = as_column(point_b)
    sin_half_dlat = sin(radians(point_b["latitude"] - point_a["latitude"]) / 2)
    sin_half_dlon = sin(radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_lat_product = cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    return (
        2
        * EARTH_RADIUS_M
        * asin(
            sqrt(
                least(
                    sin_half_dlat * sin_half_dlat
                    + cos_lat_product * sin_half_dlon * sin_half_dlon,
                    lit(1.0),
                )
            )
        )
    )


def to_cartesian(point: ColumnOrName) -> Column:
    """Convert a point to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z`` in metres.

    A grid over these coordinates has a uniform cell size and no discontinuity at the poles or the antimeridian.
    """
    latitude = radians(as_column(point)["latitude"])
    longitude = radians(as_column(point)["longitude"])
    return struct(
        (EARTH_RADIUS_M * cos(latitude) * cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * cos(latitude) * sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * sin(latitude)).alias("z"),
    )


def arc_to_chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def chord_to_arc_m(chord_m: Column) -> Column:
    """Invert ``arc_to_chord_m``. A null chord, or one longer than Earth's diameter, gives half its circumference."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))
