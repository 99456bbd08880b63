"""Geospatial expressions for a spherical Earth, with longitude and latitude in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_point(longitude: Column, latitude: Column) -> Column:
    """Check that both coordinates are in range. NaN is out of range, and nulls propagate."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def distance_m(
    longitude_a: Column, latitude_a: Column, longitude_b: Column, latitude_b: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_lat = F.sin(F.radians(latitude_b - latitude_a) / 2)
    sin_lon = F.sin(F.radians(longitude_b - longitude_a) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(latitude_a))
        * F.cos(F.radians(latitude_b))
        * sin_lon
        * sin_lon
    )
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))) * (
        2 * EARTH_RADIUS_M
    )


def to_cartesian_m(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert a point to Earth-centred x, y and z coordinates in metres.

    Euclidean distance between two points increases with their great-circle distance and never exceeds it. It needs
    no trigonometry and no special handling of the poles or the antimeridian.
    """
    xy_radius = F.cos(F.radians(latitude)) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(F.radians(longitude)),
        "y": xy_radius * F.sin(F.radians(longitude)),
        "z": F.sin(F.radians(latitude)) * EARTH_RADIUS_M,
    }
