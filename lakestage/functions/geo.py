"""Location text of the form ``POINT (lon lat)``, parsed with built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal numbers with single spaces, exactly as the registry writes points.
_POINT = r"^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)\z"


def _part(location: Column, group: int) -> Column:
    matched = F.regexp_like(location, F.lit(_POINT))
    return F.when(matched, F.regexp_extract(location, _POINT, group).cast("double"))


def point_lon(location: Column) -> Column:
    """Longitude of a point, null when the text is not a well-formed point."""
    return _part(location, 1)


def point_lat(location: Column) -> Column:
    """Latitude of a point, null when the text is not a well-formed point."""
    return _part(location, 2)


def grid_cell(degrees: Column, cell: float = 0.1) -> Column:
    """Lower edge of the grid cell holding ``degrees`` for cells of ``cell`` degrees."""
    per_degree = round(1 / cell)
    return F.floor(degrees * F.lit(per_degree)) / F.lit(float(per_degree))


EARTH_KM = 6371.0


def distance_km(lon: Column, lat: Column, other_lon: Column, other_lat: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = (F.pow(F.sin(F.radians(other_lat - lat) / 2), 2) + F.cos(F.radians(lat)) * F.cos(
        F.radians(other_lat)) * F.pow(F.sin(F.radians(other_lon - lon) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def cube(lon: Column, lat: Column, side_km: float) -> list[Column]:
    """The cube of space that holds a point of the globe, by its number along each axis.

    Points at most a side apart are in the same or touching cubes, also at the
    poles and across the date line.
    """
    flat = F.cos(F.radians(lat))
    axes = (flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), F.sin(F.radians(lat)))
    return [F.floor(axis * EARTH_KM / side_km) for axis in axes]
