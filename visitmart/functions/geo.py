"""Geospatial distance functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs of ``lat`` and ``long`` in degrees."""

    def haversine(field: str) -> Column:
        return F.pow(sin(radians(end[field] - start[field]) / 2), 2)

    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    hav_central_angle = haversine("lat") + cos_lat_product * haversine("long")
    return (
        2
        * EARTH_RADIUS_KM
        * atan2(sqrt(hav_central_angle), sqrt(F.abs(1 - hav_central_angle)))
    )
