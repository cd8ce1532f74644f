"""Coordinate checks shared by the grid encoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf")))


def valid_lat(lat: Column) -> Column:
    """Latitude usable on the grid: finite and in [-90, 90)."""
    return is_finite(lat) & (lat >= F.lit(-90.0)) & (lat < F.lit(90.0))


def wrap_lon(lon: Column) -> Column:
    """Longitude moved into [-180, 180) by whole turns of 360 degrees.

    The remainder is exact for every finite longitude, however large, and
    values already in range are returned unchanged.
    """
    rest = lon % F.lit(360.0)
    fixed = (F.when(rest >= F.lit(180.0), rest - F.lit(360.0))
             .when(rest < F.lit(-180.0), rest + F.lit(360.0))
             .otherwise(rest))
    return F.when((lon >= F.lit(-180.0)) & (lon < F.lit(180.0)), lon).otherwise(fixed)
