"""Points within a distance of given places, on a sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.lookup import measured_broadcast

EARTH_RADIUS_KM = 6371.0


def _with_position(df: DataFrame, name: str) -> DataFrame:
    """``df`` with the point in space, in km, of each row's ``latitude`` and ``longitude``.
    Rows without two finite numbers drop out."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    finite = [F.abs(c) < float("inf") for c in ("latitude", "longitude")]  # NaN is above infinity
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    return df.where(finite[0] & finite[1]).withColumn(
        name, F.struct(*[(axis * EARTH_RADIUS_KM).alias(c) for axis, c in zip(axes, "xyz")]))


def within(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """Each row of ``points`` with each row of ``places`` at most ``km`` away (great circle).

    Both have ``latitude`` and ``longitude``; the result has the other columns. Space is cut
    into cubes as wide as the distance. A point is compared only with places in its own cube
    and those around it, also near the poles and the date line. ``places`` is the smaller
    side; it is broadcast if measured small.
    """
    chord = 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
    width = max(chord, 0.001) * 1.000001

    def cube(axis: Column) -> Column:
        return F.floor(axis / width)

    spots = _with_position(places, "__place").drop("latitude", "longitude")
    for c in "xyz":
        own = cube(F.col(f"__place.{c}"))
        spots = spots.withColumn(f"__{c}", F.explode(F.sequence(own - 1, own + 1)))
    found = _with_position(points, "__point").drop("latitude", "longitude")
    found = found.select("*", *[cube(F.col(f"__point.{c}")).alias(f"__{c}") for c in "xyz"])
    squares = [F.pow(F.col(f"__point.{c}") - F.col(f"__place.{c}"), F.lit(2)) for c in "xyz"]
    return (found.join(measured_broadcast(spots), ["__x", "__y", "__z"])
            .where(F.sqrt(squares[0] + squares[1] + squares[2]) <= chord)
            .drop("__x", "__y", "__z", "__point", "__place"))
