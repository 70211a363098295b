"""The nearest of very many places on the globe for each of very many points.

Both sides are laid on a grid of cubes around the unit sphere, so neither the
date line nor the poles need care.  Each point looks for places in the few
cubes that a ball around it touches; a place inside the ball is the nearest
one for certain.  Points without any look again with a ball ``GROWTH`` times as
wide, until none is left.  In crowded areas the first, smallest balls settle
nearly all points, so crowds are never compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableworks.session import durable

EARTH_RADIUS_M = 6_371_000.0
FIRST_RADIUS_M = 100.0
GROWTH = 4

_XYZ = ("x", "y", "z")


def on_sphere(longitude: Column, latitude: Column) -> list[Column]:
    """Coordinates ``x``, ``y`` and ``z`` on the unit sphere for degrees."""
    lon, lat = F.radians(longitude), F.radians(latitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def _cell(size: float, shift: float = 0.0) -> list[Column]:
    return [F.floor((F.col(c) + shift) / size).cast("int") for c in _XYZ]


def _touched(radius: float) -> Column:
    """Cubes of twice ``radius`` that a ball of ``radius`` touches: up to two along each axis."""
    ends = zip(_cell(2 * radius, -radius), _cell(2 * radius, radius))
    x, y, z = (F.array_distinct(F.array(low, high)) for low, high in ends)
    cells = F.transform(x, lambda i: F.transform(y, lambda j: F.transform(z, lambda k: F.struct(i.alias("i"), j.alias("j"), k.alias("k")))))
    return F.flatten(F.flatten(cells))


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """For each point its nearest place: ``point``, ``place`` and ``distance_m`` along the surface.

    ``points`` has ``point`` and ``places`` has ``place``, identifiers without
    repeats; both have ``longitude`` and ``latitude`` in degrees.  Rows with a
    null, NaN or infinite coordinate take no part.  Of places at the same spot
    the smallest ``place`` counts.  Without places, all points get nulls.
    """
    known = F.abs("longitude") + F.abs("latitude") < float("inf")
    spots = durable(points.filter(known).select("point", *on_sphere(F.col("longitude"), F.col("latitude"))))
    targets = durable(
        places.filter(known).select("place", *on_sphere(F.col("longitude"), F.col("latitude"))).groupBy(*_XYZ).agg(F.min("place").alias("place"))
    )
    if targets.isEmpty():
        return spots.select("point", F.lit(None).cast(places.schema["place"].dataType).alias("place"), F.lit(None).cast("double").alias("distance_m"))
    # Points at the same spot share one search.
    left = spots.select(*_XYZ).distinct()
    radius, found = FIRST_RADIUS_M / EARTH_RADIUS_M, None
    chord, sum_length = (F.sqrt(sum((F.col(c) + sign * F.col(f"to_{c}")) ** 2 for c in _XYZ)) for sign in (-1, 1))
    while True:
        cells = targets.select(F.struct(*(c.alias(n) for c, n in zip(_cell(2 * radius), "ijk"))).alias("cell"), "place", *(F.col(c).alias(f"to_{c}") for c in _XYZ))
        near = left.withColumn("cell", F.explode(_touched(radius))).join(cells, "cell").withColumn("chord", chord).filter(F.col("chord") <= radius)
        best = durable(near.groupBy(*_XYZ).agg(F.min(F.struct("chord", "place", sum_length.alias("sum"))).alias("best")))
        found = best if found is None else found.union(best)
        if radius > 2:
            break
        left = durable(left.join(best, list(_XYZ), "left_anti"))
        if left.isEmpty():
            break
        radius *= GROWTH
    distance = 2 * EARTH_RADIUS_M * F.atan2("best.chord", "best.sum")  # exact for neighbours and for antipodes
    return spots.join(found, list(_XYZ)).select("point", F.col("best.place").alias("place"), distance.alias("distance_m"))
