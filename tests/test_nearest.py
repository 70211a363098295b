"""Nearest places against measuring every pair, also across the date line, at the poles and in a crowd."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tableworks.operators.nearest import nearest_places
from tableworks.plans.venues import nearest_venue
from tableworks.sources.files import read_table


def unit(rows):
    lon, lat = np.radians(np.array([[r[1], r[2]] for r in rows], dtype=float)).T
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def distances(points, places):
    """Metres from every point to every place."""
    a, b = unit(points)[:, None], unit(places)[None]
    return 2 * 6_371_000 * np.arctan2(np.linalg.norm(a - b, axis=2), np.linalg.norm(a + b, axis=2))


def check(result, points, places):
    got = {r[0]: (r[1], r[2]) for r in result.collect()}
    assert set(got) == {p[0] for p in points}
    number = {p[0]: i for i, p in enumerate(places)}
    for point, row in zip(points, distances(points, places)):
        place, metres = got[point[0]]
        assert metres == pytest.approx(row.min(), abs=1e-3)
        assert row[number[place]] < row.min() + 1e-3
        same = [p[0] for p in places if p[1:] == places[number[place]][1:]]
        assert place == min(same)


def test_globe(spark):
    rng = np.random.default_rng(5)
    places = [(f"p{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(-180, 180, 300), rng.uniform(-90, 90, 300)))]
    crowd = [(f"c{i}", 10 + float(a) / 1e5, 50 + float(b) / 1e5) for i, (a, b) in enumerate(rng.normal(size=(1500, 2)))]
    places += crowd + [("q", *crowd[0][1:]), ("b", *crowd[0][1:]), ("west", -179.9999, 10.0), ("pole", 77.0, 90.0)]
    points = [(f"n{i}", float(a), float(b)) for i, (a, b) in enumerate(zip(rng.uniform(-180, 180, 200), rng.uniform(-90, 90, 200)))]
    points += [(f"m{i}", 10 + float(a) / 1e5, 50 + float(b) / 1e5) for i, (a, b) in enumerate(rng.normal(size=(300, 2)))]
    points += [("east", 179.9999, 10.0), ("arctic", -100.0, 89.9), ("there", *crowd[0][1:]), ("twin", *crowd[0][1:])]
    schema = "{} string, longitude double, latitude double".format
    odd = [("no", None, 1.0), ("nan", math.nan, 1.0), ("far", math.inf, 1.0)]
    got = nearest_places(spark.createDataFrame(points + odd, schema("point")), spark.createDataFrame(places + odd, schema("place")))
    check(got, points, places)
    antipode = nearest_places(spark.createDataFrame([("a", 0.0, 0.0)], schema("point")), spark.createDataFrame([("b", 180.0, 0.0)], schema("place")))
    assert antipode.first().distance_m == pytest.approx(math.pi * 6_371_000, abs=1e-3)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_venues(spark, request, folder):
    path = request.getfixturevalue(folder)
    flat, nested = read_table(spark, path, "venues_flat"), read_table(spark, path, "venues_nested")
    places = [(r.OBJECTID, float(r.X), float(r.Y)) for r in flat.collect() if r.X and r.Y]
    at = {r.recordid: r.geometry and r.geometry.coordinates for r in nested.collect()}
    points = [(k, *c) for k, c in at.items() if c and len(c) == 2 and None not in c]
    check(nearest_venue(flat, nested), points, places)
    alone = nearest_venue(flat.limit(0), nested).collect()
    assert len(alone) == len(points) and all(r.OBJECTID is None and r.distance_m is None for r in alone)
