"""Service areas and misplaced listings against plain geometry over all cities."""

from __future__ import annotations

import math
import random
import statistics

import pytest

from activity_lake.operators import service_areas

SCHEMA = "business_id string, city string, state string, latitude double, longitude double"


def _inside(p, points):
    """Whether p is no further out than the points in any direction given by two of them."""
    if p in points:
        return True
    for a in points:
        for b in points:
            if a != b:
                side = lambda q: (b[0] - a[0]) * (q[1] - a[1]) - (b[1] - a[1]) * (q[0] - a[0])
                if side(p) < -1e-12 and all(side(q) >= -1e-12 for q in points):
                    return False
    return (min(q[0] for q in points) <= p[0] <= max(q[0] for q in points)) and (min(q[1] for q in points) <= p[1] <= max(q[1] for q in points))


def _plain(rows):
    cities = {}
    for r in rows:
        if None not in (r.city, r.latitude, r.longitude):
            cities.setdefault((r.city, r.state), []).append((r.business_id, (r.latitude, r.longitude)))
    areas = {}
    for city, members in cities.items():
        centre = tuple(statistics.median(p[i] for _, p in members) for i in (0, 1))
        near = sorted(members, key=lambda m: ((m[1][0] - centre[0]) ** 2 + (m[1][1] - centre[1]) ** 2, m[0]))
        areas[city] = centre, service_areas.convex_hull([p for _, p in near[:math.ceil(len(near) * 95 / 100)]])
    found = set()
    for city, members in cities.items():
        for key, p in members:
            if not _inside(p, areas[city][1]):
                others = [((p[0] - c[0]) ** 2 + (p[1] - c[1]) ** 2, other[0], other[1] or "") for other, (c, hull) in areas.items() if other != city and _inside(p, hull)]
                if others:
                    found.add((key, *city, *p, min(others)[1], min(others)[2] or None))
    return found


def test_made_up_towns(spark, monkeypatch):
    monkeypatch.setattr(service_areas, "PART_LISTINGS", 7)
    rng = random.Random(3)
    rows = [(f"{town}{i}", town, state, x + rng.randrange(9) / 4, rng.randrange(9) / 4) for town, state, x in (("A", "s", 0.0), ("B", None, 1.5), ("C", "s", 40.0)) for i in range(40)]
    rows += [("lost", "C", "s", 1.0, 1.0), ("nowhere", "C", "s", None, 1.0), ("hermit", "D", "s", 41.0, 1.0), ("none", None, "s", 1.0, 1.0)]
    listing = spark.createDataFrame(rows, SCHEMA)
    got = service_areas.misplaced_listings(listing, service_areas.service_areas(listing)).collect()
    assert set(map(tuple, got)) == _plain(listing.collect()) and "lost" in {r.business_id for r in got}
    assert service_areas.misplaced_listings(listing.limit(0), service_areas.service_areas(listing.limit(0))).count() == 0


def test_convex_hull():
    square = [(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 2.0)]
    assert service_areas.convex_hull([*square, (1.0, 1.0), (1.0, 0.0), (2.0, 2.0)]) == square
    assert service_areas.convex_hull([(1.0, 1.0)]) == [(1.0, 1.0)]
