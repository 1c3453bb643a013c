"""Service areas of cities, and listings that lie in another city's area.

A city's area is the convex hull of the 95% of its listings nearest to its
centre. Hulls merge: each task finds the hull of some of a city's listings, and
the hull of their corners is the whole one, so no task needs a whole city. Areas
and listings meet in an equality join on grid cells as large as the area.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing

NEAREST_PERCENT = 95
#: About so many listings make a partial hull.
PART_LISTINGS = 50_000
#: Points this close to an edge, as twice the area of the triangle between them, lie on it.
_ROUNDING = 1e-12
_CITY = "city string, state string"


def convex_hull(points: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Corners of the smallest convex shape around the points, counter-clockwise from the least one."""
    points = sorted(set(points))
    if len(points) < 3:
        return points

    def half(line):
        out: list[tuple[float, float]] = []
        for p in line:
            while len(out) > 1 and _side(out[-2], out[-1], p) <= 0:
                out.pop()
            out.append(p)
        return out[:-1]

    return half(points) + half(points[::-1])


def _side(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _hull_of_rows(rows: pd.DataFrame) -> pd.DataFrame:
    corners = convex_hull(list(zip(rows["latitude"], rows["longitude"])))
    return pd.DataFrame({"city": rows["city"].iloc[0], "state": rows["state"].iloc[0],
                         "latitude": [c[0] for c in corners], "longitude": [c[1] for c in corners], "corner": range(len(corners))})


def service_areas(listing: DataFrame) -> DataFrame:
    """One row per city and state: centre, and the corners of its area in order.

    ``listing`` has one row per business; those without city or location play no part.
    """
    located = listing.where("city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL")
    centres = located.groupBy("city", "state").agg(F.median("latitude").alias("centre_lat"), F.median("longitude").alias("centre_lon"),
                                                   F.count("*").alias("n"))
    a, b = located.alias("a"), centres.alias("b")
    around = a.join(b, (F.col("a.city") == F.col("b.city")) & F.col("a.state").eqNullSafe(F.col("b.state"))).select("a.*", "centre_lat", "centre_lon", "n")
    distance = F.pow(F.col("latitude") - F.col("centre_lat"), 2) + F.pow(F.col("longitude") - F.col("centre_lon"), 2)
    nearest = Window.partitionBy("city", "state").orderBy(distance, "business_id")
    core = around.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= F.ceil(F.col("n") * NEAREST_PERCENT / 100))
    schema = f"{_CITY}, latitude double, longitude double, corner int"
    partial = (core.select("city", "state", "latitude", "longitude", F.pmod(F.xxhash64("business_id"), F.ceil(F.col("n") / PART_LISTINGS)).alias("part"))
               .groupBy("city", "state", "part").applyInPandas(_hull_of_rows, schema))
    hulls = (partial.groupBy("city", "state").applyInPandas(_hull_of_rows, schema)
             .groupBy("city", "state").agg(F.array_sort(F.collect_list(F.struct("corner", "latitude", "longitude"))).alias("corners")))
    h = hulls.alias("h")
    return (h.join(b, (F.col("h.city") == F.col("b.city")) & F.col("h.state").eqNullSafe(F.col("b.state")))
            .select("h.city", "h.state", "centre_lat", "centre_lon", "corners"))


def _within(lat, lon, corners):
    """Whether a point lies in a convex area, edges and corners included."""
    following = F.concat(F.slice(corners, 2, F.greatest(F.size(corners) - 1, F.lit(0))), F.slice(corners, 1, 1))
    sides = F.zip_with(corners, following, lambda a, b: (b["latitude"] - a["latitude"]) * (lon - a["longitude"])
                       - (b["longitude"] - a["longitude"]) * (lat - a["latitude"]))
    inside_box = lat.between(F.array_min(F.transform(corners, lambda c: c["latitude"])), F.array_max(F.transform(corners, lambda c: c["latitude"]))) \
        & lon.between(F.array_min(F.transform(corners, lambda c: c["longitude"])), F.array_max(F.transform(corners, lambda c: c["longitude"])))
    return inside_box & F.forall(sides, lambda s: s >= -_ROUNDING)


def misplaced_listings(listing: DataFrame, areas: DataFrame) -> DataFrame:
    """Listings outside their own city's area and inside another's: the nearest such city by its centre is likely right."""
    ensure_checkpointing(listing.sparkSession)
    lat, lon = F.col("l.latitude"), F.col("l.longitude")
    located = listing.where("city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL").select("business_id", "city", "state", "latitude", "longitude")
    own = areas.alias("o")
    lost = (located.alias("l").join(own, (F.col("l.city") == F.col("o.city")) & F.col("l.state").eqNullSafe(F.col("o.state")))
            .where(~_within(lat, lon, F.col("o.corners"))).select("l.*"))

    # An area of extent e overlaps at most two cells of a side of 2 ** level >= e each way.
    extent = lambda c: F.array_max(F.transform("corners", lambda p: p[c])) - F.array_min(F.transform("corners", lambda p: p[c]))
    level = F.greatest(F.ceil(F.log2(F.greatest(extent("latitude"), extent("longitude"), F.lit(2.0 ** -10)))), F.lit(-10)).cast("int")
    cells = lambda c: F.array_distinct(F.transform("corners", lambda p: F.floor(p[c] / F.pow(F.lit(2.0), F.col("level")))))
    indexed = (areas.withColumn("level", level).withColumn("y", F.explode(_filled(cells("latitude")))).withColumn("x", F.explode(_filled(cells("longitude"))))).checkpoint()
    levels = sorted(r[0] for r in indexed.select("level").distinct().collect())  # at most twenty sizes
    if not levels:
        return located.select("*", F.col("city").alias("likely_city"), F.col("state").alias("likely_state"))
    side = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), F.col("level")))
    seeking = lost.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).select("*", side("latitude").alias("y"), side("longitude").alias("x"))
    c = F.col
    found = (seeking.alias("l").join(indexed.alias("a"), (c("l.level") == c("a.level")) & (c("l.y") == c("a.y")) & (c("l.x") == c("a.x")))
             .where(_within(lat, lon, c("a.corners")) & ~((c("l.city") == c("a.city")) & c("l.state").eqNullSafe(c("a.state")))))
    distance = F.pow(lat - c("a.centre_lat"), 2) + F.pow(lon - c("a.centre_lon"), 2)
    best = F.min(F.struct(distance.alias("d"), c("a.city").alias("city"), c("a.state").alias("state")))
    return (found.groupBy("business_id", "l.city", "l.state", "l.latitude", "l.longitude").agg(best.alias("best"))
            .select("business_id", "city", "state", "latitude", "longitude", c("best.city").alias("likely_city"), c("best.state").alias("likely_state")))


def _filled(cells):
    """All whole numbers from the least to the greatest of an array."""
    return F.sequence(F.array_min(cells), F.array_max(cells))
