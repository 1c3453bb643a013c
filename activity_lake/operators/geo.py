"""Geography: nearby competitors and k-means clusters of business locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing
from activity_lake.functions.lists import split_list
from activity_lake.operators.indexing import with_row_index

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def nearby_competitors(business: DataFrame, radius_km: float = 0.5) -> DataFrame:
    """Pairs of businesses within ``radius_km`` of each other sharing a category.

    Points are placed on a 3-D grid of cubes ``radius_km`` wide on the sphere's
    surface. The straight-line distance never exceeds the great-circle one, so
    two points within range lie in the same or adjacent cubes: each point is
    matched only against the 27 cubes around it, which keeps the join local at
    any latitude. Categories are compared for the pairs in range only.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.cos(lon)
    y = F.lit(EARTH_RADIUS_KM) * F.cos(lat) * F.sin(lon)
    z = F.lit(EARTH_RADIUS_KM) * F.sin(lat)
    pts = (business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                          & ~((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0)))
           .select("business_id", "latitude", "longitude",
                   F.array_remove(F.array_distinct(split_list("categories")), "").alias("categories"),
                   F.floor(x / radius_km).alias("cx"), F.floor(y / radius_km).alias("cy"),
                   F.floor(z / radius_km).alias("cz"))
           .where(F.size("categories") > 0))
    around = pts
    for axis in ("cx", "cy", "cz"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    # One side has 27 times the rows that its size estimate goes by, so neither is broadcast.
    a, b = pts.alias("a"), around.hint("merge").alias("b")
    d = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    close = (a.join(b, [F.col("a.cx") == F.col("b.cx"), F.col("a.cy") == F.col("b.cy"), F.col("a.cz") == F.col("b.cz"),
                        F.col("a.business_id") < F.col("b.business_id"), d <= radius_km])
             .select(F.col("a.business_id").alias("business_a"), F.col("b.business_id").alias("business_b"), d.alias("d"),
                     F.explode(F.array_intersect("a.categories", "b.categories")).alias("category")))
    return close.groupBy("business_a", "business_b").agg(
        F.min("d").alias("distance_km"), F.count_distinct("category").alias("shared"))


def _assign(centers: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre by squared Euclidean distance, ties to the lower index.

    The centres travel as one array literal, so every round runs the same
    generated code with new values instead of compiling a new expression.
    """
    lit = F.array(*[F.struct(F.lit(float(a)).alias("x"), F.lit(float(b)).alias("y")) for a, b in centers])
    d = F.transform(lit, lambda c: F.pow(F.col("latitude") - c["x"], 2) + F.pow(F.col("longitude") - c["y"], 2))
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def kmeans_locations(business: DataFrame, k: int = 20) -> DataFrame:
    """Lloyd's k-means over distinct (latitude, longitude) points.

    Initial centre i is the point of sorted rank floor(i * n / k). Each round
    assigns points with one projection (the k centres are literals) and
    averages them with one aggregation of at most k groups; it stops when no
    assignment changes. With fewer than k points, each point is a cluster.
    """
    spark = business.sparkSession
    ensure_checkpointing(spark)
    pts = (business.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
           .select("latitude", "longitude").distinct().checkpoint().cache())
    n = pts.count()
    if n == 0:
        return spark.createDataFrame([], "cluster int, center_lat double, center_lon double, points bigint")
    ranked = with_row_index(pts.orderBy("latitude", "longitude"), "rank")
    wanted = sorted({(i * n) // k for i in range(min(k, n))})
    picked = {r["rank"]: (r.latitude, r.longitude)
              for r in ranked.where(F.col("rank").isin(wanted)).collect()}
    if n < k:
        rows = [(i, picked[i][0], picked[i][1], 1) for i in range(n)]
        return spark.createDataFrame(rows, "cluster int, center_lat double, center_lon double, points bigint")
    centers = [picked[(i * n) // k] for i in range(k)]
    previous = None
    while True:
        # One pass: the new means under the current centres, and how many
        # points the current centres assign differently from the previous ones.
        now = _assign(centers)
        changed = F.count_if(now != _assign(previous)) if previous else F.count("*")
        stats = {r.c: r for r in pts.groupBy(now.alias("c"))
                 .agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"),
                      F.count("*").alias("n"), changed.alias("moved")).collect()}
        if previous is not None and sum(r.moved for r in stats.values()) == 0:
            break
        previous = centers
        centers = [(stats[i].lat, stats[i].lon) if i in stats else centers[i] for i in range(k)]
    rows = [(i, float(centers[i][0]), float(centers[i][1]), int(stats[i].n if i in stats else 0))
            for i in range(k)]
    return spark.createDataFrame(rows, "cluster int, center_lat double, center_lon double, points bigint")
