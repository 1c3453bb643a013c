"""Places that are listed under several ids, by a similarity join on letter groups.

Two rows match when they are near each other and share at least half of the
3-letter groups of their name and address. If so, they also share one of the
rarest few groups of each (prefix filtering), so rows only meet in an equality
join on such a group and a cube of space. Rows equal in letter groups and
location are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing
from activity_lake.operators.geo import EARTH_RADIUS_KM, haversine_km
from activity_lake.operators.graph import connected_components

RADIUS_KM = 0.2


def letter_groups(text: str):
    """The set of runs of 3 consecutive letters or digits, lower-cased, other characters left out."""
    kept = F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")
    return F.array_distinct(F.regexp_extract_all(kept, F.lit("(?=(...))"), 1))


def _digest(text: Column) -> Column:
    """128 bits of a text's SHA-256 in 24 characters: short, as every join below shuffles it for each letter group."""
    return F.base64(F.substring(F.unhex(F.sha2(text, 256)), 1, 16))


#: Side of a cube of space, in radii: most rows lie further than a radius from its walls, so they meet one cube only.
_CUBE_RADII = 4


def _position(radius_km: float) -> list:
    """A location on the sphere as x, y and z, counted in cube sides."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_KM * c / (_CUBE_RADII * radius_km) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _matches(shapes: DataFrame, radius_km: float) -> DataFrame:
    """(u, v) of distinct ``shapes`` (shape, latitude, longitude, groups) that match."""
    items = shapes.select("shape", F.explode("groups").alias("group"))
    frequency = items.groupBy("group").agg(F.count("*").alias("n"))
    ranked = (items.join(frequency, "group").groupBy("shape")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("n", "group"))), lambda g: g["group"]).alias("groups")))
    # Of n groups, at least half are shared, so one of the rarest n - ceil(n / 2) + 1 is.
    rare = F.explode(F.slice("groups", 1, (F.size("groups") / 2).cast("int") + 1)).alias("group")
    # Letter groups are many times larger than the listing that size estimates go by, so they are never broadcast.
    sized = ranked.checkpoint()
    here = (shapes.select("shape", "latitude", "longitude", *[c.alias(axis) for axis, c in zip("xyz", _position(radius_km))])
            .join(sized.select("shape", rare).hint("merge"), "shape").checkpoint())
    own = here.withColumn("cell", F.xxhash64("group", *[F.floor(axis) for axis in "xyz"]))
    # No coordinate of a row within the radius differs by more than the radius.
    reach, around = 1 / _CUBE_RADII + 1e-6, here
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.sequence(F.floor(F.col(axis) - reach), F.floor(F.col(axis) + reach))))
    around = around.withColumn("cell", F.xxhash64("group", "x", "y", "z"))
    a, b = own.alias("a"), around.alias("b")
    near = haversine_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= radius_km
    # Both sides have many times the rows of the listing, so neither is broadcast, and letter groups join only the pairs they find.
    pairs = (a.join(b.hint("merge"), (F.col("a.cell") == F.col("b.cell")) & (F.col("a.shape") < F.col("b.shape")) & near)
             .select(F.col("a.shape").alias("u"), F.col("b.shape").alias("v")).distinct())
    common, sizes = F.size(F.array_intersect("x", "y")), F.size("x") + F.size("y")
    return pairs.join(sized.toDF("u", "x").hint("merge"), "u").join(sized.toDF("v", "y").hint("merge"), "v").where(3 * common >= sizes).select("u", "v")


def same_places(rows: DataFrame, radius_km: float = RADIUS_KM) -> DataFrame:
    """One row per listing (source, id): the least id among the listings of its place, and their number.

    ``rows`` has source, id, name, address, latitude and longitude; several rows may
    describe one listing. Listings belong together when any of their rows match,
    directly or through others.
    """
    ensure_checkpointing(rows.sparkSession)
    text = F.concat(F.coalesce("name", F.lit("")), F.coalesce("address", F.lit("")))
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    read = (rows.select("source", "id", F.concat_ws(" ", "source", "id").alias("listing"), "latitude", "longitude", text.alias("text"), located.alias("located"))
            .withColumn("groups", F.array_sort(letter_groups("text")))
            .withColumn("shape", F.when(F.col("located") & (F.size("groups") > 0), _digest(F.concat_ws(" ", F.array_join("groups", ""), "latitude", "longitude"))))
            .drop("text", "located").checkpoint())
    shaped = read.where("shape IS NOT NULL")
    shapes = shaped.select("shape", "latitude", "longitude", "groups").dropDuplicates(["shape"])
    # Listings and shapes are nodes of one graph; the prefixes keep their names apart.
    held = shaped.select(F.concat(F.lit("shape "), "shape").alias("u"), F.concat(F.lit("listing "), "listing").alias("v"))
    matched = _matches(shapes, radius_km).checkpoint().select(F.concat(F.lit("shape "), "u").alias("u"), F.concat(F.lit("shape "), "v").alias("v"))
    groups = connected_components(held.union(matched)).where(F.startswith("node", F.lit("listing "))).select(
        F.substring("node", F.lit(9), F.length("node")).alias("listing"), "component")
    listings = (read.select("source", "id", "listing").distinct().join(groups, "listing", "left")
                .withColumn("component", F.coalesce("component", "listing")).checkpoint())
    places = listings.groupBy("component").agg(F.min("id").alias("place"), F.count("*").alias("listings"))
    return listings.join(places, "component").select("source", "id", "place", "listings")
