"""Events stored so that a map of any area and period reads few of their blocks.

Latitude, longitude and day are ranked by quantiles, so crowded cities get as
fine a grid as they need. The ranks' bits are interleaved into a position on a
Z-order curve; rows are stored in ranges of it, one file (block) each. A table of
the blocks' bounds says which of them a view has to read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.sources.versioned import latest_path, read_latest, write_version

#: Each axis is cut into 2 ** BITS ranks.
BITS = 6
#: Small extracts are cut into this many blocks, large ones into blocks of at most BLOCK_ROWS rows.
LEAST_BLOCKS, BLOCK_ROWS = 256, 500_000


def _rank(axis: Column, cuts: list[float] | None) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= axis)) if cuts else F.lit(0)


def curve_position(axes: list[tuple[Column, list[float] | None]]) -> Column:
    """Place on the Z-order curve: the bits of the axes' ranks in turn, highest first; NULL ranks lowest."""
    ranks = [F.greatest(F.lit(0), F.when(axis.isNotNull(), _rank(axis, cuts)).otherwise(0)) for axis, cuts in axes]
    place = F.lit(0)
    for bit in reversed(range(BITS)):
        for rank in ranks:
            place = place * 2 + F.shiftright(rank, bit).bitwiseAND(1)
    return place


def write_map_layout(spark: SparkSession, rows: DataFrame, store: str) -> None:
    """Store ``rows`` (with ``latitude``, ``longitude`` and an ISO text ``date``) along the curve, with its table of blocks."""
    day = F.unix_date(F.to_date("date")).cast("double")
    # The period comes first: a view of a crowded area is mostly narrowed down by it.
    axes = [day, F.col("latitude"), F.col("longitude")]
    parts = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    total, *cuts = rows.agg(F.count("*"), *[F.percentile_approx(a, parts) for a in axes]).first()
    blocks = max(LEAST_BLOCKS, -(-total // BLOCK_ROWS))
    # Rows in the same place are told apart by a hash, so that a busy one fills several blocks.
    laid = (rows.withColumn("_place", curve_position(list(zip(axes, cuts)))).withColumn("_tie", F.xxhash64(*rows.columns))
            .repartitionByRange(blocks, "_place", "_tie").drop("_place", "_tie"))
    write_version(spark, laid, f"{store}/rows")
    bounds = [f(c).alias(f"{side}_{c}") for c in ("latitude", "longitude", "date") for side, f in (("least", F.min), ("most", F.max))]
    # Rows without a location are on no map, so they don't widen a block's period.
    stored = read_latest(spark, f"{store}/rows", rows.schema).select(F.col("_metadata.file_name").alias("file"), "latitude", "longitude", "date")
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    mapped = stored.select("file", *[F.when(located, F.col(c)).alias(c) for c in ("latitude", "longitude", "date")])
    write_version(spark, mapped.groupBy("file").agg(F.count("*").alias("rows"), *bounds).coalesce(1), f"{store}/blocks")


def read_view(spark: SparkSession, store: str, schema, south: float, north: float, west: float, east: float,
              first: date, last: date) -> DataFrame:
    """Stored rows in an area (south and west edges included, north and east not) from ``first`` to ``last`` day.

    Only blocks whose bounds meet the view are opened.
    """
    begin, end = first.isoformat(), last.isoformat()
    meets = ((F.col("most_latitude") >= south) & (F.col("least_latitude") < north) & (F.col("most_longitude") >= west)
             & (F.col("least_longitude") < east) & (F.col("most_date") >= begin) & (F.col("least_date") <= end))
    files = [r.file for r in read_latest(spark, f"{store}/blocks").where(meets).select("file").collect()]
    if not files:
        return spark.createDataFrame([], schema)
    folder = latest_path(spark, f"{store}/rows")
    return (spark.read.schema(schema).parquet(*[f"{folder}/{f}" for f in files])
            .where((F.col("latitude") >= south) & (F.col("latitude") < north) & (F.col("longitude") >= west)
                   & (F.col("longitude") < east) & F.col("date").between(begin, end)))


def view_costs(spark: SparkSession, store: str, schema) -> DataFrame:
    """Per box of one degree and month with rows: their number, and the share of all stored rows in the blocks to read."""
    degree = lambda c: F.floor(c).cast("int")
    box = ["box_lat", "box_lon", "month"]
    views = (read_latest(spark, f"{store}/rows", schema).where("latitude IS NOT NULL AND longitude IS NOT NULL")
             .groupBy(degree("latitude").alias("box_lat"), degree("longitude").alias("box_lon"), F.substring("date", 1, 7).alias("month"))
             .agg(F.count("*").alias("rows")))
    blocks = read_latest(spark, f"{store}/blocks")
    total = blocks.agg(F.sum("rows")).first()[0] or 1
    months = F.sequence(F.trunc(F.to_date("least_date"), "month"), F.trunc(F.to_date("most_date"), "month"), F.expr("interval 1 month"))
    span = lambda c: F.explode(F.sequence(degree(f"least_{c}"), degree(f"most_{c}")))
    # Each block is listed under the boxes and months that its bounds meet, so views find theirs by equal keys.
    met = (blocks.where("least_date IS NOT NULL").select("*", span("latitude").alias("box_lat")).select("*", span("longitude").alias("box_lon"))
           .select("rows", "box_lat", "box_lon", F.explode(months).alias("start"))
           .groupBy("box_lat", "box_lon", F.date_format("start", "yyyy-MM").alias("month")).agg(F.sum("rows").alias("read")))
    return views.join(met, box).select(*box, "rows", (F.col("read") / total).alias("share_read"))
