"""A clean business listing: one row per business, one spelling per city and category.

Spellings are counted over distinct packed strings, so the joins see each
written list once, however many businesses share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.operators.versions import BUSINESS_COLUMNS


def _spellings(labels: DataFrame) -> DataFrame:
    """The commonest ``label`` per lower-case ``key``, by its counts ``n``; ties go to the first in binary order."""
    counts = labels.groupBy("label").agg(F.sum("n").alias("n"))
    return (counts.groupBy(F.lower("label").alias("key"))
            .agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("spelling")))


def _current_rows(business: DataFrame) -> DataFrame:
    """The row of each business with most reviews; ties go to the least values in column order, NULLs last."""
    values = BUSINESS_COLUMNS[1:]
    nulls_last = [part for c in values for part in (F.col(c).isNull(), F.col(c))]
    order = F.struct(F.col("review_count").isNull(), -F.col("review_count"), *nulls_last)
    return (business.groupBy("business_id").agg(F.min_by(F.struct(*values), order).alias("row"))
            .select("business_id", "row.*"))


def _items(packed: Column) -> Column:
    return F.filter(F.transform(F.split(packed, ","), lambda item: F.trim(item)), lambda item: item != "")


def clean_listing(business: DataFrame) -> DataFrame:
    """One row per business_id, ready to join without multiplying events.

    Cities and categories lose surrounding spaces and take the spelling that most
    rows use; category lists are split on every comma, sorted and free of repeats
    and empty items. A position of 0.0, 0.0 is unknown. Cleaning a clean listing
    changes nothing.
    """
    cities = _spellings(business.where("city IS NOT NULL").groupBy(F.trim("city").alias("label")).agg(F.count("*").alias("n")))
    items = (business.groupBy("categories").agg(F.count("*").alias("n"))
             .select("categories", "n", F.explode(_items(F.col("categories"))).alias("label")))
    lists = (items.withColumn("key", F.lower("label")).join(_spellings(items), "key")
             .groupBy("categories").agg(F.array_join(F.sort_array(F.collect_set("spelling")), ", ").alias("clean")))
    nowhere = F.coalesce((F.col("latitude") == 0) & (F.col("longitude") == 0), F.lit(False))
    changed = {"city": F.col("spelling"), "categories": F.col("clean"),
               "latitude": F.when(~nowhere, F.col("latitude")), "longitude": F.when(~nowhere, F.col("longitude"))}
    return (_current_rows(business).join(lists, "categories", "left")
            .withColumn("key", F.lower(F.trim("city"))).join(cities, "key", "left")
            .select(*[changed.get(c, F.col(c)).alias(c) for c in BUSINESS_COLUMNS]))
