"""Data-quality reports over the sources: unmatched keys, unused listings,
repeated keys, unparseable times and the inventory of category labels.

Every report aggregates before it joins, so a hot key reaches the join as a
single pre-counted row, and no report collects anything to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.lists import split_list
from activity_lake.functions.times import event_day, event_hour, is_bare_day
from activity_lake.operators.enrich import events


def event_keys(checkin: DataFrame, review: DataFrame, tip: DataFrame) -> DataFrame:
    """``entity, business_id, events``: events per key of every fact, whatever their time."""
    parts = [events(name, raw).groupBy("business_id").agg(F.count("*").alias("events"))
             .select(F.lit(name).alias("entity"), "business_id", "events")
             for name, raw in (("checkin", checkin), ("review", review), ("tip", tip))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def unmatched_events(business: DataFrame, checkin: DataFrame, review: DataFrame,
                     tip: DataFrame) -> DataFrame:
    """Events whose business_id matches no business row (or is NULL), per entity and key."""
    known = business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return event_keys(checkin, review, tip).join(known, "business_id", "left_anti") \
        .select("entity", "business_id", "events")


def inactive_businesses(business: DataFrame, checkin: DataFrame, review: DataFrame,
                        tip: DataFrame) -> DataFrame:
    """Listed business ids that occur in no check-in, review or tip row."""
    used = (checkin.select("business_id").unionByName(review.select("business_id"))
            .unionByName(tip.select("business_id")).where(F.col("business_id").isNotNull()).distinct())
    return (business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
            .join(used, "business_id", "left_anti"))


def duplicate_business_keys(business: DataFrame) -> DataFrame:
    """Ids in more than one business row: row count and number of distinct versions.

    Rows are grouped on every column first (NULL equals NULL, structs compare
    field by field), so versions is a count of groups, not a collected set.
    """
    versions = business.groupBy(*business.columns).agg(F.count("*").alias("n"))
    return (versions.groupBy("business_id")
            .agg(F.sum("n").alias("rows"), F.count("*").alias("versions"))
            .where(F.col("rows") > 1))


def duplicate_reviews(review: DataFrame) -> DataFrame:
    """Review ids delivered more than once, with their number of rows."""
    return (review.groupBy("review_id").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def time_quality(name: str, texts: DataFrame) -> DataFrame:
    """Counts of events, missing dates, missing hours and bare days for one source.

    ``texts`` has one row per event and its written time in ``t``.
    """
    day = event_day("t")
    return texts.agg(
        F.lit(name).alias("entity"),
        F.count("*").alias("events"),
        F.count_if(day.isNull()).alias("no_date"),
        F.count_if(day.isNotNull() & event_hour("t").isNull()).alias("no_hour"),
        F.count_if(F.coalesce(is_bare_day("t"), F.lit(False))).alias("bare_day"))


def bad_timestamps(checkin: DataFrame, review: DataFrame, tip: DataFrame,
                   live_checkin: DataFrame) -> DataFrame:
    """Per source: events, NULL dates, dates without hour and bare days."""
    parts = [
        time_quality("checkin", events("checkin", checkin).select(F.col("event_time_text").alias("t"))),
        time_quality("review", review.select(F.col("date").alias("t"))),
        time_quality("tip", tip.select(F.col("date").alias("t"))),
        time_quality("live_checkin", live_checkin.select(F.col("date").alias("t"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_values(business: DataFrame) -> DataFrame:
    """Every category label as written, with distinct businesses and rows using it."""
    items = business.select("business_id",
                            F.explode(F.array_distinct(split_list("categories"))).alias("category"))
    return items.groupBy("category").agg(
        F.count_distinct("business_id").alias("businesses"), F.count("*").alias("rows"))
