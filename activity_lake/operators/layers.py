"""Comparison of the batch and live layers before batch days replace live ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.times import event_day, event_hour
from activity_lake.operators.enrich import timed_events


def reconcile_layers(checkin: DataFrame, live_checkin: DataFrame) -> DataFrame:
    """Per business and day: visits in each layer, and how many match by hour of day.

    Only the days that live visits span are compared. Redelivered live messages
    count once; visits without a known hour match each other. The layers agree on
    a day when all three numbers are equal.
    """
    known = "business_id IS NOT NULL AND date IS NOT NULL"
    live = (live_checkin.select("seq", "business_id", "date").dropDuplicates(["seq"])
            .select("business_id", event_day("date").alias("date"), event_hour("date").alias("hour")).where(known))
    first, last = live.agg(F.min("date"), F.max("date")).first()
    batch = timed_events("checkin", checkin).where(known).where(F.col("date").between(F.lit(first), F.lit(last)))
    both = (batch.select("*", F.lit(1).alias("batch"), F.lit(0).alias("live"))
            .unionByName(live.select("*", F.lit(0).alias("batch"), F.lit(1).alias("live"))))
    hours = both.groupBy("business_id", "date", "hour").agg(F.sum("batch").alias("batch"), F.sum("live").alias("live"))
    return hours.groupBy("business_id", "date").agg(
        F.sum("batch").alias("batch_visits"), F.sum("live").alias("live_visits"), F.sum(F.least("batch", "live")).alias("matched"))
