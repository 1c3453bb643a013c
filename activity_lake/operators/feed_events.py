"""Delivered records as enriched events that keep their file and line.

A stored event carries the name of its record, which a later delivery may
replace: a review goes by its id, any other record by its file and line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.lists import split_list
from activity_lake.functions.times import event_day, event_hour
from activity_lake.operators.enrich import DIMENSION_COLUMNS, business_dimension

EVENT_COLUMNS = ("file_name", "line_no", "entity", "date", "hour", *DIMENSION_COLUMNS[1:],
                 "cool", "funny", "useful", "stars", "text", "compliment_count")
#: The partitions of the store.
DAY = ("entity", "day")
#: Reviews without a date are stored too, as they replace earlier versions that have one.
UNDATED = "undated"


def _delivery() -> Column:
    """Later delivery days win, then later file names and lines."""
    return F.struct(F.split("file_name", "/")[1].alias("delivered"), "file_name", "line_no", "digest")


def latest_records(delivered: DataFrame) -> DataFrame:
    """Each delivered record once and each review in its latest version, with ``record`` and a ``digest`` of its values."""
    columns = delivered.columns
    review = (F.col("entity") == "review") & F.col("review_id").isNotNull()
    named = (delivered.withColumn("digest", F.sha2(F.to_json(F.struct(*columns)), 256))
             .withColumn("record", F.when(review, F.concat(F.lit("review "), "review_id")).otherwise(F.concat_ws(" ", "file_name", "line_no"))))
    return named.groupBy("record").agg(F.max_by(F.struct("digest", *columns), _delivery()).alias("latest")).select("record", "latest.*")


def changed_records(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of ``latest`` that the store lacks or holds in an older version or with other values."""
    held = stored.where("record IS NOT NULL").groupBy("record").agg(F.max(_delivery()).alias("held"))
    place = lambda version: F.struct(version["delivered"], version["file_name"], version["line_no"])
    return (latest.withColumn("version", _delivery()).join(held, "record", "left")
            .where(F.col("held").isNull() | (place(F.col("version")) >= place(F.col("held"))) & (F.col("digest") != F.col("held.digest")))
            .drop("version", "held"))


def feed_events(records: DataFrame, business: DataFrame) -> DataFrame:
    """Events of feed records as they are stored, once per matching business row; unmatched ones stay."""
    times = F.when(F.col("entity") == "checkin", split_list("date")).otherwise(F.array("date"))
    events = (records.withColumn("_time", F.explode(times))
              .withColumn("date", event_day("_time")).withColumn("hour", event_hour("_time"))
              .withColumn("day", F.coalesce(F.col("date").cast("string"), F.lit(UNDATED)))
              .where((F.col("day") != UNDATED) | (F.col("entity") == "review")))
    return events.join(business_dimension(business), "business_id", "left").select("record", "digest", "day", *EVENT_COLUMNS)


def rewritten_days(stored: DataFrame, records: DataFrame, events: DataFrame) -> DataFrame:
    """All rows of the days that changed ``records`` with their ``events`` touch.

    Each of these days also gets one row without a record, so that a day that lost
    its last event is written too.
    """
    replaced = stored.join(records.select("record"), "record", "left_semi")
    touched = F.broadcast(replaced.select(*DAY).union(events.select(*DAY)).distinct())  # at most the days of the calendar
    kept = stored.where("record IS NOT NULL").join(touched, list(DAY), "left_semi").join(records.select("record"), "record", "left_anti")
    return kept.unionByName(events).unionByName(touched, allowMissingColumns=True)


def dated_events(stored: DataFrame) -> DataFrame:
    """The stored events that have a day."""
    return stored.where((F.col("day") != UNDATED) & F.col("record").isNotNull()).select(*EVENT_COLUMNS)
