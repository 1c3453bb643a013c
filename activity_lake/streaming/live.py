"""Live feeds as Structured Streaming queries.

Every query keeps a checkpoint, so a restart resumes from the last committed
micro-batch and neither loses nor repeats rows. Redelivered copies are found by
comparing with the messages stored so far. Each micro-batch adds what its new
messages contribute to a result in a folder of its own, which a replay of the
batch overwrites; nothing is counted again. Readers merge these parts, so the
order in which files arrive doesn't matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from activity_lake.entities import RAW_SCHEMAS, Entity, entity
from activity_lake.functions.lists import explode_list
from activity_lake.functions.times import (
    event_day,
    event_hour,
    event_time,
    hour_start,
    seconds_between,
)
from activity_lake.operators.enrich import business_dimension

# Stored messages are grouped by ranges of this many sequence numbers, so a batch is compared with nearby ones only.
SEQUENCE_RANGE = 1_000_000
# A message counts for an hour window when it arrives within a day of the window's end.
LATE_ALLOWANCE_HOURS = 24
# Visits that follow each other by less than this belong to one session.
SESSION_GAP = "interval 30 minutes"
# A review counts as following a visit up to this long after it.
REVIEW_DELAY = "interval 24 hours"


def stream_source(spark: SparkSession, name: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one source as they land in ``folder`` (a path or glob)."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_to_end(writer, path: str | None = None) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    q = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
    q.awaitTermination()


def live_events(name: str | Entity, stream: DataFrame, business: DataFrame) -> DataFrame:
    """Enrich streamed events with the static business listing (stream-static left join).

    Messages with no parseable date are not kept. Live check-ins carry one
    visit per message plus their ``seq``.
    """
    e = entity(name)
    t = F.col("date")
    carried = [F.col(src).alias(out) for out, src, _ in e.carried]
    extra = [F.col("seq")] if "seq" in stream.columns else []
    ev = stream.select("business_id", event_day(t).alias("date"), event_hour(t).alias("hour"),
                       *carried, *extra).where(F.col("date").isNotNull())
    joined = ev.join(business_dimension(business), "business_id", "left")
    return joined.select(*e.columns, *[c for c in ("seq",) if extra])


def stream_activity(name: str | Entity, stream: DataFrame, business: DataFrame, store: str,
                    checkpoint: str) -> DataFrame:
    """Append enriched live events to a day-partitioned live store; returns the store.

    The file sink commits each micro-batch through its own log, so readers see
    only whole batches and a replayed batch is not written twice.
    """
    spark = stream.sparkSession
    out = live_events(name, stream, business)
    # Rows of a day are brought together first; else each task of a batch writes a small file for every day it meets.
    run_to_end(out.hint("rebalance", "date").writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint).partitionBy("date"), store)
    return spark.read.parquet(store).select(*out.columns)


def _write_batch(rows: DataFrame, table: str, batch_id: int, *partition_by: str) -> DataFrame:
    """Store what one micro-batch adds to a table, replacing an earlier try; returns it read back."""
    path = f"{table}/batch={batch_id}"
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def dedupe_messages(stream: DataFrame, store: str, checkpoint: str, summarise: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Keep each live message (seq) once, whatever its lateness and order.

    A micro-batch is compared with the stored messages of the same range of
    sequence numbers, so no watermark can drop a message. Returns all messages,
    or, with ``summarise``, its results over the new messages of each batch.
    """
    spark = stream.sparkSession
    columns = ["seq", "business_id", "date", "arrived_at"]
    messages, parts = f"{store}/messages", f"{store}/parts"
    schema = stream.select(*columns).schema.add("batch", "long").add("seq_range", "long")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = batch.select(*columns, F.floor(F.col("seq") / SEQUENCE_RANGE).alias("seq_range")).dropDuplicates(["seq"])
        if batch_id:
            first, last = new.agg(F.min("seq_range"), F.max("seq_range")).first()
            if first is not None:
                stored = spark.read.schema(schema).parquet(messages).where((F.col("batch") < batch_id) & F.col("seq_range").between(first, last))
                new = new.join(stored.select("seq"), "seq", "left_anti")
        new = _write_batch(new.select(*columns, "seq_range"), messages, batch_id, "seq_range")
        if summarise:
            _write_batch(summarise(new.select(*columns)), parts, batch_id)

    run_to_end(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add))
    if summarise:
        return spark.read.schema(summarise(spark.createDataFrame([], schema).select(*columns)).schema).parquet(parts)
    return spark.read.schema(schema).parquet(messages).select(*columns)


def _timely_visits(messages: DataFrame) -> DataFrame:
    """(business_id, visit_time) of messages that arrive within the late allowance after the visit."""
    timed = messages.select("business_id", "arrived_at", event_time("date").alias("visit_time")).where("visit_time IS NOT NULL AND business_id IS NOT NULL")
    return timed.where(F.col("arrived_at") < F.col("visit_time") + F.expr(f"interval {LATE_ALLOWANCE_HOURS} hours")).select("business_id", "visit_time")


def hourly_visits(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Visits per business and clock hour of visit time.

    A message counts when it arrives before the window's end plus the late allowance.
    """
    def count(messages: DataFrame) -> DataFrame:
        start = hour_start(event_time("date"))
        return (messages.select("business_id", "arrived_at", start.alias("window_start"), (start + F.expr("interval 1 hour")).alias("window_end"))
                .where("window_start IS NOT NULL AND business_id IS NOT NULL")
                .where(F.col("arrived_at") < F.col("window_end") + F.expr(f"interval {LATE_ALLOWANCE_HOURS} hours"))
                .groupBy("business_id", "window_start", "window_end").agg(F.count("*").alias("visits")))

    return (dedupe_messages(stream, store, checkpoint, count)
            .groupBy("business_id", "window_start", "window_end").agg(F.sum("visits").alias("visits")))


def live_category_counts(stream: DataFrame, business: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Running visits per category item: each distinct message counts for every
    business row of its id (unmatched dropped), once per item.

    Messages are counted per business before the join, so a hot business is one row.
    """
    per_business = dedupe_messages(stream, store, checkpoint, lambda messages: messages.where("business_id IS NOT NULL")
                                   .groupBy("business_id").agg(F.count("*").alias("n")))
    return (per_business.groupBy("business_id").agg(F.sum("n").alias("n")).join(business.select("business_id", "categories"), "business_id")
            .select(explode_list("categories").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("visits")))


def late_arrivals(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Per visit day: distinct messages, those arriving over an hour late, worst delay."""
    def measure(messages: DataFrame) -> DataFrame:
        return (messages.select("arrived_at", event_time("date").alias("visit_time")).where("visit_time IS NOT NULL")
                .groupBy(F.to_date("visit_time").alias("date")).agg(
                    F.count("*").alias("messages"),
                    F.count_if(F.col("arrived_at") > F.col("visit_time") + F.expr("interval 1 hour")).alias("late_messages"),
                    F.max(seconds_between("visit_time", "arrived_at")).alias("max_delay_seconds")))

    return dedupe_messages(stream, store, checkpoint, measure).groupBy("date").agg(
        F.sum("messages").alias("messages"), F.sum("late_messages").alias("late_messages"), F.max("max_delay_seconds").alias("max_delay_seconds"))


def merge_sessions(spans: DataFrame, *keys: str) -> DataFrame:
    """Join spans (session_start, session_end, visits) of the same keys that lie less than SESSION_GAP apart."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (before.isNull() | (F.col("session_start") >= before + F.expr(SESSION_GAP))).cast("int")
    return (spans.withColumn("opens", opens).withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                          F.sum("visits").alias("visits")).drop("number"))


def visit_sessions(stream: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Runs of live visits to a business that follow each other by less than SESSION_GAP.

    Each batch adds the sessions among its own visits. Sessions merge like visits
    do, so a late visit may still join two of them. They are merged within a day
    first, which leaves few for a busy business to merge over its whole history.
    """
    def within_batch(messages: DataFrame) -> DataFrame:
        visits = (_timely_visits(messages).groupBy("business_id", "visit_time").agg(F.count("*").alias("visits"))
                  .select("business_id", F.to_date("visit_time").alias("day"), F.col("visit_time").alias("session_start"),
                          F.col("visit_time").alias("session_end"), "visits"))
        return merge_sessions(visits, "business_id", "day")

    parts = dedupe_messages(stream, store, checkpoint, within_batch)
    return merge_sessions(merge_sessions(parts, "business_id", "day"), "business_id").select("business_id", "session_start", "session_end", "visits")


def _latest_visits(reviews: DataFrame, visits: DataFrame) -> DataFrame:
    """Each review's latest visit to its business at most REVIEW_DELAY before it.

    Reviews and visits of a business and day are sorted together once. Of the day
    before, only the last visit can be the latest one.
    """
    day = F.to_date("time").alias("day")
    same_day = visits.select("business_id", day, "time")
    day_before = same_day.groupBy("business_id", "day").agg(F.max("time").alias("time")).select("business_id", F.date_add("day", 1).alias("day"), "time")
    none = F.lit(None).cast("string").alias("review_id")
    events = reviews.select("business_id", day, "time", "review_id").unionByName(same_day.unionByName(day_before).select("*", none))
    so_far = (Window.partitionBy("business_id", "day").orderBy("time", F.asc_nulls_first("review_id"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("visit_time", F.max(F.when(F.col("review_id").isNull(), F.col("time"))).over(so_far))
            .where(F.col("review_id").isNotNull() & (F.col("visit_time") >= F.col("time") - F.expr(REVIEW_DELAY)))
            .select("review_id", "business_id", F.col("time").alias("review_time"), "visit_time"))


def reviews_after_visits(visits: DataFrame, reviews: DataFrame, store: str, checkpoint: str) -> DataFrame:
    """Reviews that follow a live visit to the same business within REVIEW_DELAY, with the latest such visit.

    Both streams are stored by month as they come. A batch matches its new reviews
    with all visits and its new visits with earlier reviews, of the months around
    them only; it doesn't matter which stream is ahead. Copies change nothing.
    """
    spark = visits.sparkSession
    table, pairs = f"{store}/events", f"{store}/pairs"
    columns = ["business_id", "time", "review_id"]
    both = (_timely_visits(visits).select("business_id", F.col("visit_time").alias("time"), F.lit(None).cast("string").alias("review_id"))
            .unionByName(reviews.select("business_id", event_time("date").alias("time"), "review_id")
                         .where("business_id IS NOT NULL AND time IS NOT NULL AND review_id IS NOT NULL")))
    schema = both.select(*columns).schema.add("batch", "long").add("month", "date")
    is_review = F.col("review_id").isNotNull()

    def match(batch: DataFrame, batch_id: int) -> None:
        new = _write_batch(batch.select(*columns, F.trunc("time", "month").alias("month")), table, batch_id, "month")
        first, last = new.agg(F.min("month"), F.max("month")).first()
        earlier = spark.createDataFrame([], schema)
        if batch_id and first is not None:
            near = F.col("month").between(F.add_months(F.lit(first), -1), F.add_months(F.lit(last), 1))
            earlier = spark.read.schema(schema).parquet(table).where((F.col("batch") < batch_id) & near)
        seen = earlier.select(*columns)
        all_visits = new.select(*columns).unionByName(seen).where(~is_review)
        found = _latest_visits(new.where(is_review), all_visits).unionByName(_latest_visits(seen.where(is_review), new.where(~is_review)))
        _write_batch(found, pairs, batch_id)

    run_to_end(both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(match))
    found = "review_id string, business_id string, review_time timestamp_ntz, visit_time timestamp_ntz"
    return spark.read.schema(found).parquet(pairs).groupBy("review_id", "business_id", "review_time").agg(F.max("visit_time").alias("visit_time"))
