"""Enrichment of events with their business, and the category split.

``enrich`` turns raw facts into enriched events: one event per check-in item
or per review or tip row, its ``date`` and ``hour`` parsed from the written
time, left-joined to every business row with the same ``business_id``. Rows
form a bag: nothing is deduplicated, a repeated business row repeats the
event, and an unmatched or NULL key keeps the event with NULL business
columns.

Plan shape: check-in lists are exploded and all times parsed *before* the
join, so a period filter drops events before they are shuffled, and a hot
business's long history is spread over the scan tasks rather than exploded
inside one join task. The join carries no hint: adaptive execution
broadcasts the dimension when it is small at run time and otherwise runs a
sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.entities import Entity, entity
from activity_lake.functions.lists import explode_list, split_list
from activity_lake.functions.periods import Period, period
from activity_lake.functions.times import event_day, event_hour

DIMENSION_COLUMNS = ("business_id", "name", "avg_stars", "total_review_count", "city",
                     "address", "latitude", "longitude", "categories")


def business_dimension(business: DataFrame) -> DataFrame:
    """The business columns events carry: listed stars and review count renamed."""
    return business.select(
        "business_id", "name", F.col("stars").alias("avg_stars"),
        F.col("review_count").alias("total_review_count"),
        "city", "address", "latitude", "longitude", "categories")


def events(name: str | Entity, raw: DataFrame) -> DataFrame:
    """One row per event with its written time in ``event_time_text``.

    Check-in lists split on exactly ``", "``; a NULL list gives no event.
    """
    e = entity(name)
    carried = [F.col(src).alias(out) for out, src, _ in e.carried]
    if e.packed:
        return raw.select("business_id", explode_list("date").alias("event_time_text"), *carried)
    return raw.select("business_id", F.col("date").alias("event_time_text"), *carried)


def timed_events(name: str | Entity, raw: DataFrame, when: str | Period | None = None) -> DataFrame:
    """Events with parsed ``date`` and ``hour``, optionally kept to one period."""
    e = entity(name)
    if when is not None and not e.packed:
        # A valid written time starts with its ISO day, so a text dated in
        # [start, end) also sorts in that string range. The range is a safe
        # pre-filter that reaches the Parquet scan and skips row groups.
        p = period(when)
        raw = raw.where((F.col("date") >= F.lit(p.start.isoformat()))
                        & (F.col("date") < F.lit(p.end.isoformat())))
    ev = events(e, raw)
    ev = ev.select("*", event_day("event_time_text").alias("date"),
                   event_hour("event_time_text").alias("hour")).drop("event_time_text")
    if when is not None:
        ev = ev.where(period(when).contains("date"))
    return ev


def enrich(name: str | Entity, raw: DataFrame, business: DataFrame,
           when: str | Period | None = None, salt_buckets: int = 0,
           hot_share: float = 0.01) -> DataFrame:
    """Enriched events of one fact, in the entity's output columns.

    ``business`` is the raw listing; ``when`` keeps only events dated in that
    period (the filter runs before the join). With ``salt_buckets`` > 0, events
    are first counted per business, and businesses that hold ``hot_share`` or
    more of them are spread over that many join buckets (see ``operators.skew``).
    """
    e = entity(name)
    ev = timed_events(e, raw, when)
    dim = business_dimension(business)
    if salt_buckets > 0:
        from activity_lake.operators.skew import hot_keys, salted_left_join

        weight = F.when(F.col("date").isNotNull(), F.size(split_list("date"))).otherwise(0) if e.packed else None
        hot = hot_keys(raw, "business_id", weight, share=hot_share)
        joined = salted_left_join(ev, dim, "business_id", hot, salt_buckets)
    else:
        joined = ev.join(dim, "business_id", "left")
    return joined.select(*e.columns)


def split_categories(enriched: DataFrame) -> DataFrame:
    """One row per event and category item; ``categories`` then holds one item.

    Items split on exactly ``", "`` with no trimming; repeats and empty items are
    kept and a NULL list drops the event. Every measure repeats per item.
    """
    cols = [explode_list("categories").alias("categories") if c == "categories" else F.col(c)
            for c in enriched.columns]
    return enriched.select(*cols)


def counted_events(name: str | Entity, raw: DataFrame, business: DataFrame, listing: list[str],
                   when: str | Period | None = None, keys: dict[str, Column] | None = None,
                   sums: tuple[str, ...] = ()) -> DataFrame:
    """Enriched events counted in ``visits`` per business row and ``keys``.

    ``keys`` names expressions over the timed events, ``sums`` event columns to
    add up, ``listing`` the business columns to carry. Counting comes before the
    join, which then sees one row per business and key however many events a
    business has; reports add the counts up to their own groups.
    """
    ev = timed_events(name, raw, when)
    per = (ev.groupBy("business_id", *[c.alias(k) for k, c in (keys or {}).items()])
           .agg(F.count("*").alias("visits"), *[F.sum(c).alias(c) for c in sums]))
    return per.join(business_dimension(business).select("business_id", *listing), "business_id", "left")


def ordered(df: DataFrame) -> DataFrame:
    """Standard order: date, hour, name, categories ascending, NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in ("date", "hour", "name", "categories")])
