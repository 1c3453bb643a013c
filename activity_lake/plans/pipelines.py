"""The batch pipelines: daily load, monthly or yearly extract, and backfill.

Daily load:  raw fact + business → enriched events of a month → daily store.
Extract:     daily store (one period) → one row per category → extract folder.
Backfill:    every entity, every day of the history, in one write per entity.

Each load is a single partitioned write, not one write per day, and each
pipeline reads only the partitions of its period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.entities import Entity, entity
from activity_lake.functions.periods import Period, period, span
from activity_lake.operators.enrich import enrich, split_categories
from activity_lake.sources.daily_store import mark_loaded, months_to_load, read_period, source_state, write_daily
from activity_lake.sources.extracts import read_extract, write_extract


# Listing columns the enrichment reads.
DIMENSION_SOURCE_COLUMNS = ("business_id", "name", "stars", "review_count", "city", "address",
                            "latitude", "longitude", "categories")


# Salt buckets for hot businesses in whole-history loads, the largest joins.
HISTORY_SALT_BUCKETS = 16


def load_period(spark: SparkSession, root: str, name: str | Entity, raw: DataFrame,
                business: DataFrame, when: str | Period | None, salt_buckets: int = 0) -> DataFrame:
    """Enrich and store the events of any period (None: the whole history).

    ``salt_buckets`` > 0 spreads hot businesses over that many join buckets.
    Returns the stored period read back from the daily store.
    """
    e = entity(name)
    write_daily(enrich(e, raw, business, when, salt_buckets=salt_buckets), root, e)
    return read_period(spark, root, e, when)


def load_missing(spark: SparkSession, root: str, name: str | Entity, raw: DataFrame, business: DataFrame, when: str | Period) -> None:
    """Bring the daily store up to date for a period, reading the raw tables only if needed.

    Months loaded from the same files of both tables before are left alone; the
    others, from the first to the last, are loaded in one pass.
    """
    state = source_state(raw, business)
    missing = months_to_load(spark, root, name, period(when), state)
    if missing:
        load_period(spark, root, name, raw, business, span(missing[0].label, missing[-1].label))
        mark_loaded(spark, root, name, missing, state)


def load_daily(spark: SparkSession, root: str, name: str | Entity, raw: DataFrame,
               business: DataFrame, month: str) -> DataFrame:
    """Daily load of one month (``YYYY-MM`` or ``YYYYMM``); other spellings raise.

    Replaces each day of the month that has events and leaves every other
    day alone; a month without events writes nothing.
    """
    p = period(month)
    if p.kind != "month":
        raise ValueError(f"a daily load takes a month (YYYY-MM or YYYYMM), not {month!r}")
    return load_period(spark, root, name, raw, business, p)


def build_extract(spark: SparkSession, root: str, name: str | Entity, when: str | Period,
                  fmt: str = "parquet", num_files: int | None = None) -> DataFrame:
    """Build the monthly or yearly extract of one entity from the daily store.

    Raises ValueError, leaving any earlier extract in place, when the daily
    store holds nothing for the period. Returns the extract read back.
    """
    e = entity(name)
    p = period(when)
    stored = read_period(spark, root, e, p)
    if stored.isEmpty():
        raise ValueError(f"the daily store holds no {e.name} events for {p.label}")
    write_extract(split_categories(stored), root, e, p, fmt, num_files)
    return read_extract(spark, root, e, p, fmt)


def backfill(spark: SparkSession, root: str, raws: dict[str, DataFrame],
             business: DataFrame) -> DataFrame:
    """Load the whole history of every given entity; report stored rows per day.

    Returns ``entity, date, rows`` computed from the stored files, so the report
    reflects what the store now holds for the loaded entities.
    """
    reports = []
    # The dimension is shared by every fact: keep its joined columns cached
    # for the loads below instead of reading the listing once per fact.
    shared = business.select(*DIMENSION_SOURCE_COLUMNS).persist()
    try:
        for name, raw in raws.items():
            e = entity(name)
            write_daily(enrich(e, raw, shared, salt_buckets=HISTORY_SALT_BUCKETS), root, e)
    finally:
        shared.unpersist()
    for name in raws:
        e = entity(name)
        reports.append(read_period(spark, root, e).groupBy("date").count()
                       .select(F.lit(e.name).alias("entity"), "date",
                               F.col("count").alias("rows")))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
