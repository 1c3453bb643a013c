"""Bring stored days up to date with a changed listing, reloading only days that it touches.

Each store remembers the listing that its days show. A refresh compares it with
the new one, finds the days with events of businesses that differ, and loads
these days again. Days are replaced whole. The new listing counts as shown only
after all days are written, so a refresh that was stopped is made up for by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.functions.periods import period
from activity_lake.operators.enrich import enrich, timed_events
from activity_lake.plans.pipelines import DIMENSION_SOURCE_COLUMNS, load_period
from activity_lake.sources.daily_store import mark_loaded, months_to_load, source_state, write_daily
from activity_lake.sources.versioned import has_version, read_latest, write_version


def changed_businesses(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose rows differ between two listings, in values or in how often a row is there."""
    sides = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    differing = sides.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0 AND business_id IS NOT NULL")
    return differing.select("business_id").distinct()


def load_stored_year(spark: SparkSession, root: str, raws: dict[str, DataFrame], listing: DataFrame, year: str) -> None:
    """Load the months of a year that the store lacks or whose events changed, with the listing that its other days show."""
    shown = f"{root}/listing_shown"
    if not has_version(spark, shown):
        write_version(spark, listing.select(*DIMENSION_SOURCE_COLUMNS), shown)
    for name, raw in raws.items():
        state = source_state(raw)
        missing = months_to_load(spark, root, name, period(year), state)
        if missing:
            load_period(spark, root, name, raw, read_latest(spark, shown), year)
            mark_loaded(spark, root, name, missing, state)


def refresh_year(spark: SparkSession, root: str, raws: dict[str, DataFrame], listing: DataFrame, year: str) -> dict[str, int]:
    """Show ``listing`` in the stored days of a year; returns how many days were loaded again per entity.

    ``root`` holds one year, loaded by ``load_stored_year``. The same listing again changes nothing.
    """
    shown, started = f"{root}/listing_shown", f"{root}/listing_started"
    after = listing.select(*DIMENSION_SOURCE_COLUMNS)
    changed = changed_businesses(read_latest(spark, shown), after)
    if has_version(spark, started):  # a refresh that was stopped may have left its own listing in some days
        changed = changed.union(changed_businesses(read_latest(spark, started), after)).distinct()
    if changed.isEmpty():
        return dict.fromkeys(raws, 0)
    ids = f"{root}/businesses_changed"
    write_version(spark, changed, ids)
    changed = read_latest(spark, ids)
    write_version(spark, after, started)
    after = read_latest(spark, started)
    reloaded = {}
    for name, raw in raws.items():
        touched = timed_events(name, raw, year).join(changed, "business_id", "left_semi").select("date").distinct()
        days = [r.date for r in touched.collect()]  # at most the days of a year
        if days:
            write_daily(enrich(name, raw, after, year).where(F.col("date").isin(days)), root, name)
        reloaded[name] = len(days)
    write_version(spark, after, shown)
    return reloaded
