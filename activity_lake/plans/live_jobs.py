"""Ready-to-run streaming and serving jobs over a folder of source tables.

The folder's ``live_checkin.parquet`` (or ``review.parquet``) is streamed as a
file source; ``business.parquet`` is the static listing. Stores and
checkpoints live under the dataset's lake root, so rerunning a job resumes
from its checkpoint instead of reprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_lake.config import lake_root, tune
from activity_lake.entities import ENTITIES
from activity_lake.functions.periods import span
from activity_lake.plans import jobs
from activity_lake.plans.pipelines import HISTORY_SALT_BUCKETS, load_period
from activity_lake.sources.raw import read_table
from activity_lake.streaming import live, serving

BATCH_LOADED = ("2015-01", "2018-11")


def _ctx(spark: SparkSession, tables_dir: str, root: str | None) -> str:
    tune(spark)
    return root or lake_root(spark, tables_dir)


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # A file source takes folders and globs; this glob names the table whether it is one file or a folder of parts.
    return live.stream_source(spark, name, f"{tables_dir.rstrip('/')}/{name}.parque[t]")


def stream_enrich_checkins(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Speed layer for check-ins: enriched live visits appended to the live store by day."""
    r = _ctx(spark, tables_dir, root)
    return live.stream_activity("checkin", _stream(spark, tables_dir, "live_checkin"),
                                read_table(spark, tables_dir, "business"),
                                f"{r}/live/checkin", f"{r}/checkpoints/live_checkin")


def stream_enrich_reviews(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Speed layer for reviews: enriched reviews appended to the live store by day."""
    r = _ctx(spark, tables_dir, root)
    return live.stream_activity("review", _stream(spark, tables_dir, "review"),
                                read_table(spark, tables_dir, "business"),
                                f"{r}/live/review", f"{r}/checkpoints/live_review")


def stream_dedupe_checkins(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Live check-in messages with redelivered copies dropped."""
    r = _ctx(spark, tables_dir, root)
    return live.dedupe_messages(_stream(spark, tables_dir, "live_checkin"),
                                f"{r}/live/checkin_messages", f"{r}/checkpoints/checkin_messages")


def stream_hourly_checkins(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Live visits per business and clock hour, late messages accepted for a day."""
    r = _ctx(spark, tables_dir, root)
    return live.hourly_visits(_stream(spark, tables_dir, "live_checkin"),
                              f"{r}/live/hourly_checkins", f"{r}/checkpoints/hourly_checkins")


def stream_category_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running live visits per business category."""
    r = _ctx(spark, tables_dir, root)
    return live.live_category_counts(_stream(spark, tables_dir, "live_checkin"),
                                     read_table(spark, tables_dir, "business"),
                                     f"{r}/live/category_counts", f"{r}/checkpoints/category_counts")


def stream_late_arrivals(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per visit day: live messages, late ones and the worst delay."""
    r = _ctx(spark, tables_dir, root)
    return live.late_arrivals(_stream(spark, tables_dir, "live_checkin"),
                              f"{r}/live/late_arrivals", f"{r}/checkpoints/late_arrivals")


def stream_visit_sessions(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Busy spells: runs of live visits to a business less than half an hour apart."""
    r = _ctx(spark, tables_dir, root)
    return live.visit_sessions(_stream(spark, tables_dir, "live_checkin"), f"{r}/live/sessions", f"{r}/checkpoints/sessions")


def stream_reviews_after_visits(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Reviews that follow a live visit to the same business within a day."""
    r = _ctx(spark, tables_dir, root)
    return live.reviews_after_visits(_stream(spark, tables_dir, "live_checkin"), _stream(spark, tables_dir, "review"),
                                     f"{r}/live/reviews_after_visits", f"{r}/checkpoints/reviews_after_visits")


def serving_view_checkins(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Batch check-ins of the loaded months plus live check-ins of days not yet loaded."""
    r = _ctx(spark, tables_dir, root)
    batch = load_period(spark, r, "checkin", read_table(spark, tables_dir, "checkin"),
                        read_table(spark, tables_dir, "business"), span(*BATCH_LOADED),
                        salt_buckets=HISTORY_SALT_BUCKETS)
    live_rows = stream_enrich_checkins(spark, tables_dir, root=r)
    return serving.serving_view(batch, live_rows)


def sql_views(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Register the daily, monthly, yearly and live stores as SQL views and list them with their row counts.

    Stores that do not exist yet are built from the source tables first.
    """
    r = _ctx(spark, tables_dir, root)
    there = serving.register_views(spark, r)
    for name in ENTITIES:
        for scope, when in (("monthly", jobs.EXTRACT_MONTH), ("yearly", jobs.EXTRACT_YEAR)):
            if f"{scope}_{name}" not in there:
                jobs.extract_job(spark, tables_dir, name, when, root=r)
    for name, stream in (("live_checkin", stream_enrich_checkins), ("live_review", stream_enrich_reviews)):
        if name not in there:
            stream(spark, tables_dir, root=r)
    names = serving.register_views(spark, r)
    counts = [spark.sql(f"SELECT '{n}' AS view, count(*) AS rows FROM {n}") for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
