"""Streaming jobs: final results against batch SQL, and restarts from checkpoints."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest

from activity_lake.plans import live_jobs, live_jobs_sql
from activity_lake.sources.raw import read_table
from activity_lake.streaming import live
from tests.conftest import assert_same_bag, data_dir

NAMES = ["stream_enrich_checkins", "stream_enrich_reviews", "stream_dedupe_checkins",
         "stream_hourly_checkins", "stream_category_counts", "stream_late_arrivals",
         "stream_visit_sessions", "stream_reviews_after_visits",
         "serving_view_checkins"]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_stream_result_matches_batch_sql(spark, dataset, name, scratch):
    tables = data_dir(dataset)
    df = getattr(live_jobs, name)(spark, tables, root=scratch)
    assert_same_bag(df, tables, getattr(live_jobs_sql, name.upper()))


@pytest.mark.parametrize("name", NAMES)
def test_restart_neither_loses_nor_repeats(spark, name, scratch):
    tables = data_dir("odd")
    job = getattr(live_jobs, name)
    first = Counter(map(tuple, job(spark, tables, root=scratch).collect()))
    second = Counter(map(tuple, job(spark, tables, root=scratch).collect()))
    assert first == second


def test_a_batch_writes_a_day_as_one_file(spark, scratch):
    """Made-up reviews in four files, among them one delivered twice, one without a business and one without a day."""
    texts = [("r1", "a", "2018-11-01 10:00:00"), ("r2", None, "2018-11-01 11:00:00"), ("r1", "a", "2018-11-01 10:00:00"), ("r3", "b", "2018-11-02 09:00:00"), ("r4", "a", None)]
    reviews = spark.createDataFrame(texts * 4, "review_id string, business_id string, date string")
    reviews.repartition(4).write.parquet(f"{scratch}/landing")
    spark.createDataFrame([("a", "Cafe")], "business_id string, name string").write.parquet(f"{scratch}/business.parquet")
    stored = live.stream_activity("review", live.stream_source(spark, "review", f"{scratch}/landing"), read_table(spark, scratch, "business"),
                                  f"{scratch}/store", f"{scratch}/ck")
    assert Counter((str(r.date), r.hour, r.name) for r in stored.collect()) == {("2018-11-01", 10, "Cafe"): 8, ("2018-11-01", 11, None): 4, ("2018-11-02", 9, None): 4}
    assert len(glob.glob(f"{scratch}/store/date=*/part-*")) == 2


def test_sql_views_build_missing_stores(spark, scratch):
    views = {r.view: r.rows for r in live_jobs.sql_views(spark, data_dir("sf0.001"), root=scratch).collect()}
    assert {f"{scope}_{name}" for scope in ("daily", "monthly", "yearly") for name in ("checkin", "review", "tip")} <= set(views)
    assert {"live_checkin", "live_review"} <= set(views)
    for view, rows in views.items():
        assert rows == spark.sql(f"SELECT count(*) FROM {view}").first()[0] > 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_hourly_windows_over_several_batches(spark, dataset, scratch):
    tables = data_dir(dataset)
    table = pq.read_table(os.path.join(tables, "live_checkin.parquet")).sort_by("seq")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = table.num_rows // 2
    # Two deliveries in arrival order; the second lands after the first.
    pq.write_table(table.slice(0, half), os.path.join(landing, "part-1.parquet"))
    time.sleep(1.1)
    pq.write_table(table.slice(half), os.path.join(landing, "part-2.parquet"))
    stream = live.stream_source(spark, "live_checkin", landing, max_files_per_trigger=1)
    got = live.hourly_visits(stream, os.path.join(scratch, "hourly"), os.path.join(scratch, "ck"))
    assert_same_bag(got, tables, live_jobs_sql.STREAM_HOURLY_CHECKINS)


def test_messages_survive_any_delivery_order(spark, scratch):
    """Three files delivered newest first, with a copy in another file: every message is kept once."""
    landing = os.path.join(scratch, "landing")
    at = lambda day: dt.datetime(2018, 11, day, 12)
    parts = [[(5, "b", "2018-11-20", at(20)), (6, "b", "2018-11-20", at(20))],
             [(3, "a", "2018-11-10", at(10)), (5, "b", "2018-11-20", at(20))], [(1, "a", "2018-11-01", at(1))]]
    for i, rows in enumerate(parts):
        (spark.createDataFrame(rows, "seq long, business_id string, date string, arrived_at timestamp_ntz").coalesce(1)
         .write.mode("append").parquet(landing))
    stream = live.stream_source(spark, "live_checkin", landing, max_files_per_trigger=1)
    got = live.dedupe_messages(stream, os.path.join(scratch, "m"), os.path.join(scratch, "ck"))
    assert sorted(r.seq for r in got.collect()) == [1, 3, 5, 6]


@pytest.mark.parametrize("job, sql", [
    (live.visit_sessions, live_jobs_sql.STREAM_VISIT_SESSIONS), (live.late_arrivals, live_jobs_sql.STREAM_LATE_ARRIVALS),
    (live.reviews_after_visits, live_jobs_sql.STREAM_REVIEWS_AFTER_VISITS)], ids=["sessions", "late", "reviews"])
def test_deliveries_in_any_order_and_a_restart(spark, scratch, job, sql):
    """Random thirds of both feeds, read in two runs: the result is that of one batch, and parts are written once."""
    tables = data_dir("odd")
    names = ["live_checkin", "review"] if job is live.reviews_after_visits else ["live_checkin"]
    parts = {n: spark.read.parquet(f"{tables}/{n}.parquet").randomSplit([1.0, 1.0, 1.0], seed=4) for n in names}
    stamps = {}
    for run in ((0, 1), (2,)):
        for i in run:
            for n in names:
                parts[n][i].coalesce(1).write.mode("append").parquet(f"{scratch}/landing/{n}")
        streams = [live.stream_source(spark, n, f"{scratch}/landing/{n}", max_files_per_trigger=1) for n in names]
        got = job(*streams, f"{scratch}/store", f"{scratch}/ck")
        files = {f: os.path.getmtime(f) for f in glob.glob(f"{scratch}/store/**/*.parquet", recursive=True)}
        assert stamps.items() <= files.items()
        stamps = files
    assert_same_bag(got, tables, sql)


def test_copies_far_apart_are_found(spark, scratch):
    at = lambda day: dt.datetime(2018, 11, day, 12)
    for day in (1, 20):
        (spark.createDataFrame([(7, "b", "2018-11-01", at(day))], "seq long, business_id string, date string, arrived_at timestamp_ntz")
         .coalesce(1).write.mode("append").parquet(f"{scratch}/landing"))
    stream = live.stream_source(spark, "live_checkin", f"{scratch}/landing", max_files_per_trigger=1)
    assert live.dedupe_messages(stream, f"{scratch}/m", f"{scratch}/ck").count() == 1


def test_streams_read_a_table_stored_as_a_folder(spark, scratch):
    for name in ("live_checkin", "business"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/t/{name}.parquet")
    got = live_jobs.stream_dedupe_checkins(spark, f"{scratch}/t", root=f"{scratch}/r").count()
    assert got == spark.read.parquet(f"{scratch}/t/live_checkin.parquet").select("seq").distinct().count()
