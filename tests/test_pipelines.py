"""The daily, monthly and yearly pipelines against their expected-result SQL."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from activity_lake.plans import jobs, jobs_sql, pipelines
from tests.conftest import assert_same_bag, data_dir, rows_of_spark

CASES = [
    ("daily_checkins", jobs.daily_checkins, jobs_sql.DAILY_CHECKINS),
    ("daily_reviews", jobs.daily_reviews, jobs_sql.DAILY_REVIEWS),
    ("daily_tips", jobs.daily_tips, jobs_sql.DAILY_TIPS),
    ("monthly_checkins", jobs.monthly_checkins, jobs_sql.MONTHLY_CHECKINS),
    ("monthly_reviews", jobs.monthly_reviews, jobs_sql.MONTHLY_REVIEWS),
    ("monthly_tips", jobs.monthly_tips, jobs_sql.MONTHLY_TIPS),
    ("yearly_checkins", jobs.yearly_checkins, jobs_sql.YEARLY_CHECKINS),
    ("yearly_reviews", jobs.yearly_reviews, jobs_sql.YEARLY_REVIEWS),
    ("yearly_tips", jobs.yearly_tips, jobs_sql.YEARLY_TIPS),
    ("monthly_checkins_csv", jobs.monthly_checkins_csv, jobs_sql.MONTHLY_CHECKINS),
    ("yearly_reviews_csv", jobs.yearly_reviews_csv, jobs_sql.YEARLY_REVIEWS),
    ("read_extract", jobs.read_monthly_review_extract, jobs_sql.MONTHLY_REVIEWS),
    ("active_days", jobs.active_days, jobs_sql.ACTIVE_DAYS),
    ("row_counts", jobs.row_counts, jobs_sql.ROW_COUNTS),
    ("describe_checkins", jobs.describe_checkins, jobs_sql.DESCRIBE_CHECKINS),
    ("export_city_counts_csv", jobs.export_city_counts_csv, jobs_sql.EXPORT_CITY_COUNTS_CSV),
    ("backfill_daily_store", jobs.backfill_daily_store, jobs_sql.BACKFILL_DAILY_STORE),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, dataset, name, job, sql):
    tables = data_dir(dataset)
    assert_same_bag(job(spark, tables), tables, sql)


def test_extracts_reload_only_months_whose_sources_changed(spark, scratch, monkeypatch):
    for name in ("business", "tip"):
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    loads = []
    load = pipelines.load_period
    monkeypatch.setattr(pipelines, "load_period", lambda *args: loads.append(args[-1]) or load(*args))
    run = lambda when: jobs.extract_job(spark, scratch, "tip", when, root=f"{scratch}/store")
    run("2017-03")
    assert_same_bag(run("2017"), scratch, jobs_sql.YEARLY_TIPS)
    first = rows_of_spark(run("2017"))
    assert [(str(p.start), str(p.end)) for p in loads] == [("2017-03-01", "2017-04-01"), ("2017-01-01", "2018-01-01")]

    tips = spark.read.parquet(f"{scratch}/tip.parquet").limit(1).withColumn("date", F.lit("2017-05-05 10:00:00")).toPandas()
    pq.write_table(pa.concat_tables([pq.read_table(f"{scratch}/tip.parquet"), pa.Table.from_pandas(tips, pq.read_schema(f"{scratch}/tip.parquet"), preserve_index=False)]),
                   f"{scratch}/tip.parquet")
    assert rows_of_spark(run("2017")) != first and len(loads) == 3
    assert_same_bag(run("2017"), scratch, jobs_sql.YEARLY_TIPS)
