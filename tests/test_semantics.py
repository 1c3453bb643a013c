"""Edge cases on small hand-built rows: splitting, time parsing, the left join,
bags, periods, storage behaviour and plan shape.

All rows here are made up for the tests.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from activity_lake.entities import RAW_SCHEMAS
from activity_lake.functions.periods import period
from activity_lake.functions.times import event_day, event_hour, event_time
from activity_lake.operators.enrich import enrich, split_categories
from activity_lake.operators.skew import hot_keys
from activity_lake.plans.pipelines import build_extract, load_daily, load_period
from activity_lake.sources.daily_store import read_period
from activity_lake.sources.extracts import read_extract, write_extract

BUSINESS = [
    {"business_id": "b1", "name": "Alder Cafe", "stars": 4.5, "review_count": 120, "city": "Northport",
     "address": "1 Main St", "latitude": 36.125, "longitude": -115.25, "categories": "Cafes, Bakeries",
     "extra": {"wifi": "free"}},
    {"business_id": "b2", "name": "Birch Garage", "stars": 3.0, "review_count": 7, "city": "Southvale",
     "address": "", "latitude": 33.5, "longitude": -112.0, "categories": None},
    {"business_id": "b3", "name": "Alder Cafe", "stars": 2.5, "review_count": 3, "city": "Montréal",
     "address": "9 Rue Haute, Apt 2", "latitude": 45.5, "longitude": -73.5,
     "categories": "Bars, Bars, Pubs,Grills"},
    {"business_id": "b4", "name": "Dune Books", "stars": 5.0, "review_count": 1, "city": "Northport",
     "address": "4 Elm St", "latitude": None, "longitude": None, "categories": ""},
    {"business_id": "b5", "name": "Elm Gym", "stars": 1.0, "review_count": 0, "city": "Southvale",
     "address": "5 Oak St", "latitude": 33.25, "longitude": -112.5, "categories": "Gyms"},
]
CHECKIN = [
    {"business_id": "b1", "date": "2016-12-31 23:59:59, 2017-01-01 00:00:00, 2017-01-01 00:00:00, 2017-12-31 23:10:00"},
    {"business_id": "b2", "date": "2017-01-31 23:59:59, 2017-02-01 00:00:00"},
    {"business_id": "b3", "date": "2017-01-15 25:00:00, junk"},
    {"business_id": "b4", "date": None},
    {"business_id": "b9", "date": "2017-01-15 08:00:00"},
]
REVIEW = [
    {"business_id": "b1", "date": "2017-01-01 12:30:00", "text": 'Said "wow", twice\nthen left', "stars": 5.0,
     "cool": 1, "funny": 0, "useful": 2},
    {"business_id": "b2", "date": "2017-01-02 07:00:00", "text": "  padded ", "stars": 1.0, "cool": 0,
     "funny": 3, "useful": 1},
    {"business_id": "b3", "date": "2017-12-05 22:15:00", "text": "Très bon", "stars": 4.0, "cool": 0,
     "funny": 0, "useful": 0},
    {"business_id": "b4", "date": "2017-01-03", "text": "", "stars": 3.0, "cool": 0, "funny": 0, "useful": 0},
    {"business_id": "b9", "date": "2017-01-02 18:00:00", "text": "back\\slash", "stars": 2.0, "cool": 0,
     "funny": 0, "useful": 5},
    {"business_id": "b1", "date": None, "text": None, "stars": 4.0, "cool": 0, "funny": 0, "useful": 0},
]
TIP = [
    {"business_id": "b1", "date": "2017-01-01 09:00:00", "text": "Come early", "compliment_count": 2},
    {"business_id": "b3", "date": "2017-03-12 02:30:00", "text": "Open late", "compliment_count": 0},
    {"business_id": "b2", "date": "2017-01-20 16:45:00", "text": "Cash only", "compliment_count": 0},
    {"business_id": "b1", "date": "2018-01-01 00:00:00", "text": "New menu", "compliment_count": 1},
]
# entity: enriched, split, enriched 2017-01, days in 2017-01, split 2017-01, enriched 2017, split 2017
EXPECTED = {
    "checkin": (9, 14, 5, 3, 7, 7, 9),
    "review": (6, 8, 4, 3, 3, 5, 6),
    "tip": (4, 7, 2, 2, 2, 3, 5),
}


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """The hand-made rows written as JSON Lines and read with the declared schemas."""
    from activity_lake.sources.raw import read_raw

    folder = tmp_path_factory.mktemp("landing")
    out = {}
    for name, rows in (("business", BUSINESS), ("checkin", CHECKIN), ("review", REVIEW), ("tip", TIP)):
        path = folder / f"{name}.json"
        path.write_text("".join(json.dumps(r, ensure_ascii=False) + "\n" for r in rows), encoding="utf-8")
        out[name] = read_raw(spark, name, str(path), fmt="json")
    return out


@pytest.mark.parametrize("name", ["checkin", "review", "tip"])
def test_counts_match_hand_worked_values(raw, name):
    e, s, em, dm, sm, ey, sy = EXPECTED[name]
    b = raw["business"]
    assert enrich(name, raw[name], b).count() == e
    assert split_categories(enrich(name, raw[name], b)).count() == s
    month = enrich(name, raw[name], b, "2017-01")
    assert month.count() == em
    assert month.select("date").distinct().count() == dm
    assert split_categories(month).count() == sm
    assert enrich(name, raw[name], b, "2017").count() == ey
    assert split_categories(enrich(name, raw[name], b, "2017")).count() == sy


def test_bad_time_keeps_date_and_drops_hour(raw):
    rows = enrich("checkin", raw["checkin"], raw["business"]).where(F.col("city") == "Montréal").collect()
    assert sorted((str(r.date), r.hour) for r in rows) == [("2017-01-15", None), ("None", None)]


def test_split_is_exact_and_keeps_repeats(raw):
    rows = split_categories(enrich("checkin", raw["checkin"], raw["business"])
                            .where(F.col("city") == "Montréal")).collect()
    assert Counter(r.categories for r in rows) == Counter({"Bars": 4, "Pubs,Grills": 2})


def test_bare_day_has_hour_zero(raw):
    row = enrich("review", raw["review"], raw["business"]).where(F.col("name") == "Dune Books").first()
    assert str(row.date) == "2017-01-03" and row.hour == 0


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_hour_ignores_session_time_zone(spark, raw, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        row = enrich("tip", raw["tip"], raw["business"]).where(F.col("tip_text") == "Open late").first()
        assert row.hour == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unmatched_events_survive_with_null_business(raw):
    rows = enrich("checkin", raw["checkin"], raw["business"]).where(F.col("name").isNull()).collect()
    assert [(str(r.date), r.hour) for r in rows] == [("2017-01-15", 8)]


def test_repeated_business_rows_repeat_events(spark, raw):
    doubled = raw["business"].unionByName(raw["business"].where(F.col("business_id") == "b1"))
    once = enrich("tip", raw["tip"], raw["business"]).count()
    twice = enrich("tip", raw["tip"], doubled).count()
    assert twice == once + 2


@pytest.mark.parametrize("text,day,hour", [
    ("2017-01-15 08:05:09", "2017-01-15", 8), ("2017-01-15T23:59:59", "2017-01-15", 23),
    ("2017-01-15", "2017-01-15", 0), ("2017-01-15 24:00:00", "2017-01-15", None),
    ("2017-01-15T", "2017-01-15", None), ("2017-01-15 ", "2017-01-15", None),
    ("2017-02-30 10:00:00", None, None), ("2017-01-15junk", None, None), ("junk", None, None),
    ("", None, None), (None, None, None), ("N/A", None, None), ("2017-1-5", None, None),
    ("2017-01-15 8:00:00", "2017-01-15", None), ("2017-01-15 10:60:00", "2017-01-15", None),
    ("2017-01-15\n", None, None),
])
def test_time_rules(spark, text, day, hour):
    row = (spark.createDataFrame([(text,)], "t string")
           .select(event_day("t").alias("d"), event_hour("t").alias("h"), event_time("t").alias("ts")).first())
    assert (str(row.d) if row.d else None, row.h) == (day, hour)
    if hour is not None:
        assert row.ts.hour == hour


@pytest.mark.parametrize("text", ["2017-13", "201713", "17-01", "2017/01", "", "2017-01-01x"])
def test_bad_periods_are_rejected(text):
    with pytest.raises(ValueError):
        period(text)


def test_month_spellings(spark, raw, scratch):
    a = load_daily(spark, scratch, "tip", raw["tip"], raw["business"], "2017-01").count()
    b = load_daily(spark, scratch, "tip", raw["tip"], raw["business"], "201701").count()
    assert a == b == 2
    with pytest.raises(ValueError):
        load_daily(spark, scratch, "tip", raw["tip"], raw["business"], "2017")


def test_daily_load_replaces_only_its_days(spark, raw, scratch):
    load_period(spark, scratch, "checkin", raw["checkin"], raw["business"], "2017")
    before = Counter(map(tuple, read_period(spark, scratch, "checkin").collect()))
    load_daily(spark, scratch, "checkin", raw["checkin"], raw["business"], "2017-01")
    load_daily(spark, scratch, "checkin", raw["checkin"], raw["business"], "2017-01")
    after = Counter(map(tuple, read_period(spark, scratch, "checkin").collect()))
    assert before == after
    days = sorted(d for d in os.listdir(f"{scratch}/daily/checkin") if d.startswith("date="))
    assert days == ["date=2017-01-01", "date=2017-01-15", "date=2017-01-31", "date=2017-02-01", "date=2017-12-31"]


def test_extracts_do_not_collide_and_year_equals_months(spark, raw, scratch):
    for name in ("checkin", "review", "tip"):
        load_period(spark, scratch, name, raw[name], raw["business"], "2017")
        year = Counter(map(tuple, build_extract(spark, scratch, name, "2017").collect()))
        months = Counter()
        for m in period("2017").months():
            if not read_period(spark, scratch, name, m).isEmpty():
                months += Counter(map(tuple, build_extract(spark, scratch, name, m).collect()))
        again = Counter(map(tuple, build_extract(spark, scratch, name, "2017").collect()))
        assert year == months == again
        assert sum(year.values()) == EXPECTED[name][6]


def test_empty_period_raises_and_keeps_old_extract(spark, raw, scratch):
    load_period(spark, scratch, "tip", raw["tip"], raw["business"], "2017")
    first = build_extract(spark, scratch, "tip", "2017-01").count()
    with pytest.raises(ValueError):
        build_extract(spark, scratch, "tip", "2017-06")
    assert read_extract(spark, scratch, "tip", "2017-01").count() == first


def test_csv_extract_round_trips_free_text(spark, raw, scratch):
    # Texts made up for the test: quotes, separators, CR/LF, padding, empty and NULL.
    texts = ['Said "wow", twice\nthen left', "  padded ", "", None, "a\r\nb", "\\N", "tab\there", "😀"]
    rows = [("2017-01-01", 1, "n", 1.0, 1, "c", "a", 1.0, 1.0, "Bars", 0, 0, 0, 5.0, t) for t in texts]
    schema = ("date string, hour int, name string, avg_stars double, total_review_count bigint, city string, "
              "address string, latitude double, longitude double, categories string, cool bigint, funny bigint, "
              "useful bigint, stars double, review_text string")
    df = spark.createDataFrame(rows, schema).withColumn("date", F.col("date").cast("date"))
    write_extract(df, scratch, "review", "2017-01", fmt="csv", num_files=1)
    back = read_extract(spark, scratch, "review", "2017-01", fmt="csv").collect()
    assert Counter(r.review_text for r in back) == Counter(texts)
    files = [f for f in os.listdir(f"{scratch}/monthly/review/csv/201701") if f.startswith("part-")]
    assert len(files) == 1


def test_period_scan_prunes_partitions(spark, raw, scratch):
    load_period(spark, scratch, "checkin", raw["checkin"], raw["business"], "2017")
    plan = read_period(spark, scratch, "checkin", "2017-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "2017-01-01" in plan


def test_pipelines_run_no_python(spark, raw):
    df = split_categories(enrich("checkin", raw["checkin"], raw["business"], "2017-01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Sort [" not in plan


def test_declared_schemas_cover_every_source():
    assert set(RAW_SCHEMAS) == {"business", "checkin", "review", "tip", "live_checkin", "business_update",
                                "feed_lines", "partner_listing"}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["checkin", "review", "tip"])
def test_salted_join_gives_the_same_bag(spark, dataset, name):
    from activity_lake.sources.raw import read_table
    from tests.conftest import data_dir

    tables = data_dir(dataset)
    raw, business = read_table(spark, tables, name), read_table(spark, tables, "business")
    plain = Counter(map(tuple, enrich(name, raw, business).collect()))
    # A low share makes many keys hot, so most rows take the salted path.
    salted = Counter(map(tuple, enrich(name, raw, business, salt_buckets=8, hot_share=0.001).collect()))
    assert salted == plain


def test_hot_keys_finds_a_dominant_key(spark):
    rows = spark.range(0, 20000).select(F.when(F.col("id") % 3 == 0, F.lit("hot"))
                                        .otherwise(F.concat(F.lit("k"), F.col("id").cast("string")))
                                        .alias("business_id"))
    assert hot_keys(rows, "business_id") == ["hot"]


def test_failed_load_leaves_store_and_rerun_restores_it(spark, raw, scratch):
    from activity_lake.sources.daily_store import write_daily

    load_period(spark, scratch, "checkin", raw["checkin"], raw["business"], "2017")
    good = Counter(map(tuple, read_period(spark, scratch, "checkin").collect()))
    # A load that fails part-way: one day's rows raise while the job is writing.
    broken = enrich("checkin", raw["checkin"], raw["business"], "2017-01").withColumn(
        "name", F.when(F.col("date") == F.lit("2017-01-15").cast("date"), F.raise_error(F.lit("stop")))
        .otherwise(F.col("name")))
    with pytest.raises(Exception):
        write_daily(broken, scratch, "checkin")
    assert Counter(map(tuple, read_period(spark, scratch, "checkin").collect())) == good
    load_daily(spark, scratch, "checkin", raw["checkin"], raw["business"], "2017-01")
    assert Counter(map(tuple, read_period(spark, scratch, "checkin").collect())) == good


def test_hot_key_packed_in_few_rows_is_found(spark):
    """A business with a tenth of all visits in three of 2,000 rows."""
    one, many = "2018-01-01 10:00:00", ", ".join(["2018-01-01 10:00:00"] * 75)
    rows = spark.createDataFrame([(f"b{i}", one) for i in range(1997)] + [("hot", many)] * 3 + [("none", None)],
                                 "business_id string, date string")
    visits = F.when(F.col("date").isNotNull(), F.size(F.split("date", ", "))).otherwise(0)
    assert hot_keys(rows, "business_id", visits) == ["hot"]
    assert hot_keys(rows.limit(0), "business_id", visits) == []
