"""Reports over a few made-up rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from activity_lake.entities import RAW_SCHEMAS
from activity_lake.plans import analytics, jobs, reports

D = dt.date.fromisoformat

# Made up for the test: b3 has no events, bx is not listed, r2 was delivered twice.
ROWS = {
    "business": [
        ("b1", "Pier", "1 Quay", "Harborview", "NV", "1", 36.05, -115.12, 4.0, 10, 1, "Food, Bars", None),
        ("b2", "Oven", "2 Hill", "Mesa", "AZ", "2", 33.41, -111.83, 2.0, 5, 1, "Food", None),
        ("b3", "Shed", "3 Lane", "Mesa", "AZ", "2", None, None, 3.0, 0, 0, None, None)],
    "checkin": [
        ("b1", "2017-01-02 10:15:00, 2017-01-02 10:45:00, 2017-02-03 11:00:00"),
        ("b2", "2017-01-02, junk"),
        ("bx", "2017-03-01 09:00:00")],
    "review": [
        ("r1", "u1", "b1", 5.0, 1, 0, 2, "good good food", "2017-01-05 12:00:00"),
        ("r2", "u2", "b1", 1.0, 0, 0, 0, "bad", "2017-02-01 08:00:00"),
        ("r2", "u2", "b1", 1.0, 0, 0, 0, "bad", "2017-02-01 08:00:00"),
        ("r3", "u1", "b2", 3.0, 0, 1, 0, "fine", "2018-01-01 10:00:00")],
    "tip": [
        ("u1", "b1", "nice", "2017-01-02 09:00:00", 2),
        ("u3", None, "busy", "2017-01-03", None)],
}

WORKED = {
    "unmatched_events": [("checkin", "bx", 1), ("tip", None, 1)],
    "inactive_businesses": [("b3",)],
    "duplicate_reviews": [("r2", 2)],
    "checkins_by_hour_city": [("Harborview", 10, 2), ("Harborview", 11, 1), ("Mesa", 0, 1), (None, 9, 1)],
    "checkins_weekday_hour": [("Harborview", 1, 10, 2), ("Harborview", 5, 11, 1), ("Mesa", 1, 0, 1), (None, 3, 9, 1)],
    "top_categories_per_city": [("Harborview", 1, "Bars", 3), ("Harborview", 2, "Food", 3), ("Mesa", 1, "Food", 1)],
    "busiest_days_per_city": [("Harborview", 1, D("2017-01-02"), 2), ("Harborview", 2, D("2017-02-03"), 1),
                              ("Mesa", 1, D("2017-01-02"), 1), (None, 1, D("2017-03-01"), 1)],
    "business_rank_in_city": [("2017-01", "Harborview", "b1", 2, 1), ("2017-02", "Harborview", "b1", 1, 1),
                              ("2017-01", "Mesa", "b2", 1, 1)],
    "city_category_rollup": [("city_category", "Harborview", "Bars", 3), ("city_category", "Harborview", "Food", 3),
                             ("city_category", "Mesa", "Food", 1), ("city", "Harborview", None, 6),
                             ("city", "Mesa", None, 1), ("all", None, None, 7)],
    "month_over_month_category": [("Bars", "2017-01", 2, 0, None), ("Bars", "2017-02", 1, 2, -0.5),
                                  ("Food", "2017-01", 3, 0, None), ("Food", "2017-02", 1, 3, -2 / 3)],
    "rolling_7day_checkins": [("b1", D("2017-01-02"), 2, 2), ("b1", D("2017-02-03"), 1, 1),
                              ("b2", D("2017-01-02"), 1, 1), ("bx", D("2017-03-01"), 1, 1)],
    "business_review_summary": [("b1", 2, 3.0, D("2017-01-05"), D("2017-02-01")),
                                ("b2", 1, 3.0, D("2018-01-01"), D("2018-01-01"))],
    "user_activity": [("u1", 2, 1, 4.0, D("2017-01-02"), D("2018-01-01")),
                      ("u2", 1, 0, 1.0, D("2017-02-01"), D("2017-02-01")),
                      ("u3", 0, 1, None, D("2017-01-03"), D("2017-01-03"))],
    "user_retention": [(D("2017-01-01"), 0, 2, 2, 1.0), (D("2017-01-01"), 12, 2, 1, 0.5), (D("2017-02-01"), 0, 1, 1, 1.0)],
    "tip_compliments_by_hour": [(0, 1, 0), (9, 1, 2)],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", WORKED)
def test_report_gives_the_rows_worked_out_by_hand(spark, tables, name):
    assert Counter(map(tuple, getattr(reports, name)(spark, tables).collect())) == Counter(WORKED[name])


def test_preview_shows_the_first_extract_rows_in_order(spark, tables):
    rows = jobs.preview_checkins(spark, tables, n=5).collect()
    assert sorted((r.position, r.date, r.hour, r.name, r.categories) for r in rows) == [
        (1, "2017-01-02", 0, "Oven", "Food"), (2, "2017-01-02", 10, "Pier", "Bars"), (3, "2017-01-02", 10, "Pier", "Bars"),
        (4, "2017-01-02", 10, "Pier", "Food"), (5, "2017-01-02", 10, "Pier", "Food")]


def test_each_review_gets_a_topic_with_terms_from_the_reviews(spark, tables):
    rows = analytics.review_topics(spark, tables).collect()
    assert sorted(r.review_id for r in rows) == ["r1", "r2", "r3"]
    assert all(0 <= r.topic < 8 and 0 < r.weight <= 1 for r in rows)
    named = {t for r in rows for t in r.terms.split(", ") if t}
    assert named and named <= {"good", "food", "bad", "fine"}
