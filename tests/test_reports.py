"""Reporting and data-quality jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from activity_lake.plans import reports, reports_sql
from tests.conftest import assert_same_bag, data_dir

NAMES = [
    "unmatched_events", "inactive_businesses", "duplicate_business_keys", "duplicate_reviews",
    "bad_timestamps", "category_values", "checkins_by_hour_city", "checkins_weekday_hour",
    "category_month_activity", "top_categories_per_city", "business_review_summary", "stars_drift",
    "review_votes_by_category", "busiest_days_per_city", "business_rank_in_city",
    "rolling_7day_checkins", "month_over_month_category", "business_first_last_activity",
    "user_activity", "city_category_rollup", "hour_pivot_by_business", "geo_grid_density",
    "review_length_by_stars", "tip_compliments_by_hour", "top_words_by_category",
    "user_retention", "reconcile_layers",
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_expected_sql(spark, dataset, name):
    tables = data_dir(dataset)
    job = getattr(reports, name)
    assert_same_bag(job(spark, tables), tables, getattr(reports_sql, name.upper()))
