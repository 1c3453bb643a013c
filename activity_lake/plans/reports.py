"""Ready-to-run reporting and data-quality jobs over a folder of source tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; periods default
to the reporting year and can be passed explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from activity_lake.config import tune
from activity_lake.operators import activity, layers, quality
from activity_lake.sources.raw import read_table

YEAR = "2017"


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    tune(spark)
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- data quality

def unmatched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose business_id matches no listing (or is NULL), counted per entity and id."""
    return quality.unmatched_events(*_t(spark, tables_dir, "business", "checkin", "review", "tip"))


def inactive_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed business ids with no check-in, review or tip at all."""
    return quality.inactive_businesses(*_t(spark, tables_dir, "business", "checkin", "review", "tip"))


def duplicate_business_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business ids on several listing rows: row count and number of distinct versions."""
    return quality.duplicate_business_keys(*_t(spark, tables_dir, "business"))


def duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review ids delivered more than once, with their number of copies."""
    return quality.duplicate_reviews(*_t(spark, tables_dir, "review"))


def bad_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: events, missing dates, dates without an hour, and bare days."""
    return quality.bad_timestamps(*_t(spark, tables_dir, "checkin", "review", "tip", "live_checkin"))


def category_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every category label as written, with how many businesses and rows use it."""
    return quality.category_values(*_t(spark, tables_dir, "business"))


def reconcile_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and live day: visits in the batch and live layers, and how many match."""
    return layers.reconcile_layers(*_t(spark, tables_dir, "checkin", "live_checkin"))


# ---------------------------------------------------------------- activity

def checkins_by_hour_city(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Visits per city and hour of day in a year (hour known)."""
    return activity.checkins_by_hour_city(*_t(spark, tables_dir, "checkin", "business"), year)


def checkins_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per city, ISO weekday and hour over the whole history."""
    return activity.checkins_weekday_hour(*_t(spark, tables_dir, "checkin", "business"))


def category_month_activity(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Extract rows per month and category of a year, one count per entity."""
    return activity.category_month_activity(*_t(spark, tables_dir, "checkin", "review", "tip", "business"), year)


def top_categories_per_city(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """The five categories with most visits in each city over a year."""
    return activity.top_categories_per_city(*_t(spark, tables_dir, "checkin", "business"), year)


def business_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: distinct reviews, mean stars, first and last review day."""
    return activity.business_review_summary(*_t(spark, tables_dir, "review"))


def stars_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses (20+ rated reviews) whose listed stars differ from their reviews' mean by 1 or more."""
    return activity.stars_drift(*_t(spark, tables_dir, "business", "review"))


def review_votes_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and summed useful, funny and cool votes per year and category."""
    return activity.review_votes_by_category(*_t(spark, tables_dir, "review", "business"))


def busiest_days_per_city(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """The three days with most visits in each city over a year."""
    return activity.busiest_days_per_city(*_t(spark, tables_dir, "checkin", "business"), year)


def business_rank_in_city(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Each month's ten most visited businesses per city (dense ranks)."""
    checkin, business = _t(spark, tables_dir, "checkin", "business")
    return activity.business_rank_in_city(checkin, business, year)


def rolling_7day_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business and active day: that day's visits and the trailing seven days'."""
    return activity.rolling_7day_checkins(*_t(spark, tables_dir, "checkin"))


def month_over_month_category(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Visits per category and month of a year with the previous month's and the growth."""
    return activity.month_over_month_category(*_t(spark, tables_dir, "checkin", "business"), year)


def business_first_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: check-ins, reviews, tips and first and last day of activity."""
    return activity.business_first_last_activity(*_t(spark, tables_dir, "checkin", "review", "tip"))


def user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct reviews, tips, mean stars given, first and last active day."""
    return activity.user_activity(*_t(spark, tables_dir, "review", "tip"))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users first active in a month, how many are active in each later month."""
    return activity.user_retention(*_t(spark, tables_dir, "review", "tip"))


def city_category_rollup(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """Visits of a year per city and category, per city, and in total."""
    return activity.city_category_rollup(*_t(spark, tables_dir, "checkin", "business"), year)


def hour_pivot_by_business(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """One row per business with its year's visits in 24 hour-of-day columns."""
    return activity.hour_pivot_by_business(*_t(spark, tables_dir, "checkin"), year)


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and distinct businesses per 0.1-degree latitude/longitude cell."""
    return activity.geo_grid_density(*_t(spark, tables_dir, "review", "business"))


def review_length_by_stars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating: distinct reviews, mean and longest text length."""
    return activity.review_length_by_stars(*_t(spark, tables_dir, "review"))


def tip_compliments_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tips and compliments per hour of day over the whole history."""
    return activity.tip_compliments_by_hour(*_t(spark, tables_dir, "tip"))


def top_words_by_category(spark: SparkSession, tables_dir: str, year: str = YEAR) -> DataFrame:
    """The ten most frequent review words per category in a year."""
    return activity.top_words_by_category(*_t(spark, tables_dir, "review", "business"), year)
