"""Ready-to-run analytical jobs: sketches, samples, graphs, geography and models.

Each takes ``(spark, tables_dir)`` and returns a DataFrame. Model jobs save the
fitted pipeline under the dataset's lake root for reuse on new reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_lake.config import lake_root, tune
from activity_lake.functions.lists import explode_list
from activity_lake.operators import approx, change_points, geo, graph, models, overlap, places, ratings, search, text_mining, trust
from activity_lake.sources.raw import read_table
from activity_lake.sources.versioned import read_latest, write_version


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    tune(spark)
    return read_table(spark, tables_dir, name)


def approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business from HLL sketches (exact when small)."""
    return approx.approx_distinct_reviewers(_t(spark, tables_dir, "review"))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of review length per city."""
    return approx.approx_text_length_quantiles(_t(spark, tables_dir, "review"), _t(spark, tables_dir, "business"))


def approx_heavy_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses holding at least 1% of all visits, batch and live together."""
    return approx.heavy_businesses(_t(spark, tables_dir, "checkin"), _t(spark, tables_dir, "live_checkin"))


def sample_reviews_by_stars(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """A repeatable 1% sample of distinct reviews per rating, at least one per rating."""
    return approx.sample_by_stars(_t(spark, tables_dir, "review"), seed=seed)


def near_duplicate_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct reviews whose 3-word shingle sets have Jaccard similarity >= 0.8."""
    return text_mining.near_duplicate_reviews(_t(spark, tables_dir, "review"))


def co_reviewed_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business pairs reviewed by at least five common users (users of 500+ businesses left out)."""
    return graph.co_reviewed_pairs(_t(spark, tables_dir, "review"))


def reviewer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of businesses linked by shared reviewers, with group size."""
    return graph.reviewer_components(_t(spark, tables_dir, "review"))


def nearby_competitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of businesses within 0.5 km of each other that share a category."""
    return geo.nearby_competitors(_t(spark, tables_dir, "business"))


def reviewer_overlap(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Estimated reviewers that every two months share, from a stored summary per day."""
    store = f"{root or lake_root(spark, tables_dir)}/reviewers_by_day"
    write_version(spark, overlap.daily_reviewers(_t(spark, tables_dir, "review")), store)
    return overlap.monthly_overlap(read_latest(spark, store))


def visit_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks in which a business's visits changed lastingly, with the mean before and after."""
    return change_points.visit_change_points(_t(spark, tables_dir, "checkin"))


def review_search(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The ten reviews that fit each business category's name best, from a stored search index."""
    store = f"{root or lake_root(spark, tables_dir)}/review_index"
    search.build_index(_t(spark, tables_dir, "review"), store)
    phrases = _t(spark, tables_dir, "business").select(explode_list("categories").alias("phrase")).distinct()
    return search.search(spark, store, phrases)


def trusted_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers with the trust they earn by useful votes and by reviewing what trusted reviewers do."""
    return trust.trusted_reviewers(_t(spark, tables_dir, "review"))


def same_place_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of the business table and the partner's directory that are one place under several ids."""
    columns = ["name", "address", "latitude", "longitude"]
    own = _t(spark, tables_dir, "business").select(F.lit("business").alias("source"), F.col("business_id").alias("id"), *columns)
    partner = _t(spark, tables_dir, "partner_listing").select(F.lit("partner").alias("source"), F.col("listing_id").cast("string").alias("id"), *columns)
    return places.same_places(own.unionByName(partner))


def kmeans_business_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty k-means clusters of business locations: centre and size."""
    return geo.kmeans_locations(_t(spark, tables_dir, "business"))


def fair_business_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review stars per business, corrected for how generous or harsh its reviewers are elsewhere."""
    return ratings.fair_ratings(_t(spark, tables_dir, "review"))


def review_stars_model(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Predicted stars for held-out reviews from a text regression model (saved for reuse)."""
    r = root or lake_root(spark, tables_dir)
    return models.review_stars_model(_t(spark, tables_dir, "review"), f"{r}/models/review_stars")


def review_sentiment_classifier(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """P(positive) for held-out reviews from a text classifier (saved for reuse)."""
    r = root or lake_root(spark, tables_dir)
    return models.review_sentiment_classifier(_t(spark, tables_dir, "review"), f"{r}/models/review_sentiment")


def business_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten not-yet-reviewed businesses per user from matrix factorisation."""
    return models.business_recommendations(_t(spark, tables_dir, "review"))


def review_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each review's main latent topic (LDA) with the topic's top terms."""
    return models.review_topics(_t(spark, tables_dir, "review"))


def checkin_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business, forecast daily visits for the week after the history ends."""
    return models.checkin_forecast(_t(spark, tables_dir, "checkin"), _t(spark, tables_dir, "live_checkin"))
