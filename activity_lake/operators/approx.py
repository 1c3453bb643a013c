"""Approximate and sampled answers that stay cheap for hot keys.

Sketches aggregate map-side and merge, so a business holding a third of all
reviews costs one small sketch per task, not a shuffle of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.text import code_points
from activity_lake.operators.activity import distinct_reviews
from activity_lake.operators.enrich import events

# Log2 of the HLL sketch's bucket count: about 1.6% relative standard error.
# Below a few hundred distinct values the sketch keeps exact coupons.
HLL_LG_K = 12


def approx_distinct_reviewers(review: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct reviewers per business (exact for small counts)."""
    return (review.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("reviewers")))


def approx_text_length_quantiles(review: DataFrame, business: DataFrame,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of review length per city.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most 1/accuracy of the group's rows.
    """
    r = review.where(F.col("text").isNotNull()).select("business_id", code_points("text").alias("n"))
    joined = r.join(business.select("business_id", "city"), "business_id", "left")
    q = F.percentile_approx("n", [0.5, 0.9], accuracy)
    return (joined.groupBy("city").agg(q.alias("q"))
            .select("city", F.col("q")[0].alias("median_length"), F.col("q")[1].alias("p90_length")))


def heavy_businesses(checkin: DataFrame, live_checkin: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all visits (batch items plus
    distinct live messages).

    Visits are counted per business with map-side partial aggregation; the
    total is a scalar subquery, not a collect.
    """
    batch = events("checkin", checkin).select("business_id")
    live = live_checkin.dropDuplicates(["seq"]).select("business_id")
    visits = batch.unionByName(live).where(F.col("business_id").isNotNull())
    per = visits.groupBy("business_id").agg(F.count("*").alias("n"))
    total = visits.select(F.count("*")).scalar()
    return (per.select("business_id", (F.col("n") / total).alias("share"))
            .where(F.col("share") >= min_share))


def _uniform(key: str, seed: int):
    """A deterministic uniform value in [0, 1) per key and seed."""
    h = F.xxhash64(F.lit(seed), F.col(key))
    return F.pmod(h, F.lit(1 << 53)) / float(1 << 53)


def sample_by_stars(review: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Stratified Bernoulli sample of distinct reviews per rating, at least one per rating.

    Each review is kept when its hash-derived uniform value falls below
    ``fraction``; a rating whose sample came out empty keeps its review with
    the smallest value. The same seed always gives the same sample.
    """
    cols = ["review_id", "user_id", "business_id", "stars", "text", "date"]
    r = distinct_reviews(review).select(*cols, _uniform("review_id", seed).alias("_u"))
    kept = r.where(F.col("_u") < fraction).select(*cols)
    fallback = (r.groupBy("stars").agg(F.count_if(F.col("_u") < fraction).alias("_k"),
                                      F.min_by(F.struct(*cols), "_u").alias("_r"))
                .where(F.col("_k") == 0).select("_r.*"))
    return kept.unionByName(fallback)
