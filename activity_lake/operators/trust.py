"""Trust in reviewers: a random walk over shared businesses that restarts at useful ones.

The walk's long-run shares solve a linear system. As a step there and back over
a business is equally likely either way, the system is symmetric in suitable
units, with eigenvalues between RESTART and 1. Chebyshev's iteration then gains a
digit in about three rounds, where stepping the walk itself takes fourteen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing
from activity_lake.operators.activity import distinct_reviews

RESTART = 0.15
#: Rounds stop when the shares miss the equations by less than this in total.
TOLERANCE = 1e-11


def trusted_reviewers(review: DataFrame, restart: float = RESTART, tolerance: float = TOLERANCE) -> DataFrame:
    """One row per user with a review of a known business: user_id, reviews, trust (adds up to 1).

    A user's weight in restarts is 1 plus the useful votes of their reviews.
    """
    ensure_checkpointing(review.sparkSession)
    reviews = distinct_reviews(review).where("business_id IS NOT NULL AND user_id IS NOT NULL")
    votes = F.greatest(F.coalesce("useful", F.lit(0)), F.lit(0))
    links = reviews.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum(votes).alias("useful")).checkpoint()
    users = links.groupBy("user_id").agg(F.sum("n").alias("reviews"), (1 + F.sum("useful")).cast("double").alias("weight"))
    total = users.agg(F.sum("weight")).first()[0]
    if not total:
        return users.select("user_id", "reviews", F.col("weight").alias("trust"))

    per_business = links.groupBy("business_id").agg(F.sum("n").alias("all"))
    edges = links.join(users.select("user_id", "reviews"), "user_id").join(per_business, "business_id").select(
        "user_id", "business_id", (F.col("n") / F.col("reviews")).alias("there"), (F.col("n") / F.col("all")).alias("back")).checkpoint()

    def walked(state: DataFrame) -> DataFrame:
        """Where a step from ``step`` leads: (user_id, moved)."""
        held = edges.join(state.select("user_id", "step"), "user_id").groupBy("business_id").agg(F.sum(F.col("step") * F.col("there")).alias("held"))
        return edges.join(held, "business_id").groupBy("user_id").agg(F.sum(F.col("held") * F.col("back")).alias("moved"))

    middle, half = (1 + restart) / 2, (1 - restart) / 2
    missing = restart * F.col("weight") / total
    state = users.select("user_id", "reviews", F.lit(0.0).alias("trust"), missing.alias("missing"), (missing / middle).alias("step")).checkpoint()
    rho = half / middle
    while state.agg(F.sum(F.abs("missing"))).first()[0] > tolerance:
        following = 1 / (2 * middle / half - rho)
        left = F.col("missing") - F.col("step") + (1 - restart) * F.col("moved")
        state = (state.join(walked(state), "user_id")
                 .select("user_id", "reviews", (F.col("trust") + F.col("step")).alias("trust"), left.alias("missing"),
                         (following * rho * F.col("step") + 2 * following / half * left).alias("step")).checkpoint())
        rho = following
    return state.select("user_id", "reviews", "trust")
