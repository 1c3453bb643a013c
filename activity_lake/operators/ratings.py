"""Fair business ratings: review stars corrected for how generous each reviewer is.

A rating is modelled as the overall mean plus an offset of the business and one
of the user. Both kinds of offset are shrunk by the same penalty, which makes the
least-squares solution unique. User offsets follow from those of businesses, so
only the businesses' equations are solved, by conjugate gradients. A round sends
one value per business to its reviewers and back; the ratings themselves are
summed per user and business once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing
from activity_lake.operators.activity import distinct_reviews


def fair_ratings(review: DataFrame, penalty: float = 5.0, tolerance: float = 1e-10) -> DataFrame:
    """Per business: its ratings, their plain mean, and the mean corrected for its reviewers.

    Distinct reviews with 1 to 5 stars and a business count. Rounds go on until
    the residual has shrunk by ``tolerance``; only sums reach the driver.
    """
    ensure_checkpointing(review.sparkSession)
    pairs = (distinct_reviews(review.select("review_id", "user_id", "business_id", "stars"))
             .where("business_id IS NOT NULL AND stars BETWEEN 1 AND 5").fillna("", ["user_id"])
             .groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("total")).checkpoint())
    mean = pairs.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0

    def pulled(users: DataFrame) -> DataFrame:
        """What the offsets ``u`` of its reviewers add up to for each business."""
        return pairs.join(users, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("u")).alias("pull"))

    shrunk = lambda x: (F.sum(x) / (F.sum("n") + penalty)).alias("u")
    excess = F.col("total") - mean * F.col("n")
    state = (pairs.groupBy("business_id").agg(F.sum("n").alias("ratings"), F.sum("total").alias("total"), F.sum(excess).alias("excess"))
             .join(pulled(pairs.groupBy("user_id").agg(shrunk(excess))), "business_id")
             .select("business_id", "ratings", (F.col("total") / F.col("ratings")).alias("mean_stars"),
                     (F.col("ratings") + penalty).alias("d"), F.lit(0.0).alias("b"), (F.col("excess") - F.col("pull")).alias("r"))
             .withColumn("p", F.col("r") / F.col("d")))
    first = None
    while True:
        users = pairs.join(state.select("business_id", "p"), "business_id").groupBy("user_id").agg(shrunk(F.col("n") * F.col("p")))
        state = (state.join(pulled(users), "business_id")
                 .withColumn("q", F.col("d") * F.col("p") - F.col("pull")).drop("pull").checkpoint())
        rr, pq, rq, qq = state.selectExpr("sum(r * r / d)", "sum(p * q)", "sum(r * q / d)", "sum(q * q / d)").first()
        first = first or rr
        if not rr or not pq:
            break
        step = rr / pq
        left = max(0.0, rr - 2 * step * rq + step * step * qq)
        rest = F.col("r") - step * F.col("q")
        state = state.select("business_id", "ratings", "mean_stars", "d", (F.col("b") + step * F.col("p")).alias("b"),
                             rest.alias("r"), (rest / F.col("d") + left / rr * F.col("p")).alias("p"))
        if left <= tolerance ** 2 * first:
            break
    return state.select("business_id", "ratings", "mean_stars", (mean + F.col("b")).alias("fair_stars"))
