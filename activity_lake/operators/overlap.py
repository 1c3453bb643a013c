"""Reviewers that two periods share, from mergeable daily summaries.

Each day keeps a theta sketch of its reviewers. Sketches of days merge into one
for any period, and two periods' sketches intersect, so no question needs the
reviews again. Up to NOMINAL_BITS bits of entries the numbers are exact; beyond
that they are off by about 1% of the reviewers in either period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.periods import Period, period
from activity_lake.functions.times import event_day

#: A sketch keeps up to 2 ** NOMINAL_BITS entries exactly.
NOMINAL_BITS = 14


def daily_reviewers(review: DataFrame) -> DataFrame:
    """(date, reviewers): one sketch of distinct reviewers per day with reviews."""
    return (review.select(event_day("date").alias("date"), "user_id").where("date IS NOT NULL AND user_id IS NOT NULL")
            .groupBy("date").agg(F.theta_sketch_agg("user_id", NOMINAL_BITS).alias("reviewers")))


def _compared(a, b) -> list:
    return [F.theta_sketch_estimate(a).alias("reviewers_a"), F.theta_sketch_estimate(b).alias("reviewers_b"),
            F.theta_sketch_estimate(F.theta_intersection(a, b)).alias("shared")]


def compare_periods(days: DataFrame, first: str | Period, second: str | Period) -> DataFrame:
    """One row (reviewers_a, reviewers_b, shared) for any two periods; zeros for a period without reviews."""
    of = lambda when: days.where(period(when).contains("date")).agg(F.theta_union_agg("reviewers", NOMINAL_BITS).alias("s"))
    return of(first).toDF("a").join(F.broadcast(of(second).toDF("b"))).select(*_compared(F.col("a"), F.col("b")))


def monthly_overlap(days: DataFrame) -> DataFrame:
    """Every pair of months with reviews, the earlier first. There are few months, so each meets all others."""
    months = days.groupBy(F.trunc("date", "month").alias("month")).agg(F.theta_union_agg("reviewers", NOMINAL_BITS).alias("s"))
    return (months.toDF("month_a", "a").join(F.broadcast(months.toDF("month_b", "b")), F.col("month_a") < F.col("month_b"))
            .select("month_a", "month_b", *_compared(F.col("a"), F.col("b"))))
