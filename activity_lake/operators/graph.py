"""Reviewer graphs: co-reviewed business pairs and connected components.

Components are found in a number of rounds that grows with the logarithm of
the longest chain. Each round is checkpointed to the shared checkpoint folder,
which keeps lineage short and lets a lost executor recompute only the current
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing


def reviewed_pairs(review: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) with both known."""
    return (review.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", "business_id").distinct())


def co_reviewed_pairs(review: DataFrame, max_businesses: int = 500, min_common: int = 5) -> DataFrame:
    """Business pairs (a < b) reviewed by at least ``min_common`` common users.

    Users who reviewed more than ``max_businesses`` businesses do not count,
    which bounds the pairs one user contributes.
    """
    ub = review.where(F.col("business_id").isNotNull() & F.col("user_id").isNotNull()) \
        .select("user_id", "business_id").distinct()
    degree = ub.groupBy("user_id").agg(F.count("*").alias("d")).where(F.col("d") <= max_businesses)
    kept = ub.join(degree.select("user_id"), "user_id")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.user_id") == F.col("b.user_id"))
                   & (F.col("a.business_id") < F.col("b.business_id")))
    return (pairs.groupBy(F.col("a.business_id").alias("business_a"), F.col("b.business_id").alias("business_b"))
            .agg(F.count("*").alias("common_users"))
            .where(F.col("common_users") >= min_common))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of an undirected graph given as (u, v) rows of one ordered type.

    Returns (node, component): every node of ``edges`` with the least node it is
    connected to. Large-star and small-star steps alternate: each links the
    neighbours of a node to its least neighbour, so long chains shorten by half
    and more per round and the number of rounds grows with the logarithm of the
    longest chain. Rows with a NULL end and loops add no link; a node that only
    occurs in loops is its own component.
    """
    ensure_checkpointing(edges.sparkSession)
    ends = edges.select(F.col(edges.columns[0]).alias("u"), F.col(edges.columns[1]).alias("v")).dropna()
    links = _downward(ends).distinct().checkpoint()
    alone = ends.where("u = v").select(F.col("u").alias("node")).distinct()
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Large star: neighbours above a node move to the least node around it.
        large = _downward(both.where("v > u").join(least, "u").select("v", "m").toDF("u", "v")).distinct()
        # Small star: a node and its neighbours below it move to the least of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest))
        links = small.distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    linked = stars.union(roots)
    return linked.union(alone.join(linked, "node", "left_anti").select("node", F.col("node").alias("component")))


def _downward(links: DataFrame) -> DataFrame:
    """Each link from its greater to its lesser end; loops dropped."""
    return (links.where("u <> v")
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")))


def reviewer_components(review: DataFrame) -> DataFrame:
    """Each business with the least business_id of its component and the component size.

    Every reviewer links their businesses to the least one they reviewed, so a
    prolific reviewer adds one link per business instead of all pairs.
    """
    pairs = reviewed_pairs(review)
    first = pairs.groupBy("user_id").agg(F.min("business_id").alias("first_business"))
    links = pairs.join(first, "user_id").select("business_id", "first_business")
    unreviewed = (review.where("business_id IS NOT NULL AND user_id IS NULL")
                  .select("business_id", F.col("business_id").alias("first_business")))
    labels = connected_components(links.union(unreviewed))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("business_id"), "component", "size")
