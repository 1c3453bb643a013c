"""Explicit splitting of hot join keys.

Adaptive execution already splits skewed sort-merge join partitions at run
time; this is the explicit form for the largest joins (whole-history loads),
where one business may hold a large share of all events.

Events are counted per key exactly, since a packed row may stand for very many
of them. Dimension rows of hot keys are replicated over ``buckets`` salt values
and their events are spread over the buckets by a hash of the row; every other
key joins on salt 0. Each event still meets each matching dimension row exactly
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(rows: DataFrame, key: str, weight: Column | None = None, share: float = 0.01) -> list[str]:
    """Keys that hold at least ``share`` of the (weighted) rows, so at most ``1 / share`` of them.

    ``weight`` is a column giving how many events a row stands for (for
    packed lists, the number of items); it defaults to 1.
    """
    w = F.lit(1).cast("long") if weight is None else weight
    per = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(w).alias("n")).persist()
    try:
        total = per.agg(F.sum("n")).first()[0] or 0
        return sorted(r[0] for r in per.where((F.col("n") > 0) & (F.col("n") >= share * total)).collect())
    finally:
        per.unpersist()


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: list[str],
                     buckets: int = 16) -> DataFrame:
    """``left`` LEFT JOIN ``right`` USING (key), with the ``hot`` keys spread over salt buckets."""
    if not hot:
        return left.join(right, key, "left")
    is_hot = F.col(key).isin(hot)
    salted_left = left.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*left.columns), F.lit(buckets)))
                                  .otherwise(F.lit(0)).cast("long"))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    spread_right = right.select("*", F.explode(salts.cast("array<long>")).alias("_salt"))
    return salted_left.join(spread_right, [key, "_salt"], "left").drop("_salt")
