"""Weeks in which a business's number of visits changed lastingly.

Spark counts visits per business and week; what a task sees of a business is one
number per week. The division into periods of steady visits with the least cost
is found by dynamic programming over all businesses of a batch at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.functions.lists import explode_list
from activity_lake.functions.times import event_day

FIRST_WEEK, WEEKS = dt.date(2015, 1, 5), 208
MIN_WEEKS, CUT_COST, TIE = 4, 16.0, 1e-6


def best_cuts(visits: np.ndarray, min_weeks: int = MIN_WEEKS, cut_cost: float = CUT_COST) -> list[list[int]]:
    """For each row of weekly visits, the weeks at which a new period starts in the cheapest division.

    A period of w weeks with v visits costs -2 v ln(v / w). Ties go to fewer cuts,
    then to earlier ones. The best division of the weeks from i on is built from
    the last week backwards.
    """
    rows, weeks = visits.shape
    total = np.zeros((rows, weeks + 1))
    np.cumsum(visits, axis=1, out=total[:, 1:])
    cost = np.full((rows, weeks + 1), np.inf)  # of the weeks from i on, with the cost of the cut at i
    cuts, following = np.zeros((rows, weeks + 1), np.int64), np.full((rows, weeks + 1), weeks)
    cost[:, weeks] = 0.0
    for i in range(weeks - min_weeks, -1, -1):
        v, w = total[:, i + min_weeks:] - total[:, i:i + 1], np.arange(min_weeks, weeks - i + 1)
        whole = -2 * v * np.log(np.maximum(v, 1) / w) + cost[:, i + min_weeks:]
        tied = whole < whole.min(axis=1, keepdims=True) + TIE
        number = np.where(tied, cuts[:, i + min_weeks:], weeks + 1)
        next_cut = number.argmin(axis=1)
        at = np.arange(rows)
        cost[:, i] = whole[at, next_cut] + (cut_cost if i else 0.0)
        cuts[:, i], following[:, i] = number[at, next_cut] + 1, next_cut + i + min_weeks
    found = []
    for row in following.tolist():
        path, i = [], row[0]
        while i < weeks:
            path.append(i)
            i = row[i]
        found.append(path)
    return found


def _changes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        out = []
        for start in range(0, len(batch), 500):
            visits = np.stack(batch.iloc[start:start + 500].to_numpy()).astype(float)
            for row, cuts in zip(visits, best_cuts(visits)):
                means = [float(part.mean()) for part in np.split(row, cuts)]
                out.append([{"week": c, "mean_before": a, "mean_after": b} for c, a, b in zip(cuts, means, means[1:])])
        yield pd.Series(out, dtype=object)


def visit_change_points(checkin: DataFrame) -> DataFrame:
    """One row per lasting change: business_id, the Monday it starts, and the mean weekly visits before and after."""
    day = event_day(F.col("item"))
    weekly = (checkin.where("business_id IS NOT NULL").select("business_id", explode_list("date").alias("item"))
              .select("business_id", F.floor(F.datediff(day, F.lit(FIRST_WEEK)) / 7).cast("int").alias("week"))
              .where(F.col("week").between(0, WEEKS - 1)).groupBy("business_id", "week").agg(F.count("*").alias("n")))
    rows = (weekly.groupBy("business_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("n"))
            .select("business_id", F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda w: F.coalesce(F.try_element_at("n", w), F.lit(0))).alias("visits")))
    changes = F.pandas_udf(_changes, "array<struct<week:int,mean_before:double,mean_after:double>>")
    return (rows.select("business_id", F.inline(changes("visits")))
            .withColumn("week", F.date_add(F.lit(FIRST_WEEK), F.col("week") * 7)))
