"""Fair ratings against a direct solution of the same least-squares problem."""

from __future__ import annotations

import numpy as np
import pytest

from activity_lake.operators.ratings import fair_ratings
from activity_lake.sources.raw import read_table
from tests.conftest import data_dir


def _direct(rows, penalty=5.0):
    ratings = list({r.review_id: (r.business_id, r.user_id, r.stars) for r in rows
                    if r.business_id is not None and r.stars is not None and 1 <= r.stars <= 5}.values())
    mean = sum(s for _, _, s in ratings) / len(ratings)
    names = sorted({("b", b) for b, _, _ in ratings} | {("u", u) for _, u, _ in ratings})
    at = {name: i for i, name in enumerate(names)}
    a, y = penalty * np.eye(len(names)), np.zeros(len(names))
    for b, u, s in ratings:
        i, j = at["b", b], at["u", u]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        y[i] += s - mean
        y[j] += s - mean
    offsets = np.linalg.solve(a, y)
    return {name: mean + offsets[i] for (kind, name), i in at.items() if kind == "b"}


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_fair_ratings_solve_the_least_squares_problem(spark, dataset):
    review = read_table(spark, data_dir(dataset), "review")
    want = _direct(review.collect())
    got = {r.business_id: r.fair_stars for r in fair_ratings(review).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[b] - want[b]) for b in want) < 1e-8


def test_no_ratings_give_no_rows(spark):
    assert fair_ratings(read_table(spark, data_dir("odd"), "review").where("false")).count() == 0
