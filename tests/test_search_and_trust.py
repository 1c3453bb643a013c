"""Review search against SQL, and reviewers' trust against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from activity_lake.operators import search, trust
from activity_lake.plans import analytics, analytics_sql
from tests.conftest import assert_same_bag, data_dir, duck


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_review_search(spark, dataset, scratch):
    assert_same_bag(analytics.review_search(spark, data_dir(dataset), root=scratch), data_dir(dataset), analytics_sql.REVIEW_SEARCH)


def test_the_index_answers_new_phrases(spark, scratch):
    review = spark.createDataFrame([("a", "Hot soup, hot tea"), ("b", "cold soup"), ("c", "soup"), ("c", "soup"), ("d", None), ("e", "...")], "review_id string, text string")
    search.build_index(review, scratch)
    ask = lambda *p: [(r.phrase, r.rank, r.review_id) for r in search.search(spark, scratch, spark.createDataFrame([(x,) for x in p], "phrase string")).orderBy("phrase", "rank").collect()]
    assert ask("HOT soup", "tea?", "bread", "!") == [("HOT soup", 1, "a"), ("HOT soup", 2, "c"), ("HOT soup", 3, "b"), ("tea?", 1, "a")]
    search.build_index(review.limit(0), f"{scratch}/none")
    assert search.search(spark, f"{scratch}/none", spark.createDataFrame([("soup",)], "phrase string")).count() == 0


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_trust_solves_the_walk(spark, dataset):
    rows = duck(data_dir(dataset)).execute("SELECT any_value(user_id), any_value(business_id), greatest(coalesce(any_value(useful), 0), 0) "
                                           "FROM review WHERE business_id IS NOT NULL GROUP BY review_id").fetchall()
    users, places = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    count, weight = np.zeros((len(users), len(places))), np.ones(len(users))
    number, column = {u: i for i, u in enumerate(users)}, {p: i for i, p in enumerate(places)}
    for user, place, useful in rows:
        count[number[user], column[place]] += 1
        weight[number[user]] += useful
    step = (count / count.sum(axis=1, keepdims=True)) @ (count / count.sum(axis=0)).T
    want = np.linalg.solve(np.eye(len(users)) - 0.85 * step.T, 0.15 * weight / weight.sum())
    got = {r.user_id: r for r in analytics.trusted_reviewers(spark, data_dir(dataset)).collect()}
    assert sorted(got) == users and [got[u].reviews for u in users] == count.sum(axis=1).tolist()
    assert np.allclose([got[u].trust for u in users], want, rtol=1e-7, atol=1e-12) and abs(want.sum() - 1) < 1e-9


def test_trust_without_reviews(spark):
    assert trust.trusted_reviewers(spark.createDataFrame([("r", "u", None, 1)], "review_id string, user_id string, business_id string, useful long")).count() == 0


def test_phrases_that_agree_in_known_words_are_searched_once(spark, scratch, monkeypatch):
    """Made-up reviews; words that no review has don't make a question of their own."""
    reviews = spark.createDataFrame([(f"r{i:02}", "tea " * (i % 4) + "and cake") for i in range(30)], "review_id string, text string")
    search.build_index(reviews, f"{scratch}/index")
    phrases = [("Tea",), ("tea, gym",), ("Spas TEA",), ("cake tea",), ("gym",), ("Tea",), (None,)]
    asked = spark.createDataFrame(phrases, "phrase string")
    rarities = spark.createDataFrame([("tea", 1.0), ("cake", 2.0), ("and", 3.0)], "word string, rarity double")
    assert {r.question for r in search.questions(asked, rarities).collect()} == {"tea", "cake tea"}
    rows = search.search(spark, f"{scratch}/index", asked).collect()
    ranked = {p: sorted((r.rank, r.review_id, r.score) for r in rows if r.phrase == p) for p in ("Tea", "tea, gym", "Spas TEA", "cake tea", "gym")}
    assert [len(ranked[p]) for p in ranked] == [20, 10, 10, 10, 0]
    assert ranked["Tea"][::2] == ranked["tea, gym"] == ranked["Spas TEA"]
