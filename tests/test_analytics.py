"""Sketches, samples, graphs, geography and models.

Exact results are compared with SQL; the others with brute-force Python over
the same rows, or with their error bounds.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from activity_lake.plans import analytics, analytics_sql
from activity_lake.sources.raw import read_table
from tests.conftest import assert_same_bag, data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", ["co_reviewed_pairs", "nearby_competitors", "approx_heavy_businesses"])
def test_exact_analytics_match_sql(spark, dataset, name):
    tables = data_dir(dataset)
    assert_same_bag(getattr(analytics, name)(spark, tables), tables, getattr(analytics_sql, name.upper()))


def _reviews(spark, dataset):
    return read_table(spark, data_dir(dataset), "review").collect()


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_components_match_union_find(spark, dataset):
    rows = _reviews(spark, dataset)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.business_id is not None:
            parent.setdefault(r.business_id, r.business_id)
    by_user = defaultdict(list)
    for r in rows:
        if r.business_id is not None and r.user_id is not None:
            by_user[r.user_id].append(r.business_id)
    for bs in by_user.values():
        for b in bs[1:]:
            ra, rb = find(bs[0]), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for b in parent:
        groups[find(b)].append(b)
    want = {b: (min(g), len(g)) for g in groups.values() for b in g}
    got = {r.business_id: (r.component, r.size) for r in analytics.reviewer_components(spark, data_dir(dataset)).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_kmeans_matches_plain_lloyd(spark, dataset):
    b = read_table(spark, data_dir(dataset), "business").collect()
    pts = sorted({(r.latitude, r.longitude) for r in b if r.latitude is not None and r.longitude is not None})
    x = np.array(pts)
    n, k = len(x), 20
    c = x[[(i * n) // k for i in range(k)]].copy()
    prev = None
    while True:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        a = d.argmin(axis=1)
        if prev is not None and (a == prev).all():
            break
        prev = a
        for i in range(k):
            if (a == i).any():
                c[i] = x[a == i].mean(axis=0)
    got = sorted(analytics.kmeans_business_locations(spark, data_dir(dataset)).collect())
    assert [r.points for r in got] == [int((a == i).sum()) for i in range(k)]
    for r in got:
        assert math.isclose(r.center_lat, c[r.cluster][0], abs_tol=1e-9)
        assert math.isclose(r.center_lon, c[r.cluster][1], abs_tol=1e-9)


WORD = re.compile(r"[^\W_]+|'+", re.UNICODE)


def _words(text):
    # Runs of letters, digits and apostrophes, lower-cased.
    return re.findall(r"[\w']+", text.lower()) if text is not None else []


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_near_duplicates_are_true_and_mostly_found(spark, dataset):
    docs = {}
    for r in _reviews(spark, dataset):
        w = [t for t in re.findall(r"[^\W_]+(?:'+[^\W_]*)*|'+", (r.text or "").lower())]
        docs.setdefault(r.review_id, r.text)
    spark_words = {r.review_id: r.w for r in read_table(spark, data_dir(dataset), "review")
                   .selectExpr("review_id", r"regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}'']+', 0) AS w")
                   .dropDuplicates(["review_id"]).collect()}
    sh = {}
    for rid, w in spark_words.items():
        if w is not None and len(w) >= 3:
            sh[rid] = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    ids = sorted(sh)
    want = {}
    index = defaultdict(set)
    for rid in ids:
        for s in sh[rid]:
            index[s].add(rid)
    for a in ids:
        seen = set()
        for s in sh[a]:
            seen |= {b for b in index[s] if b > a}
        for b in seen:
            j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
            if j >= 0.8:
                want[(a, b)] = j
    got = {(r.review_a, r.review_b): r.jaccard for r in analytics.near_duplicate_reviews(spark, data_dir(dataset)).collect()}
    for pair, j in got.items():
        assert pair in want and math.isclose(j, want[pair], rel_tol=1e-12)
    assert len(got) >= 0.9 * len(want)


def test_near_duplicates_compare_signatures_not_shingles(spark, monkeypatch):
    """A review takes part with a fixed number of signatures, however long these made-up texts are."""
    from activity_lake.operators.text_mining import near_duplicate_reviews

    plans, frame = [], type(spark.range(0))
    checkpoint, plan = frame.checkpoint, lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(frame, "checkpoint", lambda self: plans.append(plan(self)) or checkpoint(self))
    words = [f"word{i}" for i in range(40)]
    texts = {"a": " ".join(words), "b": " ".join([*words[:-1], "other"]), "c": "... " + ", ".join(words).upper() + "!",
             "d": " ".join(reversed(words)), "short": "one two", "empty": "", "none": None}
    pairs = near_duplicate_reviews(spark.createDataFrame([*texts.items()], "review_id string, text string"))
    assert {tuple(r) for r in pairs.collect()} == {("a", "b", 37 / 39), ("a", "c", 1.0), ("b", "c", 37 / 39)}
    exploded = {name for p in [*plans, plan(pairs)] for name in re.findall(r"explode\((\w+)#", p)}
    assert exploded == {"bands"}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_distinct_reviewers_within_bounds(spark, dataset):
    exact = defaultdict(set)
    for r in _reviews(spark, dataset):
        if r.business_id is not None:
            exact[r.business_id].add(r.user_id)
    got = {r.business_id: r.reviewers for r in analytics.approx_distinct_reviewers(spark, data_dir(dataset)).collect()}
    assert got.keys() == exact.keys()
    errs = []
    for b, users in exact.items():
        n = len(users)
        if n <= 100:
            assert got[b] == n
        rel = abs(got[b] - n) / n
        assert rel <= 0.15
        errs.append(rel <= 0.05)
    assert sum(errs) >= 0.95 * len(errs)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_length_quantiles_within_rank_error(spark, dataset):
    tables = data_dir(dataset)
    city = defaultdict(list)
    biz = defaultdict(list)
    for b in read_table(spark, tables, "business").collect():
        biz[b.business_id].append(b.city)
    for r in _reviews(spark, dataset):
        if r.text is None:
            continue
        for c in biz.get(r.business_id, [None]):
            city[c].append(len(r.text))
    got = {r.city: r for r in analytics.approx_text_length_quantiles(spark, tables).collect()}
    assert got.keys() == city.keys()
    for c, lens in city.items():
        lens.sort()
        n = len(lens)
        for q, v in ((0.5, got[c].median_length), (0.9, got[c].p90_length)):
            assert v in lens
            lo = sum(1 for x in lens if x < v)
            hi = sum(1 for x in lens if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_stratified_and_repeatable(spark):
    tables = data_dir("sf0.1")
    a = analytics.sample_reviews_by_stars(spark, tables).collect()
    b = analytics.sample_reviews_by_stars(spark, tables).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    pop = Counter()
    seen = {}
    for r in _reviews(spark, "sf0.1"):
        if r.review_id not in seen:
            seen[r.review_id] = r
            pop[r.stars] += 1
    got = Counter(r.stars for r in a)
    for stars, n in pop.items():
        expect, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert got[stars] >= 1
        assert abs(got[stars] - expect) <= 4 * sd + 1
    for r in a:
        assert tuple(r) == tuple(getattr(seen[r.review_id], c) for c in
                                 ("review_id", "user_id", "business_id", "stars", "text", "date"))


def test_rating_model_beats_the_mean(spark, scratch):
    tables = data_dir("sf0.01")
    pred = {r.review_id: r.predicted_stars for r in analytics.review_stars_model(spark, tables, root=scratch).collect()}
    seen, train = {}, []
    for r in _reviews(spark, "sf0.01"):
        if r.review_id in seen or r.stars is None or not r.text:
            continue
        seen[r.review_id] = r
        if not (r.date or "").startswith("2018-12"):
            train.append(r.stars)
    held = [r for r in seen.values() if (r.date or "").startswith("2018-12")]
    assert {r.review_id for r in held} == set(pred)
    mean = sum(train) / len(train)
    mae = sum(abs(pred[r.review_id] - r.stars) for r in held) / len(held)
    base = sum(abs(mean - r.stars) for r in held) / len(held)
    assert all(1 <= v <= 5 for v in pred.values())
    assert mae <= 0.9 and mae <= 0.8 * base


def test_sentiment_auc(spark, scratch):
    tables = data_dir("sf0.01")
    p = {r.review_id: r.p_positive for r in analytics.review_sentiment_classifier(spark, tables, root=scratch).collect()}
    seen = {}
    for r in _reviews(spark, "sf0.01"):
        seen.setdefault(r.review_id, r)
    pos = [p[i] for i in p if seen[i].stars >= 4]
    neg = [p[i] for i in p if seen[i].stars < 4]
    wins = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg)
    assert wins / (len(pos) * len(neg)) >= 0.85


def test_recommendations_skip_reviewed(spark):
    tables = data_dir("odd")
    recs = analytics.business_recommendations(spark, tables).collect()
    reviewed = {(r.user_id, r.business_id) for r in _reviews(spark, "odd")}
    assert recs and all((r.user_id, r.business_id) not in reviewed for r in recs)
    per_user = Counter(r.user_id for r in recs)
    assert max(per_user.values()) <= 10


def test_forecast_covers_a_week_per_business(spark):
    tables = data_dir("odd")
    rows = analytics.checkin_forecast(spark, tables).collect()
    per = Counter(r.business_id for r in rows)
    assert set(per.values()) == {7}
    assert all(r.forecast_visits >= 0 for r in rows)
