"""Places under several ids, reviewer overlap and lasting changes against plain versions; listings are made up where not given."""

from __future__ import annotations

import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from activity_lake.operators import change_points, geo, overlap, places
from activity_lake.plans import analytics
from tests.conftest import data_dir, duck


def _distance(a, b):
    p, q = math.radians(a[0]), math.radians(b[0])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


def _plain_places(rows):
    parts = []
    for source, key, name, address, lat, lon in rows:
        text = re.sub(r"[\W_]", "", ((name or "") + (address or "")).lower())
        groups = {text[i:i + 3] for i in range(len(text) - 2)}
        parts.append(((source, key), groups if None not in (lat, lon) and (lat, lon) != (0, 0) else set(), (lat, lon)))
    home = {p[0]: p[0] for p in parts}

    def root(x):
        while home[x] != x:
            x = home[x]
        return x

    for a, b in itertools.combinations(parts, 2):
        if a[1] and b[1] and 2 * len(a[1] & b[1]) >= len(a[1] | b[1]) and _distance(a[2], b[2]) <= 0.2:
            home[root(a[0])] = root(b[0])
    members = {}
    for x in home:
        members.setdefault(root(x), []).append(x)
    return {(*x, min(k for _, k in m), len(m)) for m in members.values() for x in m}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_same_places(spark, dataset):
    columns = "name, address, latitude, longitude"
    rows = duck(data_dir(dataset)).execute(f"SELECT 'business', business_id, {columns} FROM business "
                                           f"UNION ALL SELECT 'partner', listing_id::varchar, {columns} FROM partner_listing").fetchall()
    got = analytics.same_place_listings(spark, data_dir(dataset)).collect()
    want = _plain_places(rows)
    assert len(got) == len(want) and set(map(tuple, got)) == want and max(r.listings for r in got) > 1


def test_a_digest_is_short_and_tells_texts_apart(spark):
    texts = spark.createDataFrame([("caf 52.0 13.0",), ("afe 52.0 13.0",), ("caf 52.0 13.0",), ("",), (None,)], "text string")
    first, other, again, empty, none = [r.digest for r in texts.select(places._digest(F.col("text")).alias("digest")).collect()]
    assert first == again and none is None and len({first, other, empty}) == 3
    assert [len(x) for x in (first, other, empty)] == [24, 24, 24]


def test_places_match_through_others_and_across_cubes(spark):
    rows = [("business", "b", "Cafe Morgenrot", "Hauptstr. 1", 52.0, 13.0), ("partner", "9", "CAFÉ Morgenrot", "Hauptstr 1", 52.0017, 13.0),
            ("partner", "10", "Cafe Morgenrot", "Hauptstrasse 1", 52.0034, 13.0), ("partner", "7", "Cafe Morgenrot", "Hauptstr. 1", 52.01, 13.0),
            ("partner", "8", "x", None, 52.0, 13.0), ("business", "c", "Cafe Morgenrot", "Hauptstr. 1", 0.0, 0.0), ("business", "c", None, None, None, 1.0)]
    got = places.same_places(spark.createDataFrame(rows, "source string, id string, name string, address string, latitude double, longitude double"))
    assert set(map(tuple, got.collect())) == _plain_places(rows)
    assert places.same_places(got.sparkSession.createDataFrame([], "source string, id string, name string, address string, latitude double, longitude double")).count() == 0


def test_reviewer_overlap(spark, scratch):
    tables = data_dir("sf0.1")
    got = analytics.reviewer_overlap(spark, tables, root=scratch).collect()
    month = "date_trunc('month', try_cast(left(date, 10) AS date))::date"
    seen = {}
    for m, u in duck(tables).execute(f"SELECT DISTINCT {month}, user_id FROM review WHERE regexp_matches(date, '^.{{10}}([ T]|$)') AND {month} IS NOT NULL").fetchall():
        seen.setdefault(m, set()).add(u)
    assert {(r.month_a, r.month_b) for r in got} == set(itertools.combinations(sorted(seen), 2))
    assert all((r.reviewers_a, r.reviewers_b, r.shared) == (len(seen[r.month_a]), len(seen[r.month_b]), len(seen[r.month_a] & seen[r.month_b])) for r in got)


def test_large_periods_are_estimated_within_bounds(spark):
    users = spark.range(200_000).selectExpr("concat('u', id % 120000) AS user_id", "concat('2017-', lpad(id div 20000 + 1, 2, '0'), '-10') AS date")
    days = overlap.daily_reviewers(users)
    exact = {r.date[:7]: set(r.u) for r in users.groupBy("date").agg({"user_id": "collect_set"}).toDF("date", "u").collect()}
    for first, second in (("2017-01", "2017-07"), ("2017-01", "2017"), ("2017-02", "2016")):
        in_period = lambda p: set().union(*(u for m, u in exact.items() if m.startswith(p)))
        a, b = in_period(first), in_period(second)
        row = overlap.compare_periods(days, first, second).first()
        for estimate, true in zip(row, (len(a), len(b), len(a & b))):
            assert abs((estimate or 0) - true) <= 0.03 * len(a | b)


def _all_divisions(visits, min_weeks, cut_cost):
    n, ways = len(visits), []
    for k in range(n // min_weeks):
        for cuts in itertools.combinations(range(min_weeks, n - min_weeks + 1), k):
            edges = [0, *cuts, n]
            if all(b - a >= min_weeks for a, b in zip(edges, edges[1:])):
                cost = sum(-2 * v * math.log(v / (b - a)) if (v := sum(visits[a:b])) else 0 for a, b in zip(edges, edges[1:]))
                ways.append((cost + cut_cost * k, k, cuts))
    least = min(ways)[0]
    return list(min((w for w in ways if w[0] < least + 1e-6), key=lambda w: w[1:])[2])


def test_best_cuts_against_all_divisions():
    rng = np.random.default_rng(1)
    visits = np.array([rng.poisson(np.repeat(rng.choice([0, 1, 4, 9, 20], 4), 4)) for _ in range(60)] + [[0] * 16, [3] * 16, [0] * 8 + [5] * 8])
    assert change_points.best_cuts(visits, 3, 5.0) == [_all_divisions(row.tolist(), 3, 5.0) for row in visits]


def test_change_points(spark):
    day = lambda week: np.datetime_as_string(np.datetime64("2015-01-05") + 7 * week)
    calm = ", ".join(f"{day(w)} 10:00:00" for w in range(208))
    busy = ", ".join(f"{day(w)} {h}:00:00" for w in range(100, 208) for h in range(10, 16))
    rows = [("a", calm), ("a", busy), ("b", calm), ("b", None), (None, busy), ("c", "junk, 2014-01-01, 2019-05-05")]
    got = [tuple(r) for r in change_points.visit_change_points(spark.createDataFrame(rows, "business_id string, date string")).collect()]
    assert [(b, str(w), x, y) for b, w, x, y in got] == [("a", str(day(100)), 1.0, 7.0)]


def test_joins_on_spread_out_rows_are_not_broadcast(spark, scratch):
    """Rows multiply after the size estimate that Spark chooses joins by, so a small listing must not be broadcast."""
    rows = [(str(i), "Cafe " + "abcdefgh"[i:], 36.1, -115.1 + i / 1000, "Bars, Food") for i in range(5)]
    spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double, categories string").write.parquet(f"{scratch}/listing")
    listing = spark.read.parquet(f"{scratch}/listing")
    shapes = listing.select(F.col("business_id").alias("shape"), "latitude", "longitude", places.letter_groups("name").alias("groups"))
    for found, pairs in ((geo.nearby_competitors(listing), 10), (places._matches(shapes, 0.2), 4)):
        assert "BroadcastExchange" not in found._jdf.queryExecution().toString()
        assert found.count() == pairs
