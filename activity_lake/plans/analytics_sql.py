"""Expected-result SQL (DuckDB dialect) for the analytical jobs whose result is exact."""

from __future__ import annotations

CO_REVIEWED_PAIRS = (
    "WITH ub AS (SELECT DISTINCT user_id, business_id FROM review "
    "WHERE business_id IS NOT NULL AND user_id IS NOT NULL), "
    "k AS (SELECT * FROM ub WHERE user_id IN (SELECT user_id FROM ub GROUP BY user_id HAVING count(*) <= 500)) "
    "SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS common_users "
    "FROM k a JOIN k b ON a.user_id = b.user_id AND a.business_id < b.business_id "
    "GROUP BY 1, 2 HAVING count(*) >= 5")

NEARBY_COMPETITORS = (
    "WITH p AS (SELECT DISTINCT business_id, latitude, longitude, "
    "unnest(list_distinct(string_split(categories, ', '))) AS category FROM business "
    "WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0.0 AND longitude = 0.0)), "
    "q AS (SELECT * FROM p WHERE category <> ''), "
    "d AS (SELECT a.business_id AS business_a, b.business_id AS business_b, a.category, "
    "2 * 6371.0 * asin(sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + "
    "cos(radians(a.latitude)) * cos(radians(b.latitude)) * "
    "pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS km "
    "FROM q a JOIN q b ON a.category = b.category AND a.business_id < b.business_id) "
    "SELECT business_a, business_b, min(km) AS distance_km, count(DISTINCT category) AS shared "
    "FROM d WHERE km <= 0.5 GROUP BY 1, 2")

APPROX_HEAVY_BUSINESSES = (
    "WITH v AS (SELECT business_id FROM (SELECT business_id, unnest(string_split(date, ', ')) AS t "
    "FROM checkin) UNION ALL SELECT business_id FROM (SELECT DISTINCT seq, business_id FROM live_checkin)), "
    "c AS (SELECT business_id, count(*) AS n FROM v WHERE business_id IS NOT NULL GROUP BY 1) "
    "SELECT business_id, n / (SELECT sum(n) FROM c) AS share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01")

REVIEW_SEARCH = (
    "WITH t AS (SELECT review_id, any_value(regexp_extract_all(lower(text), '[\\p{L}\\p{Nd}'']+')) AS w FROM review GROUP BY review_id), "
    "r AS (SELECT review_id, w, len(w) AS l FROM t WHERE len(w) > 0), "
    "p AS (SELECT review_id, l, word, count(*) AS f FROM (SELECT review_id, l, unnest(w) AS word FROM r) GROUP BY ALL), "
    "d AS (SELECT word, ln(1 + ((SELECT count(*) FROM r) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM p GROUP BY word), "
    "c AS (SELECT DISTINCT unnest(string_split(categories, ', ')) AS phrase FROM business), "
    "q AS (SELECT phrase, unnest(list_distinct(regexp_extract_all(lower(phrase), '[\\p{L}\\p{Nd}'']+'))) AS word FROM c), "
    "s AS (SELECT phrase, review_id, round(sum(idf * 2.2 * f / (f + 0.3 + 0.9 * l / (SELECT avg(l) FROM r))), 6) AS score "
    "FROM q JOIN p USING (word) JOIN d USING (word) GROUP BY ALL), "
    "k AS (SELECT phrase, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id) AS rank, review_id, score FROM s) "
    "SELECT * FROM k WHERE rank <= 10")
