"""Expected-result SQL (DuckDB dialect) for the jobs in ``reports``.

Each constant states the rows of the report of the same name over the source
tables registered as views under their own names.
"""

from __future__ import annotations

from activity_lake.plans.jobs_sql import _BARE_DAY, _EVENTS, day_of, enriched, hour_of, split

_Y0, _Y1 = "2017-01-01", "2018-01-01"
_ALL_EVENTS = " UNION ALL ".join(f"SELECT '{e}' AS entity, business_id, t FROM ({_EVENTS[e]})"
                                 for e in ("checkin", "review", "tip"))
_WORD = "'[\\p{L}\\p{Nd}'']+'"

UNMATCHED_EVENTS = (
    f"SELECT entity, business_id, count(*) AS events FROM ({_ALL_EVENTS}) "
    f"WHERE business_id IS NULL OR business_id NOT IN "
    f"(SELECT business_id FROM business WHERE business_id IS NOT NULL) GROUP BY entity, business_id")

INACTIVE_BUSINESSES = (
    "SELECT DISTINCT business_id FROM business WHERE business_id NOT IN ("
    "SELECT business_id FROM checkin WHERE business_id IS NOT NULL UNION "
    "SELECT business_id FROM review WHERE business_id IS NOT NULL UNION "
    "SELECT business_id FROM tip WHERE business_id IS NOT NULL)")

DUPLICATE_BUSINESS_KEYS = (
    "SELECT business_id, sum(n) AS rows, count(*) AS versions FROM ("
    "SELECT business_id, name, address, city, state, postal_code, latitude, longitude, stars, "
    "review_count, is_open, categories, attributes, count(*) AS n FROM business GROUP BY ALL) "
    "GROUP BY business_id HAVING sum(n) > 1")

DUPLICATE_REVIEWS = "SELECT review_id, count(*) AS copies FROM review GROUP BY review_id HAVING count(*) > 1"

BAD_TIMESTAMPS = " UNION ALL ".join(
    f"SELECT '{name}' AS entity, count(*) AS events, count(*) FILTER (WHERE {day_of('t')} IS NULL) AS no_date, "
    f"count(*) FILTER (WHERE {day_of('t')} IS NOT NULL AND {hour_of('t')} IS NULL) AS no_hour, "
    f"count(*) FILTER (WHERE regexp_matches(t, {_BARE_DAY}) AND TRY_CAST(t AS DATE) IS NOT NULL) AS bare_day "
    f"FROM ({src})"
    for name, src in (("checkin", _EVENTS["checkin"]), ("review", "SELECT date AS t FROM review"),
                      ("tip", "SELECT date AS t FROM tip"),
                      ("live_checkin", "SELECT date AS t FROM live_checkin")))

CATEGORY_VALUES = (
    "SELECT category, count(DISTINCT business_id) AS businesses, count(*) AS rows FROM ("
    "SELECT business_id, unnest(list_distinct(string_split(categories, ', '))) AS category "
    "FROM business) GROUP BY category")

CHECKINS_BY_HOUR_CITY = (
    f"SELECT city, hour, count(*) AS visits FROM ({enriched('checkin', _Y0, _Y1)}) "
    f"WHERE hour IS NOT NULL GROUP BY city, hour")

CHECKINS_WEEKDAY_HOUR = (
    f"SELECT city, isodow(date) AS weekday, hour, count(*) AS visits FROM ({enriched('checkin')}) "
    f"WHERE hour IS NOT NULL GROUP BY ALL")

CATEGORY_MONTH_ACTIVITY = (
    "SELECT month, category, count(*) FILTER (WHERE e = 'checkin') AS checkins, "
    "count(*) FILTER (WHERE e = 'review') AS reviews, count(*) FILTER (WHERE e = 'tip') AS tips FROM ("
    + " UNION ALL ".join(f"SELECT '{e}' AS e, substr(date, 1, 7) AS month, categories AS category "
                         f"FROM ({split(e, _Y0, _Y1)})" for e in ("checkin", "review", "tip"))
    + ") GROUP BY month, category")

TOP_CATEGORIES_PER_CITY = (
    f"SELECT city, rank, category, visits FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY city ORDER BY visits DESC, category ASC) AS rank FROM ("
    f"SELECT city, categories AS category, count(*) AS visits FROM ({split('checkin', _Y0, _Y1)}) "
    f"GROUP BY city, categories)) WHERE rank <= 5")

BUSINESS_REVIEW_SUMMARY = (
    f"SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars, min({day_of('date')}) AS first_date, "
    f"max({day_of('date')}) AS last_date FROM (SELECT DISTINCT * FROM review) "
    f"WHERE business_id IS NOT NULL GROUP BY business_id")

STARS_DRIFT = (
    "SELECT l.business_id, l.listed_stars, r.mean_review_stars, r.rated FROM "
    "(SELECT business_id, max(stars) AS listed_stars FROM business GROUP BY business_id) l JOIN "
    "(SELECT business_id, avg(stars) AS mean_review_stars, count(*) AS rated FROM "
    "(SELECT DISTINCT * FROM review) WHERE stars IS NOT NULL AND business_id IS NOT NULL "
    "GROUP BY business_id) r ON l.business_id = r.business_id "
    "WHERE r.rated >= 20 AND abs(l.listed_stars - r.mean_review_stars) >= 1.0")

REVIEW_VOTES_BY_CATEGORY = (
    f"SELECT year, category, count(*) AS reviews, coalesce(sum(useful), 0) AS useful, "
    f"coalesce(sum(funny), 0) AS funny, coalesce(sum(cool), 0) AS cool FROM ("
    f"SELECT year(date) AS year, unnest(string_split(categories, ', ')) AS category, useful, funny, cool "
    f"FROM ({enriched('review')}) WHERE date IS NOT NULL) GROUP BY year, category")

BUSIEST_DAYS_PER_CITY = (
    f"SELECT city, rank, date, visits FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY city ORDER BY visits DESC, date ASC) AS rank FROM ("
    f"SELECT city, date, count(*) AS visits FROM ({enriched('checkin', _Y0, _Y1)}) GROUP BY city, date)) "
    f"WHERE rank <= 3")

BUSINESS_RANK_IN_CITY = (
    f"SELECT month, city, business_id, visits, rank FROM (SELECT *, dense_rank() OVER "
    f"(PARTITION BY month, city ORDER BY visits DESC) AS rank FROM ("
    f"SELECT strftime(d, '%Y-%m') AS month, b.city, b.business_id, count(*) AS visits FROM "
    f"(SELECT business_id, {day_of('t')} AS d FROM ({_EVENTS['checkin']})) e "
    f"JOIN business b ON e.business_id = b.business_id "
    f"WHERE d >= DATE '{_Y0}' AND d < DATE '{_Y1}' GROUP BY ALL)) WHERE rank <= 10")

ROLLING_7DAY_CHECKINS = (
    f"SELECT business_id, date, day_visits, sum(day_visits) OVER (PARTITION BY business_id ORDER BY date "
    f"RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS visits_7d FROM ("
    f"SELECT business_id, {day_of('t')} AS date, count(*) AS day_visits FROM ({_EVENTS['checkin']}) "
    f"WHERE business_id IS NOT NULL AND {day_of('t')} IS NOT NULL GROUP BY ALL)")

MONTH_OVER_MONTH_CATEGORY = (
    f"WITH c AS (SELECT categories AS category, substr(date, 1, 7) AS month, count(*) AS visits "
    f"FROM ({split('checkin', '2016-12-01', _Y1)}) GROUP BY ALL) "
    f"SELECT c.category, c.month, c.visits, coalesce(p.visits, 0) AS prev_visits, "
    f"CASE WHEN coalesce(p.visits, 0) = 0 THEN NULL ELSE (c.visits - p.visits) / p.visits END AS growth "
    f"FROM c LEFT JOIN c p ON p.category = c.category AND "
    f"p.month = strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') "
    f"WHERE c.month >= '2017-01'")

BUSINESS_FIRST_LAST_ACTIVITY = (
    f"SELECT business_id, count(*) FILTER (WHERE entity = 'checkin') AS checkins, "
    f"count(*) FILTER (WHERE entity = 'review') AS reviews, count(*) FILTER (WHERE entity = 'tip') AS tips, "
    f"min({day_of('t')}) AS first_date, max({day_of('t')}) AS last_date FROM ({_ALL_EVENTS}) "
    f"WHERE business_id IS NOT NULL GROUP BY business_id")

USER_ACTIVITY = (
    f"WITH r AS (SELECT DISTINCT * FROM review), u AS ("
    f"SELECT user_id, review_id, stars, date, 'r' AS k FROM r UNION ALL "
    f"SELECT user_id, NULL, NULL, date, 't' FROM tip) "
    f"SELECT user_id, count(*) FILTER (WHERE k = 'r') AS reviews, count(*) FILTER (WHERE k = 't') AS tips, "
    f"avg(stars) AS mean_stars, min({day_of('date')}) AS first_date, max({day_of('date')}) AS last_date "
    f"FROM u GROUP BY user_id")

CITY_CATEGORY_ROLLUP = (
    f"SELECT CASE grouping(city, categories) WHEN 0 THEN 'city_category' WHEN 1 THEN 'city' ELSE 'all' END "
    f"AS level, city, categories AS category, count(*) AS visits FROM ({split('checkin', _Y0, _Y1)}) "
    f"GROUP BY ROLLUP (city, categories)")

HOUR_PIVOT_BY_BUSINESS = (
    "SELECT business_id, " + ", ".join(f"count(*) FILTER (WHERE hour = {h}) AS h{h:02d}" for h in range(24))
    + f" FROM (SELECT business_id, {day_of('t')} AS date, {hour_of('t')} AS hour FROM ({_EVENTS['checkin']})) "
    f"WHERE business_id IS NOT NULL AND hour IS NOT NULL AND date >= DATE '{_Y0}' AND date < DATE '{_Y1}' "
    f"GROUP BY business_id")

GEO_GRID_DENSITY = (
    "SELECT floor(b.latitude * 10) / 10 AS cell_lat, floor(b.longitude * 10) / 10 AS cell_lon, "
    "count(*) AS reviews, count(DISTINCT b.business_id) AS businesses FROM review r "
    "JOIN business b ON r.business_id = b.business_id "
    "WHERE b.latitude IS NOT NULL AND b.longitude IS NOT NULL GROUP BY 1, 2")

REVIEW_LENGTH_BY_STARS = (
    "SELECT stars, count(*) AS reviews, avg(length(text)) AS mean_length, max(length(text)) AS max_length "
    "FROM (SELECT DISTINCT * FROM review) GROUP BY stars")

TIP_COMPLIMENTS_BY_HOUR = (
    f"SELECT hour, count(*) AS tips, coalesce(sum(compliment_count), 0) AS compliments FROM ("
    f"SELECT {hour_of('date')} AS hour, compliment_count FROM tip) WHERE hour IS NOT NULL GROUP BY hour")

TOP_WORDS_BY_CATEGORY = (
    f"SELECT category, rank, word, occurrences FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY category ORDER BY occurrences DESC, word ASC) AS rank FROM ("
    f"SELECT category, word, count(*) AS occurrences FROM (SELECT categories AS category, "
    f"unnest(regexp_extract_all(lower(review_text), {_WORD})) AS word FROM ({split('review', _Y0, _Y1)})) "
    f"GROUP BY ALL)) WHERE rank <= 10")

USER_RETENTION = (
    f"WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', {day_of('t')}) AS DATE) AS month FROM ("
    f"SELECT user_id, date AS t FROM review UNION ALL SELECT user_id, date AS t FROM tip) WHERE {day_of('t')} IS NOT NULL), "
    "first AS (SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id), "
    "sizes AS (SELECT cohort, count(*) AS cohort_users FROM first GROUP BY cohort) "
    "SELECT cohort, datediff('month', cohort, month) AS months_after, cohort_users, count(*) AS active_users, "
    "count(*) / cohort_users AS share FROM active JOIN first USING (user_id) JOIN sizes USING (cohort) "
    "GROUP BY cohort, month, cohort_users")

_LAYER = "SELECT business_id, {day} AS date, {hour} AS hour, '{layer}' AS layer FROM ({source})"
RECONCILE_LAYERS = (
    "WITH live AS (" + _LAYER.format(day=day_of("t"), hour=hour_of("t"), layer="live",
                                     source="SELECT DISTINCT seq, business_id, date AS t FROM live_checkin") + "), "
    "visits AS (SELECT * FROM live UNION ALL "
    + _LAYER.format(day=day_of("t"), hour=hour_of("t"), layer="batch", source=_EVENTS["checkin"]) + "), "
    "hours AS (SELECT business_id, date, hour, count(*) FILTER (WHERE layer = 'batch') AS b, "
    "count(*) FILTER (WHERE layer = 'live') AS l FROM visits WHERE business_id IS NOT NULL AND date BETWEEN "
    "(SELECT min(date) FROM live WHERE business_id IS NOT NULL) AND (SELECT max(date) FROM live WHERE business_id IS NOT NULL) "
    "GROUP BY ALL) "
    "SELECT business_id, date, sum(b) AS batch_visits, sum(l) AS live_visits, sum(least(b, l)) AS matched "
    "FROM hours GROUP BY business_id, date")
