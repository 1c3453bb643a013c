"""Expected-result SQL (DuckDB dialect) for the final results of the jobs in ``live_jobs``.

Each statement describes what a streaming job has produced once its whole
input has been processed, computed in one batch over the same tables.
"""

from __future__ import annotations

from activity_lake.plans.jobs_sql import day_of, enriched, hour_of, time_of

_PREFIX = ("date, hour, name, avg_stars, total_review_count, city, address, latitude, longitude, "
           "categories")
_LIVE_ENRICHED = (
    f"SELECT {day_of('l.date')} AS date, {hour_of('l.date')} AS hour, b.name, b.stars AS avg_stars, "
    f"b.review_count AS total_review_count, b.city, b.address, b.latitude, b.longitude, b.categories, l.seq "
    f"FROM live_checkin l LEFT JOIN business b ON l.business_id = b.business_id")
_MESSAGES = "SELECT DISTINCT seq, business_id, date, arrived_at FROM live_checkin"

STREAM_ENRICH_CHECKINS = f"SELECT * FROM ({_LIVE_ENRICHED}) WHERE date IS NOT NULL"

STREAM_ENRICH_REVIEWS = f"SELECT * FROM ({enriched('review')}) WHERE date IS NOT NULL"

STREAM_DEDUPE_CHECKINS = _MESSAGES

STREAM_HOURLY_CHECKINS = (
    f"SELECT business_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS visits "
    f"FROM (SELECT business_id, arrived_at, date_trunc('hour', {time_of('date')}) AS window_start "
    f"FROM ({_MESSAGES})) WHERE window_start IS NOT NULL AND business_id IS NOT NULL "
    f"AND arrived_at < window_start + INTERVAL 25 HOUR GROUP BY business_id, window_start")

STREAM_CATEGORY_COUNTS = (
    "SELECT category, count(*) AS visits FROM (SELECT unnest(string_split(b.categories, ', ')) AS category "
    f"FROM ({_MESSAGES}) m JOIN business b ON m.business_id = b.business_id) GROUP BY category")

STREAM_LATE_ARRIVALS = (
    f"SELECT CAST(v AS DATE) AS date, count(*) AS messages, "
    f"count(*) FILTER (WHERE arrived_at > v + INTERVAL 1 HOUR) AS late_messages, "
    f"max(CAST(floor(date_diff('microsecond', v, arrived_at) / 1000000.0) AS BIGINT)) AS max_delay_seconds "
    f"FROM (SELECT arrived_at, {time_of('date')} AS v FROM ({_MESSAGES})) WHERE v IS NOT NULL "
    f"GROUP BY CAST(v AS DATE)")

_TIMELY = (
    f"SELECT business_id, v FROM (SELECT business_id, arrived_at, {time_of('date')} AS v FROM ({_MESSAGES})) "
    f"WHERE v IS NOT NULL AND business_id IS NOT NULL AND arrived_at < v + INTERVAL 1 DAY")

STREAM_VISIT_SESSIONS = (
    f"SELECT business_id, min(v) AS session_start, max(v) AS session_end, count(*) AS visits FROM ("
    f"SELECT business_id, v, sum(opens) OVER (PARTITION BY business_id ORDER BY v ROWS UNBOUNDED PRECEDING) AS number FROM ("
    f"SELECT business_id, v, CASE WHEN v < lag(v) OVER (PARTITION BY business_id ORDER BY v) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens "
    f"FROM ({_TIMELY}))) GROUP BY business_id, number")

STREAM_REVIEWS_AFTER_VISITS = (
    f"SELECT r.review_id, r.business_id, r.t AS review_time, max(v) AS visit_time "
    f"FROM (SELECT DISTINCT review_id, business_id, {time_of('date')} AS t FROM review) r "
    f"JOIN ({_TIMELY}) l ON r.business_id = l.business_id AND v BETWEEN t - INTERVAL 1 DAY AND t GROUP BY ALL")

SERVING_VIEW_CHECKINS = (
    f"WITH b AS (SELECT * FROM ({enriched('checkin', '2015-01-01', '2018-12-01')}) WHERE date IS NOT NULL), "
    f"l AS (SELECT {_PREFIX} FROM ({_LIVE_ENRICHED}) WHERE date IS NOT NULL) "
    f"SELECT *, 'batch' AS layer FROM b UNION ALL "
    f"SELECT *, 'live' AS layer FROM l WHERE date NOT IN (SELECT date FROM b)")
