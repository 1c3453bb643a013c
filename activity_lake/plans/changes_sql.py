"""Expected-result SQL (DuckDB dialect) for the listing-change jobs in ``changes``."""

from __future__ import annotations

from activity_lake.plans.jobs_sql import enriched, time_of

_LATEST = ("SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id "
           "ORDER BY updated_at DESC, update_id DESC) AS rn FROM business_update) WHERE rn = 1")

BUSINESS_UPSERT = (
    f"WITH l AS ({_LATEST}) "
    "SELECT b.business_id, "
    "CASE WHEN l.op = 'upsert' THEN l.name ELSE b.name END AS name, b.address, b.city, b.state, "
    "b.postal_code, b.latitude, b.longitude, "
    "CASE WHEN l.op = 'upsert' THEN l.stars ELSE b.stars END AS stars, "
    "CASE WHEN l.op = 'upsert' THEN l.review_count ELSE b.review_count END AS review_count, "
    "CASE WHEN l.op = 'upsert' THEN l.is_open ELSE b.is_open END AS is_open, "
    "CASE WHEN l.op = 'upsert' THEN l.categories ELSE b.categories END AS categories "
    "FROM business b LEFT JOIN l ON b.business_id = l.business_id WHERE l.op IS NULL OR l.op = 'upsert' "
    "UNION ALL SELECT l.business_id, l.name, NULL, NULL, NULL, NULL, NULL, NULL, l.stars, l.review_count, "
    "l.is_open, l.categories FROM l WHERE l.op = 'upsert' AND l.business_id NOT IN "
    "(SELECT business_id FROM business)")

REFRESH_STORED_LISTINGS = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, date, hour, name, avg_stars, total_review_count, city, address, latitude, longitude, categories "
    f"FROM ({enriched(entity, '2017-01-01', '2018-01-01', f'({BUSINESS_UPSERT})')})" for entity in ("checkin", "review", "tip"))

BUSINESS_HISTORY = (
    "SELECT update_id, business_id, updated_at AS valid_from, valid_to, name, stars, review_count, "
    "is_open, categories, valid_to IS NULL AS is_current FROM (SELECT *, lead(updated_at) OVER "
    "(PARTITION BY business_id ORDER BY updated_at, update_id) AS valid_to FROM business_update) "
    "WHERE op = 'upsert'")

ENRICH_REVIEWS_AS_OF = (
    f"WITH r AS (SELECT row_number() OVER () AS rid, review_id, business_id, {time_of('date')} AS review_time "
    f"FROM review), m AS (SELECT * FROM (SELECT r.rid, u.update_id, u.op, u.name, u.stars, u.is_open, "
    f"row_number() OVER (PARTITION BY r.rid ORDER BY u.updated_at DESC, u.update_id DESC) AS rn "
    f"FROM r JOIN business_update u ON u.business_id = r.business_id AND u.updated_at <= r.review_time) "
    f"WHERE rn = 1) "
    f"SELECT r.review_id, r.business_id, r.review_time, "
    f"CASE WHEN m.op = 'upsert' THEN m.update_id END AS update_id, "
    f"CASE WHEN m.op = 'upsert' THEN m.name END AS name, "
    f"CASE WHEN m.op = 'upsert' THEN m.stars END AS stars, "
    f"CASE WHEN m.op = 'upsert' THEN m.is_open END AS is_open "
    f"FROM r LEFT JOIN m ON r.rid = m.rid")


def _spelled(labels: str) -> str:
    return (f"SELECT lower(label) AS k, label FROM (SELECT label, count(*) AS n FROM ({labels}) GROUP BY label) "
            "QUALIFY row_number() OVER (PARTITION BY lower(label) ORDER BY n DESC, label) = 1")


_CITIES = "SELECT trim(city, ' ') AS label FROM business WHERE city IS NOT NULL"
_ITEMS = "SELECT business_id, trim(i, ' ') AS label FROM (SELECT business_id, unnest(string_split(categories, ',')) AS i FROM {source}) WHERE trim(i, ' ') <> ''"
_VALUES = "name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open, categories"
CLEAN_BUSINESS_LISTING = (
    "WITH rows AS (SELECT * FROM business QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY review_count DESC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in _VALUES.split(", ")) + ") = 1), "
    f"cities AS ({_spelled(_CITIES)}), items AS ({_spelled(_ITEMS.format(source='business'))}), "
    f"lists AS (SELECT business_id, string_agg(DISTINCT i.label, ', ' ORDER BY i.label) AS categories "
    f"FROM ({_ITEMS.format(source='rows')}) r JOIN items i ON lower(r.label) = i.k GROUP BY business_id) "
    "SELECT r.business_id, name, address, c.label AS city, state, postal_code, "
    "CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE latitude END AS latitude, "
    "CASE WHEN latitude = 0 AND longitude = 0 THEN NULL ELSE longitude END AS longitude, "
    "stars, review_count, is_open, l.categories FROM rows r LEFT JOIN cities c ON lower(trim(r.city, ' ')) = c.k "
    "LEFT JOIN lists l ON r.business_id = l.business_id")
