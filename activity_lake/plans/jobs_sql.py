"""Expected-result SQL (DuckDB dialect) for the batch jobs in ``jobs``.

Each constant states, over the source tables registered as views under their
own names, the rows the job of the same name returns. Tests run both and
compare the bags. The SQL restates the rules independently of the Spark
code: the same written-time rules, the exact ``", "`` split and the left join.
"""

from __future__ import annotations

# Written-time rules: a valid leading day followed by the end, a space or 'T'
# gives the date; a valid hh:mm:ss after it gives the hour; a bare day is hour 0.
_DAY_HEAD = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)'"
_BARE_DAY = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_FULL_TIME = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"


def day_of(t: str) -> str:
    return f"(CASE WHEN regexp_matches({t}, {_DAY_HEAD}) THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)"


def hour_of(t: str) -> str:
    return (f"(CASE WHEN {day_of(t)} IS NULL THEN NULL "
            f"WHEN regexp_matches({t}, {_FULL_TIME}) THEN CAST(substr({t}, 12, 2) AS INTEGER) "
            f"WHEN regexp_matches({t}, {_BARE_DAY}) THEN 0 END)")


def time_of(t: str) -> str:
    return (f"(CASE WHEN {day_of(t)} IS NULL THEN NULL "
            f"WHEN regexp_matches({t}, {_FULL_TIME}) THEN CAST(substr({t}, 1, 10) || ' ' || substr({t}, 12, 8) AS TIMESTAMP) "
            f"WHEN regexp_matches({t}, {_BARE_DAY}) THEN CAST({day_of(t)} AS TIMESTAMP) END)")


_EVENTS = {
    "checkin": "SELECT business_id, unnest(string_split(date, ', ')) AS t FROM checkin",
    "review": ("SELECT business_id, date AS t, cool, funny, useful, stars AS own_stars, "
               "text AS review_text FROM review"),
    "tip": "SELECT business_id, date AS t, compliment_count, text AS tip_text FROM tip",
}
_CARRIED = {
    "checkin": "",
    "review": ", e.cool, e.funny, e.useful, e.own_stars AS stars, e.review_text",
    "tip": ", e.compliment_count, e.tip_text",
}
_CARRIED_NAMES = {
    "checkin": "",
    "review": ", cool, funny, useful, stars, review_text",
    "tip": ", compliment_count, tip_text",
}
_PREFIX = "hour, name, avg_stars, total_review_count, city, address, latitude, longitude"


def enriched(entity: str, start: str | None = None, end: str | None = None, listing: str = "business") -> str:
    """Enriched events of one entity, optionally dated in [start, end); ``listing`` is a table or a query in brackets."""
    where = ""
    if start:
        where = f" WHERE date >= DATE '{start}' AND date < DATE '{end}'"
    return (
        f"SELECT * FROM (SELECT {day_of('e.t')} AS date, {hour_of('e.t')} AS hour, b.name, "
        f"b.stars AS avg_stars, b.review_count AS total_review_count, b.city, b.address, "
        f"b.latitude, b.longitude, b.categories{_CARRIED[entity]} "
        f"FROM ({_EVENTS[entity]}) e LEFT JOIN {listing} b ON e.business_id = b.business_id){where}")


def split(entity: str, start: str, end: str) -> str:
    """Extract rows: enriched events of [start, end), one per category item, date as text."""
    return (f"SELECT CAST(date AS VARCHAR) AS date, {_PREFIX}, "
            f"unnest(string_split(categories, ', ')) AS categories{_CARRIED_NAMES[entity]} "
            f"FROM ({enriched(entity, start, end)})")


DAILY_CHECKINS = enriched("checkin", "2017-01-01", "2017-02-01")
DAILY_REVIEWS = enriched("review", "2017-01-01", "2017-02-01")
DAILY_TIPS = enriched("tip", "2017-01-01", "2017-02-01")
MONTHLY_CHECKINS = split("checkin", "2017-12-01", "2018-01-01")
MONTHLY_REVIEWS = split("review", "2017-12-01", "2018-01-01")
MONTHLY_TIPS = split("tip", "2017-12-01", "2018-01-01")
YEARLY_CHECKINS = split("checkin", "2017-01-01", "2018-01-01")
YEARLY_REVIEWS = split("review", "2017-01-01", "2018-01-01")
YEARLY_TIPS = split("tip", "2017-01-01", "2018-01-01")

BACKFILL_DAILY_STORE = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, date, count(*) AS rows FROM ({enriched(e)}) "
    f"WHERE date IS NOT NULL GROUP BY date" for e in ("checkin", "review", "tip"))

ACTIVE_DAYS = " UNION ".join(
    f"SELECT DISTINCT '{e}' AS entity, {day_of('t')} AS date FROM ({_EVENTS[e]}) "
    f"WHERE {day_of('t')} >= DATE '2017-01-01' AND {day_of('t')} < DATE '2017-02-01'"
    for e in ("checkin", "review", "tip"))

ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, '{label}' AS period, "
    f"(SELECT count(*) FROM ({enriched(e, s, t)})) AS enriched_rows, "
    f"(SELECT count(*) FROM ({split(e, s, t)})) AS split_rows"
    for e in ("checkin", "review", "tip")
    for label, s, t in (("2017-12", "2017-12-01", "2018-01-01"), ("2017", "2017-01-01", "2018-01-01")))

DESCRIBE_CHECKINS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({c} AS DOUBLE)) AS stddev, min(CAST({c} AS DOUBLE)) AS min, "
    f"max(CAST({c} AS DOUBLE)) AS max FROM ({enriched('checkin', '2017-01-01', '2018-01-01')})"
    for c in ("avg_stars", "total_review_count"))

EXPORT_CITY_COUNTS_CSV = (
    f"SELECT city, count(*) AS checkins FROM ({enriched('checkin', '2017-01-01', '2018-01-01')}) "
    f"GROUP BY city")

BUSINESS_DIMENSION_ROWS = ("SELECT business_id, name, stars AS avg_stars, review_count AS total_review_count, "
                           "city, address, latitude, longitude, categories FROM business")
ENRICH_CHECKINS = enriched("checkin")
ENRICH_REVIEWS = enriched("review")
ENRICH_TIPS = enriched("tip")


def split_all(entity: str) -> str:
    """Every enriched event of an entity once per category item (date stays a DATE)."""
    return (f"SELECT date, {_PREFIX}, unnest(string_split(categories, ', ')) AS categories"
            f"{_CARRIED_NAMES[entity]} FROM ({enriched(entity)})")


SPLIT_CHECKINS = split_all("checkin")
SPLIT_REVIEWS = split_all("review")
SPLIT_TIPS = split_all("tip")
