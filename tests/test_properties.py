"""Properties over generated inputs (made up for the tests).

With unique business keys, enrichment keeps exactly one row per event; the
category split yields exactly the summed lengths of the matched businesses'
category lists; the enriched date and hour agree with a plain-Python reading
of the time rules.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from activity_lake.entities import BUSINESS_SCHEMA, CHECKIN_SCHEMA
from activity_lake.operators.enrich import enrich, split_categories

TIMES = st.one_of(
    st.datetimes(min_value=dt.datetime(2015, 1, 1), max_value=dt.datetime(2018, 12, 31)).map(
        lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.dates(min_value=dt.date(2015, 1, 1), max_value=dt.date(2018, 12, 31)).map(str),
    st.sampled_from(["", "junk", "N/A", "2017-02-30 10:00:00", "2017-01-15 25:00:00",
                     "2017-01-15T08:00:00", "2017-01-15T", "2017-13-01"]),
)
CATEGORIES = st.one_of(st.none(), st.lists(st.sampled_from(["Bars", "Cafes", "", "bars", "Pubs,Grills"]),
                                           max_size=4).map(", ".join))


def python_day_hour(t):
    m = re.match(r"^(\d{4}-\d{2}-\d{2})(?:([ T])(.*))?\Z", t, re.S)
    if not m:
        return None, None
    try:
        day = dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None, None
    if m.group(2) is None:
        return day, 0
    rest = re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", m.group(3))
    return day, (int(m.group(3)[:2]) if rest else None)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CATEGORIES, min_size=1, max_size=5),
       st.lists(st.tuples(st.integers(0, 6), st.lists(TIMES, min_size=1, max_size=6)), min_size=1, max_size=8))
def test_enrichment_and_split_counts(spark, cats, visits):
    business = [(f"b{i}", f"name{i}", None, "city", None, None, 1.0, 2.0, 3.0, 4, 1, c, None)
                for i, c in enumerate(cats)]
    checkin = [(f"b{i}", ", ".join(ts)) for i, ts in visits]
    bdf = spark.createDataFrame(business, BUSINESS_SCHEMA)
    cdf = spark.createDataFrame(checkin, CHECKIN_SCHEMA)
    rows = enrich("checkin", cdf, bdf).collect()
    items = [(bid, t) for bid, packed in checkin for t in packed.split(", ")]
    assert len(rows) == len(items)
    want = sorted((((d.isoformat() if d else None), h) for d, h in (python_day_hour(t) for _, t in items)), key=repr)
    got = sorted((((r.date.isoformat() if r.date else None), r.hour) for r in rows), key=repr)
    assert got == want
    cat_of = {f"b{i}": c for i, c in enumerate(cats)}
    expected_split = sum(len(cat_of[b].split(", ")) for b, _ in items if cat_of.get(b) is not None)
    assert split_categories(enrich("checkin", cdf, bdf)).count() == expected_split
