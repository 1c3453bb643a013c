"""Days, months and years as half-open date ranges.

A period is written ``YYYY``, ``YYYY-MM`` or ``YYYYMM``, or ``YYYY-MM-DD``. As a
predicate it is a date range, which reaches the Parquet scan as a partition
filter instead of a per-row string test.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    kind: str  # 'day', 'month' or 'year'
    start: dt.date
    end: dt.date  # exclusive

    @property
    def key(self) -> str:
        """Storage key: YYYY, YYYYMM or YYYYMMDD."""
        fmt = {"year": "%Y", "month": "%Y%m", "day": "%Y%m%d"}[self.kind]
        return self.start.strftime(fmt)

    @property
    def label(self) -> str:
        """Readable label: YYYY, YYYY-MM or YYYY-MM-DD."""
        fmt = {"year": "%Y", "month": "%Y-%m", "day": "%Y-%m-%d"}[self.kind]
        return self.start.strftime(fmt)

    def contains(self, date_col: str | Column) -> Column:
        c = F.col(date_col) if isinstance(date_col, str) else date_col
        return (c >= F.lit(self.start)) & (c < F.lit(self.end))

    def months(self) -> list[Period]:
        out, d = [], self.start.replace(day=1)
        while d < self.end:
            out.append(period(d.strftime("%Y-%m")))
            d = _next_month(d)
        return out


def _next_month(d: dt.date) -> dt.date:
    return dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)


_FORMS = (
    (re.compile(r"^(\d{4})$"), "year"),
    (re.compile(r"^(\d{4})-(\d{2})$"), "month"),
    (re.compile(r"^(\d{4})(\d{2})$"), "month"),
    (re.compile(r"^(\d{4})-(\d{2})-(\d{2})$"), "day"),
)


def period(text: str | Period) -> Period:
    """Parse a period; raises ValueError for anything but the accepted spellings."""
    if isinstance(text, Period):
        return text
    for pattern, kind in _FORMS:
        m = pattern.match(str(text))
        if not m:
            continue
        try:
            parts = [int(g) for g in m.groups()]
            if kind == "year":
                start = dt.date(parts[0], 1, 1)
                return Period(kind, start, dt.date(parts[0] + 1, 1, 1))
            if kind == "month":
                start = dt.date(parts[0], parts[1], 1)
                return Period(kind, start, _next_month(start))
            start = dt.date(*parts)
            return Period(kind, start, start + dt.timedelta(days=1))
        except ValueError:
            break
    raise ValueError(f"bad period {text!r}: expected YYYY, YYYY-MM, YYYYMM or YYYY-MM-DD")


def span(first: str, last: str) -> Period:
    """The range from the start of ``first`` to the end of ``last``."""
    a, b = period(first), period(last)
    return Period("span", a.start, b.end)
