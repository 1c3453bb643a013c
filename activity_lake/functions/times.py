"""Parsing of event times written as text.

Times are local wall-clock times ``YYYY-MM-DD hh:mm:ss`` with no zone; ``T``
may replace the space and a bare day means midnight. The rules:

* a valid day alone gives that date and hour 0;
* a valid day, a space or ``T`` and a valid ``hh:mm:ss`` gives date and hour;
* a valid day, a space or ``T`` and anything else keeps the date, hour NULL;
* anything else gives NULL for both.

Everything is a built-in expression (regex test plus ``try_cast``), so it
stays inside whole-stage code generation, ignores the session time zone and
never throws under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading day, followed by the end of the text, a space or a 'T'.
_DAY_HEAD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
_BARE_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_FULL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(text: str | Column) -> Column:
    """DATE of a written time: its leading day when valid, else NULL."""
    t = _col(text)
    return F.when(t.rlike(_DAY_HEAD), F.substring(t, 1, 10).try_cast("date"))


def is_bare_day(text: str | Column) -> Column:
    """True when the text is exactly a valid ``YYYY-MM-DD``."""
    t = _col(text)
    return t.rlike(_BARE_DAY) & F.substring(t, 1, 10).try_cast("date").isNotNull()


def event_hour(text: str | Column) -> Column:
    """Hour of day (INT) of a written time; 0 for a bare day, NULL if unparseable."""
    t = _col(text)
    day = event_day(t)
    return (F.when(day.isNull(), F.lit(None).cast("int"))
            .when(t.rlike(_FULL_TIME), F.substring(t, 12, 2).cast("int"))
            .when(t.rlike(_BARE_DAY), F.lit(0)))


def event_time(text: str | Column) -> Column:
    """TIMESTAMP_NTZ of a written time: full times as written, a bare day at midnight."""
    t = _col(text)
    day = event_day(t)
    full = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8)).try_cast("timestamp_ntz")
    return (F.when(day.isNull(), F.lit(None).cast("timestamp_ntz"))
            .when(t.rlike(_FULL_TIME), full)
            .when(t.rlike(_BARE_DAY), day.cast("timestamp_ntz")))


def utc_instant(ntz: str | Column) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as an instant in UTC (a TIMESTAMP).

    Streaming watermarks need TIMESTAMP; reading the wall clock as UTC keeps the
    conversion independent of the session time zone and its daylight-saving gaps.
    """
    c = _col(ntz)
    seconds = F.extract(F.lit("SECOND"), c)  # keeps the microseconds
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds, F.lit("UTC"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), rounded down."""
    micros = F.unix_micros(utc_instant(end)) - F.unix_micros(utc_instant(start))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def hour_start(ntz: str | Column) -> Column:
    """Start of the clock hour holding a TIMESTAMP_NTZ, as TIMESTAMP_NTZ."""
    c = _col(ntz)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
