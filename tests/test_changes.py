"""Listing changes, feed parsing and review merging.

Feed parsing has no SQL statement of its rules, so it is checked against a
plain-Python reading of the same rules (json module, a small RFC 4180 reader).
"""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest
from activity_lake.sources.raw import read_table
from tests.conftest import data_dir


# ------------------------------------------------------------ brute-force feed parsing


def _reject_constant(_):
    raise ValueError("non-standard JSON constant")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _json_ok_type(v, kind):
    if v is None:
        return True
    if kind == "string":
        return isinstance(v, str)
    if isinstance(v, bool):
        return False
    if kind == "integer":
        return isinstance(v, int)
    return isinstance(v, (int, float))


def rfc_fields(rec):
    """Split one CSV record; None when a quote is misplaced or unterminated."""
    out, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, buf = i + 1, []
            while True:
                k = rec.find('"', j)
                if k < 0:
                    return None
                buf.append(rec[j:k])
                if k + 1 < n and rec[k + 1] == '"':
                    buf.append('"')
                    j = k + 2
                    continue
                i = k + 1
                break
            out.append("".join(buf))
            if i == n:
                return out
            if rec[i] != ",":
                return None
            i += 1
        else:
            k = rec.find(",", i)
            field = rec[i:] if k < 0 else rec[i:k]
            if '"' in field:
                return None
            out.append(field)
            if k < 0:
                return out
            i = k + 1


def _num_ok(v, kind):
    import re
    if kind == "integer":
        return re.fullmatch(r"[+-]?[0-9]+", v) is not None
    return re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v) is not None


def _spark_good(df):
    out = {}
    for r in df.collect():
        vals = tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r[2:])
        out[(r[0], r[1])] = vals
    return out


def test_cleaning_a_clean_listing_changes_nothing(spark):
    from activity_lake.operators.listing import clean_listing

    once = clean_listing(read_table(spark, data_dir("odd"), "business"))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, clean_listing(once).collect()))
