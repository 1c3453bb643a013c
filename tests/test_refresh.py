"""Stored days after listing changes: equal to a fresh load, and only touched days are loaded again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from activity_lake.plans import refresh


def test_changed_businesses_compare_whole_rows(spark):
    table = lambda *rows: spark.createDataFrame(rows, "business_id string, name string")
    before = table(("same", "x"), ("renamed", "x"), ("twice", "x"), ("twice", "x"), ("gone", None), (None, "x"))
    after = table(("same", "x"), ("renamed", "y"), ("twice", "x"), ("added", None), (None, "y"))
    found = refresh.changed_businesses(before, after).orderBy(F.col("business_id"))
    assert [r.business_id for r in found.collect()] == ["added", "gone", "renamed", "twice"]
