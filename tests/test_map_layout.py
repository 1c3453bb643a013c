"""The map extract: same rows as the plain extract, views that read few blocks, and exact answers."""

from __future__ import annotations
from datetime import date
from math import floor

import pytest
from activity_lake.sources import map_layout


def test_an_empty_extract_has_no_views(spark, scratch):
    schema = "latitude double, longitude double, date string"
    map_layout.write_map_layout(spark, spark.createDataFrame([], schema), scratch)
    assert map_layout.view_costs(spark, scratch, schema).isEmpty()
