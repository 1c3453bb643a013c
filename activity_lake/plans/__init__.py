"""Pipelines over the stores, and the ready-to-run jobs built on them."""

from activity_lake.plans.pipelines import backfill, build_extract, load_daily, load_period

__all__ = ["load_daily", "load_period", "build_extract", "backfill"]
