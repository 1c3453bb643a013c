"""Structured Streaming jobs: the speed layer and live monitoring."""

from activity_lake.streaming.live import (
    dedupe_messages,
    hourly_visits,
    late_arrivals,
    live_category_counts,
    reviews_after_visits,
    stream_activity,
    stream_source,
    visit_sessions,
)
from activity_lake.streaming.serving import register_views, serving_view

__all__ = ["stream_source", "stream_activity", "dedupe_messages", "hourly_visits",
           "live_category_counts", "late_arrivals", "visit_sessions", "reviews_after_visits",
           "serving_view", "register_views"]
