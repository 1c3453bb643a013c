"""DataFrame → DataFrame operators: enrichment, summaries, reports and models."""

from activity_lake.operators.enrich import (
    business_dimension,
    enrich,
    events,
    ordered,
    split_categories,
)

__all__ = ["business_dimension", "events", "enrich", "split_categories", "ordered"]
