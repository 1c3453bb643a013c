"""activity_lake: a PySpark library for local-business activity data.

It reads business listings, check-ins, reviews and tips, enriches every event
with its business, stores the events in a date-partitioned daily store, builds
monthly and yearly extracts with one row per event and business category, and
answers reporting, data-quality, streaming and modelling questions over them.
Every job is a Spark DataFrame plan: Catalyst prunes, pushes filters down and
plans the joins; adaptive execution sizes shuffles and splits skewed keys.
"""

from activity_lake.entities import ENTITIES, Entity, entity

__all__ = ["ENTITIES", "Entity", "entity"]
