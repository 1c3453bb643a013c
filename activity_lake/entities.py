"""Input schemas and output layouts of the business dimension and the facts.

Input schemas are declared rather than inferred: one scan fewer per read and
types that do not drift between files. The three facts differ only in whether
``date`` packs several visit times, and in the columns that follow the shared
ten-column prefix of every enriched row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

ATTRIBUTES = T.StructType([
    T.StructField("price_range", T.LongType()),
    T.StructField("wifi", T.StringType()),
    T.StructField("outdoor_seating", T.BooleanType()),
])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", ATTRIBUTES),
])

CHECKIN_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
])

TIP_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.LongType()),
])

LIVE_CHECKIN_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

BUSINESS_UPDATE_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("categories", T.StringType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("record", T.StringType()),
])

PARTNER_LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

RAW_SCHEMAS = {
    "business": BUSINESS_SCHEMA,
    "checkin": CHECKIN_SCHEMA,
    "review": REVIEW_SCHEMA,
    "tip": TIP_SCHEMA,
    "live_checkin": LIVE_CHECKIN_SCHEMA,
    "business_update": BUSINESS_UPDATE_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "partner_listing": PARTNER_LISTING_SCHEMA,
}

# The ten columns every enriched event starts with, in output order.
ENRICHED_PREFIX = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("avg_stars", T.DoubleType()),
    T.StructField("total_review_count", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("categories", T.StringType()),
])


@dataclass(frozen=True)
class Entity:
    """How one fact becomes enriched events.

    ``packed`` facts hold a list of visit times in ``date``; every item is an
    event. ``carried`` maps output column names to the raw columns copied
    after the business columns.
    """

    name: str
    raw_schema: T.StructType
    packed: bool
    carried: tuple[tuple[str, str, T.DataType], ...]

    @property
    def enriched_schema(self) -> T.StructType:
        fields = list(ENRICHED_PREFIX.fields)
        fields += [T.StructField(out, dtype) for out, _, dtype in self.carried]
        return T.StructType(fields)

    @property
    def columns(self) -> list[str]:
        return self.enriched_schema.fieldNames()

    @property
    def extract_schema(self) -> T.StructType:
        """Extract layout: same columns, with ``date`` as ISO text."""
        return T.StructType([
            T.StructField("date", T.StringType()) if f.name == "date" else f
            for f in self.enriched_schema.fields
        ])


CHECKIN = Entity("checkin", CHECKIN_SCHEMA, True, ())
REVIEW = Entity("review", REVIEW_SCHEMA, False, (
    ("cool", "cool", T.LongType()),
    ("funny", "funny", T.LongType()),
    ("useful", "useful", T.LongType()),
    ("stars", "stars", T.DoubleType()),
    ("review_text", "text", T.StringType()),
))
TIP = Entity("tip", TIP_SCHEMA, False, (
    ("compliment_count", "compliment_count", T.LongType()),
    ("tip_text", "text", T.StringType()),
))

ENTITIES = {e.name: e for e in (CHECKIN, REVIEW, TIP)}


def entity(name: str | Entity) -> Entity:
    """Look up a fact by name; raises ValueError for an unknown one."""
    if isinstance(name, Entity):
        return name
    try:
        return ENTITIES[name]
    except KeyError:
        raise ValueError(f"unknown entity {name!r}; expected one of {sorted(ENTITIES)}") from None
