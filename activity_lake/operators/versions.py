"""Changing dimensions: listing upserts, version history, point-in-time joins,
and merging re-sent reviews into a review store.

"Latest" is always a max over an explicit ordering key computed per key with
``max_by`` in one aggregation, so no key's changes are collected into a list.
The point-in-time join buckets versions by month so that a review is compared
only with the versions in force during its month, never with a business's
whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.functions.times import event_time

CHANGED = ("name", "stars", "review_count", "is_open", "categories")
BUSINESS_COLUMNS = ("business_id", "name", "address", "city", "state", "postal_code", "latitude",
                    "longitude", "stars", "review_count", "is_open", "categories")


def latest_changes(updates: DataFrame) -> DataFrame:
    """The winning change per business_id: greatest updated_at, then update_id."""
    order = F.struct("updated_at", "update_id")
    payload = F.struct("update_id", "updated_at", "op", *CHANGED)
    return (updates.groupBy("business_id").agg(F.max_by(payload, order).alias("c"))
            .select("business_id", "c.*"))


def business_upsert(business: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply listing changes: deletes drop every row of an id, upserts replace the
    changed columns (NULL included) of every row of an id or add a new row."""
    latest = latest_changes(updates).select(
        "business_id", F.col("op").alias("_op"), *[F.col(c).alias(f"_new_{c}") for c in CHANGED])
    current = business.select(*BUSINESS_COLUMNS, F.lit(True).alias("_listed"))
    joined = current.join(latest, "business_id", "full_outer")
    upsert = F.col("_op") == "upsert"
    cols = []
    for c in BUSINESS_COLUMNS:
        if c == "business_id":
            cols.append(F.col(c))
        elif c in CHANGED:
            cols.append(F.when(upsert, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    keep = (F.col("_op").isNull() & F.col("_listed")) | upsert
    return joined.where(keep).select(*cols)


def business_history(updates: DataFrame) -> DataFrame:
    """One version per upsert, valid from its updated_at to the next change's.

    A window per business orders its changes; the volume per business is the
    number of listing changes, not of events.
    """
    w = Window.partitionBy("business_id").orderBy("updated_at", "update_id")
    ordered = updates.select("*", F.lead("updated_at").over(w).alias("valid_to"))
    return (ordered.where(F.col("op") == "upsert")
            .select("update_id", "business_id", F.col("updated_at").alias("valid_from"), "valid_to",
                    *CHANGED, F.col("valid_to").isNull().alias("is_current")))


def version_intervals(updates: DataFrame) -> DataFrame:
    """Every change as an interval [valid_from, valid_to); deletes carry no values."""
    w = Window.partitionBy("business_id").orderBy("updated_at", "update_id")
    return updates.select("business_id", "update_id", "op", "name", "stars", "is_open",
                          F.col("updated_at").alias("valid_from"),
                          F.lead("updated_at").over(w).alias("valid_to"))


def _month(c):
    return F.trunc(F.to_date(c), "month")


def enrich_reviews_as_of(review: DataFrame, updates: DataFrame) -> DataFrame:
    """Each review with the listing version in force when it was written.

    Closed intervals are exploded over the months they overlap and joined on
    (business_id, month) plus the range condition; each business's open,
    current version is joined on business_id alone. A review thus meets only
    the versions of its own month.
    """
    iv = version_intervals(updates).where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    closed = (iv.where(F.col("valid_to").isNotNull())
              .select("*", F.explode(F.sequence(_month("valid_from"), _month("valid_to"),
                                                F.expr("interval 1 month"))).alias("bucket")))
    current = iv.where(F.col("valid_to").isNull())
    r = review.select("review_id", "business_id", event_time("date").alias("review_time"))
    r = r.select("*", _month("review_time").alias("bucket"))
    values = ["update_id", "op", "name", "stars", "is_open"]
    in_closed = (r.alias("r").join(
        closed.alias("v"),
        (F.col("r.business_id") == F.col("v.business_id")) & (F.col("r.bucket") == F.col("v.bucket"))
        & (F.col("r.review_time") >= F.col("v.valid_from")) & (F.col("r.review_time") < F.col("v.valid_to")),
        "left")
        .select("r.*", *[F.col(f"v.{c}").alias(f"c_{c}") for c in values]))
    both = (in_closed.alias("r").join(
        current.alias("o"),
        (F.col("r.business_id") == F.col("o.business_id")) & (F.col("r.review_time") >= F.col("o.valid_from")),
        "left")
        .select("r.*", *[F.col(f"o.{c}").alias(f"o_{c}") for c in values]))
    op = F.coalesce("c_op", "o_op")
    live = op == "upsert"

    def pick(c: str):
        return F.when(live, F.coalesce(F.col(f"c_{c}"), F.col(f"o_{c}")))

    # A closed interval and the open one never both match: the open one starts
    # where the last closed one ends.
    return both.select("review_id", "business_id", "review_time",
                       pick("update_id").alias("update_id"), pick("name").alias("name"),
                       pick("stars").alias("stars"), pick("is_open").alias("is_open"))


REVIEW_FIELDS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date")


def merge_reviews(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert review changes into a review table keyed by review_id.

    ``changes`` holds the review fields plus ``delivery_day``, ``file_name`` and
    ``line_no``; the latest change per review_id (by that order) replaces all
    fields of the base row or adds a row. ``source`` says which side won.
    """
    b = base.dropDuplicates(["review_id"]).select(
        *REVIEW_FIELDS, F.lit(0).alias("_side"), F.lit(None).cast("string").alias("delivery_day"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_no"),
        F.lit("review").alias("source"))
    c = changes.where(F.col("review_id").isNotNull()).select(
        *REVIEW_FIELDS, F.lit(1).alias("_side"), "delivery_day", "file_name", "line_no",
        F.lit("feed").alias("source"))
    u = b.unionByName(c)
    order = F.struct("_side", "delivery_day", "file_name", "line_no")
    payload = F.struct(*[c for c in REVIEW_FIELDS if c != "review_id"], "source")
    return (u.groupBy("review_id").agg(F.max_by(payload, order).alias("w"))
            .select("review_id", "w.*"))
