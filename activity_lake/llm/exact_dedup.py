"""Exact deduplication of texts with an extendible-hash index on shared files.

Two texts are equal when they are identical after deleting white space. A
directory of slots, addressed by the leading bits of a text's 64-bit hash, points
to buckets: while a bucket holds more bytes than its capacity, the directory
doubles and the bucket splits. A bucket is a contiguous range of hash keys. Texts
are sent to the owner task of their bucket and key, which compares them byte by
byte and chains those that differ. The index keeps each key's chain. It decides
which texts are equal: a key with one text in its chain stands for that text, and
only rows under a longer chain look up their place in it.

Copies collapse on the map side before any shuffle, so a group that holds a
third of all rows sends one text per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import join_groups, materialise, shared_path, unused

WHITE_SPACE = "[\\x20\\x09-\\x0D]+"

#: The directory has at most 2 ** MAX_DEPTH slots; a fuller bucket keeps its entries, with more owner tasks.
MAX_DEPTH = 12


def normalised(text: Column) -> Column:
    """The text without white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _key(norm: Column) -> Column:
    return F.xxhash64(norm)


def _slot(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth).cast("int")


def directory(sizes: dict[int, int], capacity: int) -> list[int]:
    """Bucket number of each directory slot.

    ``sizes`` has the bytes under each MAX_DEPTH-bit prefix. Every bucket starts
    at the first prefix it covers, which is also its number.
    """
    before = [0]
    for prefix in range(1 << MAX_DEPTH):
        before.append(before[-1] + sizes.get(prefix, 0))
    slots, local = [0], [0]
    depth = 0
    while depth < MAX_DEPTH:
        width = 1 << (MAX_DEPTH - depth)
        full = {b for b, d in zip(slots, local) if d == depth and before[b + width] - before[b] > capacity}
        if not full:
            break
        slots, local = [b for b in slots for _ in (0, 1)], [d for d in local for _ in (0, 1)]
        depth += 1
        for i in range(0, len(slots), 2):
            if slots[i] in full:
                slots[i + 1] = slots[i] + width // 2
                local[i] = local[i + 1] = depth
    return slots


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = 256 << 20) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id`` (the row with most code points in its
    original text, then the least id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. NULL texts are empty texts. A NULL id
    loses to any other. Rows repeated with their id each count in ``group_size``
    and share their other values. Further input columns play no part; an empty
    table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(F.col(id_col).alias("doc_id"), F.char_length(text).alias("length"), normalised(F.col(text_col)).alias("norm"))
    entries = materialise(
        read.select("doc_id", "length", F.octet_length("norm").alias("bytes"), _key(F.col("norm")).alias("key"),
                    F.sha2("norm", 256).alias("text_sha256")), "text-entries")
    chained = materialise(_index(read, entries, capacity).where(F.size("chain") > 1)
                          .select("key", F.posexplode("chain").alias("place", "text_sha256")), "text-chains")

    placed = (entries.join(chained, ["key", "text_sha256"], "left")
              .select("doc_id", "length", "text_sha256", "key", F.coalesce("place", F.lit(0)).alias("place")))
    first = F.min(F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    groups = materialise(placed.groupBy("key", "place").agg(F.count("*").alias("group_size"), first.alias("first"))
                         .select("key", "place", "group_size", F.col("first.doc_id").alias("keep_id")), "text-groups")
    return (join_groups(placed, groups, ["key", "place"], "group_size")
            .select("doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"))


def _index(read: DataFrame, entries: DataFrame, capacity: int) -> DataFrame:
    """The stored index: each key's bucket and its chain, the digests of the different texts under it."""
    texts = entries.groupBy("key").agg(F.max("bytes").alias("bytes"))
    sizes = texts.groupBy(_slot(F.col("key"), MAX_DEPTH).alias("prefix")).agg(F.sum("bytes")).collect()
    slots = directory({r[0]: r[1] for r in sizes}, capacity)
    depth = len(slots).bit_length() - 1
    bucket = F.get(F.array(*map(F.lit, slots)), _slot(F.col("key"), depth)) if depth else F.lit(0)
    path = shared_path(read.sparkSession, "text-index")
    (read.select(_key(F.col("norm")).alias("key"), "norm").withColumn("bucket", bucket)
     .groupBy("bucket", "key").agg(F.collect_set("norm").alias("texts"))
     .select("bucket", "key", F.transform("texts", lambda t: F.sha2(t, 256)).alias("chain"))
     .repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key")
     .write.partitionBy("bucket").parquet(path))
    return read.sparkSession.read.schema("key long, chain array<string>, bucket int").parquet(path)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    entry = unused(docs, "_entry")
    groups = duplicate_groups(docs, id_col, text_col)
    kept = groups.where("kept").select(F.concat_ws(" ", "text_sha256", F.col("doc_id").cast("string")).alias(entry))
    digest = F.sha2(normalised(F.col(text_col)), 256)
    return (docs.withColumn(entry, F.concat_ws(" ", digest, F.col(id_col).cast("string")))
            .join(kept, entry, "left_semi").dropDuplicates([entry]).drop(entry))
