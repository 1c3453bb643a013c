"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; documents are linked when theirs differ in few bits.
Equal fingerprints form one class first, so copies are never paired. Two
fingerprints that differ in at most 2 bits differ in at most 1 bit in one of
their two halves. Each half is indexed under its 32 variants with one bit left
out, and such halves meet in an equality join on the variant:

* a variant shared by two fingerprints gives one pair, which is verified;
* a variant shared by more is searched again by midpoints. Two fingerprints
  differ in at most 2 bits exactly when some value is within 1 bit of both, and
  at most 65 fingerprints are within 1 bit of a value, so crowded variants cost
  work in proportion to their members and lose no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise, unused
from activity_lake.operators.graph import connected_components

HASH_SEED = 42
MAX_DISTANCE = 2
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles, unsigned; 0 for a text without words.

    A-Z are lower-cased and words split at ASCII white space. A shorter text is
    one shingle. A bit is 1 when more than half of the shingle hashes set it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), HASH_SEED) for s in shingles), np.uint64, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[i:i + _BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def _digest(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp, digest): the fingerprint of each row as a signed LONG, and a hash of its exact text."""
    @F.pandas_udf("long")
    def fp(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield pd.Series(values.view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), fp(F.col(text_col)).alias("fp"), _digest(text_col).alias("digest"))


def close_pairs(values: DataFrame) -> DataFrame:
    """Links (u, v) that connect all distinct LONGs ``fp`` within MAX_DISTANCE bits of each other.

    Every returned pair is that close. Of a crowd around one value only links to
    its least member are returned, which connect the same fingerprints.
    """
    variant = F.expr("""explode(transform(sequence(0, 63), i ->
        shiftleft(cast(i as long), 32) | (shiftrightunsigned(fp, i div 32 * 32) & 4294967295L & ~shiftleft(1L, i % 32))))""")
    # 64 rows come from each value, so the values are spread over all tasks first.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = values.repartition(tasks).select(variant.alias("variant"), "fp")
    shared = materialise(variants.groupBy("variant").agg(F.count("*").alias("n"), F.min("fp").alias("u"), F.max("fp").alias("v"))
                         .where("n > 1"), "variants")
    pairs = shared.where(f"n = 2 AND bit_count(u ^ v) <= {MAX_DISTANCE}").select("u", "v")

    # The number of crowded variants grows with the corpus, so they are never broadcast.
    crowded = (variants.join(shared.where("n > 2").select("variant").hint("merge"), "variant", "left_semi")
               .select("fp").distinct())
    middle = F.expr("explode(concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i))))")
    around = (crowded.select(middle.alias("middle"), "fp").groupBy("middle").agg(F.collect_list("fp").alias("near"))
              .where("size(near) > 1"))
    links = around.select(F.array_min("near").alias("u"), F.explode("near").alias("v")).where("u <> v")
    return pairs.union(links).distinct()


def _with_component(classes: DataFrame) -> DataFrame:
    """Distinct fingerprints ``fp`` with the label of the group that their links connect."""
    links = materialise(close_pairs(classes.select("fp")), "links")
    labels = connected_components(links).toDF("fp", "component")
    return classes.join(labels, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the least id that a chain of links reaches, the row's own
    included. NULL and empty texts have fingerprint zero and are linked like any
    other. Rows with a NULL id take part; their component has a NULL id only if
    no member has one. An empty table gives no rows.
    """
    marked = materialise(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    named = _with_component(classes)
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (marked.join(named.join(least, "component").select("fp", "component_id"), "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group, the one with the least id, all columns unchanged.

    A NULL id loses to any other; of different texts with the same id the one with
    the least hash stays. Every group keeps a row, whatever its ids are.
    """
    entry = unused(docs, "_entry")
    marked = materialise(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "digest")).alias("first")
    kept = (_with_component(marked.groupBy("fp").agg(first)).groupBy("component").agg(F.min("first").alias("first"))
            .select(F.concat_ws(" ", F.col("first.digest").cast("string"), F.col("first.doc_id").cast("string")).alias(entry)))
    return (docs.withColumn(entry, F.concat_ws(" ", _digest(text_col).cast("string"), F.col(id_col).cast("string")))
            .join(kept, entry, "left_semi").dropDuplicates([entry]).drop(entry))
