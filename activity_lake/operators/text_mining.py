"""Near-duplicate review texts via MinHash locality-sensitive hashing.

Texts become sets of 3-word shingles, each hashed once to 64 bits; the
``bands * rows`` MinHash functions are universal hashes (a*h + b) mod p of
that value, taken as the least value per set. Reviews whose
values agree on all rows of any band become candidate pairs through an
equi-join on the band's signature, and every candidate is then verified
with its exact Jaccard similarity. With 20 bands of 5 rows, a pair at
similarity 0.8 becomes a candidate with probability above 0.999.

Reviews with the same shingles share one set. Only distinct sets are
compared; their reviews are put back in at the end. Most signatures belong to a
single set, so those are dropped before sets are joined, and only sets that
remain bring their shingles to the comparison.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.config import ensure_checkpointing
from activity_lake.functions.text import WORD_CHARS
from activity_lake.operators.activity import distinct_reviews

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so multiplying by it loses nothing
PRIME = (1 << 31) - 1  # Mersenne prime; a * h stays below 2^62, so no overflow
_BLOCK = 256  # texts whose MinHash values are taken at once, few enough for the processor's cache


def shingle_sets(words: pa.Array, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct ``size``-word shingles of each text, one after another, and their number per text.

    ``words`` holds a list of word hashes for each text; fewer than ``size`` words give no shingle.
    """
    lengths = words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    w = words.flatten().to_numpy().view(np.uint64)
    text = np.repeat(np.arange(len(lengths)), lengths)
    first = np.flatnonzero(text[:len(text) - size + 1] == text[size - 1:]) if len(text) >= size else np.empty(0, np.int64)
    h = np.zeros(len(first), np.uint64)
    for i in range(size):
        h = (h + w[first + i]) * MIX
        h ^= h >> np.uint64(32)
    h, text = h.view(np.int64), text[first]
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.bincount(text[new], minlength=len(lengths))


def band_signatures(hashes: np.ndarray, starts: np.ndarray, coeffs: list[tuple[int, int]], rows: int) -> np.ndarray:
    """For each set, beginning at ``starts``, one LONG per band: a hash of the band's number and its ``rows`` MinHash values."""
    h = (hashes % PRIME).astype(np.uint64)
    prime, bits = np.uint64(PRIME), np.uint64(31)
    v, other = np.empty_like(h), np.empty_like(h)
    out = np.empty((len(starts), len(coeffs) // rows), np.uint64)
    for band in range(out.shape[1]):
        signature = np.full(len(starts), band + 1, np.uint64)
        for a, b in coeffs[band * rows:(band + 1) * rows]:
            np.add(np.multiply(h, np.uint64(a), out=v), np.uint64(b), out=v)
            # 2^31 leaves remainder 1: the high bits are added to the low ones, and p is taken off if that doesn't wrap.
            np.right_shift(v, bits, out=other)
            np.add(np.bitwise_and(v, prime, out=v), other, out=v)
            np.minimum(v, np.subtract(v, prime, out=other), out=v)
            signature = signature * MIX + np.minimum.reduceat(v, starts)
        out[:, band] = signature ^ (signature >> np.uint64(32))
    return out.view(np.int64)


def _hashed(coeffs: list[tuple[int, int]], rows: int):
    """UDF from word hashes to a text's shingle set, the set's id and band signatures; NULLs for texts without shingles."""
    @F.arrow_udf("struct<set_id:binary,key:bigint,sh:array<bigint>,bands:array<bigint>>")
    def hashed(words: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(words)
        ends = np.cumsum(sizes)
        full = np.flatnonzero(sizes)
        signatures = [np.empty((0, len(coeffs) // rows), np.int64)]
        for i in range(0, len(full), _BLOCK):
            some = full[i:i + _BLOCK]
            begin = ends[some[0]] - sizes[some[0]]
            signatures.append(band_signatures(hashes[begin:ends[some[-1]]], ends[some] - sizes[some] - begin, coeffs, rows))
        ids = [xxhash.xxh3_128_digest(hashes[e - n:e].tobytes()) if n else None for e, n in zip(ends, sizes)]
        keys = [int.from_bytes(i[:8], "little", signed=True) if i else None for i in ids]
        lists = lambda n, values: pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), pa.array(values))
        return pa.StructArray.from_arrays([
            pa.array(ids, pa.binary()), pa.array(keys, pa.int64()), lists(sizes, hashes),
            lists((sizes > 0) * (len(coeffs) // rows), np.concatenate(signatures).ravel())], ["set_id", "key", "sh", "bands"])

    return hashed


def near_duplicate_reviews(review: DataFrame, threshold: float = 0.8, bands: int = 20,
                           rows: int = 5, seed: int = 17) -> DataFrame:
    """Pairs of distinct reviews (a < b) whose shingle sets have Jaccard >= threshold.

    The hashed shingle set of each review is written once to the checkpoint
    folder, as later steps read it several times.
    """
    spark = review.sparkSession
    ensure_checkpointing(spark)
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, PRIME), rng.randrange(0, PRIME)) for _ in range(bands * rows)]
    words = F.array_remove(F.split(F.lower("text"), f"[^{WORD_CHARS}]+"), "")
    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    # Hashing takes long for the size of its input, so reviews are dealt to a fixed number of tasks.
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    docs = (distinct_reviews(review.repartition(tasks, "review_id")).select("review_id", _hashed(coeffs, rows)(word_hashes).alias("d"))
            .select("review_id", "d.*").checkpoint().where(F.col("set_id").isNotNull()))

    banded = docs.select("key", F.explode("bands").alias("sig"))
    shared = (banded.groupBy("sig").agg(F.min("key").alias("least"), F.max("key").alias("most"))
              .where(F.col("least") < F.col("most")).select("sig"))
    meeting = banded.join(shared, "sig").distinct().checkpoint()
    cand = (meeting.withColumnRenamed("key", "key_a").join(meeting.withColumnRenamed("key", "key_b"), "sig")
            .where(F.col("key_a") < F.col("key_b")).select("key_a", "key_b").distinct().checkpoint())
    compared = cand.select(F.explode(F.array("key_a", "key_b")).alias("key")).distinct()
    sets = docs.select("key", "set_id", "sh").join(compared, "key", "left_semi").dropDuplicates(["set_id"]).checkpoint()
    full = cand.join(sets.toDF("key_a", "set_a", "sa"), "key_a").join(sets.toDF("key_b", "set_b", "sb"), "key_b")
    jaccard = F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))
    similar = full.select("set_a", "set_b", jaccard.alias("jaccard")).where(F.col("jaccard") >= threshold)

    members = docs.select("set_id", "review_id")
    left, right = members.toDF("set_a", "a"), members.toDF("set_b", "b")
    across = similar.join(left, "set_a").join(right, "set_b").select(
        F.least("a", "b").alias("review_a"), F.greatest("a", "b").alias("review_b"), "jaccard")
    within = left.join(right, (F.col("set_a") == F.col("set_b")) & (F.col("a") < F.col("b"))).select(
        F.col("a").alias("review_a"), F.col("b").alias("review_b"), F.lit(1.0).alias("jaccard"))
    return across.unionByName(within)
