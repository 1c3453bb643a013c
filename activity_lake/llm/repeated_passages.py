"""Removal of passages that occur more than once anywhere in a corpus.

Every byte covered by a string of LENGTH bytes that also starts elsewhere goes.
Suffix arrays find such strings, but only over the few parts of texts that need
them:

* Equal texts are merged first; they count as copies of one text.
* The starts of all strings of LENGTH bytes are cut into runs that share the
  least hash of the 32-byte pieces within them, their anchor. Equal strings have
  equal anchors. A run that occurs twice is repeated as a whole, and one whose
  anchor occurs nowhere else, nor twice within the run, holds nothing repeated.
* Where an anchor has different runs, or a run holds its anchor's piece twice,
  as in ``aaaa...``, each of these runs is sent once to a shard of bounded size. A shard sorts its suffixes by Larsson-Sadakane refinement and
  compares neighbours by Kasai's common prefixes.
* An anchor with more runs than a shard takes is spread over several shards.
  The strings of these are merged by binary search in their sorted fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import join_groups, materialise

LENGTH = 200
ANCHOR = 32
#: Bytes of run text that one shard sorts.
SHARD_BYTES = 2 << 20
#: Runs are at most this long, and texts are read in segments of this many bytes.
MAX_RUN, SEGMENT = 1000, 1 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93)]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD[1]
    return h ^ (h >> np.uint64(29))


def _eights(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as one number."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,)).astype(np.uint64)


def piece_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ANCHOR-byte piece from each position on."""
    e, n = _eights(data), len(data) - ANCHOR + 1
    return _mixed(sum(e[8 * i:8 * i + n] * c for i, c in enumerate(_ODD)))


def anchors(pieces: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each start of a ``length``-byte string, the least of the hashes ``pieces`` within it."""
    least = pieces
    width, wanted = 1, length - ANCHOR + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    rest = wanted - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def runs(data: bytes, sizes: list[int], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs in texts that lie one after another.

    Returns the text number, first start in ``data``, number of starts and anchor
    of each, and whether the anchor's piece occurs more than once within the run.
    """
    pieces = piece_hashes(np.frombuffer(data, np.uint8))
    least = anchors(pieces, length)
    ends = np.cumsum(sizes)
    text = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.minimum(np.append(first[1:], len(least)), ends[text[first]] - length + 1) - first
    first, count = first[count > 0], count[count > 0]
    parts = (count - 1) // MAX_RUN + 1
    at = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, count = np.repeat(first, parts) + at * MAX_RUN, np.minimum(np.repeat(count, parts) - at * MAX_RUN, MAX_RUN)
    anchor, last = least[first], first + count - 1
    within = np.lib.stride_tricks.sliding_window_view(pieces, length - ANCHOR + 1)
    earliest = first + np.argmax(within[first] == anchor[:, None], axis=1)
    latest = last + length - ANCHOR - np.argmax(within[last, ::-1] == anchor[:, None], axis=1)
    return text[first], first, count, anchor, earliest < latest


def _runs_of_texts(length: int):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def slab(parts: list[tuple[int, int, bytes]]) -> pd.DataFrame:
            data = b"".join(p[2] for p in parts)
            sizes = [len(p[2]) for p in parts]
            number, first, count, anchor, again = runs(data, sizes, length)
            before = np.cumsum(sizes) - sizes
            digest, view = xxhash.xxh64_intdigest, memoryview(data)
            prints = np.fromiter((digest(view[a:b]) for a, b in zip(first.tolist(), (first + count + length - 1).tolist())), np.uint64, len(first))
            start = first - before[number] + np.array([p[1] for p in parts])[number]
            return pd.DataFrame({"id": np.array([p[0] for p in parts])[number], "start": start, "n": count.astype(np.int32),
                                 "anchor": anchor.view(np.int64), "print": prints.view(np.int64), "again": again})

        for batch in batches:
            parts, held = [], 0
            for key, data in zip(batch["id"], batch["data"]):
                for at in range(0, len(data) - length + 1, SEGMENT):
                    part = data[at:at + SEGMENT + length - 1]
                    parts.append((key, at, part))
                    held += len(part)
                    if held >= SEGMENT:
                        yield slab(parts)
                        parts, held = [], 0
            if parts:
                yield slab(parts)
    return find


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, place of each suffix) by Larsson-Sadakane refinement.

    Suffixes are first ordered by their leading 8 bytes; each round orders the
    groups still tied at ``depth`` bytes by the places of the suffixes ``depth``
    further on. A place is the start of its group, so finished ones never move.
    """
    n, depth = len(data), 8
    key = _eights(np.append(data, np.zeros(7, np.uint8))).byteswap()
    order = np.argsort(key)
    key = key[order]
    place, slots = np.empty(n, np.int64), np.arange(n)
    while len(slots):
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        group = slots[new][np.cumsum(new) - 1]
        place[order[slots]] = group
        tied = ~(new & np.append(new[1:], True))
        slots, group = slots[tied], group[tied]
        suffix = order[slots]
        after = suffix + depth
        key = group * (n + 1) + np.where(after < n, place[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(key)
        order[slots], key = suffix[by_key], key[by_key]
        depth *= 2
    return order, place


def common_prefixes(data: np.ndarray, order: np.ndarray, place: np.ndarray, first: np.ndarray, count: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes, up to ``limit``, each suffix shares with the one before it in order.

    Kasai's rule: a suffix shares at most one byte less than the suffix that
    starts one byte earlier. Only the stretches ``first``, ``count`` are filled;
    all of them move on in step.
    """
    shared = np.zeros(len(data), np.int64)
    eights = _eights(np.append(data, np.zeros(limit + 8, np.uint8)))
    longest = np.argsort(-count, kind="stable")
    first, count = first[longest], count[longest]
    known = np.zeros(len(first), np.int64)
    for step in range(int(count.max(initial=0))):
        active = int(np.searchsorted(-count, -step))
        at, known = first[:active] + step, np.maximum(known[:active] - 1, 0)
        before = order[place[at] - 1]
        going = np.flatnonzero(place[at] > 0)
        while len(going):
            differ = eights[at[going] + known[going]] ^ eights[before[going] + known[going]]
            lowest = differ & (~differ + np.uint64(1))
            known[going] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(float)).astype(np.int64) // 8)
            going = going[(differ == 0) & (known[going] < limit)]
        known = np.minimum(known, np.minimum(limit, len(data) - np.maximum(at, before)))
        shared[at] = known
    return shared


def repeated_starts(pieces: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each piece of UTF-8 text, which of its ``length``-byte strings also start elsewhere in the pieces."""
    sizes = np.array([len(p) + 1 for p in pieces], np.int64)
    data = np.frombuffer(b"".join(p + b"\xff" for p in pieces), np.uint8)  # a byte that no text has
    first, count = np.cumsum(sizes) - sizes, np.maximum(sizes - length, 0)
    order, place = suffix_array(data)
    equal = np.flatnonzero(common_prefixes(data, order, place, first, count, length) >= length)
    hit = np.zeros(len(data), bool)
    hit[equal] = hit[order[place[equal] - 1]] = True
    return [hit[a:a + n] for a, n in zip(first, count)]


def _stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, number) of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).tolist()
    return [(a, b - a) for a, b in zip(edges[::2], edges[1::2])]


def _search_shard(length: int):
    """Repeated starts of a shard; for spread anchors also one place of each string with its fingerprint."""
    def search(shard: pd.DataFrame) -> pd.DataFrame:
        pieces, found, prints = list(shard["piece"]), [], {}
        for row, piece, flags in zip(shard.itertuples(), pieces, repeated_starts(pieces, length)):
            found += [(row.id, row.start + a, n, None, None) for a, n in _stretches(flags)]
            if row.spread:
                for i in range(row.n):
                    prints.setdefault((row.anchor, xxhash.xxh64_intdigest(piece[i:i + length]) - (1 << 63)), (row.id, row.start + i))
        found += [(*place, 1, *key) for key, place in prints.items()]
        out = pd.DataFrame(found, columns=["id", "start", "n", "anchor", "print"])
        return out.astype({"anchor": "Int64", "print": "Int64"})
    return search


def _merge_shards(part: pd.DataFrame) -> pd.DataFrame:
    """Places whose fingerprint another shard has, too."""
    both = part["print"].to_numpy() ^ part["anchor"].to_numpy()
    ordered = np.sort(both)
    return part[np.searchsorted(ordered, both, "right") - np.searchsorted(ordered, both) > 1][["id", "start", "n"]]


def repeated_starts_of_texts(texts: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(id, start, n): where repeated ``length``-byte strings start in texts ``(id long, data binary)``."""
    found = materialise(texts.select("id", "data").mapInPandas(_runs_of_texts(length), "id long, start long, n int, anchor long, print long, again boolean"), "runs")
    kinds = materialise(found.groupBy("anchor", "print").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "n")).alias("run"), F.first("again").alias("again")), "run-kinds")
    whole = join_groups(found, kinds.where("copies > 1").drop("run", "again"), ["anchor", "print"], "copies").select("id", "start", "n")

    mixed = materialise(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(F.col("run.n") + length).alias("bytes"),
                                                    F.bool_or(F.col("again") & (F.col("copies") == 1)).alias("again"))
                        .where("kinds > 1 OR again").drop("again"), "anchors")
    shards = (mixed.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes + 1
    spread = F.ceil(F.col("bytes") / shard_bytes)
    shard = F.pmod(F.xxhash64("anchor", F.pmod("print", spread)), F.lit(shards))
    wanted = (join_groups(kinds.select("anchor", "print", "run"), mixed, "anchor", "kinds")
              .select("run.id", F.struct("run.start", "run.n", "anchor", (spread > 1).alias("spread"), shard.alias("shard")).alias("run"))
              .groupBy("id").agg(F.collect_list("run").alias("runs")))  # no longer than the text
    pieces = (texts.select("id", "data").join(wanted, "id").select("id", "data", F.inline("runs"))
              .withColumn("piece", F.expr(f"substring(data, cast(start + 1 as int), n + {length - 1})")).drop("data"))
    searched = materialise(pieces.groupBy("shard").applyInPandas(
        _search_shard(length), "id long, start long, n int, anchor long, print long"), "searched")
    apart = searched.where("print IS NOT NULL")
    parts = apart.count() // (shard_bytes // 4) + 1
    across = apart.groupBy(F.pmod(F.xxhash64("anchor", "print"), F.lit(parts))).applyInPandas(_merge_shards, "id long, start long, n int")
    return whole.unionByName(searched.where("print IS NULL").select("id", "start", "n")).unionByName(across)


def _without(length: int):
    @F.pandas_udf("spans array<struct<first:long,n:long>>, kept binary")
    def cut(data: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(data, starts):
            edge = np.zeros(len(text) + 1, np.int64)
            for p in places:
                edge[p["start"]] += 1
                edge[p["start"] + p["n"] + length - 1] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            out.append(([{"first": a, "n": n} for a, n in _stretches(gone)], np.frombuffer(text, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["spans", "kept"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per input row: the bytes of its text that repeat, and what is left of it.

    Columns: ``doc_id``, ``n_bytes`` of the text in UTF-8, its ``text_sha256``, the
    removed ``spans`` (first byte, number of bytes) and ``kept``, the remaining
    bytes, or NULL if all remain. A NULL text is empty. Rows repeated with their
    id are copies like any other. NULL ids stay NULL, further columns play no part
    and an empty table gives no rows.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.encode(F.coalesce(text_col, F.lit("")), "UTF-8").alias("data")).withColumn("text_sha256", F.sha2("data", 256))
    texts = materialise(read.groupBy("text_sha256").agg(F.count("*").alias("copies"), F.first("data").alias("data"))
                        .withColumn("id", F.monotonically_increasing_id()), "texts")
    starts = repeated_starts_of_texts(texts.where(F.octet_length("data") >= length), length, shard_bytes)
    partly = (starts.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("starts"))
              .join(texts.where("copies = 1").select("id", "data"), "id")
              .select("id", _without(length)("data", "starts").alias("cut")).select("id", "cut.*"))
    size = F.octet_length("data").cast("long")
    copied = (F.col("copies") > 1) & (size >= length)
    results = materialise(
        texts.select("id", "text_sha256", "copies", size.alias("n_bytes"), copied.alias("copied")).join(partly, "id", "left")
        .select("text_sha256", "copies", "n_bytes",
                F.when(F.col("copied"), F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("n"))))
                .otherwise(F.coalesce("spans", F.array().cast("array<struct<first:long,n:long>>"))).alias("spans"),
                F.when(F.col("copied"), F.lit(b"")).otherwise(F.col("kept")).alias("kept")), "repeats")
    return (join_groups(read.select("doc_id", "text_sha256"), results, "text_sha256", "copies")
            .select("doc_id", "n_bytes", "text_sha256", "spans", "kept"))
