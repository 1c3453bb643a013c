"""Packing of documents into token sequences of a fixed length with little padding.

Documents are tokenized where they lie. Each is cut into full windows, which are
sequences of their own, and a remainder. Only the lengths of the remainders are
shuffled: they are dealt evenly into groups of bounded size, and each group is
packed by best-fit decreasing. A segment tree over the remaining capacities
finds the tightest open window that still takes a piece.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise

WINDOW = 1024
END_OF_TEXT = "<|endoftext|>"
#: Pieces that one task packs at a time.
GROUP_PIECES = 50_000
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = "start long, length long, ids_crc32 long, doc_tokens long"


def load_encoder(tokenizer_dir: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of ``byte_bpe_50k``; the end-of-text mark is one token, also inside a text."""
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


class Encoder:
    """Token ids of whole texts.

    The fast encoder gives up on white space of about a million characters in a
    row; such a text goes to the slower library that the vocabulary comes from.
    """

    def __init__(self, tokenizer_dir: str):
        self.folder = tokenizer_dir
        self.fast = load_encoder(tokenizer_dir)
        self.patient: tokenizers.Tokenizer | None = None

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            if self.patient is None:
                self.patient = tokenizers.Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
                self.patient.no_truncation()
                self.patient.no_padding()
            return self.patient.encode(text, add_special_tokens=False).ids


def cut(ids: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int]]:
    """Full windows and the remainder of a document as (start, length, crc32 of the ids, tokens of the document)."""
    data = ids.astype("<u4")
    return [(i, len(part), zlib.crc32(part.tobytes()), len(ids)) for i in range(0, len(ids), window) for part in (data[i:i + window],)]


def best_fit_decreasing(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset) of each piece; pieces are placed by falling length.

    Leaf ``c`` of the tree counts open windows with capacity ``c`` left, so the
    tightest fit is the first leaf from the piece's length up that isn't empty.
    """
    size = 1 << window.bit_length()
    tree = [0] * (2 * size)
    open_windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(capacity: int, n: int) -> None:
        node = capacity + size
        while node:
            tree[node] += n
            node >>= 1

    def tightest(length: int) -> int:
        node = length + size
        if tree[node]:
            return length
        while node > 1 and (node & 1 or not tree[node + 1]):
            node >>= 1
        if node <= 1:
            return -1
        node += 1
        while node < size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - size

    number, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        capacity = tightest(length)
        if capacity < 0:
            capacity, where = window, used
            used += 1
        else:
            where = open_windows[capacity].pop()
            add(capacity, -1)
        number[i], offset[i] = where, window - capacity
        if capacity > length:
            open_windows[capacity - length].append(where)
            add(capacity - length, 1)
    return number, offset


def pieces(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Pieces of each document: its token ids and a closing ``end_id``, cut into full windows and a remainder."""
    @F.pandas_udf(f"array<struct<{_PIECE.replace(' ', ':').replace(',:', ',')}>>")
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(tokenizer_dir)
        for texts in batches:
            out = []
            for text in texts:
                ids = encoder.encode(text or "")
                out.append([dict(zip(("start", "length", "ids_crc32", "doc_tokens"), p)) for p in cut(np.array([*ids, end_id]))])
            yield pd.Series(out)

    return docs.select(F.col(id_col).alias("doc_id"), F.inline(tokenize(F.col(text_col))))


def pack(docs: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A NULL or empty text is the closing token alone. Repeated rows are packed as
    separate documents; NULL ids stay NULL. An empty table gives no rows.
    """
    cut_up = materialise(pieces(docs, tokenizer_dir, id_col, text_col, end_id).withColumn("row", F.monotonically_increasing_id()), "pieces")
    full = cut_up.where(f"length = {WINDOW}").select(*_COLUMNS[:-2], F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    rest = cut_up.where(f"length < {WINDOW}")
    groups = max(1, -(-rest.count() // group_pieces))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        number, offset = best_fit_decreasing(rows["length"].to_numpy())
        # The row of a window's first piece names it; full windows are named the same way, so names never clash.
        first = rows["row"].to_numpy()[offset == 0][np.argsort(number[offset == 0])]
        return rows.assign(sequence_id=first[number], offset=offset)[list(_COLUMNS)]

    id_type = cut_up.schema["doc_id"].dataType.simpleString()
    packed = (rest.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group")
              .applyInPandas(pack_group, f"doc_id {id_type}, {_PIECE}, sequence_id long, offset long"))
    return full.unionByName(packed)


_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
