"""Removal of repeated passages against a plain search; all texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from activity_lake.llm import repeated_passages


def _plain(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    often = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = Counter()
    for (doc, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if often[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out[doc, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    """Texts that share parts of one passage, copies, periodic and short texts, NULL and repeated ids."""
    rng = random.Random(1)
    passage = " ".join(str(rng.random()) for _ in range(40))
    rows = []
    for i in range(300):
        text = "".join(rng.choices("abcdé ", k=rng.randrange(900)))
        if i % 3 == 0:
            at = rng.randrange(300)
            text = text[:100] + passage[at:at + rng.randrange(50, 600)] + text[100:]
        rows.append((i, text))
    return rows + [(1000, None), (1001, ""), (1002, "a" * 5000), (1003, "ab" * 900), (None, rows[3][1]), (3, rows[3][1]), (3, rows[3][1]),
                   (1004, "x" * 199), (1005, "x" * 199)]


@pytest.mark.parametrize("shard_bytes", [repeated_passages.SHARD_BYTES, 3000])
def test_repeats_are_removed_exactly(spark, rows, shard_bytes):
    docs = spark.createDataFrame([(i, t, b"x", 1) for i, t in rows], "doc_id long, text string, data binary, id int").repartition(5)
    got = repeated_passages.remove_repeats(docs, shard_bytes=shard_bytes).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(s.n for s in r.spans), len(r.spans),
                    r.text_sha256 if r.kept is None else hashlib.sha256(r.kept).hexdigest()) for r in got) == _plain(rows, 200)
    assert repeated_passages.remove_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["a" * 300, "ab" * 150, "x" + "=-" * 101, "0123456789" * 50, ("word " * 9 + "\n") * 8])
def test_passages_that_overlap_their_own_repeat_are_removed(spark, text):
    """A text alone in its corpus, short enough that all its strings share one anchor."""
    rows = [(1, text), (2, "".join(random.Random(3).choices("abcdefgh ", k=700)))]
    got = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_bytes, sum(s.n for s in r.spans), len(r.spans),
                    r.text_sha256 if r.kept is None else hashlib.sha256(r.kept).hexdigest()) for r in got) == _plain(rows, 200)


def test_suffix_arrays_find_all_repeated_strings():
    rng = random.Random(2)
    for _ in range(150):
        length, letters = rng.choice([33, 40, 64]), rng.choice(["a", "ab", "abcdefgh"])
        pieces = ["".join(rng.choices(letters, k=rng.randrange(150))).encode() for _ in range(rng.randrange(1, 8))]
        pieces.append(b"xyz" + rng.choice(pieces) + b"q")
        often = Counter(p[i:i + length] for p in pieces for i in range(len(p) - length + 1))
        for piece, found in zip(pieces, repeated_passages.repeated_starts(pieces, length)):
            assert found.tolist() == [often[piece[i:i + length]] > 1 for i in range(len(piece) - length + 1)]
