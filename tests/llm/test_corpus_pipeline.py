"""The whole clean-up on a small corpus with odd rows; all texts and card numbers are made up for the test."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline
from activity_lake.llm import packing, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _score string, _evidence string, _entry string"


def _rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=90)) + "." for _ in range(240)]
    toxic = [t + " you vilest dreck" if i % 4 == 0 else t for i, t in enumerate(texts)]
    more = [None, "", texts[1], texts[1].replace(" ", "\n"), texts[2] + " Card 4111 1111 1111 1111.", " " * 1_500_000 + "x", "word " * 30_000]
    rows = [(i, t, "en", "s", len(t or ""), "a", "b", "c") for i, t in enumerate([*toxic, *more])]
    return [*rows, (None, texts[3] + " first", "en", "s", 1, "a", "b", "c"), (None, texts[5][::-1], None, None, None, None, None, None)]


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_and_the_whole_run(spark, scratch, empty):
    rows = [] if empty else _rows()
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int("dreck" in (r[1] or "")), 1) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, toxic long, quality long").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")

    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    kept = [tuple(r) for r in docs.collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        got = [tuple(r) for r in docs.collect()]
        if name == "toxicity":
            want = [r for r in kept if "dreck" not in (r[1] or "")]
        elif name == "exact dedup":
            best = {}
            for r in kept:
                rank = (-len(r[1] or ""), r[0] is None, r[0] or 0)
                best[bare(r[1])] = min(best.get(bare(r[1]), (rank, r)), (rank, r), key=lambda x: x[0])
            want = [r for _, r in best.values()]
        elif name == "near-duplicates":
            want = []
            for r in sorted(kept, key=lambda r: (r[0] is None, r[0] or 0)):
                prints = simhash.fingerprint(r[1])
                if all((prints ^ simhash.fingerprint(w[1])).bit_count() > simhash.MAX_DISTANCE for w in want):
                    want.append(r)
        else:
            masked = [(r, r[1] and r[1].replace("4111 1111 1111 1111", "<CARD>")) for r in kept]
            want = [(r[0], t, r[2], r[3], None if t is None else len(t), *r[5:]) for r, t in masked]
        assert sorted(got, key=str) == sorted(want, key=str), name
        kept = got

    pieces = corpus_pipeline.run(spark, scratch).collect()
    encoder = packing.Encoder(os.environ["TOKENIZER_DIR"])
    assert sum(p.length for p in pieces) == sum(len(encoder.encode(r[1] or "")) + 1 for r in kept)
