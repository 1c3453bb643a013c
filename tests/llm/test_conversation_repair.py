"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

from activity_lake.llm.conversation_repair import align, repair, repair_report


def _search(turns: str) -> tuple[int, str]:
    """Tries every edit at every turn, up to four insertions in a row."""
    @lru_cache(None)
    def best(i, state, inserted):
        due = "a" if state == "open" else "u"
        after = {"u": "open", "a": "closed"}[due]
        ways = [(0, "")] if i == len(turns) and state in ("start", "closed") else []
        add = lambda cost, edit, rest: ways.append((cost + rest[0], edit + rest[1]))
        if i < len(turns):
            t = turns[i]
            add(4, "D", best(i + 1, state, 0))
            if t != "x":
                if state == "start" and t in "sS":
                    add(3 * t.isupper(), "K", best(i + 1, "system", 0))
                keep = t.lower() == due
                add(3 * t.isupper() + 3 * (not keep), "K" if keep else "R", best(i + 1, after, 0))
        if inserted < 4:
            add(3, "I", best(i, after, inserted + 1))
        return min(ways, default=(10 ** 9, ""))

    return best(0, "start", 0)


def test_cheapest_repairs():
    rng = random.Random(1)
    for _ in range(1500):
        turns = "".join(rng.choices("suaUAoxS", weights=[1, 5, 5, 1, 1, 1, 1, 0.5], k=rng.randrange(12)))
        assert align(turns) == _search(turns) == align(turns, max_banded=-1), turns


def test_long_conversations_have_the_same_repair_either_way():
    rng = random.Random(2)
    turns = "".join("ua"[i % 2] if rng.random() > 0.2 else rng.choice("uaUAx") for i in range(190))
    assert align(turns) == align(turns, max_banded=-1)
    cost, audit = align("u" * 50_001)
    assert cost == 75_003 and len(audit) == 50_002 and audit.count("I") == 1


def test_repair(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 3, "user", " \t"), (1, 4, "assistant", "Hi!"), (1, 4, "assistant", "Hi!"),
            (2, None, None, "Who?"), (2, None, "user", None), (3, 5, "assistant", "Late."), (None, 1, "user", "No id?"), (4, 0, "user", "")]
    given = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, key string")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(given).collect()}
    assert got == {
        1: (1, 1, 1, 1, 2, 11, "KKDKD", digest("system:Be kind.", "user:Hello", "assistant:Hi!")),
        2: (0, 1, 0, 0, 1, 8, "DD", digest()),
        3: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Late.")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:No id?", "assistant:")),
        4: (0, 1, 0, 0, 0, 4, "D", digest())}
    turns = repair(given)[1].where("key = 'c1'").orderBy("place").select("place", "role").collect()
    assert [tuple(t) for t in turns] == [(0, "system"), (1, "user"), (2, "assistant")]
    assert repair_report(given.limit(0)).count() == 0
