"""Repair of conversations whose turns don't alternate.

A sound conversation has roles ``(s?(ua)+)?``: perhaps a system turn, then user
and assistant in turn. The turns of a conversation are aligned with the
alternating string of each feasible length by Wagner-Fischer dynamic programming.
Strings of all lengths end alike, so one table over (turns left, letters left)
serves them all; a Ukkonen band, from the cost of a simple repair, bounds it. The
cheapest alignments are traced together, and the least audit, their string of
edits, decides between equal ones.

Long conversations are safe: Spark sorts the turns, tasks read them as a stream,
and the table keeps one small row per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: In longer conversations, lengths that are both even or both odd share a column of the table: exact, with three columns in all.
MAX_BANDED_TURNS = 200
_NEVER = 1 << 60
_SPACE = " \t\n\x0b\x0c\r"


def _columns(turns: str, banded: bool) -> tuple[list[range], dict[int, tuple[int, ...]]]:
    """For each number of turns gone, the numbers of letters left that can matter; and which may follow each."""
    if not banded:
        return [range(3)] * (len(turns) + 1), {1: (0, 2), 2: (1,)}
    left = [0]
    for t in reversed(turns):
        left.append(left[-1] + (t != "x"))
    left.reverse()
    # A simple repair: delete what must go, give all others the role that is due, add a last answer if one is missing.
    others = [t for t in turns if t != "x"]
    spare = sum(REROLE * (t.lower() != "ua"[i % 2]) + TRUNCATED * t.isupper() for i, t in enumerate(others)) + INSERT * (len(others) % 2)
    columns = [range(max(0, n - spare // DELETE - 1), n + spare // INSERT + 2) for n in left]
    return columns, {j: (j - 1,) for j in range(1, columns[0].stop + len(turns))}


def align(turns: str, max_banded: int = MAX_BANDED_TURNS) -> tuple[int, str]:
    """(cost, audit) of the cheapest repair.

    Each turn is the initial of its role (``s``, ``u``, ``a``, else ``o``), a capital if
    its text is cut off, or ``x`` if it must go. The audit has one letter per edit:
    Delete, Insert, Keep, Rerole.
    """
    columns, after = _columns(turns, len(turns) <= max_banded)
    folded = len(turns) > max_banded

    def use(t: str, j: int) -> int:
        return (REROLE if t.lower() != "au"[j % 2 == 0] else 0) + TRUNCATED * t.isupper()

    # plain[i][j]: cost of making the last j letters from turns i on; opened[i][j]: the same with a system turn before them.
    plain: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
    opened: list[dict[int, int]] = [{} for _ in range(len(turns) + 1)]
    for i in range(len(turns), -1, -1):
        here, system = plain[i], opened[i]
        for j in columns[i]:
            if i == len(turns):
                here[j] = _NEVER if j else 0
                continue
            t, below = turns[i], plain[i + 1]
            here[j] = DELETE + below.get(j, _NEVER)
            system[j] = DELETE + opened[i + 1].get(j, _NEVER)
            if t != "x" and j:
                here[j] = min(here[j], use(t, j) + min(below.get(k, _NEVER) for k in after[j]))
            if t in "sS" and j and j % 2 == 0:
                system[j] = min(system[j], TRUNCATED * (t == "S") + below.get(j, _NEVER))
        for _ in range(1 + folded):
            for j in columns[i]:
                if j:
                    here[j] = min(here[j], INSERT + min(here.get(k, _NEVER) for k in after[j]))

    starts = [(plain, j) for j in columns[0] if j % 2 == 0] + [(opened, j) for j in columns[0] if j and j % 2 == 0]
    total = left = min(table[0].get(j, _NEVER) for table, j in starts)
    live = {(table is opened, j) for table, j in starts if table[0].get(j, _NEVER) == total}
    audit, i = [], 0
    while left or i < len(turns):
        moves: dict[tuple[str, int], set[tuple[bool, int]]] = {}
        for system, j in live:
            if i < len(turns):
                t = turns[i]
                if (opened if system else plain)[i + 1].get(j, _NEVER) + DELETE == left:
                    moves.setdefault(("D", DELETE), set()).add((system, j))
                if system and t in "sS" and plain[i + 1].get(j, _NEVER) + TRUNCATED * (t == "S") == left:
                    moves.setdefault(("K", TRUNCATED * (t == "S")), set()).add((False, j))
            if not system and j:
                for k in after[j]:
                    if plain[i].get(k, _NEVER) + INSERT == left:
                        moves.setdefault(("I", INSERT), set()).add((False, k))
                    if i < len(turns) and t != "x" and plain[i + 1].get(k, _NEVER) + use(t, j) == left:
                        edit = "K" if t.lower() == "au"[j % 2 == 0] else "R"
                        moves.setdefault((edit, use(t, j)), set()).add((False, k))
        (edit, cost), live = min(moves.items())
        audit.append(edit)
        left -= cost
        i += edit != "I"
    return total, "".join(audit)


def _in_order(turns: DataFrame, *order: str) -> DataFrame:
    return turns.repartition("key").sortWithinPartitions("key", *order)


def _audits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aligns each conversation of a stream in order."""
    key, seen = None, []
    for batch in batches:
        done = []
        for name, part in batch.groupby("key", sort=False)["fault"]:
            if name != key:
                if key is not None:
                    done.append((key, *align("".join(seen))))
                key, seen = name, []
            seen.append("".join(part))
        yield pd.DataFrame(done, columns=["key", "cost", "audit"])
    if key is not None:
        yield pd.DataFrame([(key, *align("".join(seen)))], columns=["key", "cost", "audit"])


def _edited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Applies audits to a stream in order, where each conversation's audit comes before its turns."""
    columns = ["key", "place", "role", "text"]
    key, audit, at, place, odd = None, "", 0, 0, 0

    def due() -> str:
        return "assistant" if (place - odd) % 2 else "user"

    for batch in batches:
        out = []
        for name, position, role, text in zip(batch["key"], batch["position"], batch["role"], batch["text"]):
            if not position:
                for _ in audit[at:]:
                    out.append((key, place, due(), ""))
                    place += 1
                key, audit, at, place = name, text, 0, 0
                odd = (len(audit) - audit.count("D")) % 2
                continue
            while audit[at] == "I":
                out.append((key, place, due(), ""))
                at, place = at + 1, place + 1
            if audit[at] != "D":
                out.append((key, place, role if audit[at] == "K" else due(), text))
                place += 1
            at += 1
        yield pd.DataFrame(out, columns=columns)
    out = []
    for _ in audit[at:]:
        out.append((key, place, due(), ""))
        place += 1
    yield pd.DataFrame(out, columns=columns)


def repair(conversations: DataFrame, conv_col: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its repaired turns.

    ``conversations`` has a conversation id, ``turn``, ``role`` and ``text``; turns are
    taken by number, NULL first, ties by role and text. The report has one row per
    conversation: ``gaps`` in the numbering, ``blank``, ``duplicate`` and ``truncated``
    turns (the first fault of each counts), ``illegal`` changes of role, and ``cost``
    and ``audit`` of the cheapest repair. The turns have ``place`` from 0, ``role`` and
    ``text``. ``key``, a text made from the id, ties both together. NULL roles and texts are empty, a NULL id is a conversation of its own,
    further columns play no part, and an empty table gives no rows.
    """
    order = Window.partitionBy("key").orderBy(F.asc_nulls_first("turn"), "role", "text")
    last = F.expr(f"right(trim(TRAILING '{_SPACE}' FROM text), 1)")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    read = conversations.select(
        F.col(conv_col).alias("conv_id"), F.coalesce(F.concat(F.lit("c"), F.col(conv_col).cast("string")), F.lit("")).alias("key"),
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    numbered = read.select(
        "*", F.row_number().over(order).alias("position"), last.alias("last"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"),
        (F.lag("key").over(order).isNotNull() & ~F.coalesce(pair.isin("su", "ua", "au"), F.lit(False))).alias("illegal"))
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("position")) > 1
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    fault = (F.when(F.col("last") == "", "blank").when(again, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated"))
    turns = materialise(numbered.withColumn("found", fault).withColumn(
        "fault", F.when(F.col("found").isin("blank", "duplicate"), "x").when(F.col("found") == "truncated", F.upper(kind)).otherwise(kind)), "turns")

    audits = materialise(_in_order(turns.select("key", "position", "fault"), "position").mapInPandas(_audits, "key string, cost long, audit string"), "audits")
    count = lambda name: F.count_if(F.col("found") == name).alias(name)
    report = (turns.groupBy("conv_id", "key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"), F.count_if("illegal").alias("illegal"))
        .join(audits, "key"))
    headed = turns.select("key", "position", "role", "text").unionByName(
        audits.select("key", F.lit(0).alias("position"), F.lit("").alias("role"), F.col("audit").alias("text")))
    return report, _in_order(headed, "position").mapInPandas(_edited, "key string, place long, role string, text string")


def repair_report(conversations: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The report of ``repair`` with ``repaired_sha256``, the digest of the repaired turns as lines ``role:text``."""
    report, turns = repair(conversations, conv_col)
    return (report.join(_digests(turns), "key", "left").drop("key")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256))))


def _digests(repaired: DataFrame) -> DataFrame:
    """(key, repaired_sha256) of repaired turns; they are hashed as they stream by."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, role, text in zip(batch["key"], batch["role"], batch["text"]):
                if name != key:
                    if key is not None:
                        done.append((key, digest.hexdigest()))
                    key, digest = name, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        if key is not None:
            yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "repaired_sha256"])

    return repaired.mapInPandas(add, "key string, repaired_sha256 string")
