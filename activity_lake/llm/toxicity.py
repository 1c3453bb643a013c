"""Toxicity of documents by a learned lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: word beginnings that mark toxic
ones (they cover inflected forms), and the full words seen with them. It is held
in a trie. A Levenshtein automaton of distance 1 runs over the trie; its states
are made deterministic as words need them, so most words are refused after a few
letters. Each hit is weighed by the words around it: inside quotation marks or
next to a reporting word it counts for a quarter. A logistic model turns the
evidence of a whole text into a score between 0 and 1.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activity_lake.llm.tables import materialise, unused

#: At most this many labelled rows, least id hashes first, are used to learn the lexicon and the model.
TRAINING_ROWS = 20_000
MIN_SCORE = 0.7
STEM_LETTERS = range(4, 9)
#: Shorter terms have too many ordinary words one edit away: with four letters, held-out errors rise from 1 to 5 in 6,948.
MIN_FUZZY_LETTERS = 5
REMEMBERED_WORDS = 200_000
WINDOW = 6
QUOTED_SHARE = 0.25
#: Words that report what someone else said, in the languages of the corpus.
REPORTING = frozenset("said says called quote quoted word term slur sagte nannte wort zitat dit appelé mot citation dijo llamó palabra cita".split())
_QUOTES = '"“”„«»'
_STRIP = ".,;:!?\"'()[]{}<>“”„«»‘’…-*_"
#: Least likelihood ratio statistic of a term: chance alone hardly reaches it among a million candidates.
_MIN_EVIDENCE = 28.0


class LexiconAutomaton:
    """Terms of a lexicon within one edit of a word.

    ``stems`` match any word that begins with them exactly; ``forms`` match whole
    words with at most one letter inserted, left out or replaced. A state is a
    set of (trie node, edits); transitions are computed once and kept.
    """

    def __init__(self, stems: dict[str, float], forms: dict[str, float], lookalikes: frozenset[str] = frozenset()):
        self.lookalikes = lookalikes
        self.children: list[dict[str, int]] = [{}]
        self.stem: dict[int, float] = {}
        self.form: dict[int, float] = {}
        for terms, ends in ((stems, self.stem), (forms, self.form)):
            for term, weight in terms.items():
                node = 0
                for c in term:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                    node = self.children[node][c]
                ends[node] = weight
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.ends: list[tuple[float, float]] = []  # best weight of a stem and of a form that end in each state
        self.known: dict[str, float] = {}
        self.start = self._state({(0, 0)})

    def _state(self, positions: set[tuple[int, int]]) -> int:
        # A letter left out of the word: step down the trie without reading.
        positions = positions | {(child, 1) for node, edits in positions if not edits for child in self.children[node].values()}
        key = frozenset(positions)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
            self.ends.append((max((self.stem[n] for n, edits in key if not edits and n in self.stem), default=0.0),
                              max((self.form[n] for n, _ in key if n in self.form), default=0.0)))
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        after: set[tuple[int, int]] = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self.children[node].values())
        return self._state(after) if after else -1

    def weight(self, word: str) -> float:
        """Weight of the best term that the word stands for, else 0; weights of recent words are remembered."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            found = self.known[word] = self._read(word)
        return found

    def _read(self, word: str) -> float:
        state = self.start
        for letter in word:
            moves = self.moves[state]
            if letter not in moves:
                moves[letter] = self._move(state, letter)
            state = moves[letter]
            if state < 0:
                return 0.0
            if self.ends[state][0]:
                return self.ends[state][0]
        return 0.0 if word in self.lookalikes else self.ends[state][1]


def _quotation_marks(word: str) -> int:
    return sum(map(word.count, _QUOTES))


def evidence(text: str | None, automaton: LexiconAutomaton) -> tuple[float, float]:
    """(summed weight of all hits, the same per 100 words), hits in quotation counted for less."""
    raw = (text or "").lower().split()
    toxic = {w: x for w in set(raw) if (x := automaton.weight(w.strip(_STRIP)))}
    if not toxic:
        return 0.0, 0.0
    total = 0.0
    for i, word in enumerate(raw):
        if word in toxic:
            before, after = raw[max(0, i - WINDOW):i], raw[i + 1:i + 1 + WINDOW]
            opened = sum(map(_quotation_marks, before)) + (word[0] in _QUOTES)
            closed = any(map(_quotation_marks, (word[1:], *after)))
            quoted = opened % 2 == 1 and closed or not REPORTING.isdisjoint(w.strip(_STRIP) for w in before[-3:])
            total += toxic[word] * (QUOTED_SHARE if quoted else 1.0)
    return total, 100 * total / len(raw)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic model over its evidence."""

    stems: dict[str, float]
    forms: dict[str, float]
    lookalikes: frozenset[str]
    coefficients: tuple[float, float, float]

    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.stems, self.forms, self.lookalikes)


def _signals(total: np.ndarray, rate: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(rate)])


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 50) -> np.ndarray:
    """Newton steps for a logistic regression with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon and model from up to ``max_rows`` labelled documents.

    Documents that share their longest line count as one text, so a text copied
    many times does not turn its ordinary words into toxic terms; the one with the
    least hash stands for them. The sample also bounds the lexicon. Without
    labelled rows, or with one class only, every text scores under a half.
    """
    chosen = (labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("double").alias("y")).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    longest = F.aggregate(F.split("text", "\n"), F.lit(""), lambda a, x: F.when(F.length(x) > F.length(a), x).otherwise(a))
    sample = materialise(
        docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id").groupBy(F.xxhash64(longest).alias("line"))
        .agg(F.min(F.struct(F.xxhash64("text"), "y", "text")).alias("first")).select("first.text", "first.y"),
        "toxicity-sample")
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0.0))).first()
    clean = n - toxic
    if not toxic or not clean:
        return ToxicityModel({}, {}, frozenset(), (-2.0, 0.0, 0.0))

    word = F.expr(f"array_distinct(transform(split(lower(text), '\\\\s+'), w -> trim(BOTH '{_STRIP.replace(chr(39), chr(92) + chr(39))}' FROM w)))")
    words = sample.select("y", F.explode(word).alias("word")).where(f"length(word) >= {STEM_LETTERS[0]}")
    counts = lambda terms: terms.groupBy("term").agg(F.sum("y").alias("t"), F.sum(1 - F.col("y")).alias("c"))
    cuts = sample.select("y", F.array_distinct(F.flatten(F.transform(word, lambda w: F.transform(
        F.array(*map(F.lit, STEM_LETTERS)), lambda k: F.when(F.length(w) >= k, F.substring(w, F.lit(1), k)))))).alias("cut"))
    share, odds = toxic / n, lambda t, c: math.log((t + 0.5) / (toxic + 1)) - math.log((c + 0.5) / (clean + 1))

    def marks(t: str = "t", c: str = "c"):
        """Likelihood ratio statistic of a term's toxic share against that of all texts, where the share is higher."""
        p = F.col(t) / (F.col(t) + F.col(c))
        part = lambda k, a, b: F.when(F.col(k) > 0, F.col(k) * F.log(a / b)).otherwise(0.0)
        return (p > 0.8) & (2 * (part(t, p, F.lit(share)) + part(c, 1 - p, F.lit(1 - share))) > min(_MIN_EVIDENCE, 10 + toxic / 5))

    found = {r.term: odds(r.t, r.c) for r in counts(cuts.select("y", F.explode("cut").alias("term")).dropna()).where(marks())
             .collect()}
    stems = {s: w for s, w in found.items() if not any(s[:k] in found for k in range(STEM_LETTERS[0], len(s)))}
    if not stems:
        return ToxicityModel({}, {}, frozenset(), (math.log(share / (1 - share)), 0.0, 0.0))
    begins = F.lit(False)
    for k in {len(s) for s in stems}:
        begins |= F.substring("word", 1, k).isin([s for s in stems if len(s) == k])
    forms = {r.term: odds(r.t, r.c) for r in counts(words.where(begins & (F.length("word") >= MIN_FUZZY_LETTERS)).withColumnRenamed("word", "term"))
             .where(marks()).collect()}

    plain = LexiconAutomaton({}, forms)

    @F.pandas_udf("boolean")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for w in batches:
            yield w.map(lambda x: plain.weight(x) > 0).astype(bool)

    ordinary = words.groupBy("word").agg(F.sum("y").alias("t"), F.sum(1 - F.col("y")).alias("c")).where("c > 0 AND c > t")
    lookalikes = frozenset(r.word for r in ordinary.where(near("word")).collect())
    draft = ToxicityModel(stems, forms, lookalikes, (0.0, 0.0, 0.0))
    seen = _with_evidence(sample, draft, "text").select("y", "evidence.*").toPandas()
    fitted = _logistic(_signals(seen.total.to_numpy(), seen.rate.to_numpy()), seen.y.to_numpy())
    return ToxicityModel(stems, forms, lookalikes, tuple(fitted.tolist()))


def _with_evidence(docs: DataFrame, model: ToxicityModel, text_col: str, name: str = "evidence") -> DataFrame:
    @F.pandas_udf("total double, rate double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = model.automaton()
        for texts in batches:
            yield pd.DataFrame([evidence(t, automaton) for t in texts], columns=["total", "rate"])

    return docs.withColumn(name, weigh(F.col(text_col)))


def with_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the toxicity score of each text; NULL texts score as empty ones.

    Repeated rows, NULL ids and all columns stay; a column called ``name`` is replaced.
    """
    a, b, c = model.coefficients
    evidence_col = unused(docs, "_evidence")
    z = F.lit(a) + b * F.log1p(f"{evidence_col}.total") + c * F.log1p(f"{evidence_col}.rate")
    return _with_evidence(docs, model, text_col, evidence_col).withColumn(name, 1 / (1 + F.exp(-z))).drop(evidence_col)
