"""Exact byte-pair encoding by dynamic programming over prefixes.

The encoding of every prefix of a word has one possible last token. Walking
along the word, an Aho-Corasick automaton names the tokens that end at each
position; the one that is compatible with the last token before it is stored.
Following the stored tokens back from the end gives the ids. Two neighbouring
tokens are compatible when no merge across their border would have come before
the merges that built them.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_END = "</w>"
#: Letters of the last byte of a word are shifted by this much, so that one letter is one symbol.
_END_SHIFT = 0x1000
_SPACES = r"\t-\r \x85\xa0  -     　"
_PRETOKENS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{_SPACES}\p{{L}}\p{{N}}]+")
#: Characters that every version of the Unicode tables treats alike; texts with others are split by the tokenizer file's own rules.
_SETTLED = regex.compile(r"[\0-\u0557\u2010-\u206F\u20A0-\u20B9\u3000-\u30FF\u4E00-\u9FEF\uAC00-\uD7A3\uFF00-\uFFEF\U0001F300-\U0001F64F]*+")
# Words and pairs whose result a worker keeps, and documents it sends back at once.
_KEPT_WORDS, _KEPT_PAIRS, _ROWS_AT_ONCE = 100_000, 300_000, 500


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: printable ones themselves, the others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordEncoder:
    """Encoder for a tokenizer file with lower-cased words, byte letters and word-end marks."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.tokens = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._letters = dict(enumerate(_byte_letters()))
        self._rules = tokenizers.Tokenizer.from_file(path)
        self.rank, self.parts = {}, {}
        for k, (a, b) in enumerate(merges):
            self.rank[vocab[a], vocab[b]] = k
            self.parts[vocab[a + b]] = (vocab[a], vocab[b], k)
        self.found = ahocorasick.Automaton()
        for token, i in vocab.items():
            symbols = self._symbols(token)
            self.found.add_word(symbols, (i, len(symbols)))
        self.found.make_automaton()
        self._words: dict[str, tuple[int, ...]] = {}
        self._pairs: dict[tuple[int, int], bool] = {}

    @staticmethod
    def _symbols(token: str) -> str:
        if token.endswith(_WORD_END) and token != _WORD_END:
            token = token[:-len(_WORD_END)]
            return token[:-1] + chr(ord(token[-1]) + _END_SHIFT)
        return token

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one side of a token while it was built, each with the rank of the merge that ended it."""
        out, until = [(token, float("inf"))], 0
        while token in self.parts:
            until = self.parts[token][2]
            token = self.parts[token][side]
            out.append((token, until))
        return out

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined text is encoded."""
        pair = (left, right)
        if pair not in self._pairs:
            if len(self._pairs) >= _KEPT_PAIRS:
                self._pairs.clear()
            starts = self._edge(right, 0)
            # Of two equal merges the one further left comes first: a merge across the border loses to one in ``left``.
            self._pairs[pair] = not any((k := self.rank.get((a, b))) is not None and k < a_until and k <= b_until
                                        for a, a_until in self._edge(left, 1) for b, b_until in starts)
        return self._pairs[pair]

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one word."""
        letters = word.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
        symbols = letters[:-1] + chr(ord(letters[-1]) + _END_SHIFT)
        last: list[tuple[int, int] | None] = [None] * (len(symbols) + 1)
        for end, (token, length) in self.found.iter(symbols):
            if last[end + 1] is None:
                before = last[end + 1 - length]
                if length == end + 1 or before is not None and self.compatible(before[0], token):
                    last[end + 1] = (token, length)
        ids, at = [], len(symbols)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return tuple(reversed(ids))

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalised."""
        if _SETTLED.fullmatch(text):
            return _PRETOKENS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        text = self._rules.normalizer.normalize_str(text)
        return [text[start:end] for _, (start, end) in self._rules.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the strings of special tokens become those tokens."""
        ids: list[int] = []
        for part in self._split.split(text) if self._split else [text]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            for word in self.words(part):
                known = self._words.get(word)
                if known is None:
                    if len(self._words) >= _KEPT_WORDS:
                        self._words.clear()
                    known = self.encode_word(word)
                    if len(word) <= 64:
                        self._words[word] = known
                ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces, as this kind of tokenizer file decodes."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``token_ids`` and ``decoded``. A NULL or empty text has no ids.

    Repeated rows and NULL ids stay; further input columns play no part.
    ``token_ids`` is binary: little-endian unsigned 32-bit integers.
    """
    @F.pandas_udf("token_ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_path)
        for texts in batches:
            for i in range(0, len(texts), _ROWS_AT_ONCE):
                ids = [encoder.encode(t or "") for t in texts.iloc[i:i + _ROWS_AT_ONCE]]
                yield pd.DataFrame({"token_ids": [np.array(x, "<u4").tobytes() for x in ids], "decoded": list(map(encoder.decode, ids))})

    return docs.select(F.col(id_col).alias("doc_id"), encode(F.col(text_col)).alias("e")).select("doc_id", "e.*")


def with_digests(encoded: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of encoded documents."""
    return encoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
