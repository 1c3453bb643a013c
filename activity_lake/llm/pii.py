"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Everything is built from Spark functions. A pattern's matches and the text
between them are cut out in one pass each, and positions follow from their
lengths, so the work grows with the length of the text and its matches.

Patterns are written so that no text makes them slow: a run of characters is
tried once from its start, and repeated groups never give back what they took.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"

#: Countries by the length of their account numbers.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers, in one piece or in groups of four.

    A number ends where its country's numbers end, so a word or number after it
    stays outside. Others can have any length up to the next such number.
    """
    def exact(length: int, countries: str) -> str:
        groups, rest = divmod(length - 4, 4)
        last = rf"\x20[A-Z0-9]{{{rest}}}" if rest else ""
        return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[A-Z0-9]{{{length - 4}}}|(?:\x20[A-Z0-9]{{4}}){{{groups}}}{last})"

    known = f"(?:{'|'.join(exact(*x) for x in _IBAN_LENGTHS.items())})(?![A-Za-z0-9])"
    other = rf"[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?:\x20(?!{known})[A-Z0-9]{{4}}){{2,7}}(?:\x20[A-Z0-9]{{1,3}})?)(?![A-Za-z0-9])"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a character that every match holds. A proposed span that fails
    its check is searched once more with ``strict``, which finds all numbers written
    in a usual layout next to each other or to other digits. ``words`` before a span raise its
    score from ``base`` by 0.3; spans under MIN_SCORE are dropped.
    """

    name: str
    pattern: str
    words: str
    needs: str = ""
    strict: str = ""
    base: float = 0.6


KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "mail|contact|write", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"\bip\b|address|host|server", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "card|visa|credit|payment", "",
         r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone|tel|call|mobile|fax", "+",
         r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[\x20.-]?[0-9]{2,4}){2,4}(?![0-9])"),
    Kind("iban", _iban_pattern(), "iban|account|bank"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "ssn|social security|national id|tax id", "-", "", 0.3),
)
BASE_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5
_CONTEXT = 40
_CHUNK = 256
_SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"
_MATCH = "struct<start:int,match:string,before:string>"


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def _mod97(s: Column) -> Column:
    """Remainder of an account number with its first four characters moved to the end, letters as 10 to 35."""
    s = F.regexp_replace(s, " ", "")
    chars = F.split(F.concat(F.substring(s, 5, 40), F.substring(s, 1, 4)), "")
    code = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.filter(chars, lambda c: c != ""), F.lit(0),
                       lambda a, c: ((a * F.when(code(c) > 9, 100).otherwise(10) + code(c)) % 97).cast("int"))


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod97(match) == 1
    return F.lit(True)


def _proposed(text: Column, kind: Kind) -> Column:
    return text.contains(kind.needs) & text.rlike(kind.pattern) if kind.needs else text.rlike(kind.pattern)


def _near(gap: Column) -> Column:
    """The last characters before a match, where context words count."""
    return F.lower(F.right(gap, F.lit(_CONTEXT)))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of a pattern with their start and the text just before them.

    With ``group`` 1 the pattern is a lookahead around that group, so matches may
    overlap; none may start the text. The list grows in chunks, so that long lists aren't copied for each element.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.split(text, pattern)
    zero = F.expr(f"named_struct('at', 0, 'done', cast(array() as array<array<{_MATCH}>>), 'last', cast(array() as array<{_MATCH}>))")

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.char_length(pair["gap"])
        item = F.array(F.struct(start.alias("start"), pair["match"].alias("match"),
                                _near(pair["gap"]).alias("before")))
        full = F.size(acc["last"]) >= _CHUNK
        return F.struct((start if group else start + F.char_length(pair["match"])).alias("at"),
                        F.when(full, F.concat(acc["done"], F.array(acc["last"]))).otherwise(acc["done"]).alias("done"),
                        F.when(full, item).otherwise(F.concat(acc["last"], item)).alias("last"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, g: F.struct(m.alias("match"), g.alias("gap")))
    return F.aggregate(pairs, zero, step, lambda acc: F.flatten(F.concat(acc["done"], F.array(acc["last"]))))


def _parts(match: Column, kind: Kind) -> Column:
    """Confirmed numbers within a match that failed as a whole; their starts count from 1.

    Every start is tried, as a few digits before a number can shift its groups.
    """
    found = _matches(F.concat(F.lit(" "), match), f"(?=({kind.strict}))", 1)
    return F.filter(found, lambda p: _confirmed(kind.name, p["match"]))


def _spans(text: Column, kind: Kind, rank: int) -> tuple[Column, Column]:
    """(confirmed spans, spans found by the second search) of one kind."""
    def span(m: Column, start: Column, match: Column) -> Column:
        score = kind.base + F.when(m["before"].rlike(kind.words), 0.3).otherwise(0.0)
        return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"),
                        (start + F.char_length(match)).cast("int").alias("end"),
                        F.lit(kind.name).alias("kind"), score.cast("double").alias("score"))

    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    matches = F.when(_proposed(text, kind), _matches(text, kind.pattern)).otherwise(F.expr(f"cast(array() as array<{_MATCH}>)"))
    good = F.transform(F.filter(matches, lambda m: _confirmed(kind.name, m["match"])), lambda m: span(m, m["start"], m["match"]))
    if not kind.strict:
        return good, none
    again = F.filter(matches, lambda m: ~_confirmed(kind.name, m["match"]) & m["match"].rlike(kind.strict))
    return good, F.flatten(F.transform(again, lambda m: F.transform(
        _parts(m["match"], kind), lambda p: span(m, m["start"] + p["start"] - 1, p["match"]))))


def with_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: the confirmed spans of the four base kinds, and all spans.

    Spans are ordered by start, then kind as listed in KINDS; positions count
    code points and ends are exclusive. NULL texts are empty.
    """
    docs = docs.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    lists = []
    for rank, kind in enumerate(KINDS):
        good, again = _spans(F.col("_text"), kind, rank)
        docs = docs.withColumn(f"_{kind.name}", good).withColumn(f"_{kind.name}_again", again)
        lists += [f"_{kind.name}", f"_{kind.name}_again"]
    base = F.concat(*(F.col(f"_{k}") for k in BASE_KINDS))
    every = F.filter(F.concat(*map(F.col, lists)), lambda s: (s["rank"] < len(BASE_KINDS)) | (s["score"] >= MIN_SCORE))
    return docs.withColumn("_base", F.sort_array(base)).withColumn("_spans", F.sort_array(every)).drop(*lists, "_text")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: counts of the base kinds, a digest of their spans, and all spans.

    ``spans`` lists ``kind:start:end``, comma-joined; ``scores`` has the score of
    each. Counts and ``base_sha256`` cover confirmed matches of the base patterns;
    ``spans`` also has those of the second search and the further kinds. A text
    without any gives zeros and an empty list.
    """
    found = with_spans(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(_written(F.col("_base")), 256).alias("base_sha256"),
                        _written(F.col("_spans")).alias("spans"), F.col("_spans.score").alias("scores"))


def _masked_parts(match: Column, kind: Kind, label: Column) -> Column:
    """A match with the numbers found in it replaced; those that overlap get one label.

    Such matches are ASCII, and cutting bytes doesn't count characters from the start.
    """
    def end(part: Column) -> Column:
        return F.coalesce(part["start"] + F.char_length(part["match"]), F.lit(1))

    def cut(m: Column) -> Column:
        def piece(part: Column, i: Column) -> Column:
            last = end(F.get(m["parts"], i - 1))
            between = F.substring(m["bytes"], last, part["start"] - last).cast("string")
            return F.when(part["start"] < last, "").otherwise(F.concat(between, label))

        rest = F.substring(m["bytes"], end(F.get(m["parts"], F.size(m["parts"]) - 1)), F.octet_length(m["bytes"]))
        return F.concat(F.array_join(F.transform(m["parts"], piece), ""), rest.cast("string"))

    # An array of one element, so that the parts are searched once and not for each of them.
    once = F.array(F.struct(_parts(match, kind).alias("parts"), match.cast("binary").alias("bytes")))
    return F.get(F.transform(once, cut), F.lit(0))


def _masked(text: Column, kind: Kind) -> Column:
    """The text with the spans of one kind replaced by its name in angle brackets."""
    label = F.lit(f"<{kind.name.upper()}>")
    found, gaps = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), F.split(text, kind.pattern)

    def piece(match: Column, gap: Column) -> Column:
        sure = F.lit(True) if kind.base >= MIN_SCORE else _near(gap).rlike(kind.words)
        out = F.when(_confirmed(kind.name, match) & sure, label)
        if kind.strict:
            out = out.when(match.rlike(kind.strict), _masked_parts(match, kind, label))
        return F.concat(gap, out.otherwise(match))

    pieces = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), piece)
    return F.when(_proposed(text, kind), F.concat(F.array_join(pieces, ""), F.element_at(gaps, -1))).otherwise(text)


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind in angle brackets; other columns unchanged.

    Kinds are masked one after another, so what a masked span leaves of an
    overlapping one is searched again. A NULL text stays NULL.
    """
    for kind in KINDS:
        docs = docs.withColumn(text_col, _masked(F.col(text_col), kind))
    return docs
