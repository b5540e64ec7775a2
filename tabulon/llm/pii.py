"""Personal data in texts: patterns propose, checksums confirm, context decides.

A regular expression per kind proposes spans.  A validator (digit counts, Luhn,
mod 97, octet range) drops what only looks like the kind.  What is left has the
kind's score, raised if a word such as ``iban`` or ``ssn`` stands nearby; spans
below the threshold are dropped.  All of it is built from Spark expressions.

The patterns use possessive quantifiers and don't start inside a run that has
already failed, so that a very long run of digits or letters takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
#: Characters before and after a span in which context words count, and what they add.
NEARBY = 48
CONTEXT_BONUS = 0.4
#: Characters of the pieces, and matches of the runs, in which long texts are worked through.
PIECE = 512
RUN = 256

_OCTET = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)"
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBANS = "|".join(
    rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_COUNTRIES.items()
)
_SPAN = "struct<start: int, end: int, value: string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_octets(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _has_phone_digits(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _passes_luhn(value: Column) -> Column:
    """14 to 19 digits whose Luhn sum ends in 0."""
    digits = F.reverse(_digits(value))
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def term(place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        return F.when(place % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    terms = F.transform(F.sequence(F.lit(1), F.length(digits)), term)
    total = F.aggregate(terms, F.lit(0), lambda a, b: a + b)
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def _passes_mod_97(value: Column) -> Column:
    """An IBAN: with its first four characters last and letters as 10 to 35, 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substr(turned, place, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    rest = F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step)
    return F.length(plain).between(15, 34) & (rest == 1)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: ``score`` without any context word nearby.

    With ``step``, a match of the pattern takes that many characters and has the
    value as its first group, so that a false start can't hide a value behind it.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column] | None = None
    score: float = 0.6
    context: str = ""
    step: int = 0


KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        context="mail|contact|write",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _has_octets, context="ip|host|server|address"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _passes_luhn, context="card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_phone_digits, context="tel|phone|call|fax"),
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?=((?:{_IBANS})(?![A-Za-z0-9]))).{{4}}",
        _passes_mod_97,
        context="iban|bank|account|konto|compte|cuenta",
        step=4,
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        score=0.3,
        context="ssn|social security",
    ),
)


def _parts(text: Column, kind: Kind) -> Column:
    """The text cut at the matches of a kind: the length of each gap and the match after it, null for the last gap."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1 if kind.step else 0))
    return F.zip_with(
        F.split(text, kind.pattern, -1), found, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"))
    )


def _matches(parts: Column, kind: Kind) -> Column:
    """The valid matches of a kind, left to right, with their positions.

    Adding up the lengths of gaps and matches gives the positions.  Adding a
    span to an array copies it, so the spans are gathered in short runs.
    """

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        valid = part["value"].isNotNull()
        if kind.valid:
            valid = valid & kind.valid(part["value"])
        if kind.step:  # a match may begin inside the one before
            valid = valid & (start >= state["free"])
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(
            (start + kind.step if kind.step else end).alias("at"),
            (F.when(valid, end).otherwise(state["free"]) if kind.step else state["free"]).alias("free"),
            F.when(valid, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def add_run(state: Column, first: Column) -> Column:
        none = F.array().cast(f"array<{_SPAN}>")
        start = F.struct(state["at"].alias("at"), state["free"].alias("free"), none.alias("spans"))
        return F.aggregate(
            F.slice(parts, first, F.lit(RUN)),
            start,
            add,
            lambda run: F.struct(run["at"], run["free"], F.concat(state["runs"], F.array(run["spans"])).alias("runs")),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("free"), F.array().cast(f"array<array<{_SPAN}>>").alias("runs"))
    firsts = F.sequence(F.lit(1), F.size(parts), F.lit(RUN))
    spans = F.aggregate(firsts, start, add_run, lambda state: F.flatten(state["runs"]))
    return F.when(F.size(parts) > 1, spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _scored(pieces: Column, spans: Column, number: int, kind: Kind) -> Column:
    """``spans`` with their scores; ``pieces`` is the text in pieces of ``PIECE`` characters."""

    def cut(start: Column, length: Column) -> Column:  # at most a piece long
        piece = F.floor(start / PIECE).cast("int")
        two = F.concat(F.coalesce(F.get(pieces, piece), F.lit("")), F.coalesce(F.get(pieces, piece + 1), F.lit("")))
        return F.substr(two, start % PIECE + 1, length)

    def score(span: Column) -> Column:
        first = F.greatest(span["start"] - NEARBY, F.lit(0))
        near = F.concat(cut(first, span["start"] - first), F.lit(" "), cut(span["end"], F.lit(NEARBY)))
        return F.struct(
            span["start"].alias("start"),
            F.lit(number).alias("number"),
            span["end"].alias("end"),
            F.lit(kind.name).alias("kind"),
            span["value"].alias("value"),
            F.when(near.rlike(rf"(?i)\b(?:{kind.context})"), kind.score + CONTEXT_BONUS).otherwise(kind.score).alias("score"),
        )

    return F.filter(F.transform(spans, score), lambda span: span["score"] >= THRESHOLD)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``found``, the spans of all kinds.

    A span has ``start``, ``number`` (place of its kind in ``KINDS``), ``end``
    (exclusive), ``kind``, ``value`` and ``score``; positions count code
    points.  Spans are sorted by start, then kind.  Matches of one kind don't
    overlap; those of different kinds may.  Null and empty texts have none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = F.regexp_extract_all("text", F.lit(rf"(?s).{{1,{PIECE}}}"), F.lit(0)).alias("pieces")
    parts = texts.select("doc_id", pieces, *[_parts(F.col("text"), kind).alias(kind.name) for kind in KINDS])
    matched = parts.select("doc_id", "pieces", *[_matches(F.col(kind.name), kind).alias(kind.name) for kind in KINDS])
    scored = [_scored(F.col("pieces"), F.col(kind.name), i, kind) for i, kind in enumerate(KINDS)]
    return matched.select("doc_id", F.array_sort(F.concat(*scored)).alias("found"))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
