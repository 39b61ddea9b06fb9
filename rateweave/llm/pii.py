"""Personal data in texts: patterns propose, checksums confirm, context decides.

Four kinds are found by pattern and check alone: email addresses, IPv4
addresses, payment cards (Luhn) and international phone numbers.  Further
kinds are less certain on their own.  A bank account number is confirmed by
its mod-97 check; the others count only where a nearby word speaks for them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# All kinds, in the order that spans with one start are listed in.
KINDS = ["email", "ip", "card", "phone", "iban", "national_id", "local_phone", "secret"]
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
# Repeats that never give characters back keep matching linear in the text.
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Looks ahead only, so an account number is also found within a longer match.
IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b))")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])")
SECRET = re.compile(r"[\x20\t]*[:=]?[\x20\t]*[\"']?([A-Za-z0-9+/_-]{16,}={0,2})")

# Characters of a bank account number without spaces, by country.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI FK FO GL NL SD",
        19: "MK SI",
        20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA",
        23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST",
        26: "IS TR",
        27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA",
        30: "JO KW MU YE",
        31: "MT SC",
        32: "LC",
        33: "RU",
    }.items()
    for country in countries.split()
}
SHORTEST_IBAN = min(IBAN_LENGTHS.values())

# Words that speak for a kind when they stand shortly before it.
CONTEXT = {
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "tax id"),
    "local_phone": ("phone", "tel", "call", "fax", "mobile"),
}
SECRET_WORDS = ("token", "secret", "password", "api_key", "apikey")
CONTEXT_CHARS = 40

# A span is reported from this score on.
MIN_SCORE = 0.5
PATTERN_SCORE, CHECKSUM_SCORE, CONTEXT_SCORE = 0.3, 0.6, 0.3


class Span(NamedTuple):
    """A find in code points, end exclusive."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """The check of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(found: str) -> str:
    return "".join(c for c in found if "0" <= c <= "9")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their at signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def find_accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers that pass their check, without words that follow them.

    The country sets the length; for other countries the longest end at a
    space that passes counts.
    """
    free = 0
    for m in IBAN.finditer(text):
        if m.start() < free:
            continue
        places = [i for i in range(*m.span(1)) if text[i] != " "]
        known = IBAN_LENGTHS.get(m[1][:2])
        for length in [known] if known else range(len(places), SHORTEST_IBAN - 1, -1):
            end = places[length - 1] + 1 if length <= len(places) else 0
            if end and (end == m.end(1) or text[end] == " ") and passes_mod97(text[m.start() : end]):
                yield m.start(), end
                free = end
                break


def base_spans(text: str) -> Iterator[Span]:
    """Kinds that pattern and check alone decide."""
    for start, end in find_emails(text):
        yield Span("email", start, end, 1.0)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            yield Span("ip", *m.span(), 1.0)
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            yield Span("card", *m.span(), 1.0)
    for m in PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            yield Span("phone", *m.span(), 1.0)


def further_spans(text: str) -> Iterator[Span]:
    """Kinds that a checksum or the words before them must support."""

    def context(kind: str, start: int) -> float:
        before = text[max(0, start - CONTEXT_CHARS) : start].lower()
        return CONTEXT_SCORE if any(word in before for word in CONTEXT[kind]) else 0.0

    for start, end in find_accounts(text):
        yield Span("iban", start, end, CHECKSUM_SCORE + context("iban", start))
    for kind, pattern in (("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE)):
        for m in pattern.finditer(text):
            yield Span(kind, *m.span(), PATTERN_SCORE + context(kind, m.start()))
    lower = text.lower()
    if len(lower) != len(text):  # some capitals have longer lower-case forms
        lower = "".join(c.lower() if c.isascii() else c for c in text)
    for word in SECRET_WORDS:
        at = lower.find(word)
        while at >= 0:
            m = SECRET.match(text, at + len(word))
            if m and any(c.isdigit() for c in m[1]):
                yield Span("secret", *m.span(1), PATTERN_SCORE + CONTEXT_SCORE)
            at = lower.find(word, at + len(word))


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text, by start and kind.

    Spans of the base kinds may overlap each other; a further span that
    overlaps a base span or an earlier, better further one is left out.
    """
    if not text or not any(d in text for d in "@0123456789"):
        return []
    spans = list(base_spans(text))
    taken = sorted((s.start, s.end) for s in spans)
    more = {s for s in further_spans(text) if s.score >= MIN_SCORE}
    spans += _clear_of(taken, sorted(more, key=lambda s: (s.start, -s.score, KINDS.index(s.kind))))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _clear_of(taken: list[tuple[int, int]], spans: list[Span]) -> Iterator[Span]:
    """The spans, by start, that overlap neither ``taken`` nor one another."""
    at, reached = 0, 0
    for span in spans:
        while at < len(taken) and taken[at][0] < span.end:
            reached = max(reached, taken[at][1])
            at += 1
        if span.start >= reached:
            reached = span.end
            yield span


SPAN_TYPE = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("score", T.DoubleType())
)


@F.arrow_udf(SPAN_TYPE)
def personal_data(texts: pa.Array) -> pa.Array:
    """The personal data of a text column, as an array of spans."""
    kind = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]
    )
    return pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], pa.list_(kind))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document: doc_id and its spans, one row per input row.

    Null and empty texts have no spans.  Other columns are not read.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), personal_data(F.col(text)).alias("spans"))
