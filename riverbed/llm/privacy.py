"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, digits next to each
other, a plus before a digit, address schemes, and words that announce an
identifier. Around each anchor a small parser looks for the ends of an e-mail
address, IP address, card or phone number, web address or account, and checks
it. Text away from anchors is never looked at again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from riverbed.llm.samples import once

EMAIL, IP, CARD, PHONE, ADDRESS, ACCOUNT = KINDS = ["email", "ip", "card", "phone", "address", "account"]
#: Kinds with a fixed pattern. The others are left out where they lie within one of these.
PATTERNED = KINDS[:4]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP_NUMBER = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD_NUMBER = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SCHEMES = ["http://", "https://", "ftp://", "ssh://"]
WEB_ADDRESS = re.compile(r"[^\s<>\"'`|\\^{}]+")
#: A login before the host, or a path that leads to one person's page.
PERSONAL = re.compile(r"[^/?#@]+@|[^/?#]+/(?:~|@|(?:u|users?|profiles?|people|in)/)[\w.-]+", re.IGNORECASE)
#: Words before an identifier, in English, German, French and Spanish.
CUES = ["account", "acct", "iban", "passport", "ssn", "tax id", "token", "secret", "password", "passwd", "api key", "api_key", "apikey",
        "konto", "kontonummer", "ausweis", "steuernummer", "compte", "passeport", "cuenta", "pasaporte"]
LINK = re.compile(r"(?:[ _]?(?:no|nr|number|id)\b\.?)?[ \t]*(?:[:=#]|\bis\b)?[ \t]*[\"']?", re.IGNORECASE)
ACCOUNT_NUMBER = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])|[A-Za-z0-9_/+-]{6,}={0,2}")
MIN_ACCOUNT_DIGITS = 4


class Span(NamedTuple):
    """Code points from ``start`` up to, but without, ``end``."""
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """The check digits of an international account number."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


@cache
def anchors() -> ahocorasick.Automaton:
    """What to look for, each with its length and the kinds that it may belong to."""
    kinds: dict[str, list[str]] = {"@": [EMAIL]}
    digits = "0123456789"
    for a in digits:
        kinds[f"+{a}"] = [PHONE]
        for b in digits:
            kinds[f"{a}.{b}"] = [IP]
            kinds[a + b] = kinds[f"{a} {b}"] = kinds[f"{a}-{b}"] = [CARD]
    for words, kind in ((SCHEMES, ADDRESS), (CUES, ACCOUNT)):
        for word in words:
            for spelling in (word, word.upper(), word.capitalize()):
                kinds[spelling] = [kind]
    found = ahocorasick.Automaton()
    for anchor, of in kinds.items():
        found.add_word(anchor, (len(anchor), of[0]))
    found.make_automaton()
    return found


def _email(text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, after) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and "0" <= text[start - 1] <= "9":
        start -= 1
    number = IP_NUMBER.match(text, start)
    return (start, number.end(), all(int(p.lstrip("0")[:4] or 0) <= 255 for p in number.group().split("."))) if number else None


def _card(text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    end = CARD_NUMBER.match(text, at).end()
    digits = digits_of(text[at:end]) if end - at < 2 * 19 else ""
    return at, end, 13 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    number = PHONE_NUMBER.match(text, at)
    return (at, number.end(), 9 <= len(digits_of(number.group())) <= 15) if number else None


def _address(text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    rest = WEB_ADDRESS.match(text, after)
    if not rest:
        return None
    address = rest.group().rstrip(".,;:!?)]")
    return at, after + len(address), bool(PERSONAL.match(address))


def _account(text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    if at and (text[at - 1].isalnum()):
        return None
    start = LINK.match(text, after).end()
    number = ACCOUNT_NUMBER.match(text, start) if start > after else None
    if not number:
        return None
    found = number.group()
    known = passes_iban(found) if " " in found else len(digits_of(found)) >= MIN_ACCOUNT_DIGITS
    return start, number.end(), known


PARSERS = {EMAIL: _email, IP: _ip, CARD: _card, PHONE: _phone, ADDRESS: _address, ACCOUNT: _account}


def outside(spans: list[Span], taken: list[Span]) -> list[Span]:
    """Those of ``spans``, which come in order, that don't lie within one of ``taken``."""
    left, taken, k, reach = [], sorted(taken, key=lambda s: s.start), 0, 0
    for span in spans:
        while k < len(taken) and taken[k].start <= span.start:
            reach = max(reach, taken[k].end)
            k += 1
        if reach < span.end:
            left.append(span)
    return left


def find_spans(text: str | None) -> list[Span]:
    """Personal data in the whole text, in the order of ``KINDS``, then by place.

    Spans of one kind don't overlap: the leftmost one goes first. A span that
    fails its check still takes its place, so no part of it is tried again.
    """
    free = dict.fromkeys(KINDS, 0)
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    for last, (length, kind) in anchors().iter(text or ""):
        at = last + 1 - length
        if at < free[kind]:
            continue
        parsed = PARSERS[kind](text, at, last + 1, free[kind])
        if parsed:
            start, end, valid = parsed
            free[kind] = end
            if valid:
                found[kind].append(Span(kind, start, end))
    for k in range(len(PATTERNED), len(KINDS)):
        found[KINDS[k]] = outside(found[KINDS[k]], [s for kind in KINDS[:k] for s in found[kind]])
    return [s for kind in KINDS for s in found[kind]]


SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))


@F.arrow_udf(SPANS)
def _spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for texts in batches:
        yield pa.array([[s._asdict() for s in find_spans(t.as_py())] for t in texts], kind)


def with_personal_data(docs: DataFrame, text: str = "text", name: str = "personal_data") -> DataFrame:
    """Add the spans of personal data in each whole text; an existing column ``name`` is replaced.

    NULL and empty texts have none. Every row is looked at by itself, so
    repeated rows get equal spans.
    """
    return docs.withColumn(name, once(_spans)(F.col(text)))


def masked(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of spans that overlap, by the first one's."""
    if not text or not spans:
        return text
    parts, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= end:
            parts += [text[end:start], f"<{kind}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


@F.arrow_udf(StringType())
def _masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([masked(t, find_spans(t)) for t in texts.to_pylist()], pa.string())


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by marks such as ``<email>``; other columns stay."""
    return docs.withColumn(text, _masked(F.col(text)))
