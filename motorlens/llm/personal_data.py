"""Personal data in texts: anchors found by one automaton, expanded by small local parsers.

An Aho-Corasick automaton runs once over a text and stops at at-signs, plus signs, digits,
schemes and identifier cues. Each anchor starts the parser of its kind, which looks at the
characters around it only: an email address grows to both sides of its at-sign, a number to
the right of its first digit. A parser never goes back behind the last span of its kind, so the
spans of a kind are those a leftmost, non-overlapping search for its pattern finds. Checks on
the value (parts of an ip, digits and checksum of a card) come last and drop a span for good.

Kinds: ``email``, ``ip``, ``card``, ``phone``; and beyond those ``address`` (a web address that
carries a login) and ``account`` (the identifier or secret that follows a cue such as IBAN or
password).
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
DIGITS = re.compile("[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/?#@]+@[^\s/?#@]+")
NUMBER_WORD = re.compile(
    r"""["']?(?:[ \t_-]*(?:number|nummer|n[uú]mero|num[eé]ro|num|no|nr)\b\.?)?["']?(?:[ \t]+(?:is|ist)\b)?[ \t]*[:=#]?[ \t]*["']?""", re.IGNORECASE
)
IBAN = re.compile("[A-Za-z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Za-z0-9]){11,30}")
DIGIT_GROUPS = re.compile("[0-9]{2,}(?:[ \u00a0-][0-9]{2,})+")
IDENTIFIER = re.compile("[A-Za-z0-9][A-Za-z0-9_/+-]{6,63}")
SECRET = re.compile(r"""["']?[ \t]*(?::=|=>|=(?!=)|:(?!:))[ \t]*(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'|(?P<bare>\S*[^\s.,;:)\]}>"']))""")
SECRET_SIGNS = re.compile(r"[0-9]|\w[@#$%^&*+=~!?_]+\w|\S{30}")
KEY_ID = re.compile("[A-Z0-9]{16}(?![A-Za-z0-9])")
SCHEME = re.compile("[A-Za-z][A-Za-z0-9+.-]*$")
NUMBER_CUES = ("iban", "account", "konto", "cuenta", "compte", "passport")
SECRET_CUES = ("password", "token", "api_key", "secret")


def luhn(digits: str) -> bool:
    """The checksum of payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_checks(value: str) -> bool:
    """The checksum of international bank account numbers."""
    signs = [c for c in value if c.isalnum()]
    return int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1


def numbered(text: str, at: int) -> tuple[int, int] | None:
    """Where the account or passport number is that follows a cue ending at ``at``.

    An IBAN may have blanks and ends where its checksum holds. Other numbers may have them if a
    colon or a word such as "number" leads to them.
    """
    start = NUMBER_WORD.match(text, at).end()
    if span := IBAN.match(text, start):
        for end in range(span.end(), start + 14, -1):
            if text[end - 1].isalnum() and not text[end : end + 1].isalnum() and iban_checks(text[start:end]):
                return start, end
    grouped = DIGIT_GROUPS.match(text, start) if text[at:start].strip() else None
    if grouped and sum(c.isdigit() for c in grouped[0]) >= 7:
        return grouped.span()
    span = IDENTIFIER.match(text, start)
    return span.span() if span and sum(c in "0123456789" for c in span[0]) >= 4 else None


def secret(text: str, at: int) -> tuple[int, int] | None:
    """Where the secret is that follows a cue ending at ``at``: after a colon or an equals sign what
    stands in quotes, has a digit or a sign inside, is longer than words are or follows "password", otherwise what looks like
    an identifier. Other words are just words, as in "the secret: never give up"."""
    span = SECRET.match(text, at)
    if span and (span["bare"] is None or SECRET_SIGNS.search(span["bare"]) or text[max(0, at - 8) : at].lower() == "password"):
        return span.span(span.lastgroup)
    return numbered(text, at)


def key_id(text: str, at: int) -> tuple[int, int] | None:
    span = KEY_ID.match(text, at)
    return (at - len("AKIA"), span.end()) if span else None


ACCOUNT_PARSERS = {"number": numbered, "secret": secret, "key": key_id}


@lru_cache(maxsize=1)
def anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for sign, kind in [("@", "email"), ("+", "phone"), ("://", "address"), ("AKIA", "key"), *((d, "digit") for d in "0123456789")]:
        automaton.add_word(sign, (kind, len(sign)))
    for kind, cues in (("number", NUMBER_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for form in {cue, cue.upper(), cue.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, end exclusive, by start and then by kind."""
    found: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may start
    flipped = None
    for last, (anchor, size) in anchors().iter(text):
        at = last + 1 - size
        if anchor == "digit":
            if at >= free["ip"]:
                if span := IP.match(text, at):
                    free["ip"] = span.end()
                    if all(int(part[-4:]) <= 255 and (len(part) < 4 or not part[:-3].strip("0")) for part in span[0].split(".")):
                        found.append(("ip", at, span.end()))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"]:
                if span := CARD.match(text, at):
                    free["card"] = span.end()
                    digits = span[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", at, span.end()))
                else:
                    free["card"] = last + 1
        elif anchor == "email":
            if domain := DOMAIN.match(text, at):
                flipped = flipped or text[::-1]
                before = LOCAL_PART.match(flipped, len(text) - at).end() - (len(text) - at)
                start = max(at - before, free["email"])
                if start < at:
                    free["email"] = domain.end()
                    found.append(("email", start, domain.end()))
        elif anchor == "phone":
            if (span := PHONE.match(text, at)) and at >= free["phone"]:
                free["phone"] = span.end()
                if 10 <= sum(c in "0123456789" for c in span[0]) <= 15:
                    found.append(("phone", at, span.end()))
        elif anchor == "address":
            scheme = SCHEME.search(text, max(0, at - 12), at)
            if scheme and scheme.start() >= free["address"] and (span := LOGIN.match(text, at)):
                free["address"] = span.end()
                found.append(("address", scheme.start(), span.end()))
        elif at >= free["account"]:
            if place := ACCOUNT_PARSERS[anchor](text, last + 1):
                free["account"] = place[1]
                found.append(("account", *place))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``pii``, the spans of personal data in each whole text (a null text has none).
    A column of that name is replaced."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_spans(t or "")] for t in texts], dtype=object)

    return docs.withColumn("pii", spans(F.coalesce(F.col(text_col), F.lit(""))))


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Texts with every span of personal data replaced by its kind in angle brackets; spans that
    overlap are replaced together, by the kind of the first. Null texts stay null."""

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(redact_text, na_action="ignore")

    return docs.withColumn(text_col, cleaned(F.col(text_col)))


def redact_text(text: str) -> str:
    parts, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
