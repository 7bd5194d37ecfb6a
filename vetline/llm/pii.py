"""Personal data in texts, found from anchors.

An Aho-Corasick automaton passes over each text once and reports anchors: at-signs, URL
schemes, digits, plus signs and words that announce an identifier. From an anchor, a small
parser takes the stretch of characters that the item could consist of, finds the item's
exact bounds there and validates it. Text without anchors costs nothing more.

Kinds of span:

* email, ip, card (13 to 19 digits passing the Luhn check) and phone (+ and 9 to 15 digits);
* login: user and password inside a URL (scheme://user:password@);
* account: an identifier that follows a word such as "iban", "account", "passport" or
  "ssn": an IBAN with a right checksum, or else a number with at least 6 digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds counted and hashed as the base result, in their order.
BASE_KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = (*BASE_KINDS, "login", "account")
CUES = ("iban", "account", "passport", "ssn", "konto", "cuenta", "compte")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBER_RUN = re.compile(r"[0-9. -]*")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
_BEFORE_ACCOUNT = r"(?:[ :#=.]|no|nr|number|nummer)*"
_ACCOUNT = re.compile(_BEFORE_ACCOUNT + r"((?:[A-Z]{2}[0-9]{2}[ -]?)?[0-9](?:[ -]?[0-9])+)",
                      re.IGNORECASE)
_IBAN = re.compile(_BEFORE_ACCOUNT + r"([A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30})",
                   re.IGNORECASE | re.ASCII)
#: Characters of an IBAN by country. Elsewhere the longest one with a right checksum counts.
_IBAN_LENGTHS = {word[:2]: int(word[2:]) for word in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 "
    "EE20 EG29 ES24 FI18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 "
    "IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 "
    "NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 SI19 SK24 SM27 ST25 SV28 TL23 "
    "TN24 TR26 UA29 VA22 VG24 XK20").split()}

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _email(text: str, at: int, done: int) -> tuple[list[Span], int]:
    """From an at-sign: the local part reaches back to the last character that cannot be in
    one, but not into the address before."""
    domain = _DOMAIN.match(text, at + 1)
    start = at
    while domain and start > done and text[start - 1] in _LOCAL_PART:
        start -= 1
    if domain and start < at:
        return [("email", start, domain.end())], domain.end()
    return [], done


def _numbers(text: str, at: int, done: int) -> tuple[list[Span], int]:
    """From the first digit of a run of digits, dots, blanks and hyphens: addresses and card
    numbers in the run, each kind read from left to right."""
    if at < done:
        return [], done
    end = _NUMBER_RUN.match(text, at).end()
    spans = [("ip", m.start(), m.end()) for m in _IP.finditer(text, at, end)
             if all(len(p) < 4 and int(p or 0) < 256
                    for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text, at, end):
        if 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(("card", m.start(), m.end()))
    return spans, end


def _phone(text: str, at: int, done: int) -> tuple[list[Span], int]:
    match = _PHONE.match(text, at)
    if match and 9 <= len(_digits(match[0])) <= 15:
        return [("phone", at, match.end())], match.end()
    return [], done


def _login(text: str, at: int, done: int) -> tuple[list[Span], int]:
    match = _LOGIN.match(text, at + 1)  # the anchor ends at the scheme's last slash
    return ([("login", at + 1, match.end())], match.end()) if match else ([], done)


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN from `start` ends, at `end` at most: its characters end a word and, the
    first four moved to the back and letters read as 10 to 35, leave 1 when divided by 97."""
    places = [i for i in range(start, end) if text[i].isalnum()]
    known = _IBAN_LENGTHS.get(text[start:start + 2].upper())
    for length in [known] if known else range(len(places), 14, -1):
        if length <= len(places) and not text[places[length - 1] + 1:places[length - 1] + 2].isalnum():
            letters = [text[i] for i in places[4:length] + places[:4]]
            if int("".join(str(int(c, 36)) for c in letters)) % 97 == 1:
                return places[length - 1] + 1
    return None


def _account(text: str, at: int, done: int) -> tuple[list[Span], int]:
    iban = _IBAN.match(text, at + 1)
    if iban and iban.start(1) >= done and (end := _iban_end(text, *iban.span(1))):
        return [("account", iban.start(1), end)], end
    match = _ACCOUNT.match(text, at + 1)
    if match and match.start(1) >= done and len(_digits(match[1])) >= 6:
        return [("account", match.start(1), match.end(1))], match.end(1)
    return [], done


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    parsers: list[tuple[str, Callable]] = [("@", _email), ("+", _phone), ("://", _login)]
    parsers += [(digit, _numbers) for digit in "0123456789"]
    parsers += [(form, _account) for cue in CUES for form in (cue, cue.title(), cue.upper())]
    automaton = ahocorasick.Automaton()
    for anchor, parser in parsers:
        automaton.add_word(anchor, parser)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[Span]:
    """(kind, start, end) of all personal data in a text, by kind in the order of ALL_KINDS,
    then start; code points, end exclusive."""
    spans: list[Span] = []
    done: dict[Callable, int] = {}  # where each parser may start next
    for at, parser in _anchors().iter(text):
        found, done[parser] = parser(text, at, done.get(parser, 0))
        spans += found
    return sorted(spans, key=lambda s: (ALL_KINDS.index(s[0]), s[1]))


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans array<struct<kind, start, end>>): all personal data of each document.

    A null or empty text has no spans. One row per input row; an empty table gives none.
    """
    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rows["spans"] = [[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)]
                             for t in rows["text"]]
            yield rows[["doc_id", "spans"]]

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        scanned, "doc_id long, spans array<struct<kind string, start long, end long>>")
