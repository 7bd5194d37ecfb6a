"""The record rules in plain Python, for comparing whole jobs with row-by-row versions."""

from __future__ import annotations

import re
from decimal import Decimal

from vetline.spec import DEFAULT_SPEC

FIELDS = DEFAULT_SPEC.required
AMOUNTS = DEFAULT_SPEC.amounts
OTHERS = [f for f in FIELDS if f != "contract_id"]


def blank(value):
    return value is None or value.strip(" ") == ""


def amount(text):
    text = None if text is None else text.strip(" \t\n\r\f\v")
    if text is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    whole = int(Decimal(text))
    return whole if -2 ** 63 <= whole < 2 ** 63 else None


def filled(fields, name):
    value = (fields or {}).get(name)
    return amount(value) is not None if name in AMOUNTS else not blank(value)


def valid(record):
    return all(filled(record["fields"], f) for f in FIELDS)


def rows_of(df):
    return [row.asDict(recursive=True) for row in df.collect()]
