"""Value rules of the extraction records, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer ASCII white space stripped before an amount is read: space, tab, LF, CR, FF, VT.
_ASCII_WS = r"[ \t\n\r\f\u000b]"
_OUTER_WS = rf"^{_ASCII_WS}+|{_ASCII_WS}+$"
# A decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Fraction digits beyond what decimal(38,18) keeps; cut so that rounding never lifts the value.
_LONG_FRACTION = r"^([+-]?\d*\.\d{18})\d+$"

_DATE = r"^\d{4}-\d{2}-\d{2}$"
_UTC_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """NULL, or empty once every U+0020 space is removed. Tab, newline and NBSP are values.

    Never NULL itself, so a predicate built from it splits rows completely.
    """
    c = _col(c).cast("string")
    return c.isNull() | (F.replace(c, F.lit(" "), F.lit("")) == F.lit(""))


def not_blank(c) -> Column:
    return ~is_blank(c)


def trim_spaces(c) -> Column:
    """Removes outer U+0020 spaces only (Spark's trim); other white space is kept."""
    return F.trim(_col(c))


def parse_amount(c) -> Column:
    """Whole-dollar amount: the text read as a decimal number, truncated toward zero to a long.

    Outer ASCII white space is ignored and an exponent is allowed. Any other text, and any
    value outside the 64-bit range, gives NULL; nothing raises under ANSI mode.
    """
    text = F.regexp_replace(_col(c).cast("string"), _OUTER_WS, "")
    text = F.regexp_replace(text, _LONG_FRACTION, "$1")
    return F.when(text.rlike(_DECIMAL),
                  text.try_cast("decimal(38,18)").try_cast("long"))


def strict_date(c) -> Column:
    """Date of exact yyyy-MM-dd text naming a real calendar day, else NULL. No trimming."""
    c = _col(c)
    return F.when(c.rlike(_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_utc_timestamp(c) -> Column:
    """Instant of exact yyyy-MM-ddTHH:mm:ssZ text with a real calendar time, else NULL.

    The trailing Z is parsed as the zero offset, so the result does not depend on the
    session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(_UTC_TIME),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def join_list(c) -> Column:
    """Comma-joined list; NULL elements are skipped and a NULL or empty list gives ''."""
    return F.concat_ws(",", _col(c))


def extension(name) -> Column:
    """Lower-cased text after the last dot of a file name; NULL when there is no dot."""
    name = _col(name)
    return F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1)))
