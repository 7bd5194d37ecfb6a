"""Column expressions shared by every job: blanks, amounts, strict dates, lists, names.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from vetline.functions.values import (
    extension,
    is_blank,
    join_list,
    not_blank,
    parse_amount,
    strict_date,
    strict_utc_timestamp,
    trim_spaces,
)

__all__ = [
    "extension",
    "is_blank",
    "join_list",
    "not_blank",
    "parse_amount",
    "strict_date",
    "strict_utc_timestamp",
    "trim_spaces",
]
