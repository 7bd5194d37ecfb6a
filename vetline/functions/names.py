"""Matching key of client names.

Spark has no NFKC normalisation or Unicode case folding, so this is the one per-value
Python helper: an Arrow-batched pandas UDF that jobs apply to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Text from this marker on ("doing business as" trade names) is not part of the name.
TRADE_NAME_MARKER = " d/b/a "


def name_key_text(name: str | None) -> str | None:
    """NFKC form, case-folded, cut at the trade-name marker, keeping letters and decimal
    digits only. '' when nothing is left; None for None."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).casefold()
    cut = text.find(TRADE_NAME_MARKER)
    if cut >= 0:
        text = text[:cut]
    return "".join(ch for ch in text
                   if unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd")


@pandas_udf(StringType())
def _name_key(names: pd.Series) -> pd.Series:
    return names.map(name_key_text)


def name_key(c: Column) -> Column:
    """Column form of `name_key_text`."""
    return _name_key(c)
