"""Edge cases of the value rules: blanks, amounts, strict dates, list joining, extensions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.functions import (extension, is_blank, join_list, parse_amount, strict_date,
                               strict_utc_timestamp)


def _one(spark, expr, values, dtype=T.StringType()):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype)]))
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_counts_only_spaces(spark):
    values = [None, "", " ", "   ", "\t", "\n", " ", " x ", "0"]
    assert _one(spark, is_blank, values) == [True, True, True, True, False, False, False,
                                             False, False]


@pytest.mark.parametrize("text, expected", [
    ("1000", 1000), (" 25 ", 25), ("\t25\n", 25), ("12.70", 12), ("12.7", 12),
    ("-12.7", -12), ("4e3", 4000), ("1E2", 100), ("+7", 7), (".5", 0), ("5.", 5),
    ("1,000,000", None), ("$40", None), ("n/a", None), ("", None), (None, None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808), ("99999999999999999999999", None),
    (" 25", None), ("1e400", None), ("0.000000000000000000001", 0),
])
def test_amount_parse(spark, text, expected):
    assert _one(spark, parse_amount, [text]) == [expected]


def test_amount_never_raises_under_ansi(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") in ("true", "false")
    got = _one(spark, parse_amount, ["garbage", "1e999999", "--1", "1.2.3"])
    assert got == [None, None, None, None]


def test_strict_date(spark):
    got = _one(spark, strict_date, ["2025-02-28", "2025-02-30", "02/28/2025", " 2025-02-28",
                                    "February 1, 2025", None])
    assert got == [dt.date(2025, 2, 28), None, None, None, None, None]


def test_strict_utc_timestamp(spark):
    got = _one(spark, strict_utc_timestamp, ["2025-07-01T10:00:00Z", "2025-07-01 10:00:00",
                                             "2025-13-01T10:00:00Z", None])
    assert got[0] == dt.datetime(2025, 7, 1, 10, 0, 0)
    assert got[1:] == [None, None, None]


def test_join_list_skips_nulls(spark):
    schema = T.StructType([T.StructField("v", T.ArrayType(T.StringType()))])
    df = spark.createDataFrame([(None,), ([],), (["a", None, "b"],), ([None],)], schema)
    assert [r[0] for r in df.select(join_list("v")).collect()] == ["", "", "a,b", ""]


def test_extension(spark):
    got = _one(spark, extension, ["a.PDF", "b.docx", "c.tar.TXT", "noext", None])
    assert got == ["pdf", "docx", "txt", None, None]
