"""Flattening and presence validation of extraction records.

A record is valid when `fields` is present, none of the twelve required fields is blank
and all three amounts parse. Extraction status, missing-field claims and confidences
never change the verdict. The verdict is one boolean expression over the row, so the
split needs no shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.functions import is_blank, join_list, parse_amount
from vetline.spec import DEFAULT_SPEC, FLAT_TAIL, RecordSpec

VALID = "VALID"
INVALID = "INVALID"


def field_value(name: str, spec: RecordSpec = DEFAULT_SPEC) -> Column:
    """The flat value of one required field read from a nested record (amounts parsed)."""
    c = F.col(f"fields.{name}")
    return parse_amount(c) if name in spec.amounts else c


def field_filled(name: str, spec: RecordSpec = DEFAULT_SPEC) -> Column:
    """True when the field of a nested record is not blank and, for amounts, parses.

    An absent `fields` struct makes every field unfilled. Never NULL.
    """
    if name in spec.amounts:
        return parse_amount(F.col(f"fields.{name}")).isNotNull()
    return ~is_blank(F.col(f"fields.{name}"))


def record_is_valid(spec: RecordSpec = DEFAULT_SPEC) -> Column:
    """Validity of a nested record: every required field filled."""
    return reduce(and_, [field_filled(n, spec) for n in spec.required])


def flat_is_valid(spec: RecordSpec = DEFAULT_SPEC) -> Column:
    """Validity of a flat row, whose amounts are already parsed."""
    checks = [F.col(n).isNotNull() if n in spec.amounts else ~is_blank(F.col(n))
              for n in spec.required]
    return reduce(and_, checks)


def flatten(records: DataFrame, keep: tuple[str, ...] | list[str] = (),
            spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """The 18-column flat row: twelve fields (amounts as long), then source_format,
    extraction_status, comma-joined missing_fields, run_id, source_file, extracted_at.

    Columns named in `keep` (such as file_name or landed_at) follow the flat row.
    """
    cols = [field_value(n, spec).alias(n) for n in spec.required]
    for name in FLAT_TAIL:
        c = join_list("missing_fields") if name == "missing_fields" else F.col(name)
        cols.append(c.alias(name))
    cols += [F.col(k) for k in keep]
    return records.select(*cols)


def tag(flat: DataFrame, spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Adds validation_status VALID or INVALID to flat rows."""
    return flat.withColumn(
        "validation_status",
        F.when(flat_is_valid(spec), F.lit(VALID)).otherwise(F.lit(INVALID)))


def tagged_records(records: DataFrame, keep: tuple[str, ...] | list[str] = (),
                   spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """Flat rows of every record with their verdict."""
    return tag(flatten(records, keep, spec), spec)


def curated(tagged: DataFrame) -> DataFrame:
    """Valid rows, repeats kept."""
    return tagged.filter(F.col("validation_status") == VALID)


def quarantined(tagged: DataFrame) -> DataFrame:
    """Invalid rows, repeats kept."""
    return tagged.filter(F.col("validation_status") == INVALID)


def quarantine_text(invalid: DataFrame) -> DataFrame:
    """Quarantine layout: the same 19 columns, every one as text."""
    return invalid.select(*[F.col(c).cast("string").alias(c) for c in invalid.columns])


def failing_fields(spec: RecordSpec = DEFAULT_SPEC) -> Column:
    """Comma-joined names, in field order, of the required fields a nested record fails."""
    return F.concat_ws(",", *[F.when(~field_filled(n, spec), F.lit(n)) for n in spec.required])


# DuckDB SQL stating the same rules, used to test the Spark plans. `tagged` holds one row
# per record: the flat row, file_name, landed_at, model, a filled flag per required field
# (f_<name>) and validation_status.
def _sql_blank(x: str) -> str:
    return f"({x} IS NULL OR replace({x}, ' ', '') = '')"


def _sql_amount(x: str) -> str:
    t = rf"regexp_replace({x}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g')"
    t = rf"regexp_replace({t}, '^([+-]?\d*\.\d{{18}})\d+$', '\1')"
    return (rf"CASE WHEN regexp_full_match({t}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') "
            f"THEN try_cast(trunc(try_cast({t} AS DECIMAL(38,18))) AS BIGINT) END")


def sql_blank(x: str) -> str:
    """SQL test of a blank value (NULL or only U+0020 spaces)."""
    return _sql_blank(x)


def sql_amount(x: str) -> str:
    """SQL amount of a text: decimal read, truncated to BIGINT; NULL when it does not parse."""
    return _sql_amount(x)


def sql_filled(n: str, spec: RecordSpec = DEFAULT_SPEC) -> str:
    """SQL flag of a filled required field `n` of the nested record (never NULL)."""
    if n in spec.amounts:
        return f"({_sql_amount(f'fields.{n}')} IS NOT NULL)"
    return f"(NOT {_sql_blank(f'fields.{n}')})"


def _tagged_sql(spec: RecordSpec = DEFAULT_SPEC) -> str:
    values = []
    flags = []
    for n in spec.required:
        if n in spec.amounts:
            values.append(f"{_sql_amount(f'fields.{n}')} AS {n}")
        else:
            values.append(f"fields.{n} AS {n}")
        flags.append(f"{sql_filled(n, spec)} AS f_{n}")
    tail = ("source_format, extraction_status, "
            "coalesce(array_to_string(list_filter(missing_fields, lambda x: x IS NOT NULL), ','), '') "
            "AS missing_fields, run_id, source_file, extracted_at")
    inner = ", ".join(values + [tail, "file_name", "landed_at", "model"] + flags)
    verdict = " AND ".join(f"f_{n}" for n in spec.required)
    return (f"flat AS (SELECT {inner} FROM extraction_records), "
            f"tagged AS (SELECT *, CASE WHEN {verdict} THEN 'VALID' ELSE 'INVALID' END "
            f"AS validation_status FROM flat)")


TAGGED_RECORDS_SQL = _tagged_sql()
