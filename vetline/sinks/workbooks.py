"""Delivers the business extract as spreadsheet workbooks written by the executors.

Rows are split by run and, within a run, into shards of at most `max_rows` rows, so no run,
however large, is built in a single task or on the driver. Each shard becomes one
workbook with one fixed layout: sheet `Contract Extract`, a header row in bold white on
dark blue (1F4E79), centred and wrapped, columns 16 wide, and data from row 2 in landing
file-name order. Amount columns holding a number become numeric cells; every other value
is literal text (never a formula) and NULL is an empty cell.

The workbook is the plain SpreadsheetML package (a zip of fixed XML parts), produced with
the standard library because the layout is fixed; files go through `pyarrow.fs`, so the
destination may be a local, HDFS or object-store path the executors can reach. A workbook's
name depends only on its run and shard, and it is moved into place once complete, so a
retried or speculative task rewrites the same file.
"""

from __future__ import annotations

import io
import math
import re
import uuid
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.operators.ranges import numbered

SHEET_NAME = "Contract Extract"
HEADER_FILL = "1F4E79"
COLUMN_WIDTH = 16

MANIFEST_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("rows", T.LongType()),
])

_NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
_CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")
_ESCAPE_LIKE = re.compile(r"_(x[0-9A-Fa-f]{4}_)")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>')

_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
    '</Relationships>')

_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets></workbook>')

_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
    '</Relationships>')

# Style 0 is the default cell, style 1 the header: bold white font on a solid fill,
# centred and wrapped.
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill>'
    f'<fill><patternFill patternType="solid"><fgColor rgb="FF{HEADER_FILL}"/>'
    '<bgColor indexed="64"/></patternFill></fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="0" fontId="1" fillId="2" borderId="0" xfId="0" applyFont="1" '
    'applyFill="1" applyAlignment="1"><alignment horizontal="center" vertical="center" '
    'wrapText="1"/></xf></cellXfs>'
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
    '</styleSheet>')


def column_letter(index: int) -> str:
    """Spreadsheet column name of a 0-based column index (0 → A, 26 → AA)."""
    out = ""
    index += 1
    while index:
        index, rest = divmod(index - 1, 26)
        out = chr(65 + rest) + out
    return out


def _text(value: str) -> str:
    """XML text of a cell string; characters XML cannot carry use the _xHHHH_ escape."""
    value = _ESCAPE_LIKE.sub(r"_x005F_\1", value)
    value = _CONTROL.sub(lambda m: f"_x{ord(m.group()):04X}_", value)
    return escape(value)


def _number(value: str) -> str | None:
    """The numeric cell value of a text that parses as a finite number, else None."""
    if not _NUMBER.match(value):
        return None
    number = float(value)
    if not math.isfinite(number):
        return None
    if number.is_integer() and abs(number) < 1e15:
        return str(int(number))
    return repr(number)


def _cell(ref: str, value, numeric: bool) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return ""
    value = str(value)
    if numeric:
        number = _number(value)
        if number is not None:
            return f'<c r="{ref}"><v>{number}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{_text(value)}</t></is></c>'


def workbook_bytes(header: Sequence[str], rows: Sequence[Sequence], numeric: Sequence[bool]
                   ) -> bytes:
    """One workbook holding `header` and `rows`; `numeric[i]` marks amount columns."""
    letters = [column_letter(i) for i in range(len(header))]
    parts = ['<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
             '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
             f'<cols><col min="1" max="{max(len(header), 1)}" width="{COLUMN_WIDTH}" '
             'customWidth="1"/></cols><sheetData><row r="1">']
    for letter, label in zip(letters, header):
        parts.append(f'<c r="{letter}1" s="1" t="inlineStr"><is><t>{_text(label)}</t></is></c>')
    parts.append("</row>")
    for r, row in enumerate(rows, start=2):
        parts.append(f'<row r="{r}">')
        parts.extend(_cell(f"{letter}{r}", v, num)
                     for letter, v, num in zip(letters, row, numeric))
        parts.append("</row>")
    parts.append("</sheetData></worksheet>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", _WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/worksheets/sheet1.xml", "".join(parts))
    return buf.getvalue()


def _put(dest: str, name: str, payload: bytes) -> str:
    """Writes `payload` as dest/name through a temporary name, then moves it into place."""
    from pyarrow import fs as pafs
    filesystem, root = pafs.FileSystem.from_uri(dest)
    filesystem.create_dir(root, recursive=True)
    final = f"{root.rstrip('/')}/{name}"
    partial = f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(partial) as out:
        out.write(payload)
    filesystem.move(partial, final)
    return f"{dest.rstrip('/')}/{name}"


def export_workbooks(extract: DataFrame, dest: str, columns: Sequence[str],
                     numeric: Sequence[str], by: str, order_by: str,
                     max_rows: int = 50_000) -> DataFrame:
    """Writes `columns` of `extract` as workbooks below `dest`, one per value of `by` and
    shard, rows sorted by `order_by` inside each; returns the manifest
    (run_id, shard, path, rows), written next to the workbooks and read back.

    A run's rows are numbered in the order of `order_by` and cut after every `max_rows`, so no
    workbook holds more. The manifest names the current workbooks; those that an earlier export
    left behind are not in it.
    """
    if max_rows < 1:
        raise ValueError("max_rows must be positive")
    key = F.col(by)
    safe = F.regexp_replace(F.coalesce(key.cast("string"), F.lit("none")),
                            r"[^A-Za-z0-9._-]", "_")
    name = F.format_string("%s-%08x-part%05d.xlsx", safe,
                           F.xxhash64(key).bitwiseAND(F.lit(0xFFFFFFFF)), F.col("_shard"))
    # Only equal rows may change places, so a repeated task builds the same workbooks.
    told_apart = extract.withColumn("_row", F.xxhash64(*extract.columns))
    rows = (numbered(told_apart, by, [order_by, "_row"], "_number")
            .withColumn("_shard", F.floor((F.col("_number") - 1) / max_rows).cast("int"))
            .withColumn("_name", name)
            .select(key.cast("string").alias("_run_id"), "_shard", "_name", order_by,
                    *[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)]))
    header = list(columns)
    flags = [c in set(numeric) for c in columns]
    width = len(columns)

    def write(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(order_by, kind="stable", na_position="first")
        cells = group[[f"_c{i}" for i in range(width)]].astype(object)
        cells = cells.where(pd.notna(cells), None).itertuples(index=False, name=None)
        path = _put(dest, group["_name"].iloc[0], workbook_bytes(header, list(cells), flags))
        return pd.DataFrame({"run_id": [group["_run_id"].iloc[0]],
                             "shard": [int(group["_shard"].iloc[0])],
                             "path": [path], "rows": [len(group)]})

    manifest = rows.groupBy("_run_id", "_shard", "_name").applyInPandas(write, MANIFEST_SCHEMA)
    spark = extract.sparkSession
    manifest.write.mode("overwrite").parquet(f"{dest.rstrip('/')}/_manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{dest.rstrip('/')}/_manifest")
