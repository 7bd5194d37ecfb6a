"""The rows of the business sheet, straight from landed JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import join_list
from vetline.operators.ranges import numbered
from vetline.sources.json_records import parse_extractions
from vetline.spec import DEFAULT_SPEC, RecordSpec

#: A number after a key. Quoted, it is read as written: 1.50 would else become 1.5.
_KEY_NUMBER = (r'(\w"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?![\w.+-])')
#: Row 1 of the sheet holds the headings.
FIRST_ROW = 2


def business_sheet(files: DataFrame, suffix: str = ".json", spec: RecordSpec = DEFAULT_SPEC) -> DataFrame:
    """(sheet_row, path, and the business columns as text): one row per record, valid or not, of
    the files (path, content) whose path ends in `suffix`.

    Rows follow the files' names, then paths, then the records' places in their files, and are
    numbered through all files without bringing them into one task. Values are written as in the
    file; missing ones are empty.
    """
    named = files.filter(F.endswith("path", F.lit(suffix))).withColumn(
        "content", F.regexp_replace("content", _KEY_NUMBER, '$1"$2"'))
    records = parse_extractions(named, spec, place="place")
    cells = [F.coalesce((join_list(f.path) if f.kind == "list" else F.col(f.path)).cast("string"),
                        F.lit("")).alias(f.name) for f in spec.fields]
    rows = records.select("path", *cells, F.substring_index("path", "/", -1).alias("_name"),
                          F.col("place").alias("_place"), F.lit(0).alias("_sheet"))
    counted = numbered(rows, "_sheet", ["_name", "path", "_place"], "_number")
    return counted.select((F.col("_number") + FIRST_ROW - 1).alias("sheet_row"), "path",
                          *(f.name for f in spec.fields))
