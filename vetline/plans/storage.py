"""Storage-zone views over a file listing, and raw document landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import extension

# A path segment that starts with '_' or '.' marks housekeeping files and folders.
_HIDDEN_SEGMENT = r"(^|/)[_.]"


def is_data_file() -> F.Column:
    return (F.col("length") > 0) & ~F.col("path").rlike(_HIDDEN_SEGMENT)


def data_files(listing: DataFrame) -> DataFrame:
    """Listed data files per zone with their sizes."""
    return listing.filter(is_data_file()).select("zone", "path", "length")


def zone_usage(listing: DataFrame) -> DataFrame:
    """Per zone with data files: file count and bytes (before replication)."""
    return listing.filter(is_data_file()).groupBy("zone").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def landing_health(listing: DataFrame) -> DataFrame:
    """Per zone: all listed files, success markers, temporary leftovers, checksum side
    files and empty files."""
    last = F.substring_index(F.col("path"), "/", -1)
    return listing.groupBy("zone").agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(last == "_SUCCESS").alias("success_markers"),
        F.count_if(F.col("path").rlike(r"(^|/)_temporary(/|$)")).alias("temporary_files"),
        F.count_if(last.startswith(".") & last.endswith(".crc")).alias("crc_files"),
        F.count_if(F.col("length") == 0).alias("empty_files"))


def growth_by_month(listing: DataFrame) -> DataFrame:
    """Data files and bytes per zone and UTC month of modification."""
    day = F.floor(F.unix_micros("modified_at") / F.lit(86_400_000_000)).cast("int")
    month = F.trunc(F.date_from_unix_date(day), "month")
    return listing.filter(is_data_file()).groupBy("zone", month.alias("month")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def document_size_profile(documents: DataFrame) -> DataFrame:
    """Per file extension: documents, empty ones, total, largest and mean size."""
    return documents.groupBy(extension("file_name").alias("extension")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("size_bytes") == 0).alias("empty"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("max_bytes"),
        F.avg("size_bytes").alias("avg_bytes"))


def raw_document_rows(documents: DataFrame) -> DataFrame:
    """Raw-zone rows: path, name, format from the extension, size of the bytes, bytes."""
    return documents.select(
        "doc_path", "file_name", extension("file_name").alias("source_format"),
        F.length("content").cast("long").alias("size_bytes"), "content")


# DuckDB statements of the same rules; tests compare the plans above with them.
_SQL_DATA_FILE = "length > 0 AND NOT regexp_matches(path, '(^|/)[_.]')"
_SQL_LAST = "regexp_extract(path, '[^/]*$')"

STORAGE_SQL = {
    "data_files": f"SELECT zone, path, length FROM storage_inventory WHERE {_SQL_DATA_FILE}",
    "zone_usage": (
        "SELECT zone, count(*) AS files, sum(length) AS bytes FROM storage_inventory "
        f"WHERE {_SQL_DATA_FILE} GROUP BY zone"),
    "landing_health": (
        "SELECT zone, count(*) AS total_files, "
        f"count(*) FILTER (WHERE {_SQL_LAST} = '_SUCCESS') AS success_markers, "
        "count(*) FILTER (WHERE list_contains(string_split(path, '/'), '_temporary')) "
        "AS temporary_files, "
        f"count(*) FILTER (WHERE starts_with({_SQL_LAST}, '.') AND ends_with({_SQL_LAST}, '.crc')) "
        "AS crc_files, count(*) FILTER (WHERE length = 0) AS empty_files "
        "FROM storage_inventory GROUP BY zone"),
    "growth_by_month": (
        "SELECT zone, CAST(date_trunc('month', modified_at) AS DATE) AS month, "
        "count(*) AS files, sum(length) AS bytes FROM storage_inventory "
        f"WHERE {_SQL_DATA_FILE} GROUP BY 1, 2"),
    "document_size_profile": (
        "SELECT CASE WHEN contains(file_name, '.') THEN lower(regexp_extract(file_name, "
        "'[^.]*$')) END AS extension, count(*) AS documents, "
        "count(*) FILTER (WHERE size_bytes = 0) AS empty, sum(size_bytes) AS total_bytes, "
        "max(size_bytes) AS max_bytes, avg(size_bytes) AS avg_bytes "
        "FROM source_documents GROUP BY 1"),
}
