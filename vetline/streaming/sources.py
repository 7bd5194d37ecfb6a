"""Streaming readers of landed record and document files (Parquet), with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetline.spec import DOCUMENT_SCHEMA, record_schema


def _stream(spark: SparkSession, folder: str, schema, glob: str | None,
            max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name filter) under which the table at `path` can be streamed: a table
    stored as a folder of part files is its own folder, and files added there are read too; a
    single file is found by its name in the folder that holds it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isDirectory():
        return path, None
    folder, _, name = path.rpartition("/")
    return folder, name


def record_stream(spark: SparkSession, folder: str, glob: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Extraction records from the Parquet files landing in `folder`, oldest file first."""
    return _stream(spark, folder, record_schema(), glob, max_files)


def document_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Raw documents from the Parquet files landing in `folder`, oldest file first."""
    return _stream(spark, folder, DOCUMENT_SCHEMA, glob, max_files)
