"""Reads the Parquet tables of one base folder with fixed schemas (no inference pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetline.spec import TABLE_SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads table `name` below `base` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))
