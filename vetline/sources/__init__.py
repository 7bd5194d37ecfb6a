"""Readers: the landed tables, extraction JSON files, raw documents and zone listings."""

from vetline.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
