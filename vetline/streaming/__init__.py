"""Structured Streaming jobs over landing folders.

Every job reads a folder as a file stream (oldest files first), keeps its progress and
state in a checkpoint folder, and writes through sinks that make a restart neither skip
nor repeat input: the file sink's commit log, or per-micro-batch folders that a replayed
batch overwrites. Each start-up function runs until the input present is processed
(`availableNow`) unless a trigger interval is given, so the same code serves a backfill
and a long-running job.
"""

from vetline.streaming.jobs import (StreamPaths, field_fill_windows, latest_file_versions,
                                    quarantine_alerts, raw_document_ingest,
                                    run_quality_windows, validate_stream)
from vetline.streaming.sources import document_stream, record_stream, stream_location

__all__ = ["StreamPaths", "document_stream", "field_fill_windows", "latest_file_versions",
           "quarantine_alerts", "raw_document_ingest", "record_stream", "run_quality_windows",
           "stream_location", "validate_stream"]
