"""Writers and catalog registration: Parquet, CSV, JSON outputs and external tables."""
from vetline.sinks.locations import job_root, shared_root

__all__ = ["job_root", "shared_root",
           ]
