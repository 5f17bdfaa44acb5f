"""Spark pipelines for hiring records: load uploads, manage backups, and build reports."""

from datetime import datetime, timezone

__version__ = "0.1.0"

# Captured once so that all output from one process carries the same timestamp.
PROCESS_START = datetime.now(timezone.utc)
