"""Data sources and sinks: files, tables, backups and completion markers."""
