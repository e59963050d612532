"""The daily payment report: ingest a window of monthly files, deduplicate, and report."""
