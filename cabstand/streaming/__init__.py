"""Structured Streaming jobs that read monthly files from a landing directory.

Each job's ``run`` processes the files added since its checkpoint, updates its tables and stops, so it can
run on any schedule. Trips can arrive months late and must not be dropped, which rules out watermarks.
Per-trip state is therefore kept in partitioned tables, and Spark's state store only holds state that is
bounded by the number of time windows.
"""
