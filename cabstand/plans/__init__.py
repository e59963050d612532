"""Spark jobs, organized into one package per subject area.

In each package, the job modules take DataFrames, tables and paths. ``queries`` runs them end to end on a
dataset directory through functions that take ``(spark, data_dir)``, and ``duckdb_sql`` provides equivalent
reference SQL that the tests compare against.
"""
