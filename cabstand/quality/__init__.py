"""Declarative data quality checks and schema enforcement for any table."""
