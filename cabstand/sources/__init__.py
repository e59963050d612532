"""Data sources: monthly CSV and Parquet files, raw tables, and inline data."""
