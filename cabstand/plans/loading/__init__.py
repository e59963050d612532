"""Load monthly CSV files into a database, the data lake, Parquet and incremental trip tables."""
