"""Output sinks: catalog tables, the raw data lake and relational databases."""
