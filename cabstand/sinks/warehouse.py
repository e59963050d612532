"""A catalog namespace that holds a job's tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cabstand.scratch import scratch_path, unique_name
from cabstand.sinks.partitioning import (
    Grain,
    Partitioning,
    by_pickup_date,
    by_pickup_month,
)
from cabstand.sinks.table import Table
from cabstand.sources.csv_files import (
    LINE_OPTIONS,
    LINE_SQL,
    fields_sql,
    lines_by_header_sql,
)
from cabstand.sqltext import (
    date_literal,
    schema_to_ddl,
    properties,
    quote_name,
    quote_text,
)


class Warehouse:
    """A namespace, created if it does not exist, at ``location`` or the catalog's default location.

    Jobs restore their state from the catalog, so resuming in a new application requires a persistent
    catalog, such as a Hive metastore.

    ``grain`` is the partition granularity of the trip tables, and therefore the unit that a merge rewrites.
    Use daily partitions once a day's trips fill a file, and do not change the grain of existing tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        location: str | None = None,
        grain: Grain = "month",
    ):
        self.spark = spark
        self.namespace = namespace
        self.grain = grain
        location_clause = f" LOCATION {quote_text(location)}" if location else ""
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_name(namespace)}{location_clause}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Create an empty namespace in the shared checkpoint directory, for a run with no prior state."""
        return cls(spark, unique_name(label), scratch_path(spark, label))

    def table(
        self,
        name: str,
        partitioning: Partitioning | None = None,
        cluster_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.spark, self.qualified(name), partitioning, tuple(cluster_by))

    def trip_table(self, name: str, pickup_col: str = "pickup_datetime") -> Table:
        """Return a table partitioned by pickup day or month."""
        return self.table(
            name,
            (
                by_pickup_date(pickup_col)
                if self.grain == "day"
                else by_pickup_month(pickup_col)
            ),
        )

    def qualified(self, name: str) -> str:
        return f"{quote_name(self.namespace)}.{name}"

    def define_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a persistent, non-materialized view and return it."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.view(name)

    def view(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def external_csv_table(
        self, name: str, columns: Sequence[str], location: str
    ) -> DataFrame:
        """Create or replace a view of the CSV files at ``location``, with string columns and ``_metadata``.

        Fields are mapped by position after one header line; extra fields are ignored and missing ones are null.
        The view reads the external table ``<name>_lines``, because a plain CSV table drops lines of only spaces.
        """
        lines_table = self._external_lines(name, location)
        fields_query = f"SELECT {fields_sql(LINE_SQL, columns)} AS fields, _metadata FROM {lines_table}"
        return self.define_view(
            name, f"SELECT fields.*, _metadata FROM ({fields_query})"
        )

    def external_glob_table(
        self,
        name: str,
        schema: Mapping[str, str],
        source_dir: str,
        patterns: Sequence[str],
    ) -> DataFrame:
        """Create or replace a typed view of the CSV files in ``source_dir`` that match any glob pattern.

        Columns are resolved from each file's own header; see :func:`lines_by_header_sql`. Patterns and headers
        are evaluated at query time, so files that arrive later are included.
        """
        location = f"{source_dir}/{{{','.join(patterns)}}}"
        lines_table = self._external_lines(name, location)
        options = properties({"recursiveFileLookup": "true", "path": location})
        text_table = self._replace_external(
            f"{name}_text", f"(value string) USING text OPTIONS ({options})"
        )
        return self.define_view(
            name, lines_by_header_sql(lines_table, text_table.name, schema)
        )

    def read_glob_table(self, name: str) -> DataFrame:
        """Refresh and read an :meth:`external_glob_table`, since a session caches the file listing on first read."""
        for suffix in ("lines", "text"):
            self.spark.catalog.refreshTable(self.qualified(f"{name}_{suffix}"))
        return self.view(name)

    def external_parquet_table(
        self, name: str, schema: Mapping[str, str], location: str
    ) -> DataFrame:
        """Create or replace an external table over a directory of Parquet files."""
        return self._replace_external(
            name,
            f"({schema_to_ddl(schema)}) USING parquet LOCATION {quote_text(location)}",
        ).scan()

    def external_partitioned_table(
        self,
        name: str,
        schema: Mapping[str, str],
        location: str,
        partition_col: str,
        days: Sequence[date],
    ) -> DataFrame:
        """Create or replace an external Parquet table, registering only the given date partitions."""
        clauses = f"PARTITIONED BY ({partition_col}) LOCATION {quote_text(location)}"
        table = self._replace_external(
            name,
            f"({schema_to_ddl({**schema, partition_col: 'date'})}) USING parquet {clauses}",
        )
        if days:
            partition_specs = " ".join(
                f"PARTITION ({partition_col} = {date_literal(day)})" for day in days
            )
            self.spark.sql(f"ALTER TABLE {table.name} ADD {partition_specs}")
        return table.scan()

    def _external_lines(self, view: str, location: str) -> str:
        if (
            self.table(view).exists()
            and self.spark.catalog.getTable(self.qualified(view)).tableType != "VIEW"
        ):
            raise ValueError(
                f"{self.qualified(view)} owns its data and cannot be redefined as an external table"
            )
        options = properties({**LINE_OPTIONS, "path": location})
        return self._replace_external(
            f"{view}_lines", f"(line string) USING csv OPTIONS ({options})"
        ).name

    def _replace_external(self, name: str, definition: str) -> Table:
        """Create or replace an external table. Dropping the old one removes its metadata but not its files."""
        table = self.table(name)
        if table.exists():
            if self.spark.catalog.getTable(table.name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table.name} owns its data and cannot be redefined as an external table"
                )
            self.spark.sql(f"DROP TABLE {table.name}")
        self.spark.sql(f"CREATE TABLE {table.name} {definition}")
        return table
