"""Read and write relational tables over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cabstand.scratch import unique_name
from cabstand.session import is_single_process
from cabstand.sqltext import schema_to_ddl

log = logging.getLogger(__name__)

URL_SETTING = "spark.cabstand.jdbc.url"
DEFAULT_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class Database:
    """A JDBC database with a limit on concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.cabstand.jdbc.url``.

        If unset, fall back to a new in-memory Derby database in the driver JVM. Executors in other
        processes cannot access it, so the fallback works only with ``local`` masters.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(spark, url)
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {URL_SETTING} to a database that every executor can reach"
            )
        log.warning(
            "%s is not set; using an in-memory database that only this process sees",
            URL_SETTING,
        )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{unique_name('trips')};create=true")

    def replace_table(
        self,
        df: DataFrame,
        table: str,
        batch_size: int = DEFAULT_BATCH_SIZE,
        column_types: Mapping[str, str] | None = None,
    ) -> int:
        """Recreate the table with typed columns, insert ``df`` in batches, and return the row count.

        Each task commits once, so a failed task leaves no partial data. A task lost just after its commit
        is retried and inserts duplicates; the resulting row count mismatch triggers a full reload.
        """
        options = {
            **self._options(table),
            "batchsize": batch_size,
            "numPartitions": self.max_connections,
        }
        if column_types:
            options["createTableColumnTypes"] = schema_to_ddl(column_types)
        expected_count = df.count()
        for _ in range(3):
            df.write.format("jdbc").options(**options).mode("overwrite").save()
            actual_count = self.count_rows(table)
            if actual_count == expected_count:
                log.info("loaded %d rows into %s", actual_count, table)
                return actual_count
        raise RuntimeError(
            f"{table} holds {actual_count} rows after loading {expected_count}"
        )

    def count_rows(self, table: str) -> int:
        """Return the table's row count, pushing the count down to the database."""
        options = self._options(f"(SELECT COUNT(*) AS n FROM {table}) counted")
        return self.spark.read.format("jdbc").options(**options).load().first()[0]

    def read_table(self, table: str, index_column: str = "index") -> DataFrame:
        """Read a table in parallel, range-partitioned on its contiguous row index."""
        range_options = {
            "lowerBound": 0,
            "upperBound": self.count_rows(table),
            "numPartitions": self.max_connections,
        }
        reader = self.spark.read.format("jdbc").options(
            **self._options(table), partitionColumn=index_column, **range_options
        )
        return reader.options(preferTimestampNTZ=True, fetchsize=10_000).load()

    def _options(self, table: str) -> dict[str, object]:
        return {**self.properties, "url": self.url, "dbtable": table}
