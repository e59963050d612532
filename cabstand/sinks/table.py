"""A Parquet table in the session catalog, together with its write layout.

Every write is atomic. A batch is staged in a directory hidden from readers, then marked as pending in the table
properties. That single catalog operation is the commit point: before it the batch has no effect, and after it the
next caller to open the table finishes publishing the batch. A replacement is likewise staged as a separate table.
"""

from __future__ import annotations

import dataclasses
import json
import posixpath
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.projection import conform_schema
from cabstand.operators.sizing import fits_in_one_task, slices_needed, with_small_tasks
from cabstand.periods import TimeWindow
from cabstand.scratch import unique_name
from cabstand.session import map_concurrently
from cabstand.sinks.partitioning import Partitioning, Period
from cabstand.sources.filesystem import FileSystem
from cabstand.sqltext import (
    date_literal,
    schema_to_ddl,
    properties,
    quote_name,
    quote_text,
)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PROPERTY_PREFIX = "cabstand."
_PENDING = "cabstand_pending_batch"
_COMPLETE = "cabstand_complete"
_REPLACING_FILE = "_REPLACING"

PartitionSizes = Mapping[Period, int]
TableProperties = Mapping[str, str]
# Existing table rows, keyed by the partition they were read from.
CarryoverRows = Mapping[Period, DataFrame]


@dataclasses.dataclass(frozen=True)
class Table:
    """Reads and writes one table, assuming a single writer at a time. Other consumers query it by name.

    The partition column is derived on every write and dropped by :meth:`read`, so jobs handle only
    their own columns. ``cluster_by`` sorts each file, which enables data skipping on Parquet statistics.

    A partitioned write first counts rows per period, so a small partition gets one file and a large one gets
    many tasks. Pass estimated ``sizes`` to skip the count; an empty mapping means all partitions are small.
    To derive large columns after the shuffle, see :meth:`deal_out`.
    """

    spark: SparkSession
    name: str
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    shuffles: bool = True

    @property
    def short_name(self) -> str:
        return self.name.rpartition(".")[2]

    def exists(self) -> bool:
        return self._open() is not None

    def scan(self) -> DataFrame:
        """Read all rows, including the partition column."""
        self._open()
        return self.spark.table(self.name)

    def read(self) -> DataFrame:
        """Read all rows, excluding the partition column."""
        return self._without_period(self.scan())

    def read_periods(self, periods: Collection[Period]) -> DataFrame:
        """Read the given partitions."""
        return self._without_period(
            self.scan().filter(self.partitioning.among(periods))
        )

    def read_window(self, window: TimeWindow) -> DataFrame:
        """Read the rows whose partition source column is in the window, with partition pruning."""
        return self._without_period(self.partitioning.restrict(self.scan(), window))

    def read_in_small_tasks(self, window: TimeWindow) -> DataFrame:
        """Run :meth:`read_window` in a sibling session where more rows produce more tasks rather than larger ones."""
        return dataclasses.replace(
            self, spark=with_small_tasks(self.read_window(window))
        ).read_window(window)

    def is_partitioned_on(self, *columns: str) -> bool:
        """Return whether the partition column is derived from one of ``columns``."""
        return self.partitioning is not None and self.partitioning.source in columns

    def periods(self) -> set[Period]:
        """List partitions from the catalog without reading data. Empty if the table does not exist."""
        return self._listed_periods() if self.exists() else set()

    def sizes_of(self, df: DataFrame) -> Counter[Period]:
        """Count the rows of ``df`` per target partition. Skips the count for an unpartitioned table."""
        return self.partitioning.sizes_of(df) if self.partitioning else Counter()

    def stored_sizes(self, periods: Collection[Period]) -> Counter[Period]:
        """Return row counts for the given partitions from Parquet footers, omitting empty partitions."""
        return self.partitioning.sizes_of(
            self.scan().filter(self.partitioning.among(periods))
        )

    def deal_out(
        self, df: DataFrame, sizes: PartitionSizes | None = None
    ) -> tuple[DataFrame, Table]:
        """Return ``df`` repartitioned for writing, and a copy of this ``Table`` that writes without a shuffle."""
        return self._without_period(self._gathered(df, sizes)), dataclasses.replace(
            self, shuffles=False
        )

    def ensure(
        self, schema: Mapping[str, str], comments: Mapping[str, str] | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._create(schema, comments)

    def replace(
        self,
        df: DataFrame,
        sizes: PartitionSizes | None = None,
        notes: TableProperties | None = None,
    ) -> DataFrame:
        """Create or replace the table, including its schema and ``notes``, and return its new contents.

        The old table is untouched until the replacement is complete, so ``df`` may read from it.
        """
        self._open()
        replacement = self._successor()
        self.spark.sql(f"DROP TABLE IF EXISTS {replacement.name}")
        replacement._create(dict(self._without_period(df).dtypes))
        replacement._laid_out(self._gathered(df, sizes)).write.insertInto(
            replacement.name
        )
        replacement._set({_COMPLETE: "true"}, notes)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        replacement._alter(f"RENAME TO {self.name}")
        return self._without_period(self.spark.table(self.name))

    def reload(self, df: DataFrame) -> DataFrame:
        """Truncate and reload a staging table, keeping its definition, and return its new contents."""
        self._open()
        self.spark.sql(f"TRUNCATE TABLE {self.name}")
        self.append(df)
        return self.read()

    def append(self, df: DataFrame, sizes: PartitionSizes | None = None) -> None:
        """Append rows as new files, matching columns by name. Creates the table if it does not exist."""
        self.write(df, replacing=(), sizes=sizes)

    def write(
        self,
        df: DataFrame,
        replacing: Collection[Period],
        sizes: PartitionSizes | None = None,
        notes: TableProperties | None = None,
        carryover: CarryoverRows | None = None,
    ) -> None:
        """Atomically clear the partitions in ``replacing``, append ``df`` and record ``notes``.

        ``df`` may read from this table. An overwritten partition's old files stay in storage, no longer referenced
        by the catalog, so in-flight queries can finish. ``carryover`` rows are written back to their cleared
        partitions without a shuffle, and are sorted only if the table is clustered.
        """
        self.ensure(dict(self._without_period(df).dtypes))
        self._commit(
            self._stage(self._gathered(df, sizes), carryover), replacing, notes
        )

    def rewrite(self, max_files: Mapping[Period, int]) -> None:
        """Compact each partition in ``max_files`` into at most the given number of files.

        Large partitions are streamed from the old files to the new ones, so no task buffers a full file's rows
        unless ``cluster_by`` requires a sort.
        """
        sizes = self.stored_sizes(max_files)
        large_periods = {
            period
            for period in max_files
            if not fits_in_one_task({period: sizes[period]})
        }
        carryover = {
            period: self.read_periods([period]).coalesce(max_files[period])
            for period in large_periods
        }
        task_counts = {
            period: max_files[period] for period in max_files.keys() - large_periods
        }
        df = self.partitioning.gather(
            self.read_periods(task_counts),
            task_counts,
            {period: sizes[period] for period in task_counts},
        )
        self._commit(self._stage(df, carryover), max_files)

    def add_columns(self, schema: Mapping[str, str]) -> None:
        """Add columns to the schema. Existing files are not rewritten and read as null in the new columns."""
        if schema:
            self._alter(f"ADD COLUMNS ({schema_to_ddl(schema)})")

    def notes(self) -> dict[str, str]:
        """Return the job progress metadata from the table properties. Replacing the table clears it."""
        props = self._open() or {}
        return {
            key.removeprefix(_PROPERTY_PREFIX): value
            for key, value in props.items()
            if key.startswith(_PROPERTY_PREFIX)
        }

    def record(self, notes: TableProperties) -> None:
        """Save progress metadata in the table properties so that a restarted job can resume."""
        if notes:
            self._set({}, notes)

    def _open(self) -> dict[str, str] | None:
        """Recover any committed but unfinished write and return the table properties, or None if there is no table."""
        if not self.spark.catalog.tableExists(self.name):
            replacement = self._successor()
            if (
                not self.spark.catalog.tableExists(replacement.name)
                or _COMPLETE not in replacement._properties()
            ):
                return None
            replacement._alter(f"RENAME TO {self.name}")
        props = self._properties()
        if _PENDING in props:
            self._publish(self._batch_folder(props[_PENDING]))
        return props

    def _stage(self, df: DataFrame, carryover: CarryoverRows | None = None) -> str:
        """Stage repartitioned rows in a new table subdirectory that readers skip, and return its path."""
        batch_dir = self._batch_folder(unique_name("batch"))
        writer = self._laid_out(df).write.option("maxRecordsPerFile", 0)
        writer.parquet(
            batch_dir, partitionBy=self.partitioning and self.partitioning.column
        )

        def write_carryover(period: Period) -> None:
            partition_dir = (
                f"{batch_dir}/{self.partitioning.column}={period or _NULL_PARTITION}"
            )
            partition_df = (
                carryover[period].sortWithinPartitions(*self.cluster_by)
                if self.cluster_by
                else carryover[period]
            )
            partition_df.write.option("maxRecordsPerFile", 0).parquet(
                partition_dir, mode="append"
            )

        map_concurrently(self.spark, write_carryover, carryover or ())
        return batch_dir

    def _commit(
        self,
        batch_dir: str,
        replacing: Collection[Period],
        notes: TableProperties | None = None,
    ) -> None:
        partition_values = " ".join(
            str(period or _NULL_PARTITION) for period in replacing
        )
        FileSystem(self.spark).write_line(
            f"{batch_dir}/{_REPLACING_FILE}", partition_values
        )
        self._set({_PENDING: posixpath.basename(batch_dir)}, notes)
        self._publish(batch_dir)

    def _publish(self, batch_dir: str) -> None:
        """Publish a committed batch. If interrupted at any point, a retry completes the remaining steps."""
        fs = FileSystem(self.spark)
        if self.partitioning:
            self._publish_partitions(fs, batch_dir)
        else:
            fs.move_files(batch_dir, self._location())
        self._alter(f"UNSET TBLPROPERTIES ({quote_text(_PENDING)})")
        self.spark.catalog.refreshTable(self.name)

    def _publish_partitions(self, fs: FileSystem, batch_dir: str) -> None:
        """Move appended files into existing partitions, point new or overwritten ones at the batch, drop emptied ones."""
        staged_dirs = {
            _parse_partition_period(entry.path): entry.path
            for entry in fs.entries(batch_dir)
        }
        replacing = set(
            map(
                _parse_partition_period,
                fs.first_line(f"{batch_dir}/{_REPLACING_FILE}").split(),
            )
        )
        existing_periods = self._listed_periods()
        append_dirs = self._folders_of(
            (staged_dirs.keys() & existing_periods) - replacing
        )
        for period in staged_dirs.keys() & existing_periods:
            if period not in append_dirs:
                self._alter(
                    f"{self._partition_spec(period)} SET LOCATION {quote_text(staged_dirs[period])}"
                )
            elif posixpath.basename(batch_dir) not in append_dirs[period]:
                fs.move_files(staged_dirs[period], append_dirs[period])
        if new_periods := staged_dirs.keys() - existing_periods:
            clauses = (
                f"{self._partition_spec(period)} LOCATION {quote_text(staged_dirs[period])}"
                for period in new_periods
            )
            self._alter(f"ADD {' '.join(clauses)}")
        if emptied_periods := (replacing & existing_periods) - staged_dirs.keys():
            self._alter(f"DROP {', '.join(map(self._partition_spec, emptied_periods))}")

    def _folders_of(self, periods: Collection[Period]) -> dict[Period, str]:
        """Return the directory of each given partition that has files."""
        files = (
            self.spark.table(self.name)
            .filter(self.partitioning.among(periods))
            .inputFiles()
            if periods
            else ()
        )
        partition_dirs = {
            _parse_partition_period(path): unquote(path)
            for path in map(posixpath.dirname, files)
        }
        return {
            period: path for period, path in partition_dirs.items() if period in periods
        }

    def _listed_periods(self) -> set[Period]:
        return {
            _parse_partition_period(row[0])
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }

    def _successor(self) -> Table:
        return dataclasses.replace(self, name=f"{self.name}__successor")

    def _create(
        self, schema: Mapping[str, str], comments: Mapping[str, str] | None = None
    ) -> None:
        columns, partition_clause = dict(schema), ""
        if self.partitioning:
            columns[self.partitioning.column] = "date"
            partition_clause = f"PARTITIONED BY ({self.partitioning.column})"
        self.spark.sql(
            f"CREATE TABLE {self.name} ({schema_to_ddl(columns, comments)}) USING parquet {partition_clause}"
        )

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _set(
        self, internal_props: Mapping[str, str], notes: TableProperties | None
    ) -> None:
        job_props = {
            _PROPERTY_PREFIX + key: value for key, value in (notes or {}).items()
        }
        self._alter(
            f"SET TBLPROPERTIES ({properties({**internal_props, **job_props})})"
        )

    def _properties(self) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())

    def _location(self) -> str:
        return json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").collect()[0][
                0
            ]
        )["location"]

    def _batch_folder(self, batch_id: str) -> str:
        return f"{self._location()}/_batches/{batch_id}"

    def _partition_spec(self, period: Period) -> str:
        return f"PARTITION ({self.partitioning.column} = {date_literal(period)})"

    def _without_period(self, df: DataFrame) -> DataFrame:
        return df.drop(self.partitioning.column) if self.partitioning else df

    def _gathered(self, df: DataFrame, sizes: PartitionSizes | None) -> DataFrame:
        """For a partitioned table, add the partition column and repartition for writing if ``shuffles`` is set."""
        if not self.partitioning:
            return df
        if not self.shuffles:
            return self.partitioning.with_period(df)
        sizes = self.sizes_of(df) if sizes is None else sizes
        return self.partitioning.gather(df, slices_needed(self.spark, sizes), sizes)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Conform repartitioned rows to the table schema, and sort them if the table is clustered."""
        sort_cols = (
            (self.partitioning.column, *self.cluster_by)
            if self.partitioning
            else self.cluster_by
        )
        schema = dict(self.spark.table(self.name).dtypes)
        if unknown_cols := {name.lower() for name in df.columns} - {
            name.lower() for name in schema
        }:
            raise ValueError(f"{self.name} has no columns {sorted(unknown_cols)}")
        if df.dtypes != list(schema.items()):
            df = conform_schema(df.selectExpr(*map(quote_name, schema)), schema)
        return df.sortWithinPartitions(*sort_cols) if self.cluster_by else df


def _parse_partition_period(partition: str) -> Period:
    """Parse the period from a partition value, name or directory path."""
    value = partition.rpartition("=")[2]
    return None if value in (_NULL_PARTITION, "null") else date.fromisoformat(value)
