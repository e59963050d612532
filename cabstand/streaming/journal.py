"""Staging journal for merging a stream into target tables with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cabstand.sources.filesystem import FileSystem
from cabstand.streaming.inbox import run_until_caught_up

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """An append-only Parquet copy of a stream under ``folder``, with each row tagged by its ``run`` ID.

    Spark's file sink commits every micro-batch exactly once, across restarts. A run is marked as merged
    only after the merge succeeds, so if a run is interrupted, the next one retries the same rows.
    """

    folder: str
    partition_by: Sequence[str] = ()

    def process(
        self, stream: DataFrame, merge: Callable[[DataFrame, DataFrame], None]
    ) -> None:
        """Append new rows to the journal, then call ``merge(pending_df, journal_df)``, which must be idempotent.

        ``pending_df`` contains the rows of runs not yet marked as merged; ``journal_df`` contains all rows.
        """
        fs = FileSystem(stream.sparkSession)
        run_id = self._last_run(fs, "rows") + 1
        tagged_stream = stream.withColumn("run", lit(run_id))
        writer = tagged_stream.writeStream.format("parquet").partitionBy(
            "run", *self.partition_by
        )
        run_until_caught_up(
            writer.option("path", f"{self.folder}/rows"), f"{self.folder}/checkpoint"
        )

        last_written_run = self._last_run(fs, "rows")
        last_merged_run = self._last_run(fs, "merged")
        if last_written_run > last_merged_run:
            journal_df = stream.sparkSession.read.schema(tagged_stream.schema).parquet(
                f"{self.folder}/rows"
            )
            merge(journal_df.filter(col("run") > last_merged_run), journal_df)
            fs.touch(f"{self.folder}/merged/run={last_written_run}")
            log.info(
                "merged runs %d to %d of %s",
                last_merged_run + 1,
                last_written_run,
                self.folder,
            )

    def _last_run(self, fs: FileSystem, subdir: str) -> int:
        run_ids = (
            int(entry.name.removeprefix("run="))
            for entry in fs.entries(f"{self.folder}/{subdir}")
        )
        return max(run_ids, default=0)
