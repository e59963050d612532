"""Helpers for reading and sampling corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from cabstand.operators.sizing import estimated_bytes

BATCH_BYTES = 8 * 1024 * 1024

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASK_BYTES = 1024 * 1024
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply ``use_small_batches`` to the session and read the ``documents`` table."""
    use_small_batches(spark)
    return read_table(spark, corpus_dir, "documents")


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, so Spark's default size costs hundreds of megabytes per
    executor. The limit does not affect results, and a text that exceeds it is still transferred intact.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table that would otherwise run as one task. Return other tables unchanged."""
    size_bytes = estimated_bytes(df)
    n_partitions = min(
        size_bytes // _TASK_BYTES, df.sparkSession.sparkContext.defaultParallelism
    )
    if (
        n_partitions > 1
        and size_bytes <= _ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(n_partitions)
    return df


def bounded_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` rows from the whole table by hash, so the result is independent of partitioning."""
    row_hash = xxhash64(*df.columns)
    sample_df = df.filter(pmod(row_hash, max(df.count() // (2 * max_rows), 1)) == 0)
    return sample_df.orderBy(row_hash).limit(max_rows).toArrow()


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
