"""Pipeline from raw documents to training sequences: language filtering, deduplication, redaction and packing.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, length, struct, when

from cabstand.llm.corpus import (
    read_documents,
    spread,
    resolve_tokenizer_path,
    use_small_batches,
)
from cabstand.llm.jaccard import drop_near_duplicates
from cabstand.llm.language import drop_unidentified, fit_languages
from cabstand.llm.packing import pack_documents
from cabstand.llm.queries import PACKING_TOKENIZER_FILE
from cabstand.llm.secret_scan import redact_secrets
from cabstand.llm.shingles import SimilarityThreshold
from cabstand.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the ``lang`` labels and drop documents it cannot confidently identify.

    Texts that are null, empty or contain no letters are dropped; if there are no labels, all rows are dropped.
    Classification uses only the full text. Retained rows are unchanged, including duplicates, nulls and extra columns.
    """
    use_small_batches(spark)
    return drop_unidentified(spread(docs), fit_languages(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null ID are retained without clustering. Duplicate rows are collapsed to one and extra
    columns are preserved. Texts are compared in full, regardless of length.
    """
    use_small_batches(spark)
    return drop_near_duplicates(spread(docs), SimilarityThreshold(words=5, percent=80))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``.

    No rows are dropped. Rows without secrets, including those with null or empty text, are unchanged.
    """
    use_small_batches(spark)
    redacted_df = redact_secrets(
        spread(docs).select(struct("*").alias("before"), "text")
    )
    updated_row = (
        col("before")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    output_row = when(expr("text <=> before.text"), col("before")).otherwise(
        updated_row
    )
    return redacted_df.select(inline(array(output_row)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's token IDs and position.

    Every row is packed; null or empty text yields only the end-of-text token. Extra columns are dropped.
    """
    use_small_batches(spark)
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as shared Parquet. Empty input yields no chunks."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
