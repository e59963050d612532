"""Exact top-k BM25 search: search each shard using corpus-wide statistics, then merge the results."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    inline,
    log1p,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabstand.llm.arrays import (
    TopK,
    rechunk_batches,
    slice_batches,
    list_array,
    list_values,
    lengths_to_offsets,
)
from cabstand.llm.inverted_index import (
    SHARD_SCHEMA,
    BlockMaxShard,
    Bm25,
    build_shard,
    count_terms,
)
from cabstand.operators.joins import join_on_keys
from cabstand.operators.sizing import estimated_bytes
from cabstand.scratch import materialize

SHARD_BYTES = 32 * 1024 * 1024
BATCH_TERMS = 1_000_000

# Queries in a group are run against a shard together, and one task merges their results as a stream.
_QUERIES_PER_GROUP = 512
# Pruning improves with each shard a task searches, so give each task as many shards as these limits allow.
_TASKS_PER_CORE = 4
_TASK_INDEX_BYTES = 256 * 1024 * 1024
_PARTIAL_RESULT_SCHEMA = (
    "group long, query_ids array<long>, ids array<long>, scores array<double>"
)
_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "doc_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards, one per row, with the corpus document count and mean document length."""

    shards: DataFrame
    documents: int
    mean_length: float

    def term_weights(self) -> DataFrame:
        """Return the inverse document frequency of each ``term`` as ``weight``."""
        shard_terms = self.shards.select(inline(arrays_zip("terms", "holders")))
        doc_freq = F.sum("holders")
        idf = log1p((self.documents - doc_freq + 0.5) / (doc_freq + 0.5))
        return shard_terms.groupBy(col("terms").alias("term")).agg(idf.alias("weight"))


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> SearchIndex:
    """Build a full-text inverted index in shards of about ``shard_bytes`` of text, without shuffling the text.

    Null or empty text is indexed as a document with no terms. Rows with a null id are dropped, and duplicate rows
    are indexed as separate documents. Other columns are ignored. Empty input produces an empty index.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "text", shard_bytes):
            yield build_shard(batch["id"].to_numpy(), batch["text"])

    shards = materialize(
        _prepare_texts(documents, id_column, text_column).mapInArrow(
            index_partition, SHARD_SCHEMA
        )
    )
    lengths = shards.select(explode("lengths").alias("length"))
    doc_count, total_length = lengths.agg(count("*"), F.sum("length")).first()
    return SearchIndex(
        shards, doc_count, total_length / doc_count if total_length else 1.0
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    id_column: str = "doc_id",
    text_column: str = "text",
    batch_terms: int = BATCH_TERMS,
) -> DataFrame:
    """Return the top ``k`` documents per query as ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``.

    A query is the set of distinct terms in its text. It matches documents that share at least one term, excluding
    those with its own id; ties go to the smaller id. Rows with the same id form one query, and rows with a null
    id or no terms return no results. Each batch of about ``batch_terms`` query terms runs against every shard.
    Each task maintains a running top-k across its shards and emits only the final results.
    """
    batches = _build_query_batches(
        _prepare_texts(queries, id_column, text_column),
        index.term_weights(),
        batch_terms,
    )
    mean_length = index.mean_length

    def search_shards(pairs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_query_ids, top_k = {}, {}
        for pair in _iter_single_row_batches(pairs):
            term_hashes, weights, query_ids = (
                list_values(pair[name]) for name in ("asked", "weights", "query_ids")
            )
            shard = BlockMaxShard(pair, term_hashes, weights, mean_length, bm25)
            query_terms = np.split(
                list_values(pair["codes"]),
                lengths_to_offsets(list_values(pair["sizes"]))[1:-1],
            )
            for start in range(0, len(query_ids), _QUERIES_PER_GROUP):
                group = query_ids[start]
                group_slice = slice(start, start + _QUERIES_PER_GROUP)
                group_query_ids[group] = query_ids[group_slice].copy()
                top_k[group], _ = shard.search(
                    group_query_ids[group],
                    query_terms[group_slice],
                    k,
                    top_k.get(group),
                )
        for group, hits in top_k.items():
            arrays = {
                "query_ids": group_query_ids[group],
                "ids": hits.ids,
                "scores": hits.scores,
            }
            yield pa.record_batch({"group": [group]} | _to_single_row(arrays))

    def merge_results(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, rows in groupby(
            _iter_single_row_batches(partials), lambda row: row["query_ids"][0]
        ):
            top_k = TopK(len(query_ids), k)
            all_queries = np.arange(len(query_ids))
            for row in rows:
                top_k.offer(
                    all_queries,
                    *(
                        list_values(row[name]).reshape(-1, k)
                        for name in ("scores", "ids")
                    ),
                )
            query_indices, positions, doc_ids, scores = top_k.pairs()
            ranks = positions.astype(np.int32) + 1
            yield pa.record_batch(
                [query_ids.values.take(query_indices), ranks, doc_ids, scores],
                _RESULT_SCHEMA,
            )

    # Tasks read shards and query batches directly from storage, so the cross join needs no shuffle or broadcast.
    pairs = (
        _coalesce_shards(index.shards, batches)
        .hint("shuffle_replicate_nl")
        .join(batches)
    )
    partials = (
        pairs.mapInArrow(search_shards, _PARTIAL_RESULT_SCHEMA)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return partials.mapInArrow(merge_results, from_arrow_schema(_RESULT_SCHEMA))


def _coalesce_shards(shards: DataFrame, batches: DataFrame) -> DataFrame:
    """Coalesce shards into just enough partitions to keep all cores busy in the cross join with ``batches``."""
    target_tasks = _TASKS_PER_CORE * shards.sparkSession.sparkContext.defaultParallelism
    min_partitions = target_tasks / max(batches.rdd.getNumPartitions(), 1)
    return shards.coalesce(
        math.ceil(max(min_partitions, estimated_bytes(shards) / _TASK_INDEX_BYTES))
    )


def _build_query_batches(
    queries: DataFrame, weights: DataFrame, batch_terms: int
) -> DataFrame:
    """Return one row per query batch: distinct terms (``asked``), ``weights`` and query term indices (``codes``)."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SHARD_BYTES):
            counts = count_terms(batch["text"])
            yield pa.record_batch(
                {
                    "query_id": batch["id"].take(counts.texts),
                    "term": counts.hashes[counts.codes],
                }
            )

    def encode_batch(table: pa.Table) -> pa.Table:
        table = table.sort_by("query_id")
        query_ids, sizes = np.unique(table["query_id"].to_numpy(), return_counts=True)
        term_hashes, first_idx, codes = np.unique(
            table["term"].to_numpy(), return_index=True, return_inverse=True
        )
        arrays = {
            "query_ids": query_ids,
            "sizes": sizes,
            "codes": codes,
            "asked": term_hashes,
        }
        return pa.table(
            {"batch": table["batch"][:1]}
            | _to_single_row(
                arrays | {"weights": table["weight"].to_numpy()[first_idx]}
            )
        )

    terms = materialize(
        queries.mapInArrow(extract_terms, "query_id long, term long").distinct()
    )
    batch_id = pmod(xxhash64("query_id"), terms.count() // batch_terms + 1)
    weighted = join_on_keys(terms, weights, ["term"], "inner").withColumn(
        "batch", batch_id
    )
    fields = ", ".join(
        f"{name} array<long>" for name in ("query_ids", "sizes", "codes", "asked")
    )
    return materialize(
        weighted.groupBy("batch").applyInArrow(
            encode_batch, f"batch long, {fields}, weights array<double>"
        )
    )


def _prepare_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    texts = df.select(
        df[id_column].cast("long").alias("id"),
        df[text_column].cast("string").alias("text"),
    )
    return texts.where("id IS NOT NULL")


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _to_single_row(arrays: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    return {
        name: list_array(values.ravel(), [values.size])
        for name, values in arrays.items()
    }
