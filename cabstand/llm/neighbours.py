"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking.

Each vector is hashed to one bucket per table, and each query probes its most promising buckets. Contiguous bucket
ranges form cells, which are the shuffle keys, so a query vector is shuffled once per cell instead of once per probe.
Buckets in a range share the axes of their first polytopes, as do most probes of a query, so these span few cells.
The first table is searched before the others, and its k-th score becomes their minimum score threshold. Each
remaining table therefore emits about k pairs per query, regardless of how many cells the query probes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    expr,
    forall,
    lit,
    posexplode,
    row_number,
    size,
)

from cabstand.llm.arrays import TopK, list_array, list_lengths, list_values, run_starts
from cabstand.llm.corpus import bounded_sample
from cabstand.llm.cross_polytope import CrossPolytopeHash
from cabstand.operators.dedupe import repeated_keys
from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize

log = logging.getLogger(__name__)

_PAIR_SCHEMA = "query_id long, vec_id long, score double"
_CELL_KEY_COLUMNS = ["table", "cell"]
_MAX_BATCH_VALUES = 1_000_000
_PROBE_GROWTH = 1.2


@dataclass(frozen=True)
class IndexSettings:
    """Layout and probing settings for the LSH tables.

    The bucket count targets ``bucket_rows`` vectors per bucket. A task holds about ``cell_values`` vector
    components; larger cells are split into slices, with their queries replicated to each. The probe count is the
    lowest at which a sample of up to ``sample_queries`` queries reaches ``recall`` against a full brute-force search.
    """

    tables: int = 4
    bucket_rows: int = 64
    cell_values: int = 2_000_000
    sample_queries: int = 256
    recall: float = 0.96
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return approximate top-``k`` neighbours per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, ties go to the smaller id, and vectors with the query's own id
    are excluded. Queries whose probes find fewer than ``k`` fall back to brute force. Rows are dropped if their id
    is null or their vector is null, empty, zero or has a null or non-finite component. Shorter vectors are
    zero-padded. Rows are deduplicated, and an id with several vectors gets its highest score.
    Other columns are ignored, and the result is empty if there are no vectors or no queries.
    """
    vectors, queries = (
        materialize(_prepare_vectors(df, id_column, vector_column))
        for df in (vectors, queries)
    )
    (num_vectors, vector_dim), (num_queries, query_dim) = (
        df.agg(count("*"), F.max(size("vector"))).first() for df in (vectors, queries)
    )
    if not num_vectors or not num_queries:
        return _rank_top_k(vectors.sparkSession.createDataFrame([], _PAIR_SCHEMA), k)

    dimension = max(vector_dim, query_dim)
    bits = max((num_vectors // settings.bucket_rows).bit_length() - 1, 0)
    hashing = CrossPolytopeHash(dimension, settings.tables, bits, settings.seed)
    cell_rows = max(settings.cell_values // dimension, 1)
    search = _LshSearch(
        hashing,
        dimension,
        math.ceil(hashing.buckets / (2 * num_vectors // cell_rows + 1)),
        k,
    )

    index = materialize(search.with_buckets(vectors))
    entries = index.select(
        "id", "vector", posexplode("buckets").alias("table", "bucket")
    )
    entries = entries.withColumn("cell", expr(f"bucket div {search.cell_buckets}"))
    slice_counts = materialize(
        entries.groupBy(*_CELL_KEY_COLUMNS).agg(
            ceil(count("*") / cell_rows).alias("slices")
        )
    )

    num_probes = search.calibrate(vectors, queries, settings)
    queries = queries.withColumn("floor", lit(-math.inf))

    def search_tables(tables: range, query_df: DataFrame) -> DataFrame:
        table_entries = entries.filter(col("table").isin(*tables))
        return search.rerank(
            table_entries, search.probe_rows(query_df, tables, num_probes), slice_counts
        )

    initial = materialize(_rank_top_k(search_tables(range(1), queries), k))
    thresholds = initial.filter(col("rank") == k).selectExpr("query_id AS id", "score")
    with_thresholds = queries.join(thresholds, "id", "left").selectExpr(
        "id", "vector", "coalesce(score, floor) AS floor"
    )
    results = materialize(
        _rank_top_k(
            search_tables(range(1, settings.tables), with_thresholds).union(
                initial.drop("rank")
            ),
            k,
        )
    )
    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = materialize(
        queries.join(complete_ids, col("id") == col("query_id"), "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results
    full_scan_probes = incomplete_queries.selectExpr(
        "*",
        "0 AS table",
        f"explode(sequence(0L, {search.cells - 1})) AS cell",
        "CAST(NULL AS array<long>) AS buckets",
    )
    fallback_results = _rank_top_k(
        search.rerank(entries.filter("table = 0"), full_scan_probes, slice_counts), k
    )
    return results.join(complete_ids, "query_id", "left_semi").unionByName(
        fallback_results
    )


@dataclass(frozen=True)
class _LshSearch:
    hashing: CrossPolytopeHash
    dimension: int
    cell_buckets: int
    k: int

    @property
    def cells(self) -> int:
        return math.ceil(self.hashing.buckets / self.cell_buckets)

    def with_buckets(self, vectors: DataFrame) -> DataFrame:
        @arrow_udf("array<long>")
        def hash_vectors(vector_array: pa.Array) -> pa.Array:
            matrix = self._matrix(vector_array)
            num_tables = self.hashing.tables
            buckets = np.column_stack(
                [self.hashing.bucket(matrix, table) for table in range(num_tables)]
            )
            return list_array(buckets.ravel(), np.full(len(matrix), num_tables))

        return vectors.withColumn("buckets", hash_vectors("vector"))

    def calibrate(
        self, vectors: DataFrame, queries: DataFrame, settings: IndexSettings
    ) -> int:
        """Return the number of probes per table needed to reach the target recall on a bounded query sample."""
        unique_queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
        sample = bounded_sample(unique_queries, settings.sample_queries).sort_by("id")
        query_ids = sample["id"].to_numpy()
        query_matrix = self._matrix(sample["vector"])

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = TopK(len(query_ids), self.k)
            for batch in filter(len, batches):
                _score_candidates(
                    top_k,
                    np.arange(len(query_ids)),
                    query_ids,
                    query_matrix,
                    batch["id"].to_numpy(),
                    self._matrix(batch["vector"]),
                )
            yield from _pairs(top_k, query_ids).to_batches()

        # At most sample_queries * k rows are broadcast and collected.
        nearest = broadcast(
            materialize(
                _rank_top_k(
                    vectors.mapInArrow(brute_force_search, _PAIR_SCHEMA), self.k
                )
            )
        )
        ground_truth = (
            vectors.join(nearest, col("id") == col("vec_id"))
            .dropDuplicates(["query_id", "id"])
            .toArrow()
        )
        if not len(ground_truth):
            return 1
        query_idx = np.searchsorted(query_ids, ground_truth["query_id"].to_numpy())
        true_neighbours = self._matrix(ground_truth["vector"])
        true_buckets = [
            self.hashing.bucket(true_neighbours, table)[:, None]
            for table in range(self.hashing.tables)
        ]
        num_probes = 1
        while True:
            hits = [
                (
                    self.hashing.probes(query_matrix, table, num_probes)[query_idx]
                    == buckets
                ).any(axis=1)
                for table, buckets in enumerate(true_buckets)
            ]
            recall = np.any(hits, axis=0).mean()
            if recall >= settings.recall or num_probes == self.hashing.buckets:
                log.info(
                    "probing %d of %d buckets per table: sample recall %.3f",
                    num_probes,
                    self.hashing.buckets,
                    recall,
                )
                return num_probes
            num_probes = min(int(num_probes * _PROBE_GROWTH) + 1, self.hashing.buckets)

    def probe_rows(
        self, queries: DataFrame, tables: range, num_probes: int
    ) -> DataFrame:
        """Return one row per query, ``table`` and probed ``cell``, with the ``buckets`` to probe in that cell."""

        def build_probes(batch: pa.RecordBatch, table: int) -> pa.RecordBatch:
            buckets = np.sort(
                self.hashing.probes(self._matrix(batch["vector"]), table, num_probes)
            ).ravel()
            query_cell_keys = (
                np.repeat(np.arange(len(batch)), num_probes) * self.cells
                + buckets // self.cell_buckets
            )
            query_cell_keys, sizes = np.unique(query_cell_keys, return_counts=True)
            return (
                batch.take(query_cell_keys // self.cells)
                .append_column(
                    "table", pa.array(np.full(len(query_cell_keys), table, np.int32))
                )
                .append_column("cell", pa.array(query_cell_keys % self.cells))
                .append_column("buckets", list_array(buckets, sizes))
            )

        def iter_probe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_size = max(_MAX_BATCH_VALUES // (num_probes * self.dimension), 1)
            for batch in batches:
                for start in range(0, len(batch), batch_size):
                    yield from (
                        build_probes(batch.slice(start, batch_size), table)
                        for table in tables
                    )

        return queries.mapInArrow(
            iter_probe_batches,
            f"{queries.schema.toDDL()}, table int, cell long, buckets array<long>",
        )

    def rerank(
        self, entries: DataFrame, probes: DataFrame, slice_counts: DataFrame
    ) -> DataFrame:
        """Return each query's top-k pairs per cell slice. Probes with null ``buckets`` scan the whole cell."""

        def rerank_slice(candidates: pa.Table, queries: pa.Table) -> pa.Table:
            candidates = candidates.sort_by("bucket")
            query_ids = queries["id"].to_numpy()
            query_matrix = self._matrix(queries["vector"])
            candidate_ids = candidates["id"].to_numpy()
            candidate_matrix = self._matrix(candidates["vector"])
            top_k = TopK(len(query_ids), self.k, queries["floor"].to_numpy())
            for query_rows, span in _iter_probed_buckets(
                candidates["bucket"].to_numpy(), queries["buckets"]
            ):
                _score_candidates(
                    top_k,
                    query_rows,
                    query_ids,
                    query_matrix,
                    candidate_ids[span],
                    candidate_matrix[span],
                )
            return _pairs(top_k, query_ids)

        salted_entries = join_on_keys(
            entries, slice_counts, _CELL_KEY_COLUMNS, "inner"
        ).selectExpr(
            *_CELL_KEY_COLUMNS,
            "pmod(xxhash64(id, vector), slices) AS slice",
            "id",
            "vector",
            "bucket",
        )
        replicated_probes = join_on_keys(
            probes, slice_counts, _CELL_KEY_COLUMNS, "inner"
        ).selectExpr(
            *_CELL_KEY_COLUMNS,
            "explode(sequence(0L, slices - 1)) AS slice",
            "id",
            "vector",
            "floor",
            "buckets",
        )
        cogrouped = salted_entries.groupBy(*_CELL_KEY_COLUMNS, "slice").cogroup(
            replicated_probes.groupBy(*_CELL_KEY_COLUMNS, "slice")
        )
        return cogrouped.applyInArrow(rerank_slice, _PAIR_SCHEMA)

    def _matrix(self, vector_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(vector_array), self.dimension))
        matrix[np.arange(self.dimension) < list_lengths(vector_array)[:, None]] = (
            list_values(vector_array)
        )
        return matrix


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return the distinct valid rows. Ids are counted first, so only vectors with duplicate ids are shuffled."""
    vectors = df.select(
        df[id_column].cast("long").alias("id"), df[vector_column].alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    duplicate_ids = materialize(repeated_keys(vectors, ["id"]))
    duplicates = join_on_keys(valid_vectors, duplicate_ids, ["id"], "left_semi")
    return join_on_keys(valid_vectors, duplicate_ids, ["id"], "left_anti").union(
        duplicates.distinct()
    )


def _iter_probed_buckets(
    sorted_buckets: np.ndarray, probes: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, slice]]:
    """For each probed bucket, yield the row indices of the queries probing it and its slice of ``sorted_buckets``."""
    if probes.null_count:
        yield np.arange(len(probes)), slice(None)
        return
    order = np.argsort(probed_buckets := list_values(probes))
    query_idx = np.repeat(np.arange(len(probes)), list_lengths(probes))[order]
    probed_buckets = probed_buckets[order]
    starts = run_starts(probed_buckets)
    for bucket, query_rows in zip(
        probed_buckets[starts], np.split(query_idx, starts[1:])
    ):
        yield query_rows, slice(*np.searchsorted(sorted_buckets, [bucket, bucket + 1]))


def _score_candidates(
    top_k: TopK,
    query_rows: np.ndarray,
    query_ids: np.ndarray,
    query_matrix: np.ndarray,
    candidate_ids: np.ndarray,
    candidate_matrix: np.ndarray,
) -> None:
    if not len(candidate_matrix):
        return
    for batch_rows in np.array_split(
        query_rows,
        min(
            len(query_rows),
            len(query_rows) * len(candidate_matrix) // _MAX_BATCH_VALUES + 1,
        ),
    ):
        # Unlike a matrix product, einsum sums every pair in the same order, so equal vectors get identical scores.
        scores = np.einsum("qd,nd->qn", query_matrix[batch_rows], candidate_matrix)
        scores[query_ids[batch_rows, None] == candidate_ids] = -np.inf
        top_k.offer(batch_rows, scores, candidate_ids)


def _pairs(top_k: TopK, query_ids: np.ndarray) -> pa.Table:
    query_rows, _, ids, scores = top_k.pairs()
    return pa.table({"query_id": query_ids[query_rows], "vec_id": ids, "score": scores})


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = pairs.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return unique_pairs.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
