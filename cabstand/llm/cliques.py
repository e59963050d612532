"""Find cliques in large groups of near-duplicates and count their edges without pairwise comparisons.

Two sets that contain a and b of a pivot's n shingles share at least a + b - n shingles. Each set can therefore be
tested independently for whether it is close enough to the pivot to match every other set that passes the test. Any
pivot yields a valid clique; choosing its shingles by majority vote over a small sample of members yields a large one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct, xxhash64

from cabstand.llm.arrays import SLICE_BYTES, slice_batches, list_array, release_memory
from cabstand.llm.shingles import SimilarityThreshold
from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize

# Below this neighbourhood size, pairwise comparison is cheaper than recomputing the shingles.
CROWD_SETS = 256
PIVOT_SAMPLE_SIZE = 16


def assign_cliques(members: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Add a ``clique`` column to a materialized DataFrame of ``node``, ``neighbourhoods`` and ``text``.

    Every pair of sets in a clique meets the similarity threshold. The clique id is the id of a neighbourhood that
    contains all its members, or null for sets that are not in a clique.
    """
    exploded_df = members.select(
        "node", "text", explode("neighbourhoods").alias("clique")
    )
    large_groups_df = materialize(
        exploded_df.groupBy("clique").count().filter(col("count") >= CROWD_SETS)
    )
    if large_groups_df.isEmpty():
        return members.withColumn("clique", lit(None).cast("long"))
    pivots_df = materialize(
        _compute_pivots(
            join_on_keys(exploded_df, large_groups_df, ["clique"], "inner"), similarity
        )
    )
    near_pivot_df = _filter_near_pivot(
        join_on_keys(exploded_df, pivots_df, ["clique"], "inner"), similarity
    )
    assignments_df = near_pivot_df.groupBy("node").agg(
        F.max(struct("count", "clique"))["clique"].alias("clique")
    )
    return join_on_keys(members, materialize(assignments_df), ["node"], "left")


def clique_links(members: DataFrame) -> DataFrame:
    """For each ``node`` in a clique, return the minimum node as ``root`` and the others' total ``copies`` as ``links``."""
    in_clique_df = members.filter("clique IS NOT NULL").select(
        "node", "copies", "clique"
    )
    totals_df = in_clique_df.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    joined_df = join_on_keys(in_clique_df, materialize(totals_df), ["clique"], "inner")
    return joined_df.selectExpr("node", "root", "total - copies AS links")


def _compute_pivots(
    candidates_df: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """For each neighbourhood, return the shingles found in a majority of about ``PIVOT_SAMPLE_SIZE`` sampled sets."""

    def compute_pivot(sample: pa.Table) -> pa.Table:
        shingle_sets = similarity.shingle_sets(sample["text"].combine_chunks())
        shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        pivot = shingles[2 * counts > len(shingle_sets)].view(np.int64)
        return sample.select(["clique", "count"])[:1].append_column(
            "pivot", list_array(pivot, [len(pivot)])
        )

    sample_df = candidates_df.filter(
        pmod(xxhash64("node"), "count") < PIVOT_SAMPLE_SIZE
    )
    return sample_df.groupBy("clique").applyInArrow(
        compute_pivot, "clique long, count long, pivot array<long>"
    )


def _filter_near_pivot(
    candidates_df: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    schema = candidates_df.drop("text", "pivot").schema

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            pivots = (
                pivot.values.to_numpy().view(np.uint64) for pivot in batch["pivot"]
            )
            is_close = map(
                similarity.is_close, similarity.shingle_sets(batch["text"]), pivots
            )
            yield batch.select(schema.names).filter(np.fromiter(is_close, bool))
        release_memory()

    return candidates_df.mapInArrow(filter_batches, schema)
