"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets, regardless of the number of copies.
2. Group sets that share a rare part key into neighbourhoods. Every link (similar pair) falls within one of them.
3. Split each neighbourhood into task-sized chunks and join each pair of chunks using signature trees. Chunks of a
   large neighbourhood's clique need no comparison with each other, so a huge near-duplicate group takes linear work.
4. Emit a link count and a local root per set, never the pairs, and merge the roots into connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cabstand.llm.arrays import (
    SLICE_BYTES,
    slice_batches,
    list_array,
    list_lengths,
    list_values,
    mix64,
    lengths_to_offsets,
    release_memory,
    slice_by_weight,
)
from cabstand.llm.cliques import clique_links, assign_cliques
from cabstand.llm.shingles import SimilarityThreshold, key_level, droppable_key_count
from cabstand.llm.signature_tree import Signatures, find_candidate_leaf_pairs
from cabstand.operators.components import connected_components
from cabstand.operators.joins import join_on_keys
from cabstand.scratch import materialize

BUCKET_SHINGLES = 2_000_000
CHUNK_SHINGLES = 2_000_000
CHUNK_BITS = 1 << 29

_MAX_BATCH_KEYS = 500_000

# "version" is a hash of the text, which distinguishes rows with the same id but different text.
_ROW_KEY_COLUMNS = ["doc_id", "version"]


def jaccard_components(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (the count of other similar rows) per row.

    Words are split on ASCII whitespace, and only A to Z are lowercased. ``component_id`` is the minimum id in the
    connected component. Text that is null or has no words has no shingles or links. A row with a null id has no
    links and a null component. Duplicate rows and ids count as separate documents. Text is never truncated, other
    columns are ignored, and empty input produces an empty result.
    """
    components = _compute_components(
        _prepare_texts(documents, id_column, text_column), similarity
    )
    return components.select(
        "doc_id", "n_shingles", col("root.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_components`` component, preserving all columns.

    Documents without links are all kept, except that rows with the same id and text are deduplicated.
    """
    texts = _prepare_texts(documents, id_column, text_column)
    roots = _compute_components(texts, similarity).filter(
        col("root") == struct(*_ROW_KEY_COLUMNS)
    )
    root_counts = materialize(roots.groupBy(*_ROW_KEY_COLUMNS).count())
    unique = join_on_keys(
        texts, root_counts.filter("count = 1"), _ROW_KEY_COLUMNS, "left_semi"
    )
    deduplicated = join_on_keys(
        texts, root_counts.filter("count > 1"), _ROW_KEY_COLUMNS, "left_semi"
    ).dropDuplicates(_ROW_KEY_COLUMNS)
    return unique.unionByName(deduplicated).select("row.*")


def _prepare_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = documents[text_column].cast("string")
    return documents.select(
        documents[id_column].cast("long").alias("doc_id"),
        xxhash64(text).alias("version"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def _compute_components(texts: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``n_links`` and ``root``, the minimum row key in its component."""
    texts = texts.drop("row")
    digests = materialize(_fingerprint_texts(texts, similarity))
    sets = materialize(
        digests.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "n_shingles")
        .agg(F.min(struct(*_ROW_KEY_COLUMNS)).alias("node"), count("*").alias("copies"))
        .select("*", "node.*")
    )
    doc_keys = join_on_keys(
        digests, sets.select(*_ROW_KEY_COLUMNS), _ROW_KEY_COLUMNS, "left_semi"
    ).select("doc_id", "keys")
    num_buckets = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES + 1
    neighbourhoods = _assign_neighbourhoods(
        materialize(_find_shared_keys(doc_keys, num_buckets))
    )
    candidates = materialize(
        sets.select(*_ROW_KEY_COLUMNS, "node", "copies", "n_shingles").join(
            neighbourhoods, "doc_id"
        )
    )
    candidate_texts = materialize(
        join_on_keys(texts, candidates, _ROW_KEY_COLUMNS, "inner").dropDuplicates(
            _ROW_KEY_COLUMNS
        )
    )
    members = assign_cliques(candidate_texts, similarity)
    local_links = materialize(
        _join_tiles(_replicate_to_tiles(members), similarity).unionByName(
            clique_links(members)
        )
    )

    link_counts = local_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = link_counts.join(
        connected_components(local_links.select("node", "root")), "node", "left"
    )
    set_results = sets.join(components, "node", "left").selectExpr(
        "fingerprint",
        "coalesce(root, node) AS root",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )
    row_results = join_on_keys(
        digests.drop("keys"), set_results, ["fingerprint"], "left"
    ).fillna({"n_links": 0})
    return row_results.withColumn("root", coalesce("root", struct(*_ROW_KEY_COLUMNS)))


def _fingerprint_texts(texts: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Replace each text with the size, 128-bit fingerprint and part keys of its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            sets = similarity.shingle_sets(batch["text"])
            keys = [similarity.part_keys(shingles) for shingles in sets]
            yield (
                batch.select(_ROW_KEY_COLUMNS)
                .append_column("n_shingles", pa.array(map(len, sets), pa.int64()))
                .append_column(
                    "fingerprint",
                    pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                )
                .append_column(
                    "keys",
                    list_array(
                        np.concatenate(keys), [len(set_keys) for set_keys in keys]
                    ),
                )
            )
        release_memory()

    schema = "doc_id long, version long, n_shingles long, fingerprint binary, keys array<long>"
    fingerprint_or_null = expr(
        "IF(doc_id IS NOT NULL AND n_shingles > 0, fingerprint, NULL)"
    )
    return texts.mapInArrow(fingerprint_batches, schema).withColumn(
        "fingerprint", fingerprint_or_null
    )


def _find_shared_keys(doc_keys: DataFrame, num_buckets: int) -> DataFrame:
    """Return the (``key``, ``doc_id``) pairs whose key occurs more than once, typically a small fraction.

    Keys are shuffled as arrays, one per batch and bucket. Two occurrences per batch are enough for a key's bucket to
    detect that it is shared. The rest are spread over unfiltered overflow buckets, so hot keys do not cause skew.
    """

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            full_batch[span]
            for full_batch in batches
            for span in slice_by_weight(
                list_lengths(full_batch["keys"]), _MAX_BATCH_KEYS
            )
        )
        for batch in slices:
            keys = list_values(batch["keys"])
            ids = np.repeat(batch["doc_id"].to_numpy(), list_lengths(batch["keys"]))
            by_key = np.argsort(keys)
            overflow = by_key[2:][keys[by_key[2:]] == keys[by_key[:-2]]]
            buckets = (mix64(keys.view(np.uint64)) % num_buckets).astype(np.int64)
            buckets[overflow] = (
                num_buckets + mix64(ids[overflow].view(np.uint64)) % num_buckets
            )
            order = np.argsort(buckets, kind="stable")
            unique_buckets, sizes = np.unique(buckets, return_counts=True)
            yield pa.record_batch(
                {
                    "bucket": unique_buckets,
                    "keys": list_array(keys[order], sizes),
                    "ids": list_array(ids[order], sizes),
                }
            )
        release_memory()

    def filter_shared_keys(bucket: pa.Table) -> pa.Table:
        keys = list_values(bucket["keys"])
        ids = list_values(bucket["ids"])
        _, key_idx, key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_shared = (key_counts[key_idx] > 1) | (
            bucket["bucket"][0].as_py() >= num_buckets
        )
        return pa.table({"key": keys[is_shared], "doc_id": ids[is_shared]})

    bucketed = doc_keys.mapInArrow(
        bucket_keys, "bucket long, keys array<long>, ids array<long>"
    )
    return bucketed.groupBy("bucket").applyInArrow(
        _with_memory_release(filter_shared_keys), "key long, doc_id long"
    )


def _assign_neighbourhoods(shared_keys: DataFrame) -> DataFrame:
    """Return the ``neighbourhoods`` of each ``doc_id`` that may have a link.

    Each set drops its most frequent keys, which come from boilerplate. A key's neighbourhood id is the minimum id
    sharing a key with its owner (its lowest-id set), so the keys of a near-duplicate group map to one neighbourhood.
    """
    with_counts = join_on_keys(
        shared_keys.distinct(), shared_keys.groupBy("key").count(), ["key"], "inner"
    )
    level = key_level(col("key"))
    rank = row_number().over(
        Window.partitionBy("doc_id", level).orderBy(desc("count"), "key")
    )
    rare_keys = materialize(
        with_counts.select(
            "key", "doc_id", (rank > droppable_key_count(level)).alias("rare")
        ).filter("rare")
    )
    owners = rare_keys.groupBy("key").agg(
        F.min("doc_id").alias("owner"), count("*").alias("holders")
    )
    doc_owners = materialize(
        join_on_keys(rare_keys, owners.filter("holders > 1"), ["key"], "inner")
        .select("doc_id", "owner")
        .distinct()
    )
    min_owners = (
        doc_owners.groupBy("doc_id")
        .agg(F.min("owner").alias("home"))
        .withColumnRenamed("doc_id", "owner")
    )
    assignments = join_on_keys(doc_owners, min_owners, ["owner"], "inner")
    return assignments.groupBy("doc_id").agg(
        collect_set("home").alias("neighbourhoods")
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member's text to its tiles. A tile is a pair of chunks to compare within one neighbourhood."""
    memberships = members.select("*", explode("neighbourhoods").alias("neighbourhood"))
    with_plan = join_on_keys(
        memberships, materialize(_plan_chunks(memberships)), ["neighbourhood"], "left"
    ).fillna({"loose": 1, "tight": 0})
    return with_plan.selectExpr(
        "*",
        "IF(clique = core, loose + pmod(xxhash64(node), tight), pmod(xxhash64(node), loose)) AS chunk",
        "explode(slice(sequence(0, loose + tight), 1, int(IF(clique = core, loose, loose + tight)))) AS other",
    ).selectExpr(
        "neighbourhood",
        "least(chunk, other) AS low",
        "greatest(chunk, other) AS high",
        "chunk",
        "node",
        "copies",
        "text",
        "filter(neighbourhoods, name -> name < neighbourhood OR name <=> clique) AS earlier",
    )


def _plan_chunks(memberships: DataFrame) -> DataFrame:
    """Compute chunk counts per neighbourhood, omitting those with a single chunk and no clique.

    ``core`` is the largest clique, ``tight`` is its chunk count, and ``loose`` is the chunk count for all other sets.
    """
    clique_sizes = memberships.groupBy("neighbourhood", "clique").agg(
        F.sum("n_shingles").alias("shingles"), count("*").alias("sets")
    )
    largest_clique = F.max(
        when(col("clique").isNotNull(), struct("shingles", "sets", "clique"))
    )
    core_shingles, core_sets = (
        coalesce(largest_clique[name], lit(0)) for name in ("shingles", "sets")
    )
    chunk_plan = clique_sizes.groupBy("neighbourhood").agg(
        largest_clique["clique"].alias("core"),
        _chunk_count(core_shingles, core_sets).alias("tight"),
        _chunk_count(
            F.sum("shingles") - core_shingles, F.sum("sets") - core_sets
        ).alias("loose"),
    )
    return chunk_plan.filter("tight > 0 OR loose > 1")


def _chunk_count(num_shingles: Column, num_sets: Column) -> Column:
    """Return the number of chunks needed to keep each within the shingle count and bitmap size limits."""
    return ceil(
        greatest(
            num_shingles / CHUNK_SHINGLES, sqrt(num_shingles / CHUNK_BITS * num_sets)
        )
    )


def _join_tiles(tiles: DataFrame, similarity: SimilarityThreshold) -> DataFrame:
    """Return each linked ``node`` per tile, with its local ``links`` count and minimum connected node as ``root``."""

    def join_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].combine_chunks()
        tile = tile.take(
            np.lexsort(
                [nodes.field(name).to_numpy() for name in reversed(_ROW_KEY_COLUMNS)]
            )
        )
        copies = tile["copies"].to_numpy()
        roots = np.arange(len(tile))
        links = np.zeros(len(tile), np.int64)
        for first, second in _find_similar_pairs(tile, similarity):
            np.add.at(links, first, copies[second])
            np.add.at(links, second, copies[first])
            roots = _union_components(roots, first, second)
        return pa.table(
            {"node": tile["node"], "root": tile["node"].take(roots), "links": links}
        ).filter(links > 0)

    schema = "node struct<doc_id: long, version: long>, root struct<doc_id: long, version: long>, links long"
    return tiles.groupBy("neighbourhood", "low", "high").applyInArrow(
        _with_memory_release(join_tile), schema
    )


def _find_similar_pairs(
    tile: pa.Table, similarity: SimilarityThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield links between a tile's two chunks per leaf pair, excluding those in a clique or earlier neighbourhood."""
    sets = Signatures(similarity.shingle_sets(tile["text"].combine_chunks()))
    earlier = Signatures(
        np.split(
            list_values(tile["earlier"]),
            lengths_to_offsets(list_lengths(tile["earlier"]))[1:-1],
        )
    )
    chunk_ids = tile["chunk"].to_numpy()
    sides = [
        np.flatnonzero(chunk_ids == chunk)
        for chunk in {tile["low"][0].as_py(), tile["high"][0].as_py()}
    ]
    if not all(map(len, sides)):
        return
    trees = [sets.tree(side) for side in sides]
    for left_leaf, right_leaf in find_candidate_leaf_pairs(
        trees[0], trees[-1], similarity
    ):
        left = left_leaf.members
        right = right_leaf.members
        is_linked = similarity.links(
            sets.overlaps(left, right), sets.sizes[left, None] + sets.sizes[right]
        )
        is_linked &= earlier.overlaps(left, right) == 0
        rows, columns = np.nonzero(
            np.triu(is_linked, 1) if left_leaf is right_leaf else is_linked
        )
        yield left[rows], right[columns]


def _union_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Merge components along the edges from ``first`` to ``second`` and return each row's minimum connected row."""
    while ((first := roots[first]) != (second := roots[second])).any():
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _with_memory_release(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``func`` to release memory after it processes a large group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.get_total_buffer_size() > SLICE_BYTES // 4:
            release_memory()
        return result

    return wrapper
