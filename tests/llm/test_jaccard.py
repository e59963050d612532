import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm import cliques, jaccard
from cabstand.llm.arrays import mix64
from cabstand.llm.jaccard import drop_near_duplicates, jaccard_components
from cabstand.llm.queries import similar_documents
from cabstand.llm.shingles import SimilarityThreshold
from cabstand.llm.signature_tree import Signatures, find_candidate_leaf_pairs
from tests.llm.support import (
    brute_force_components,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows


def words(start, count):
    return " ".join(f"w{number}" for number in range(start, start + count))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Two  WORDS"),
    (5, "two\x0bwords"),
    (6, "two\u00a0words"),
    (7, "É a"),
    (8, "é a"),
    (None, "two words"),
    (9, words(0, 30)),
    (9, words(0, 30)),
    (9, words(100, 30)),
    (-3, words(1, 30)),
    (10, words(101, 30)),
    # With four-word shingles, a similarity of 17/20 meets the threshold and 16/20 does not.
    (11, words(200, 23)),
    (12, words(200, 20)),
    (13, words(300, 23)),
    (14, words(300, 19)),
    (15, words(1000, 150_000)),
    (16, words(2000, 150_000)),
]


def test_full_table_matches_brute_force(spark, data_dir):
    expected = brute_force_components(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"), 4, 85
    )
    assert_rows(similar_documents(spark, data_dir), expected)


@pytest.mark.parametrize("crowd_sets", [cliques.CROWD_SETS, 2])
def test_edge_cases_chains_and_chunked_clusters_match_brute_force(
    spark, monkeypatch, crowd_sets
):
    monkeypatch.setattr(cliques, "CROWD_SETS", crowd_sets)
    monkeypatch.setattr(jaccard, "CHUNK_BITS", 200_000)
    monkeypatch.setattr(jaccard, "BUCKET_SHINGLES", 50_000)
    rng = random.Random(1)

    def make_variant(num_edits):
        tokens = words(500, 80).split()
        for _ in range(num_edits):
            tokens[rng.randrange(80)] = f"x{rng.randrange(20)}"
        return " ".join(tokens)

    cluster = [(100 + n, make_variant(n % 4)) for n in range(240)]
    chain = [(900 - n, words(600 + 3 * n, 50)) for n in range(40)]
    boilerplate = [
        (1000 + n, f"{words(800, 60)} {words(200_000 + 50 * n, n % 12)}")
        for n in range(80)
    ]
    rows = EDGE_CASE_ROWS + cluster + chain + boilerplate
    docs = with_conflicting_columns(
        documents(spark, rows), "row", "version", "node", "n_shingles", "component_id"
    )
    assert_rows(
        jaccard_components(docs, SimilarityThreshold(4, 85)),
        brute_force_components(rows, 4, 85),
    )


@pytest.mark.parametrize("stragglers", [0, 4])
def test_near_duplicate_cluster_is_shuffled_at_most_once_regardless_of_chunk_count(
    spark, monkeypatch, stragglers
):
    monkeypatch.setattr(jaccard, "CHUNK_SHINGLES", 3_000)
    join_inputs, join_tiles = [], jaccard._join_tiles
    monkeypatch.setattr(
        jaccard,
        "_join_tiles",
        lambda tiles, threshold: join_inputs.append(tiles)
        or join_tiles(tiles, threshold),
    )
    cluster = [(10 + n, f"{words(0, 60)} own{n % 280}") for n in range(300)]
    rows = cluster + [
        (n, f"{words(0, 60)} own{n} {words(100 * n + 100, 8 + n)}")
        for n in range(stragglers)
    ]
    assert_rows(
        jaccard_components(documents(spark, rows), SimilarityThreshold(4, 85)),
        brute_force_components(rows, 4, 85),
    )
    assert join_inputs[0].filter("node.doc_id >= 10").count() <= (
        280 if stragglers else 0
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 200),
    st.sampled_from([50, 80, 85, 100]),
    st.lists(st.integers(0, 12), min_size=4, max_size=4),
)
def test_sets_close_to_same_pivot_meet_threshold_despite_different_missing_shingles(
    size, percent, edit_counts
):
    threshold = SimilarityThreshold(5, percent)
    pivot = np.arange(size)
    first = np.r_[pivot[edit_counts[0] :], 1000 : 1000 + edit_counts[1]]
    second = np.r_[pivot[: max(size - edit_counts[2], 0)], 2000 : 2000 + edit_counts[3]]
    if threshold.is_close(first, pivot) and threshold.is_close(second, pivot):
        assert threshold.links(
            len(np.intersect1d(first, second)), len(first) + len(second)
        )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    rows = EDGE_CASE_ROWS[:14]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            documents(spark, [*rows, rows[3]]), "row", "version", "count"
        )
    )
    assert_rows(
        deduplicated_df,
        [
            (*rows[n], "clash", "clash", "clash")
            for n in (0, 1, 2, 3, 5, 6, 7, 8, 11, 12)
        ],
    )


def test_empty_input_returns_no_components(spark):
    assert_rows(jaccard_components(documents(spark, [])), [])


@settings(deadline=None, max_examples=300)
@given(
    st.integers(2, 700),
    st.sampled_from([30, 50, 80, 85, 95]),
    st.floats(0, 1),
    st.integers(0, 2**40),
)
def test_sets_at_threshold_share_more_keys_than_can_be_pruned(
    union_size, percent, split_ratio, seed
):
    tokens = mix64(np.arange(seed, seed + union_size, dtype=np.uint64))
    num_differing = union_size * (100 - percent) // 100
    num_first_only = int(num_differing * split_ratio)
    first = tokens[: union_size - num_differing + num_first_only]
    second = tokens[num_first_only:]
    shared_keys = np.intersect1d(
        *(
            SimilarityThreshold(5, percent).part_keys(np.sort(hashes))
            for hashes in (first, second)
        )
    )
    assert not num_differing or any(
        count > 2**level // 8 + 1
        for level, count in enumerate(np.bincount(shared_keys & 31))
    )


def test_signature_tree_prunes_sets_sharing_only_boilerplate():
    boilerplate = np.arange(60)
    dissimilar_sets = [
        np.r_[boilerplate, 1000 * n : 1000 * n + 60] for n in range(1, 257)
    ]
    similar_sets = [np.r_[500:600, -n] for n in range(1, 33)]
    tree = Signatures(dissimilar_sets + similar_sets).tree(np.arange(288))
    [(left, right)] = find_candidate_leaf_pairs(tree, tree, SimilarityThreshold())
    assert left is right and sorted(left.members) == list(range(256, 288))


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityThreshold(percent=0)
