import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from cabstand.llm.inverted_index import (
    BLOCK_DOCUMENTS,
    BlockMaxShard,
    Bm25,
    build_shard,
    count_terms,
)
from cabstand.llm.queries import related_documents
from cabstand.llm.search import build_index, search
from tests.llm.support import documents, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows


def assert_equals_exhaustive_search(result, rows, k):
    doc_terms = [
        (doc_id, Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())))
        for doc_id, text in rows
        if doc_id is not None
    ]
    doc_freqs = Counter(term for _, tf in doc_terms for term in tf)
    idf = {
        term: math.log1p((len(doc_terms) - freq + 0.5) / (freq + 0.5))
        for term, freq in doc_freqs.items()
    }
    lengths = np.array([tf.total() for _, tf in doc_terms])
    norms = (1.2 * (0.25 + 0.75 * lengths / lengths.mean())).tolist()
    queries, expected = defaultdict(set), []
    for doc_id, tf in doc_terms:
        if doc_id % 20 == 0:
            queries[doc_id] |= set(tf)
    for query_id, query_terms in sorted(queries.items()):
        scores = [
            (
                -math.fsum(
                    idf[term] * tf[term] * 2.2 / (tf[term] + norm)
                    for term in query_terms & tf.keys()
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(doc_terms, norms)
            if doc_id != query_id
        ]
        expected += [
            (query_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
            if score
        ]
    actual = sorted(result.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-7
    )


def test_full_table_matches_exhaustive_search(spark, data_dir):
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    assert_equals_exhaustive_search(related_documents(spark, data_dir), rows, 10)


def test_handles_edge_case_rows_and_ties_across_shards_and_batches(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(f"t{int(rng.paretovariate(0.6))}" for _ in range(n % 17)))
        for n in range(100, 900)
    ]
    rows += [(n, "The same, T1 again") for n in range(1300, 900, -1)]
    rows += [
        (0, None),
        (20, "..."),
        (None, "t1"),
        (40, "alone"),
        (60, "t2"),
        (60, "Été t3"),
    ]
    rows += [(7, "été"), (7, "été"), (80, "t4 t5 " * 100_000 + "été")]
    docs = with_conflicting_columns(
        documents(spark, rows), "id", "term", "score", "batch"
    )
    result = search(
        build_index(docs, shard_bytes=6000),
        docs.filter("doc_id % 20 = 0"),
        5,
        batch_terms=100,
    )
    assert_equals_exhaustive_search(result, rows, 5)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_index_returns_no_results(spark, rows):
    assert_rows(
        search(build_index(documents(spark, rows)), documents(spark, [(0, "word")]), 3),
        [],
    )


def test_skips_blocks_with_max_score_below_threshold():
    texts = [
        "common " + "filler " * (2 + n // BLOCK_DOCUMENTS)
        for n in range(8 * BLOCK_DOCUMENTS)
    ]
    shard = build_shard(np.arange(len(texts)), pa.array(texts))
    searcher = BlockMaxShard(
        shard, count_terms(pa.array(["common"])).hashes, np.ones(1), 5.0, Bm25()
    )
    top_k, blocks_evaluated = searcher.search(np.array([-1]), [np.array([0])], 3)
    assert top_k.ids.tolist() == [[0, 1, 2]] and blocks_evaluated == 1


def test_running_top_k_prunes_later_shards_and_breaks_ties_by_lowest_id():
    def build_searcher(first_id, text):
        shard = build_shard(
            np.arange(BLOCK_DOCUMENTS) + first_id, pa.array([text] * BLOCK_DOCUMENTS)
        )
        return BlockMaxShard(
            shard, count_terms(pa.array(["common"])).hashes, np.ones(1), 5.0, Bm25()
        )

    query = np.array([-1]), [np.array([0])], 3
    top_k, _ = build_searcher(1000, "common").search(*query)
    top_k, blocks_evaluated = build_searcher(0, "common filler filler").search(
        *query, top_k
    )
    assert top_k.ids.tolist() == [[1000, 1001, 1002]] and blocks_evaluated == 0
    top_k, _ = build_searcher(500, "common").search(*query, top_k)
    assert top_k.ids.tolist() == [[500, 501, 502]]
