import numpy as np
import pytest

from cabstand.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from cabstand.llm.neighbours import IndexSettings, nearest_neighbours
from cabstand.llm.queries import nearest_embeddings
from tests.llm.support import frame, read_parquet_rows, with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "vec_id long, embedding array<float>"


def recall(result, rows, k):
    """Return mean recall@k after asserting that each query has k ranked results with exact scores."""
    vectors = {vec_id: np.array(vector) for vec_id, vector in rows if vector}
    actual, recalls = sorted(result.collect()), []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = {
            vec_id: (vector * vectors[query_id]).sum()
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        neighbours = [row for row in actual if row.query_id == query_id]
        ids = [row.vec_id for row in neighbours]
        assert [row.rank for row in neighbours] == list(
            range(1, k + 1)
        ) and ids == sorted(ids, key=ranking.index)
        assert [row.score for row in neighbours] == pytest.approx(
            [scores[vec_id] for vec_id in ids], abs=1e-10
        )
        recalls.append(len({*ids} & {*ranking[:k]}) / k)
    return np.mean(recalls)


def test_recall_on_full_table(spark, data_dir):
    assert (
        recall(
            nearest_embeddings(spark, data_dir),
            read_parquet_rows(data_dir, "embeddings", "vec_id", "embedding"),
            20,
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.4, (3000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    vectors = frame(spark, SCHEMA, rows)
    settings = IndexSettings(cell_values=24 * 400, sample_queries=60)
    assert (
        recall(
            nearest_neighbours(
                vectors, vectors.filter("vec_id % 20 = 0"), 10, settings
            ),
            rows,
            10,
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_backfills_incomplete_results(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (4, [-1]),
        (4, [-3, 0]),
        (5, [0, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ]
    rows = [
        *valid_rows,
        (None, [9, 9]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    vectors = with_conflicting_columns(
        frame(spark, SCHEMA, rows), "id", "vector", "score", "table"
    )
    low_recall_settings = IndexSettings(tables=1, bucket_rows=1, recall=0.0)
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, low_recall_settings
    )
    assert_rows(
        result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, 0.0), (0, 4, 4, -1.0)]
    )


def test_empty_input_returns_no_neighbours(spark):
    assert_rows(
        nearest_neighbours(
            frame(spark, SCHEMA, []), frame(spark, SCHEMA, [(0, [1])]), 5
        ),
        [],
    )


def test_fast_transform_matches_hadamard_matrix():
    hadamard_2x2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert np.allclose(
        hadamard_transform(np.eye(8)),
        np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2)),
    )


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(6, tables=1, bits=7, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 6))
    probes = hasher.probes(vectors, 0, 128)
    assert (probes[:, 0] == hasher.bucket(5 * vectors, 0)).all() and (
        np.sort(probes) == np.arange(128)
    ).all()
