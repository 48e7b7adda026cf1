import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tapewright.llm import neighbours, queries
from tapewright.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tapewright.llm.neighbours import (
    exact_neighbours,
    compute_recall,
    nearest_neighbours,
)
from tapewright.runtime import metadata_table
from tests.support import to_multiset, data_dir


def table(spark, rows):
    embeddings = metadata_table(spark, rows, "vec_id long, embedding array<double>")
    return embeddings.coalesce(3).selectExpr(
        "*", "'extra' AS id", "0 AS vector", "1 AS score"
    )


def brute_force_neighbours(vectors, query_ids, k):
    result = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        ]
        result += [
            (query_id, rank, n, d)
            for rank, (d, n) in enumerate(sorted(candidates)[:k], 1)
        ]
    return result


def recall(actual, vectors, query_ids, k):
    """Return recall@k after asserting that each query has k sorted neighbours with correct distances."""
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == [
        (q, r + 1) for q in query_ids for r in range(k)
    ]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id])
        )
    ground_truth = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbours(vectors, query_ids, k)
    }
    return len(ground_truth & {(row.query_id, row.vec_id) for row in actual}) / len(
        ground_truth
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


def test_probes_start_at_primary_bucket_and_similar_directions_collide():
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash(20, 9, 4, seed=0)
    vectors = rng.normal(size=(300, 20))
    buckets = lsh.probes(vectors, 1)
    probes = lsh.probes(vectors, 600)
    assert (probes[:, :, :1] == buckets).all() and len(np.unique(probes[0])) == 4 * 512
    perturbed = 7 * (vectors + 0.05 * rng.normal(size=vectors.shape))
    assert (
        (lsh.probes(perturbed, 1) == buckets).mean()
        > 0.7
        > 0.02
        > (buckets[1:] == buckets[:-1]).mean()
    )


def test_recall_holds_beyond_tuning_sample_with_hot_bucket_and_varied_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_ROWS_PER_BLOCK", 300)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4500, 12)) * rng.uniform(0.5, 2, (4500, 1))
    points[::3] = points[0] + 1e-7 * rng.normal(size=(1500, 12))
    vectors = dict(enumerate(points.tolist()))
    embeddings = table(spark, vectors.items())
    actual = nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 25 = 0"), sample_queries=60
    )
    assert recall(actual, vectors, range(0, 4500, 25), 10) >= 0.9


@pytest.mark.parametrize("search", [nearest_neighbours, exact_neighbours])
def test_handles_invalid_vectors_duplicates_and_fewer_than_k_candidates(spark, search):
    vectors = {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [0.0, -1.0], 4: [-3.0, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    embeddings = [*(vectors | {4: [-3.0]}).items(), (1, vectors[1]), (None, [1.0, 0.1])]
    embeddings = table(spark, [*embeddings, *enumerate(invalid_vectors, 10)])
    assert to_multiset(search(embeddings, embeddings)) == to_multiset(
        brute_force_neighbours(vectors, vectors, 10)
    )


def test_tuned_probe_count_can_cover_all_buckets(spark):
    query = np.random.default_rng(3).normal(size=16)
    embeddings = table(spark, [(1, (-query).tolist())])
    query_embeddings = table(spark, [(2, query.tolist())])
    items = neighbours._prepare_search_items(embeddings, query_embeddings, 1)
    lsh = CrossPolytopeHash(16, 15, 2, seed=0)
    # The only neighbour points in the opposite direction, so its bucket is probed last.
    assert (
        neighbours._tune_probe_count(items, lsh, k=1, recall=0.97, sample_queries=1)
        == 1 << 15
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = {n: [1.0, float(n % 2)] for n in range(2000)}
    embeddings = table(spark, vectors.items())
    actual = nearest_neighbours(
        embeddings, embeddings.filter("vec_id IN (2, 1999)"), k=3
    )
    assert to_multiset(actual) == to_multiset(
        brute_force_neighbours(vectors, [2, 1999], 3)
    )
    assert compute_recall(actual.filter("rank < 3"), actual) == pytest.approx(2 / 3)


def test_empty_input_returns_no_rows(spark):
    assert nearest_neighbours(table(spark, []), table(spark, [])).collect() == []


def test_query_recall_is_at_least_90_percent(spark):
    columns = pq.read_table(f"{data_dir('sf0.1')}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    actual = queries.neighbour_search(spark, data_dir("sf0.1"))
    assert (
        recall(actual, vectors, sorted(n for n in vectors if n % 100 == 0), 10) >= 0.9
    )
