"""Test graph-based nearest neighbour search against brute-force distances."""

import numpy as np
import pytest

from tantiem.llm import queries
from tantiem.llm.neighbours import build_index, search_index
from tantiem.llm.small_world import SmallWorldIndex
from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import final_plan, make_df, sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(results, vectors):
    """Assert that scores and ranks are correct and return recall@10."""
    vectors = np.array(vectors, np.float32).astype(float)
    rows = sorted_rows(results)
    hits = 0
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in rows if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, data_root):
    vectors = read_sample_table(data_root / "sf0.1", "embeddings").sort_by("vec_id")[
        "embedding"
    ]
    assert (
        recall(
            queries.nearest_neighbours(spark, str(data_root / "sf0.1")),
            vectors.to_pylist(),
        )
        >= 0.98
    )


def test_merges_shards_and_query_blocks_with_duplicate_and_clustered_vectors(spark):
    rng = np.random.default_rng(11)
    vectors = (
        1000
        + rng.normal(size=(7, 24))[np.arange(3000) % 7]
        + rng.normal(0, 0.01, (3000, 24))
    )
    vectors[::3] = vectors[0]
    embeddings = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(embeddings, degree=8, beam=40, shard_rows=1000)
    assert index.select("shard").distinct().count() == 4 and index.count() == 2004
    results = search_index(
        index, embeddings.filter("vec_id % 100 = 0"), beam=40, block_queries=20
    )
    assert recall(results, vectors) >= 0.95


def test_many_shards_are_each_shuffled_once_and_maintain_recall(spark):
    vectors = np.random.default_rng(13).normal(size=(4000, 32))
    embeddings = make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_index(embeddings, degree=6, beam=20, shard_rows=100)
    results = search_index(
        index, embeddings.filter("vec_id % 100 = 0"), beam=12, block_queries=7
    )
    assert final_plan(results).count("Generate") == 1
    assert recall(results, vectors) >= 0.95


def test_layers_shrink_and_have_no_self_loops_or_duplicate_edges():
    vectors = np.random.default_rng(12).normal(size=(700, 8)).astype(np.float32)
    graph = SmallWorldIndex.build(vectors, degree=6, beam=30)
    assert [layer.shape for layer in graph.layers] == [
        (700, 12),
        (116, 6),
        (19, 6),
        (3, 6),
    ]
    for layer in graph.layers:
        for node, neighbours in enumerate(layer):
            neighbour_ids = neighbours[neighbours >= 0].tolist()
            assert 0 < len(neighbour_ids) == len(set(neighbour_ids) - {node}) and max(
                neighbour_ids
            ) < len(layer)
    assert (graph.search(vectors, 20)[:, 0] == np.arange(700)).mean() > 0.99


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1, 0]),
        (7, [1, 2]),
        (5, [1, -2]),
        (5, [1, -2]),
        (3, [1, 0]),
        (8, [1, 0, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    embeddings = make_df(
        spark,
        [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)],
        VECTOR_SCHEMA,
    )
    embeddings = with_conflicting_columns(embeddings, "shard node score rank block")
    results = search_index(
        build_index(embeddings), embeddings.filter("vec_id = 0 OR vec_id >= 8")
    )
    assert sorted_rows(results) == [(0, 1, 3, 0.0), (0, 2, 5, 2.0), (0, 3, 7, 2.0)]


def test_vectors_with_same_id_are_returned_separately_and_share_a_ranking(spark):
    embeddings = make_df(spark, [(1, [1.0]), (1, [8.0]), (2, [3.0])], VECTOR_SCHEMA)
    assert sorted_rows(search_index(build_index(embeddings), embeddings)) == [
        (1, 1, 2, 2.0),
        (1, 2, 2, 5.0),
        (2, 1, 1, 2.0),
        (2, 2, 1, 5.0),
    ]


def test_empty_index_or_queries_return_no_results(spark):
    embeddings = make_df(spark, [(1, [1.0]), (2, [2.0])], VECTOR_SCHEMA)
    assert search_index(build_index(embeddings.limit(0)), embeddings).collect() == []
    assert search_index(build_index(embeddings), embeddings.limit(0)).collect() == []
