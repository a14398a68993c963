"""Test cover tree search and hard negative mining against brute-force pairwise scoring."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from tantiem.llm.cover_tree import (
    HIGHEST,
    LOWEST,
    TopK,
    build_tree,
    level_radius,
    project_to_unit_sphere,
)
from tantiem.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tantiem.llm.tables import read_table
from tests.llm.support import (
    run_reference_sql,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_table, make_df, sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"
TRIPLETS = "hard_negative_triplets"
ANCHORS = "vec_id % 100 = 0"


def make_clustered_vectors(rng, n_rows, dimensions=16, n_clusters=40):
    centres = rng.normal(size=(n_clusters, dimensions)) * rng.uniform(
        50, 100, (n_clusters, 1)
    )
    return (
        rng.choice(centres, n_rows) + rng.normal(0, 4, (n_rows, dimensions))
    ).astype(np.int64)


def verify_search(vectors, queries, min_scores, max_scores, k, leaf_points):
    """Check each query's top k against brute force and return the fraction of pairs scored."""
    tree, ids = build_tree(vectors, leaf_points)
    top_k = TopK(len(queries), k, ids)
    n_scored = tree.search(
        queries, min_scores, max_scores, top_k, lambda _, points: ids[points] % 3 > 0
    )
    for query, low, high, scores, result_ids in zip(
        queries, min_scores, max_scores, top_k.scores, top_k.ids
    ):
        exact_scores = enumerate(
            (vectors.astype(object) @ query.astype(object)).tolist()
        )
        expected = sorted(
            (-score, vec_id)
            for vec_id, score in exact_scores
            if low <= score <= high and vec_id % 3
        )
        assert list(zip(-scores[scores > LOWEST], result_ids)) == expected[:k]
    return n_scored / (len(vectors) * len(queries))


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.integers(0, 5),
    st.sampled_from([0, 1, 3, 100, 900_000_000]),
    st.integers(1, 8),
)
def test_search_is_exact_with_ties_zeros_and_large_scores(
    seed, n_rows, dimensions, max_abs, leaf_points
):
    rng = np.random.default_rng(seed)
    vectors, queries = (
        rng.integers(-max_abs, max_abs + 1, (n, dimensions)) for n in (n_rows, 12)
    )
    min_scores, max_scores = (
        np.sum(queries * rng.choice(vectors, 12), axis=1) for _ in range(2)
    )
    min_scores[:3], max_scores[:2] = LOWEST, HIGHEST
    verify_search(vectors, queries, min_scores, max_scores, 4, leaf_points)


def test_tree_satisfies_nesting_separation_and_covering_invariants():
    tree, _ = build_tree(
        make_clustered_vectors(np.random.default_rng(0), 1500, 4), leaf_points=1
    )
    unit_vectors = project_to_unit_sphere(tree.points)
    assert np.allclose(np.linalg.norm(unit_vectors, axis=1), 1)

    def angular_distances(centre, points):
        return np.arccos(np.clip(unit_vectors[points] @ unit_vectors[centre], -1, 1))

    def verify_subtree(node):
        children = range(*tree.child_bounds[node : node + 2])
        points = [*range(*tree.leaf_bounds[node : node + 2])]
        points += [point for child in children for point in verify_subtree(child)]
        assert tree.centres[node] in points
        assert (
            angular_distances(tree.centres[node], points).max()
            <= tree.radii[node] + 1e-6
        )
        if children:
            radius = level_radius(tree.radii[node])
            assert tree.radii[children].max() <= radius + 1e-6
            assert all(
                angular_distances(*pair) > radius
                for pair in combinations(tree.centres[children], 2)
            )
        return points

    assert sorted(verify_subtree(0)) == list(range(1500))


def test_search_prunes_most_clustered_vectors_above_and_below_score_range():
    vectors = make_clustered_vectors(np.random.default_rng(1), 8000)
    queries = vectors[:20]
    self_scores = np.sum(vectors[:20] ** 2, axis=1)
    assert (
        verify_search(
            vectors, queries, np.full(20, LOWEST), np.full(20, HIGHEST), 5, 48
        )
        < 0.1
    )
    assert (
        verify_search(vectors, queries, -self_scores, -self_scores // 3, 5, 48) < 0.15
    )


def test_sample_embedding_triplets_match_reference_sql(spark, data_root):
    source_dir = str(data_root / "sf0.1")
    expected = run_reference_sql(
        TRIPLETS, embeddings=read_sample_table(source_dir, "embeddings")
    )
    assert len(expected) > 400
    embeddings = read_table(spark, source_dir, "embeddings")
    assert_same_table(mine_hard_negatives(embeddings, expr(ANCHORS)), expected)


@pytest.mark.parametrize("shard_bytes", [8000, 10**8])
def test_skewed_and_edge_case_rows_match_reference_sql_at_any_shard_size(
    spark, shard_bytes
):
    rng = np.random.default_rng(2)
    vectors = (make_clustered_vectors(rng, 3000, 6) / 256).tolist()
    labels = (rng.integers(0, 10, 3000) * (rng.random(3000) < 0.6)).tolist()
    vectors[::3] = [vectors[0]] * 1000
    vectors[100], vectors[200], vectors[400], labels[500] = (
        None,
        [0.0] * 6,
        [None] * 6,
        None,
    )
    vectors[700][0], vectors[800][1], labels[1000] = float("nan"), float("-inf"), -5
    table = pa.table({"vec_id": range(3000), "embedding": vectors, "label": labels})
    embeddings = with_conflicting_columns(
        spark.createDataFrame(table), "row vector anchor score rank"
    )
    triplets = mine_hard_negatives(embeddings, expr(ANCHORS), shard_bytes=shard_bytes)
    assert_same_table(triplets, run_reference_sql(TRIPLETS, embeddings=table))


def test_handles_score_bounds_duplicates_dimension_mismatch_and_overflow(spark):
    anchor = (1, [1.0], 0)
    rows = [
        *[
            anchor,
            anchor,
            (2, [10.0], 0),
            (None, [50.0], 0),
            (3, [1e30], 0),
            (4, [99.0, 0.0], 0),
        ],
        *[
            (5, [11.0], 1),
            (6, [10.0], 1),
            (7, [8.0], 2),
            (7, [8.0], 2),
            (8, [7.9], 1),
            (9, [], 1),
        ],
    ]
    triplets = mine_hard_negatives(
        make_df(spark, rows, SCHEMA), expr("vec_id IN (1, 9)"), scale=1
    )
    expected = [(1, 2, 1, 6, 10, 10), (1, 2, 2, 7, 10, 8), (1, 2, 3, 7, 10, 8)]
    assert sorted_rows(triplets) == sorted(expected * 2)


def test_handles_positives_scoring_zero_or_less_with_custom_config(spark):
    rows = [
        (1, [1.0], 0),
        (2, [0.0], 0),
        (3, [-10.0], 0),
        (4, [0.0], 1),
        (5, [-9.0], 1),
    ]
    rows += [(6, [10.0], 0), (7, [6.0], 1), (8, [5.0], 1), (9, [9.0], 1)]
    config = MiningConfig(positives=3, negatives=1, least_percent=50, most_percent=85)
    triplets = mine_hard_negatives(
        make_df(spark, rows, SCHEMA), expr("vec_id = 1"), config, scale=1
    )
    assert sorted_rows(triplets) == [(1, 2, 1, 4, 0, 0), (1, 6, 1, 7, 10, 6)]


def test_empty_table_returns_no_triplets(spark):
    assert mine_hard_negatives(make_df(spark, [], SCHEMA), lit(True)).isEmpty()
