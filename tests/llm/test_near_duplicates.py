"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tantiem.llm import near_duplicates, queries
from tantiem.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tantiem.llm.odd_sketches import (
    SKETCH_ERROR_MARGIN,
    SimilarityConfig,
    band_keys,
    minhash_samples,
    odd_sketches,
    shingle_sets,
)
from tantiem.llm.rare_shingles import filter_by_rare_shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_table, make_df, sorted_rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, percent=85)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


def replace_random_words(rng: random.Random, words: list[str], n_edits: int) -> str:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


def make_templated_page(page_id: int, n_unique_words: int) -> str:
    """Return a shared 160-shingle template followed by words unique to this page."""
    return f"{numbered_words(0, 162)} {numbered_words(1000 * (page_id + 1), 1000 * (page_id + 1) + n_unique_words)}"


def test_sample_corpus_matches_reference_sql(spark, small_sources):
    expected = run_reference_sql(
        "near_duplicate_groups", documents=read_sample_table(small_sources, "documents")
    )
    assert False in expected["kept"].to_pylist()
    assert_same_table(queries.near_duplicate_groups(spark, small_sources), expected)


def test_near_threshold_clusters_chains_and_edge_cases_match_reference_sql(spark):
    rng = random.Random(1)
    original = random_words(rng, 150)
    variants = [
        replace_random_words(rng, original, rng.randint(2, 4)) for _ in range(300)
    ]
    chain = [numbered_words(start, start + 102) for start in range(0, 160, 8)]
    boundary_texts = [
        numbered_words(1000, 1102),
        numbered_words(1000, 1087),
        numbered_words(2000, 2102),
        numbered_words(2000, 2086),
    ]
    corpus = documents(
        spark,
        [
            *variants,
            *chain,
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *[variants[9]] * 150,
        ],
    )
    expected = run_reference_sql("near_duplicate_groups", documents=corpus.toArrow())
    assert (
        20
        < len(set(expected.sort_by("doc_id")["component_id"].to_pylist()[:300]))
        < 280
    )
    assert_same_table(
        group_near_duplicates(corpus, STRICT_SIMILARITY, tile_shingles=20_000), expected
    )


def test_large_near_duplicate_cluster_is_resolved_by_pivots_without_tiling(
    spark, monkeypatch
):
    rng = random.Random(2)
    tiles = []
    make_tiles = near_duplicates._tiles
    original = random_words(rng, 300)
    corpus = documents(
        spark, [replace_random_words(rng, original, 1) for _ in range(1500)]
    )

    def spy_on_tiles(*args):
        tiles.append(make_tiles(*args))
        return tiles[-1]

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    assert sorted_rows(
        group_near_duplicates(corpus).groupBy("component_id").count()
    ) == [(0, 1500)]
    assert tiles[0].isEmpty()


@pytest.mark.parametrize("pages", [1000, 2000])
def test_comparisons_scale_linearly_for_templated_pages_just_below_threshold(
    spark, monkeypatch, pages
):
    comparison_counts = []
    make_tiles = near_duplicates._tiles
    filter_pairs = near_duplicates._within_bits

    def spy_on_tiles(*args):
        tiles = make_tiles(*args)
        cells = expr("count_if(probe) * count_if(NOT probe) AS cells")
        comparison_counts.extend(
            row.cells for row in tiles.groupBy("tile").agg(cells).collect()
        )
        return tiles

    def spy_on_pairs(pairs, *args):
        comparison_counts.append(pairs.count())
        return filter_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    monkeypatch.setattr(near_duplicates, "_within_bits", spy_on_pairs)
    texts = [make_templated_page(page_id, 20) for page_id in range(pages)] + [
        make_templated_page(500, 19)
    ]
    groups = group_near_duplicates(documents(spark, texts), STRICT_SIMILARITY)
    assert sorted_rows(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (pages, 500)
    ]
    assert sum(comparison_counts) < 10 * pages


def test_templated_pages_with_short_or_shared_content_match_reference_sql(spark):
    rng = random.Random(3)

    def make_page(page_id: int) -> str:
        shared_text = make_templated_page(rng.randrange(150), rng.randint(2, 12))
        return f"{shared_text} {numbered_words(10**6 + 100 * page_id, 10**6 + 100 * page_id + 15)}"

    boilerplate_pages = [make_templated_page(200 + i, 9) for i in range(3)]
    corpus = documents(spark, [*map(make_page, range(400)), *boilerplate_pages])
    expected = run_reference_sql("near_duplicate_groups", documents=corpus.toArrow())
    assert 100 < sum(expected["kept"].to_pylist()) < 350
    assert_same_table(group_near_duplicates(corpus, STRICT_SIMILARITY), expected)


def test_rare_shingle_filter_returns_each_similar_pair_or_marks_a_member_plain(spark):
    rng = random.Random(4)
    similarity = SimilarityConfig(percent=60)
    node_shingles = [
        {
            *rng.sample(range(10), rng.randint(5, 9)),
            *range(start, start + rng.randint(1, 6)),
        }
        for start in rng.choices(range(100, 300), k=200)
    ]
    rows = [
        (node, node // 2, len(shingles), sorted(shingles))
        for node, shingles in enumerate(node_shingles)
    ]
    nodes = make_df(
        spark, rows, "node long, label long, n_shingles long, shingles array<long>"
    )
    result = filter_by_rare_shingles(nodes, similarity, rare_holders=6)
    pairs = set(sorted_rows(result.pairs, "node", "partner"))
    plain_nodes = set(sorted_rows(result.plain))
    similar_pairs = {
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(node_shingles), 2)
        if left // 2 != right // 2 and similarity.holds(len(a & b), len(a), len(b))
    }
    expected_pairs = {
        (left, right)
        for left, right in similar_pairs
        if not {(left,), (right,)} & plain_nodes
    }
    assert plain_nodes and len(expected_pairs) > 10
    assert expected_pairs <= pairs and len(pairs) < len(node_shingles)


def test_keeps_one_row_per_group_and_all_columns_with_null_and_duplicate_ids(spark):
    text = numbered_words(0, 60)
    other_text = numbered_words(100, 160)
    rows = [
        (text, 5),
        (text + " more", 3),
        (other_text, 7),
        (other_text, 7),
        (text, None),
        (None, 8),
        (None, 9),
    ]
    corpus = with_conflicting_columns(
        make_df(spark, rows, "text string, doc_id long"), "kept rows node label"
    )
    deduplicated = drop_near_duplicates(corpus)
    assert deduplicated.dtypes == corpus.dtypes
    assert sorted_rows(deduplicated, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 3, 7, 8, 9)
    ]


def test_texts_with_same_id_are_grouped_independently(spark):
    text = numbered_words(0, 60)
    other_text = numbered_words(100, 160)
    corpus = make_df(
        spark,
        [(1, text), (5, text), (5, other_text), (7, other_text)],
        "doc_id long, text string",
    )
    assert sorted_rows(group_near_duplicates(corpus), "doc_id", "component_id") == [
        (1, 1),
        (5, 1),
        (5, 5),
        (7, 5),
    ]


def test_empty_table_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_sketch_and_band_filters_accept_threshold_pairs_and_reject_dissimilar_pairs():
    def make_signatures(shift: int) -> np.ndarray:
        texts = [
            numbered_words(1000 * pair + shift, 1000 * pair + shift + 187)
            for pair in range(1000)
        ]
        return minhash_samples(*shingle_sets(pa.array(texts), 3))

    def hamming_distances(signatures: np.ndarray) -> np.ndarray:
        return np.bitwise_count(
            (odd_sketches(base) ^ odd_sketches(signatures)).view("u8")
        ).sum(axis=1)

    base = make_signatures(0)
    jaccard_85 = make_signatures(15)
    jaccard_54 = make_signatures(55)
    assert hamming_distances(jaccard_85).mean() == pytest.approx(
        STRICT_SIMILARITY.differing_bits(), abs=2
    )
    assert (
        hamming_distances(jaccard_85).max()
        <= STRICT_SIMILARITY.differing_bits(SKETCH_ERROR_MARGIN)
        < hamming_distances(jaccard_54).min()
    )
    assert (
        (
            band_keys(base, STRICT_SIMILARITY.band_rows)
            == band_keys(jaccard_85, STRICT_SIMILARITY.band_rows)
        )
        .any(axis=1)
        .all()
    )
