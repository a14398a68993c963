"""Test greedy string tiling and benchmark leak detection against a brute-force all-pairs search."""

import random
import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tantiem.llm import queries
from tantiem.llm.arrays import mix64
from tantiem.llm.decontamination import drop_contaminated, find_benchmark_leaks
from tantiem.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

ITEM_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
SENTENCES = [
    "A baker sells twelve loaves each morning.",
    "Half of them go to the café next door.",
    "How many are left for the others?",
]


def reference_tiles(pattern, text, min_length):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(pattern_pos, text_pos):
        pairs = zip([*pattern[pattern_pos:], "end"], [*text[text_pos:], "stop"])
        return next(
            length for length, (left, right) in enumerate(pairs) if left != right
        )

    while pattern and text:
        candidates = (
            (pattern_pos, text_pos)
            for pattern_pos in range(len(pattern))
            for text_pos in range(len(text))
        )
        pattern_pos, text_pos = max(
            candidates, key=lambda candidate: match_length(*candidate)
        )
        if (length := match_length(pattern_pos, text_pos)) < min_length:
            break
        tiles.append((pattern_pos, text_pos, length))
        (
            pattern[pattern_pos : pattern_pos + length],
            text[text_pos : text_pos + length],
        ) = ["taken"] * length, ["used"] * length
    return tiles


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_reference(pattern, text, min_length):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashed, min_length) == reference_tiles(
        pattern, text, min_length
    )


def test_blockwise_search_matches_all_pairs_tiling(spark):
    rng = random.Random(4)
    items = [random_words(rng, rng.randint(3, 14), 5) for _ in range(12)]
    items += [random_words(rng, length, 5) for length in (1, 2, 3)]
    texts = [random_words(rng, rng.randint(0, 40), 5) for _ in range(40)]

    def count_covered_tokens(item, text):
        return sum(
            length for _, _, length in reference_tiles(item, text, min(4, len(item)))
        )

    expected = [
        (doc_id, item_id, count_covered_tokens(item, text))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if 2 * count_covered_tokens(item, text) >= len(item)
    ]
    benchmark = make_df(spark, list(enumerate(map(" ".join, items))), ITEM_SCHEMA)
    leaks = find_benchmark_leaks(
        documents(spark, list(map(" ".join, texts))), benchmark, block_bytes=200
    )
    assert 20 < len(expected) < 400
    assert sorted_rows(leaks, "doc_id", "item_id", "covered_tokens") == expected


def test_drops_only_documents_with_reordered_uppercased_or_embedded_items(spark):
    filler = " ".join(random_words(random.Random(5), 20_000))
    contaminated = [
        " and so on ".join(reversed(SENTENCES)),
        " ".join(SENTENCES).upper().replace(" ", "!! "),
        f"{filler} {' '.join(SENTENCES[1:])}",
    ]
    clean = [filler, filler, SENTENCES[0] * 5, *EDGE_CASE_TEXTS[:-1]]
    items = [(1, " ".join(SENTENCES))] * 2 + [
        (2, None),
        (3, "words two"),
        (None, "the " * 30),
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*clean, *contaminated, EDGE_CASE_TEXTS[-1]]),
        "leaks row item_id",
    )
    result = drop_contaminated(
        corpus, make_df(spark, items, ITEM_SCHEMA), block_bytes=200
    )
    assert result.dtypes == corpus.dtypes
    assert sorted_rows(result, "doc_id", "leaks") == [
        (doc_id, "mine") for doc_id in range(len(clean))
    ]


def test_detects_short_items_and_scripts_without_spaces(spark):
    # Synthetic benchmark questions.
    clauses = ["小明有五个苹果", "他吃了两个", "还剩下几个苹果"]
    items = [(1, "，".join(clauses) + "？"), (2, "Who wrote Hamlet?")]
    texts = [
        f"请问{'，然后'.join(reversed(clauses))}呢",
        "So, who WROTE Hamlet?",
        "who wrote it",
        "苹果",
    ]
    leaks = find_benchmark_leaks(
        documents(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    assert sorted_rows(leaks) == [(0, 1, 19, 19, 3, 1.0), (1, 2, 3, 3, 1, 1.0)]


def test_tiling_is_fast_on_long_binary_sequence():
    text = mix64(
        np.random.default_rng(0).choice([1, 2], 24_000, p=[0.8, 0.2]).astype(np.uint64)
    )
    start_time = time.process_time()
    tiles = find_greedy_tiles(mix64(np.ones(200, np.uint64)), text, 4)
    assert (
        sum(length for _, _, length in tiles) > 196
        and time.process_time() - start_time < 1
    )


def test_preserves_null_ids_and_finds_no_leaks_for_empty_input(spark):
    corpus = make_df(spark, [(None, SENTENCES[0])] * 2, "doc_id long, text string")
    benchmark = make_df(spark, [(None, SENTENCES[0])] * 2, ITEM_SCHEMA)
    assert (
        sorted_rows(find_benchmark_leaks(corpus, benchmark))
        == [(None, None, 7, 7, 1, 1.0)] * 2
    )
    assert find_benchmark_leaks(corpus, benchmark.limit(0)).isEmpty()
    assert find_benchmark_leaks(corpus.limit(0), benchmark).isEmpty()


def test_sample_corpus_leaks_match_substring_search(spark, regular_sources):
    def read_normalized_texts(table_name):
        rows = zip(
            *read_sample_table(regular_sources, table_name)
            .select([0, 1])
            .to_pydict()
            .values()
        )
        return [(key, " ".join(re.findall(r"\w+", text.lower()))) for key, text in rows]

    items = read_normalized_texts("benchmark")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_normalized_texts("documents")
        for item_id, item in items
        if item in text
    }
    assert (
        set(
            sorted_rows(
                queries.benchmark_leaks(spark, regular_sources), "doc_id", "item_id"
            )
        )
        == expected
    )
