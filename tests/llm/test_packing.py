"""Test sequence packing against a sequential best-fit decreasing reference implementation."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tantiem.llm.best_fit import best_fit_decreasing
from tantiem.llm.bpe import load_tokenizer
from tantiem.llm.packing import ID_TYPE, split_documents, pack_documents, place_pieces
from tantiem.llm.queries import WORD_VOCABULARY, packed_pieces
from tantiem.llm.tables import tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

END, PAD = 2, 70_000


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer(tokenizer_file(WORD_VOCABULARY))


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]


def reference_best_fit(lengths, capacity):
    windows = []
    for length in sorted(lengths, reverse=True):
        candidates = [window for window in windows if sum(window) + length <= capacity]
        if candidates:
            max(candidates, key=sum).append(length)
        else:
            windows.append([length])
    return sorted(map(sum, windows))


def window_fill_sizes(placements):
    """Assert that window IDs and offsets are contiguous and return the sorted fill sizes."""
    fill_sizes = Counter()
    for window, offset, length in sorted(placements):
        assert offset == fill_sizes[window]
        fill_sizes[window] += length
    assert list(fill_sizes) == list(range(len(fill_sizes)))
    return sorted(fill_sizes.values())


@given(st.data(), st.integers(1, 40))
def test_batched_runs_match_sequential_best_fit(data, capacity):
    counts = data.draw(st.dictionaries(st.integers(1, capacity), st.integers(1, 25)))
    placements, ranks = [], defaultdict(list)
    for run in best_fit_decreasing(counts, capacity):
        for i in range(run.pieces):
            window, slot = divmod(i, run.per_window)
            offset = run.first_offset + slot * run.length
            placements.append((run.first_window + window, offset, run.length))
            ranks[run.length].append(run.first_rank + i)
    assert ranks == {length: list(range(count)) for length, count in counts.items()}
    assert window_fill_sizes(placements) == reference_best_fit(
        Counter(counts).elements(), capacity
    )


def test_selects_best_fit_window_over_first_fit():
    *_, last_run = best_fit_decreasing({12: 1, 10: 1, 9: 1, 1: 1}, 20)
    assert (last_run.length, last_run.first_window, last_run.first_offset) == (1, 1, 19)


def test_plan_stays_small_for_a_trillion_pieces():
    rng = random.Random(1)
    counts = {length: rng.randrange(10**12 // length) for length in range(1, 4097)}
    plan = list(best_fit_decreasing(counts, 4096))
    assert sum(run.pieces for run in plan) == sum(counts.values()) > 10**12
    assert len(plan) < 20_000


def test_skewed_lengths_match_reference_regardless_of_partitioning(spark):
    rng = random.Random(2)
    lengths = [7 if i % 2 else rng.randint(1, 64) for i in range(1500)]
    rows = [(i // 3, 0, length) for i, length in enumerate(lengths)]
    pieces = make_df(spark, rows, "doc_id long, start long, length long")
    results = [place_pieces(pieces.repartition(n), 64) for n in (1, 5)]
    assert sorted_rows(results[0]) == sorted_rows(results[1])
    assert sorted_rows(results[0], "doc_id", "start", "length") == sorted(rows)
    placements = sorted_rows(results[0], "sequence_id", "offset", "length")
    assert window_fill_sizes(placements) == reference_best_fit(lengths, 64)


def test_preserves_extra_columns_and_leaves_invalid_pieces_unassigned(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (None, None, 8)]
    pieces = make_df(spark, rows, "doc_id long, start long, length int")
    result = place_pieces(
        with_conflicting_columns(pieces, "piece turn lot rank count offset"), window=8
    )
    assert sorted_rows(result, "doc_id", "sequence_id", "offset") == [
        (None, 0, 0),
        *((doc_id, None, None) for doc_id in (1, 2, 3)),
    ]
    assert set(sorted_rows(result, "piece", "turn", "lot", "rank", "`odd. name`")) == {
        ("mine",) * 5
    }


def test_splits_only_oversized_documents_into_full_windows(spark, tokenizer):
    texts = ["a " * n_words for n_words in (6, 7, 8, 15, 16)]
    pieces = split_documents(documents(spark, texts), tokenizer, END, window=8)
    assert sorted_rows(pieces, "doc_tokens", "start", "length") == [
        *[(7, 0, 7), (8, 0, 8)],
        *[(9, 0, 8), (9, 8, 1)],
        *[(16, 0, 8), (16, 8, 8)],
        *[(17, 0, 8), (17, 8, 8), (17, 16, 1)],
    ]


def test_packs_every_token_exactly_once_for_edge_case_and_duplicate_rows(
    spark, tokenizer
):
    rng, window = random.Random(3), 100
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randint(1, 90))) for _ in range(60)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (3, "another text"), (None, "no id")]
    corpus = with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string"), "ids length start"
    )
    piece_counts = Counter()
    for sequence in pack_documents(corpus, tokenizer, END, PAD, window).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE)
        *pieces, padding = np.split(ids, np.cumsum(sequence.lengths))
        piece_counts.update(zip(sequence.doc_ids, map(tuple, pieces)))
        assert set(padding) <= {PAD} and sum(sequence.lengths) == sequence.n_tokens
        assert len(ids) == (
            sequence.n_tokens if sequence.n_tokens.bit_count() == 1 else window
        )
    encoded = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert piece_counts == Counter(
        (doc_id, tuple(ids[start : start + window]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    )


@pytest.mark.parametrize(
    ("texts", "sizes"), [([], []), (["a a a"], [4]), (["a a"], [16])]
)
def test_skips_padding_for_power_of_two_length_and_empty_table(
    spark, tokenizer, texts, sizes
):
    sequences = pack_documents(documents(spark, texts), tokenizer, END, PAD, window=16)
    assert [len(row.ids) // ID_TYPE.itemsize for row in sequences.collect()] == sizes


def test_sample_corpus_packing_matches_reference(spark, tokenizer, small_sources):
    actual = packed_pieces(spark, small_sources).collect()
    expected = []
    for row in read_sample_table(small_sources, "documents").to_pylist():
        ids = np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (row["doc_id"], start, len(piece), zlib.crc32(piece), len(ids))
            )
    assert sorted(row[:5] for row in actual) == sorted(expected)
    placements = [(row.sequence_id, row.offset, row.length) for row in actual]
    assert window_fill_sizes(placements) == reference_best_fit(
        [row.length for row in actual], 4096
    )
