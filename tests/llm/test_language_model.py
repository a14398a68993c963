"""Test the block-partitioned n-gram model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tantiem.llm import queries
from tantiem.llm.language_model import fit_interpolation_weights, score_documents
from tantiem.llm.ngram_counts import count_ngrams
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    collect_sorted,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_table, make_df, sorted_rows

RNG = random.Random(14)
PHRASES = [" ".join(random_words(RNG, 4, 200)) for _ in range(40)]
TEXTS = [
    " ".join(RNG.choices(PHRASES, k=6) + random_words(RNG, 3)) for _ in range(90)
] + EDGE_CASE_TEXTS[:-1] * 2
TRAINING_TEXTS = [text for doc_id, text in enumerate(TEXTS) if doc_id % 4]


def token_ngrams(text):
    """Return each token's (context, token) pairs for n-gram orders 1 to 3."""
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [
        [(tuple(tokens[i - n : i]), tokens[i]) for n in range(3)]
        for i in range(2, len(tokens))
    ]


def counted(texts):
    ngrams = [
        ngram for text in texts for event in token_ngrams(text) for ngram in event
    ]
    return Counter(ngrams), Counter(context for context, _ in ngrams)


def probability_components(event, counts, weights, vocab_size):
    """Return the uniform and per-order terms of a token's probability, and the weight buckets."""
    components, buckets = [1 / (vocab_size + 1)], []
    for level, ngram in enumerate(event):
        context_count = counts[1][ngram[0]]
        buckets.append(context_count.bit_length() if level else min(context_count, 1))
        weight = weights[level, buckets[-1]]
        components = [component * (1 - weight) for component in components] + [
            weight * counts[0][ngram] / max(context_count, 1)
        ]
    return components, buckets


VOCABULARY_SIZE = sum(not context for context, _ in counted(TRAINING_TEXTS)[0])


@pytest.fixture(scope="module")
def counts(spark):
    corpus = with_conflicting_columns(
        documents(spark, TEXTS), "role block tokens score"
    )
    return count_ngrams(
        corpus, col("doc_id") % 4 > 0, block_bytes=2000, shard_tokens=500
    )


@pytest.fixture(scope="module")
def weights(counts):
    return fit_interpolation_weights(counts, steps=3)


def test_weights_match_leave_one_document_out_expectation_maximisation(weights):
    expected = np.full(weights.shape, 0.5) * (np.arange(weights.shape[1]) > 0)
    leave_one_out_counts = [
        counted(TRAINING_TEXTS[:i] + TRAINING_TEXTS[i + 1 :])
        for i in range(len(TRAINING_TEXTS))
    ]
    for _ in range(3):
        posterior_sums, cumulative_sums = np.zeros((2, *weights.shape))
        for text, fold_counts in zip(TRAINING_TEXTS, leave_one_out_counts):
            for components, buckets in (
                probability_components(event, fold_counts, expected, VOCABULARY_SIZE)
                for event in token_ngrams(text)
            ):
                posterior_sums[range(3), buckets] += np.array(components[1:]) / sum(
                    components
                )
                cumulative_sums[range(3), buckets] += np.cumsum(components)[1:] / sum(
                    components
                )
        expected[:, 1:] = ((posterior_sums + 0.5) / (cumulative_sums + 1))[:, 1:]
    assert weights == pytest.approx(expected, rel=1e-5)


def test_weights_are_independent_of_document_ids(spark, weights):
    renumbered_counts = count_ngrams(documents(spark, TRAINING_TEXTS), lit(True))
    assert fit_interpolation_weights(renumbered_counts, steps=3) == pytest.approx(
        weights
    )


def test_scores_match_interpolated_probabilities_and_beat_unigrams_on_held_out_text(
    counts, weights
):
    rows = collect_sorted(score_documents(counts, weights))
    training_counts = counted(TRAINING_TEXTS)
    for text, row in zip(TEXTS, rows, strict=True):
        probs = (
            sum(
                probability_components(
                    event, training_counts, weights, VOCABULARY_SIZE
                )[0]
            )
            for event in token_ngrams(text)
        )
        assert row["score"] == pytest.approx(sum(map(math.log10, probs)))
    assert all(row["score"] > row["base_score"] for row in rows[:90] if row["held_out"])


def test_probabilities_sum_to_one_in_any_context(weights):
    training_counts = counted(TRAINING_TEXTS)
    tokens = [token for context, token in training_counts[0] if not context] + [
        "unknown"
    ]
    for event in token_ngrams(TEXTS[0]):
        candidates = ([(context, token) for context, _ in event] for token in tokens)
        assert sum(
            sum(
                probability_components(
                    candidate, training_counts, weights, VOCABULARY_SIZE
                )[0]
            )
            for candidate in candidates
        ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(None, "a b")]])
def test_scores_are_zero_without_training_data(spark, rows):
    counts = count_ngrams(
        make_df(spark, rows, "doc_id long, text string"), col("doc_id") > 0, order=2
    )
    scores = score_documents(counts, fit_interpolation_weights(counts, steps=1))
    assert sorted_rows(scores) == [(None, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows)


def test_sample_corpus_base_scores_match_reference_sql(spark, small_sources):
    corpus = read_sample_table(small_sources, "documents")
    held_out_ids = [
        doc_id
        for doc_id in corpus["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    expected = run_reference_sql(
        "unigram_scores",
        documents=corpus,
        held_out_documents=pa.table({"doc_id": held_out_ids}),
    )
    assert_same_table(
        queries.language_model_scores(spark, small_sources).select(
            expected.column_names
        ),
        expected,
    )
