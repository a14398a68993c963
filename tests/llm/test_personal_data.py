"""Test PII patterns against a reference, and the tagger against brute force and held-out examples.

All names, addresses, numbers and credentials here are synthetic.
"""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tantiem.llm import queries
from tantiem.llm.crf import ChainCrf
from tantiem.llm.personal_data import (
    find_personal_data,
    mask_personal_data,
    train_tagger,
)
from tantiem.llm.personal_examples import (
    LABELLED_SCHEMA,
    generate_example_table,
    generate_examples,
)
from tantiem.llm.personal_patterns import find_pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

FRAGMENTS = [
    *"a_@.- +(5é",
    "b.c",
    "@d.e",
    "255",
    "256",
    "0001",
    "1.2.",
    "4111",
    "41111111",
    "+46 70",
]
LENGTHS = np.array([3, 1, 5, 2, 5])


def reference_spans(text):
    def passes_luhn(digits):
        values = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
        return sum(value - 9 * (value > 9) for value in values) % 10 == 0

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+){3}",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            if (
                kind == "email"
                or kind == "ip"
                and max(map(int, match[0].split("."))) <= 255
                or kind == "card"
                and 12 <= len(digits) <= 19
                and passes_luhn(digits)
                or kind == "phone"
                and 9 <= len(digits) <= 15
            ):
                yield kind, *match.span()


def path_scores(model, features):
    emissions = model.weights[features].sum(axis=0)
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(model.transitions[transition] for transition in zip(path, path[1:]))
        for path in product(range(3), repeat=features.shape[1])
    }


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_example_table(spark))


@pytest.fixture
def random_chain():
    rng = np.random.default_rng(6)
    model = ChainCrf(rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    return (
        model,
        rng.integers(7, size=(2, LENGTHS.sum())),
        rng.integers(3, size=LENGTHS.sum()),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_patterns_find_leftmost_matches_that_pass_validation(text):
    assert find_pattern_spans(text) == list(reference_spans(text))


def test_patterns_run_in_linear_time_on_long_words_and_numbers():
    assert (
        find_pattern_spans(
            "a" * 300_000 + " " + "1" * 300_000 + ".1.1.1 " + "@a.b é" * 50_000
        )
        == []
    )


def test_viterbi_matches_brute_force_best_path(random_chain):
    model, features, _ = random_chain
    sequence_scores = [
        path_scores(model, seq)
        for seq in np.split(features, LENGTHS.cumsum()[:-1], axis=1)
    ]
    assert tuple(model.decode(features, LENGTHS)) == sum(
        (max(scores, key=scores.get) for scores in sequence_scores), ()
    )


@pytest.mark.parametrize("seed", range(30))
def test_splitting_at_unambiguous_labels_preserves_best_path(seed):
    rng = np.random.default_rng(seed)
    weight_scale = rng.choice([0.3, 3, 30], size=(7, 1))
    model = ChainCrf(weight_scale * rng.normal(size=(7, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(7, size=(1, LENGTHS.sum()))
    sequences = np.split(features, LENGTHS.cumsum()[:-1], axis=1)
    best_paths = [
        max(scores, key=scores.get)
        for scores in (path_scores(model, seq) for seq in sequences)
    ]
    assert tuple(model.decode(features, LENGTHS)) == sum(best_paths, ())


def test_long_prose_line_is_decoded_in_short_segments(tagger, monkeypatch):
    segment_lengths = []
    original_viterbi = ChainCrf._viterbi

    def viterbi_spy(model, scores, lengths):
        segment_lengths.extend(lengths)
        return original_viterbi(model, scores, lengths)

    monkeypatch.setattr(ChainCrf, "_viterbi", viterbi_spy)
    passage = [
        *"we moved to 12 Quarry Road last year".split(),
        *random_words(random.Random(0), 100),
    ]
    [spans] = tagger.spans(pa.array([" ".join(passage * 500)]))
    assert [kind for kind, _, _ in spans] == ["address"] * 500
    assert max(segment_lengths) < len(passage)


def test_gradients_match_finite_differences_of_log_likelihood(random_chain):
    model, features, labels = random_chain

    def compute_log_likelihood():
        sequences = zip(
            *(
                np.split(values, LENGTHS.cumsum()[:-1], axis=-1)
                for values in (features, labels)
            )
        )
        scored = [(path_scores(model, seq), tuple(path)) for seq, path in sequences]
        return sum(
            scores[path] - np.logaddexp.reduce(list(scores.values()))
            for scores, path in scored
        )

    baseline = compute_log_likelihood()
    gradients = model.gradients(features, labels, LENGTHS)
    for params, gradient in zip((model.weights, model.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6


def test_precision_and_recall_exceed_90_percent_on_held_out_examples(tagger):
    texts, expected = zip(*generate_examples(1000, seed=1))
    predicted = tagger.spans(pa.array(texts))
    true_positives = sum(
        len(set(pred) & set(gold)) for pred, gold in zip(predicted, expected)
    )
    assert true_positives > 0.9 * max(sum(map(len, predicted)), sum(map(len, expected)))


def test_masks_tagger_and_pattern_spans_and_preserves_other_text(spark, tagger):
    masked_by_text = {
        "please ask Mrs. Tilda Marrow about it": "please ask Mrs. [NAME] about it",
        "we moved to 12 Quarry Road last year": "we moved to [ADDRESS] last year",
        "just call (202) 555-0143 or not": "just call [PHONE] or not",
        "🙂 from émile.7@mail.example.com\nat 192.0.2.1": "🙂 from [EMAIL]\nat [IP]",
        "use password=0a1b2c3d4e5f6a7b8c now": "use password=[SECRET] now",
        "word " * 20_000 + "4111 1111 1111 1111": "word " * 20_000 + "[CARD]",
    }
    unchanged = [
        *EDGE_CASE_TEXTS,
        *["Licensed under the General Public License, version 3."] * 2,
        "Ed " * 500,
    ]
    corpus = with_conflicting_columns(
        documents(spark, [*masked_by_text, *unchanged]), "spans"
    )
    result = mask_personal_data(corpus, tagger)
    assert result.dtypes == corpus.dtypes
    assert [row["text"] for row in collect_sorted(result)] == [
        *masked_by_text.values(),
        *unchanged,
    ]


def test_learns_new_entity_type_from_custom_examples_and_ignores_nulls(spark):
    rows = [
        (f"plate AB{number} seen {number}", [("plate", 6, 11)])
        for number in range(100, 140)
    ]
    labelled_df = make_df(
        spark,
        [*rows, (None, None), ("odd", [None, ("plate", None, 2)])],
        LABELLED_SCHEMA,
    )
    result = find_personal_data(
        documents(spark, ["plate XY777 seen 777"]), train_tagger(labelled_df)
    )
    assert sorted_rows(result.selectExpr("inline(spans)")) == [("plate", 6, 11, False)]


def test_untrained_tagger_matches_only_patterns_and_handles_empty_input(spark):
    untrained = train_tagger(make_df(spark, [], LABELLED_SCHEMA))
    result = find_personal_data(
        documents(spark, ["Dr. Ada Quill, a@example.org", None]), untrained
    )
    assert sorted_rows(result.selectExpr("inline(spans)")) == [("email", 15, 28, True)]
    assert find_personal_data(documents(spark, []), untrained).collect() == []


def test_sample_corpus_keeps_every_pattern_span_and_plain_prose_has_none(
    spark, regular_sources
):
    texts = (
        read_sample_table(regular_sources, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts,
        collect_sorted(queries.personal_data_spans(spark, regular_sources)),
        strict=True,
    ):
        pattern_spans = [
            ":".join(map(str, span))
            for span in sorted(reference_spans(text), key=lambda span: span[1])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            pattern_spans
        )
        assert set(pattern_spans) <= set(row["spans"].split(","))
        assert re.search("[0-9]{2}|@", text) or not row["spans"]
