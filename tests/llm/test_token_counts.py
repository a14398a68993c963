"""Test token attribution against a brute-force loop over all tokens and sections."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from tantiem.llm import queries
from tantiem.llm.tables import tokenizer_file
from tantiem.llm.token_counts import (
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
    load_encoding,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    random_words,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import make_df, sorted_rows

SECTIONED_DOC_SCHEMA = (
    "doc_id long, text string, parts array<struct<start: int, end: int>>"
)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding(tokenizer_file(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def token_spans():
    """Return a function giving token character offsets via another library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).offsets


def reference_section_counts(token_offsets, sections, rule):
    counts = Counter(crossing=0, outside=0)
    for token_start, token_end in token_offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in enumerate(sections)
        }
        overlaps = {i: size for i, size in overlaps.items() if size > 0}
        counts.update({"crossing": len(overlaps) > 1, "outside": not overlaps})
        if rule == "proportional":
            counts.update(
                {i: size / sum(overlaps.values()) for i, size in overlaps.items()}
            )
        elif overlaps:
            counts[
                min(overlaps) if rule == "first" else max(overlaps, key=overlaps.get)
            ] += 1
    return [counts[key] for key in ["crossing", "outside", *range(len(sections))]]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_allocation_matches_reference_for_random_sections_with_gaps(
    spark, encoding, token_spans, rule
):
    rng, rows = random.Random(3), []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS, *(" ".join(random_words(rng, 12)) for _ in range(30))]
    ):
        boundaries = sorted(rng.choices(range(len(text or "") + 1), k=14))
        rows.append(
            (
                doc_id,
                text,
                [
                    span
                    for span in zip(boundaries, boundaries[1:])
                    if rng.random() < 0.8
                ],
            )
        )
    counts_df = count_section_tokens(
        make_df(spark, rows, SECTIONED_DOC_SCHEMA), encoding, "parts", rule
    )
    for (_, text, sections), row in zip(rows, collect_sorted(counts_df), strict=True):
        actual = [
            row["n_crossing"],
            row["n_outside"],
            *(section["n_tokens"] for section in row["sections"]),
        ]
        assert actual == pytest.approx(
            reference_section_counts(token_spans(text), sections, rule)
        )
        assert (
            row["n_tokens"] == len(token_spans(text)) == pytest.approx(sum(actual[1:]))
        )


def test_null_overlapping_and_out_of_bounds_sections_are_clipped(spark, encoding):
    spans = [(-5, 7), None, (2, None), (4, 13), (5, 6), (16, 14), (13, 99)]
    df = make_df(
        spark,
        [(1, "one two three four", spans), (2, "one", None)],
        SECTIONED_DOC_SCHEMA,
    )
    first, second = collect_sorted(count_section_tokens(df, encoding, "parts"))
    assert [
        tuple(section.values())
        for section in first["sections"]
        if section["start"] < section["end"]
    ] == [
        (0, 7, 2),
        (7, 13, 1),
        (13, 18, 1),
    ]
    assert (second["sections"], second["n_outside"]) == ([], 1)


def test_first_token_of_sentence_includes_leading_space(spark, encoding):
    corpus = documents(spark, ["Go home. Stay there.", " Yes."]).coalesce(1)
    for rule, expected in (("majority", [3, 3]), ("first", [4, 2])):
        counts_df = count_section_tokens(corpus, encoding, rule=rule)
        assert sorted_rows(counts_df, "doc_id", "sections.n_tokens") == [
            (0, expected),
            (1, [2]),
        ]


def test_fields_are_tokenized_together_and_duplicate_rows_keep_their_columns(
    spark, encoding
):
    rows = [("Hello", "big world"), ("Hello", "big world"), (None, None)]
    df = with_conflicting_columns(
        make_df(spark, rows, "title string, body string"), "n_tokens text"
    )
    counts_df = count_field_tokens(df, encoding, ["title", "body"], separator=" ")
    assert sorted_rows(
        counts_df, "n_tokens", "sections.n_tokens", "n_outside", "text"
    ) == [
        (1, [0, 0], 1, "mine"),
        *[(3, [1, 2], 0, "mine")] * 2,
    ]


def test_handles_long_whitespace_run_and_empty_input(spark, encoding):
    counts_df = count_section_tokens(
        documents(spark, [" " * 1_200_000 + "a"]), encoding
    )
    assert sorted_rows(counts_df, "n_tokens") == [(1_200_000,)]
    assert count_section_tokens(documents(spark, []), encoding).collect() == []


def test_sample_corpus_sentence_token_counts_sum_to_document_totals(
    spark, small_sources, token_spans
):
    texts = (
        read_sample_table(small_sources, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts,
        collect_sorted(queries.sentence_token_counts(spark, small_sources)),
        strict=True,
    ):
        assert row["n_tokens"] == sum(row["sentence_tokens"]) == len(token_spans(text))
