"""Test token alignment against a reference that encodes whole texts and matches token offsets."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tantiem.llm.alignment import align_tokens, coalesce_intervals, parse_group_ids
from tantiem.llm.piece_encoder import PLAIN_CHARACTERS
from tantiem.llm.queries import ALIGNED_VOCABULARIES, token_alignments
from tantiem.llm.tables import tokenizer_file
from tantiem.llm.token_links import count_links, score_links
from tantiem.llm.vocabularies import (
    ByteLevelVocabulary,
    SentencePieceVocabulary,
    encode_with_vocabularies,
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

COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


@pytest.fixture(scope="module")
def vocabularies():
    a_file, b_file = map(tokenizer_file, ALIGNED_VOCABULARIES)
    return ByteLevelVocabulary(a_file), SentencePieceVocabulary(b_file)


@pytest.fixture(scope="module")
def plain_groups():
    a_file, b_file = (str(tokenizer_file(name)) for name in ALIGNED_VOCABULARIES)
    a_tokenizer = Tokenizer.from_file(a_file)
    b_tokenizer = SentencePieceProcessor(model_file=b_file)
    a_tokenizer.encode_special_tokens = True

    def token_to_bytes(token_id):
        piece = b_tokenizer.id_to_piece(token_id)
        if b_tokenizer.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align_text(text):
        b_ids = b_tokenizer.encode(text or "")
        if not text or b"".join(map(token_to_bytes, b_ids)) != f" {text}".encode():
            return []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ends = {
            end: index
            for index, end in enumerate(accumulate(map(len, encoded.tokens)), 1)
        }
        b_ends = {
            end: index
            for index, end in enumerate(
                accumulate(len(token_to_bytes(n)) for n in b_ids), 1
            )
        }
        boundaries = [
            (0, 0),
            *((a_ends[end], b_ends[end]) for end in a_ends if end in b_ends),
        ]
        a_ids = encoded.ids
        return [
            (a_ids[i:k], b_ids[j:m])
            for (i, j), (k, m) in zip(boundaries, boundaries[1:])
        ]

    return align_text


def reference_rows(groups_per_doc):
    links_per_doc = [Counter() for _ in groups_per_doc]
    for doc_links, groups in zip(links_per_doc, groups_per_doc):
        for a_ids, b_ids in groups:
            for (a, m), (b, n) in product(
                Counter(a_ids).items(), Counter(b_ids).items()
            ):
                doc_links[a, b] += m * n
    doc_counts = Counter(pair for doc_links in links_per_doc for pair in doc_links)
    max_counts = defaultdict(int)
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    for doc_links, groups in zip(links_per_doc, groups_per_doc):
        yield (
            sum(len(a_ids) for a_ids, _ in groups),
            sum(len(b_ids) for _, b_ids in groups),
            len(groups),
            doc_links.total(),
            sum(
                occurrences
                for pair, occurrences in doc_links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(
                occurrences * doc_counts[pair]
                for pair, occurrences in doc_links.items()
            ),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            ),
        )


def test_groups_end_at_shared_token_boundaries():
    bounds = coalesce_intervals(np.array([2, 1, 4, 2, 2]), np.array([3, 1, 3, 1, 2, 1]))
    assert [side.tolist() for side in bounds] == [[0, 2, 3, 5], [0, 1, 3, 6]]


EDGE_CASE_FRAGMENTS = [
    *"ab1.'\n\t\r\x00\x1c\x85\xa0  　▁é漢🙂",
    " ",
    "  ",
    "'s",
    "<s>",
    "<0x41>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(
    vocabularies, plain_groups, texts
):
    for side, (ids, bounds) in enumerate(
        encode_with_vocabularies(pa.array(texts), vocabularies)
    ):
        expected = [
            [n for group in plain_groups(text) for n in group[side]] for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_rank_based_merging_matches_merge_list_for_plain_characters(
    vocabularies, plain_groups
):
    chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(2**16))))
    texts = [char.join(["", "a", "", "", "1", "b.", " '", "s E", ""]) for char in chars]
    [(ids, _)] = encode_with_vocabularies(pa.array(texts), vocabularies[:1])
    assert ids.tolist() == [
        n for text in texts for a_ids, _ in plain_groups(text) for n in a_ids
    ]


@pytest.mark.parametrize("common_pairs", [0, 60, 10**6])
def test_edge_case_and_duplicate_rows_match_reference_for_any_broadcast_size(
    spark, vocabularies, plain_groups, common_pairs
):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁mark",
        *(" ".join(random_words(rng, 60)) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (4, "another text"), (None, "no id")]
    corpus = make_df(spark, rows, "doc_id long, text string").repartition(3)
    aligned = align_tokens(
        with_conflicting_columns(corpus, "n_a n_best row rare others"), *vocabularies
    )
    scored = score_links(aligned, count_links(aligned), common_pairs)
    expected = reference_rows([plain_groups(text) for _, text in rows])
    assert Counter(
        sorted_rows(scored, "doc_id", "text", *COUNT_COLUMNS, "groups")
    ) == Counter(row + result for row, result in zip(rows, expected))
    assert set(sorted_rows(scored, "row", "rare", "others", "`odd. name`")) == {
        ("mine",) * 4
    }


def test_misaligned_token_boundaries_produce_one_large_group(
    spark, vocabularies, plain_groups
):
    texts = [unit * 40_000 for unit in ("bn", "nm", "-")]
    aligned = align_tokens(documents(spark, texts), *vocabularies)
    scored = collect_sorted(score_links(aligned, count_links(aligned)))
    assert max(row["n_links"] for row in scored) > 10**7
    assert [
        tuple(row[name] for name in (*COUNT_COLUMNS, "groups")) for row in scored
    ] == list(reference_rows(list(map(plain_groups, texts))))


def test_parses_group_ids_and_scores_with_counts_from_another_corpus(
    spark, vocabularies, plain_groups
):
    texts = ["unbelievably royal", None]
    aligned = align_tokens(documents(spark, texts), *vocabularies)
    parsed = sorted_rows(aligned.select("doc_id", parse_group_ids()))
    assert [list(map(tuple, groups)) for _, groups in parsed] == list(
        map(plain_groups, texts)
    )
    other_counts = count_links(
        align_tokens(documents(spark, ["royal"] * 3), *vocabularies)
    )
    assert sorted_rows(score_links(aligned, other_counts), "n_best", "count_sum") == [
        (0, 0),
        (1, 3),
    ]


def test_empty_input_returns_empty_result(spark, vocabularies):
    aligned = align_tokens(documents(spark, []), *vocabularies)
    assert score_links(aligned, count_links(aligned)).isEmpty()


def test_sample_corpus_alignment_matches_reference(spark, plain_groups, small_sources):
    sample = read_sample_table(small_sources, "documents").sort_by("doc_id").to_pydict()
    expected = reference_rows(list(map(plain_groups, sample["text"])))
    assert sorted_rows(token_alignments(spark, small_sources)) == [
        (doc_id, *counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for doc_id, (*counts, groups) in zip(sample["doc_id"], expected)
    ]
