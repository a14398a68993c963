"""Test chunked BPE encoding against the tokenizer applied to whole texts."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from tantiem.llm import queries
from tantiem.llm.bpe import (
    split_into_chunks,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from tantiem.llm.piece_encoder import PLAIN_CHARACTERS, PieceEncoder
from tantiem.llm.tables import tokenizer_file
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
    *"   \n\t'se1.é漢Σİ́ \x1c",
    "ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def assert_matches_tokenizer(spark, tokenizer, texts, **options):
    corpus = with_conflicting_columns(
        documents(spark, texts), "ids chunk n_chunks decoded"
    )
    rows = collect_sorted(
        decode_documents(encode_documents(corpus, tokenizer, **options), tokenizer)
    )
    for text, row in zip(texts, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (row["ids"], row["chunk"]) == (ids, "mine"), text
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    return rows


def repeated_chunk_counts(texts, chunk_bytes):
    """Return the occurrence count of each chunk that appears more than once."""
    counts = Counter()
    for text, copies in Counter(texts).items():
        data, offsets, _ = split_into_chunks(pa.array([text or ""]), chunk_bytes)
        counts.update(
            [data[start:end].tobytes() for start, end in pairwise(offsets)] * copies
        )
    return [count for count in counts.values() if count > 1]


@pytest.mark.parametrize("vocabulary", [queries.WORD_VOCABULARY, "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_across_chunk_boundaries(spark, vocabulary):
    rng = random.Random(7)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=300)) for _ in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(text[5:] for text in random_texts[:50]),
        "".join(random_words(rng, 20_000)),
    ]
    tokenizer = load_tokenizer(tokenizer_file(vocabulary))
    rows = assert_matches_tokenizer(spark, tokenizer, texts, chunk_bytes=24)
    assert sum(row["n_chunks"] for row in rows) > 3000
    assert (
        sum(row["n_reused"] for row in rows)
        == sum(repeated_chunk_counts(texts, 24))
        >= 600
    )
    if tokenizer.decoder:
        assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_reuses_all_duplicate_chunks_at_scale(spark, without_broadcasts):
    rng = random.Random(17)
    texts = [" ".join(random_words(rng, 1500)) for _ in range(300)] * 2 + [
        "a mass of copies"
    ] * 3000
    tokenizer = load_tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    rows = assert_matches_tokenizer(spark, tokenizer, texts, chunk_bytes=24)
    assert len(repeated_chunk_counts(texts, 24)) > 50_000
    assert all(row["n_reused"] == row["n_chunks"] for row in rows)


def test_boundary_windows_expand_when_merges_span_many_words(spark):
    merges = [
        ("a", " "),
        ("a ", "a "),
        ("b", " "),
        ("a a ", "a a "),
        ("b ", "a "),
        ("a a ", "b "),
    ]
    tokens = ["a", "b", " ", *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    rng = random.Random(8)
    texts = [" ".join(rng.choices("aaaaaab", k=400)) for _ in range(50)]
    assert (
        sum(
            row["n_chunks"]
            for row in assert_matches_tokenizer(spark, tokenizer, texts, chunk_bytes=16)
        )
        > 200
    )


def test_piece_encoder_matches_tokenizer_for_all_plain_characters():
    tokenizer = load_tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    encoder = PieceEncoder(tokenizer)
    chars = re.findall(f"[{PLAIN_CHARACTERS}]", "".join(map(chr, range(2**16))))
    texts = [char.join(["", "a", "", "1", "b.", " '", " E", ""]) for char in chars]
    for text, packed_ids in zip(texts, encoder.many(pa.array(texts)), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert (
            np.frombuffer(packed_ids, np.int32).tolist() == expected
            and encoder.one(text) == packed_ids
        )
    assert len(encoder) > 20_000


def test_chunk_boundaries_are_shift_invariant():
    passage = " ".join(random_words(random.Random(9), 3000))
    _, offsets, bounds = split_into_chunks(
        pa.array([passage, "some words before " + passage]), 128
    )
    original_sizes, shifted_sizes = np.split(np.diff(offsets), bounds[1:2])
    assert (
        len(original_sizes) > 50
        and original_sizes[2:].tolist()
        == shifted_sizes[-len(original_sizes) + 2 :].tolist()
    )


def test_skips_null_and_unknown_ids_and_handles_empty_input(spark):
    tokenizer = load_tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    ids_df = make_df(
        spark, [(None,), ([320, None, -1, 10**6, 49407],)], "ids array<int>"
    )
    assert sorted_rows(decode_documents(ids_df, tokenizer), "decoded") == [
        ("",),
        ("a</w> <|endoftext|>",),
    ]
    assert_matches_tokenizer(spark, tokenizer, [])


def test_sample_corpus_digests(spark, small_sources):
    tokenizer = load_tokenizer(tokenizer_file(queries.WORD_VOCABULARY))
    texts = (
        read_sample_table(small_sources, "documents")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    for text, row in zip(
        texts, collect_sorted(queries.token_digests(spark, small_sources)), strict=True
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [
            hashlib.sha256(value.encode()).hexdigest() for value in digest_inputs
        ]
        assert [row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]] == [
            len(ids),
            *digests,
        ]
