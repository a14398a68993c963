"""Align two tokenizations of the same text by coalescing their byte intervals.

A *group* is a minimal span of text that both tokenizers, A and B, cover with whole tokens. It is
the unit for mapping one model's outputs onto the other's, for example in distillation.
This module does not shuffle; :mod:`token_links` aggregates statistics over the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    split,
    struct,
    substring_index,
    transform,
)

from tantiem.llm.arrays import to_binary_array, lengths_to_offsets, segment_ids
from tantiem.llm.batches import (
    Columns,
    add_computed_columns,
    broadcast_with_code,
    sanitise_text,
)
from tantiem.llm.texts import utf8_bytes
from tantiem.llm.vocabularies import Vocabulary, encode_with_vocabularies

# A packed token is a 32-bit integer: the token id, with a boundary tag in the lowest bits.
TAG_BITS = 2
TAG_MASK = 2**TAG_BITS - 1
ENDS_NOTHING, ENDS_SIDE_A, ENDS_GROUP, ENDS_TEXT = range(4)
_SEPARATORS = (",", "|", ";", "")

_ALIGNMENT_SCHEMA = "n_a long, n_b long, n_groups long, n_links long, groups string, packed_groups binary"
# Limit memory use: each input byte yields about one token, with a dozen intermediate values each.
_CHUNK_BYTES = 2**19


def align_tokens(
    documents: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> DataFrame:
    """Add the alignment ``groups`` of each ``text``, formatted as ``a1,a2|b1;a3|b2,b3``.

    Each text is tokenized in full, with a prefix space. Also adds the token counts ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links`` (the number of A-B token pairs within groups), and
    ``packed_groups`` for :mod:`token_links`. A text has no tokens if it is null or empty, or if a
    tokenizer does not reproduce it byte for byte. Returns one row per input row, so empty input
    gives empty output. Existing columns with the same names are replaced.
    """
    spark = documents.sparkSession
    token_ids = range(max(len(vocab_a), len(vocab_b)))
    vocabularies = broadcast_with_code(spark, (vocab_a, vocab_b))
    id_strings = broadcast_with_code(
        spark,
        pa.array([f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS]),
    )

    def align_batch(texts: pa.Array) -> Columns:
        a_vocab, b_vocab = vocabularies.value
        (a_ids, a_text_offsets), (b_ids, b_text_offsets) = encode_with_vocabularies(
            texts, (a_vocab, b_vocab)
        )
        a_offsets, b_offsets = coalesce_intervals(
            a_vocab.sizes.take(a_ids), b_vocab.sizes.take(b_ids)
        )
        packed = _interleave(a_ids, a_offsets, b_ids, b_offsets)
        text_offsets = a_text_offsets + b_text_offsets
        packed[text_offsets[text_offsets > 0] - 1] |= ENDS_TEXT
        group_offsets = np.searchsorted(a_offsets, a_text_offsets)
        link_offsets = lengths_to_offsets(np.diff(a_offsets) * np.diff(b_offsets))[
            group_offsets
        ]
        data, byte_offsets = utf8_bytes(id_strings.value.take(packed))
        group_strings = to_binary_array(data, byte_offsets[text_offsets]).view(
            pa.large_string()
        )
        counts = map(
            np.diff, (a_text_offsets, b_text_offsets, group_offsets, link_offsets)
        )
        return *counts, group_strings, to_binary_array(packed, text_offsets)

    return add_computed_columns(
        documents, [sanitise_text()], align_batch, _ALIGNMENT_SCHEMA, _CHUNK_BYTES
    )


def parse_group_ids(groups_col: str = "groups") -> Column:
    """Parse a groups string into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        ids = (split(substring_index(group, "|", side), ",") for side in (1, -1))
        return struct(
            *(side.cast("array<int>").alias(name) for side, name in zip(ids, "ab"))
        )

    return transform(array_remove(split(groups_col, ";"), ""), parse_group)


def coalesce_intervals(
    a_sizes: np.ndarray, b_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group offsets into the A tokens and the B tokens, given token sizes in bytes.

    Tokens are sorted by start position, with A before B on ties. A new group begins when a token
    starts at or after the running maximum end position. Concatenated texts need no special
    handling, because both tokenizations have a boundary at the end of each text.
    """
    a_offsets = lengths_to_offsets(a_sizes)
    b_offsets = lengths_to_offsets(b_sizes)
    starts = np.concatenate([a_offsets[:-1], b_offsets[:-1]])
    ends = np.concatenate([a_offsets[1:], b_offsets[1:]])
    order = np.lexsort((np.arange(len(starts)) >= len(a_sizes), starts))
    max_ends = np.concatenate([[0], np.maximum.accumulate(ends.take(order))])
    group_starts = np.flatnonzero(starts.take(order) >= max_ends[:-1])
    a_starts = order.take(group_starts)
    b_starts = order.take(group_starts + 1) - len(a_sizes)
    return np.append(a_starts, len(a_sizes)), np.append(b_starts, len(b_sizes))


def _interleave(
    a_ids: np.ndarray, a_offsets: np.ndarray, b_ids: np.ndarray, b_offsets: np.ndarray
) -> np.ndarray:
    """Pack the tokens in group order, with A tokens before B tokens in each group."""
    packed = np.empty(len(a_ids) + len(b_ids), np.int32)
    for ids, offsets, shifts in (
        (a_ids, a_offsets, b_offsets[:-1]),
        (b_ids, b_offsets, a_offsets[1:]),
    ):
        packed[np.arange(len(ids)) + shifts.take(segment_ids(np.diff(offsets)))] = (
            ids << TAG_BITS
        )
    packed[a_offsets[1:] + b_offsets[:-1] - 1] |= ENDS_SIDE_A
    packed[a_offsets[1:] + b_offsets[1:] - 1] |= ENDS_GROUP
    return packed
