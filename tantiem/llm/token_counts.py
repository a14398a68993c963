"""Token counts per section or field, computed by tokenizing the whole document once.

Tokenizing sections separately gives totals that differ from what the model sees, because tokens can
cross section boundaries. Instead, each token's character span is interval-joined to the sections,
and a token that overlaps several is allocated by a configurable rule. No shuffle is required.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat_ws, length, lit, struct

from tantiem.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    change_mask,
    segment_ids,
    concat_ranges,
    reduce_segments,
)
from tantiem.llm.batches import Columns, add_computed_columns, sanitise_text
from tantiem.llm.texts import find_sentence_ends, is_char_start, utf8_bytes

ALLOCATION_RULES = ("first", "majority", "proportional")

# Pre-tokenization pattern for byte-level BPE. Long whitespace runs are consumed 256 characters at
# a time, because a million single-character steps would overflow the regex engine's stack.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
    r"""|(?:(?:\s(?=\s\s)){256})*\s+(?!\S)|\s+"""
)

_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long,"
    " sections array<struct<start: long, end: long, n_tokens: double>>"
)


def load_encoding(ranks_file: str | Path) -> tiktoken.Encoding:
    """Load a byte-level BPE encoding from a file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    name = Path(ranks_file).stem
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_section_tokens(
    documents: DataFrame,
    encoding: tiktoken.Encoding,
    sections: Column | str | None = None,
    rule: str = "majority",
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing``, ``n_outside`` and ``sections`` with per-section counts.

    ``sections`` is an array of structs, in text order, with character offsets ``start`` and ``end``
    (exclusive). It defaults to the sentences, each including its trailing space or newline. ``rule``
    allocates a token that crosses a section boundary to the ``first`` section, to the one with the
    ``majority`` of its characters (the first on a tie), or to each in ``proportional`` shares.
    Tokens that overlap no section count as ``n_outside``, so the section counts and ``n_outside``
    sum to ``n_tokens``.

    Null texts and null section arrays are treated as empty. Sections are clipped to the text and
    trimmed so they do not overlap earlier ones; a section with a null bound is empty. Special tokens
    are encoded as ordinary text. Each input row yields one output row, an empty input gives an empty
    result, and existing columns with the output names are overwritten.
    """
    input_cols = [sanitise_text()] if sections is None else [sanitise_text(), sections]
    return _add_token_counts(documents, input_cols, encoding, rule)


def count_field_tokens(
    records: DataFrame,
    encoding: tiktoken.Encoding,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Apply :func:`count_section_tokens` to concatenated text columns, one section per column."""
    texts = [sanitise_text(field) for field in fields]
    spans = []
    start = lit(0)
    for text in texts:
        end = start + length(text)
        spans.append(struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return _add_token_counts(
        records, [concat_ws(separator, *texts), array(*spans)], encoding, rule
    )


def _add_token_counts(
    df: DataFrame, input_cols: Sequence[Column], encoding: tiktoken.Encoding, rule: str
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ALLOCATION_RULES)}")
    token_lengths = np.zeros(encoding.n_vocab, np.int64)
    for token in encoding.token_byte_values():
        token_lengths[encoding.encode_single_token(token)] = len(token)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast((encoding, token_lengths))

    def count_tokens(texts: pa.Array, sections: pa.Array | None = None) -> Columns:
        return _count_batch(*broadcast_vocab.value, rule, texts, sections)

    return add_computed_columns(
        df, input_cols, count_tokens, _COUNTS_SCHEMA, piece_bytes=2**18
    )


def _count_batch(
    encoding: tiktoken.Encoding,
    token_lengths: np.ndarray,
    rule: str,
    texts: pa.Array,
    sections: pa.Array | None,
) -> Columns:
    """Count tokens for a batch. Character offsets are batch-relative until they are returned."""
    data, byte_offsets = utf8_bytes(texts)
    byte_to_char = lengths_to_offsets(is_char_start(data))
    text_offsets = byte_to_char[byte_offsets]
    encoded = [
        encoding.encode_to_numpy(text, disallowed_special=())
        for text in texts.to_pylist()
    ]
    n_tokens = np.array([len(ids) for ids in encoded])
    token_byte_offsets = lengths_to_offsets(token_lengths[np.concatenate(encoded)])
    # A token that contains only part of a multi-byte character spans the whole character.
    token_spans = (
        byte_to_char[token_byte_offsets[:-1] + 1] - 1,
        byte_to_char[token_byte_offsets[1:]],
    )

    if sections is None:
        breaks = find_sentence_ends(data)
        # Ignore false breaks where a text's leading space follows the previous text's punctuation.
        breaks = breaks[
            (data[breaks - 1] != ord(" ")) | ~np.isin(breaks - 1, byte_offsets)
        ]
        boundaries = np.union1d(text_offsets, byte_to_char[breaks])
        starts, ends = boundaries[:-1], boundaries[1:]
        n_sections = np.diff(np.searchsorted(boundaries, text_offsets))
    else:
        starts, ends, n_sections = _disjoint_spans(sections, text_offsets)
    non_empty = starts < ends
    allocated = np.zeros(len(starts))
    allocated[non_empty], n_overlaps = _allocate_tokens(
        *token_spans, starts[non_empty], ends[non_empty], rule
    )

    text_starts = np.repeat(text_offsets[:-1], n_sections)
    token_offsets = lengths_to_offsets(n_tokens)
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts, allocated],
        ["start", "end", "n_tokens"],
    )
    n_crossing, n_outside = (
        np.diff(np.searchsorted(np.flatnonzero(mask), token_offsets))
        for mask in (n_overlaps > 1, n_overlaps == 0)
    )
    return (
        n_tokens,
        n_crossing,
        n_outside,
        to_list_array(spans, lengths_to_offsets(n_sections)),
    )


def _disjoint_spans(
    sections: pa.Array, text_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    counts = np.asarray(pc.list_value_length(sections).fill_null(0))
    spans = sections.flatten()
    text_idx = segment_ids(counts)
    raw_bounds = [
        pc.struct_field(spans, name).cast(pa.int64()) for name in ("start", "end")
    ]
    has_bounds = pc.and_(*(bound.is_valid() for bound in raw_bounds))
    starts, ends = (
        text_offsets[text_idx]
        + np.clip(pc.if_else(has_bounds, bound, 0), 0, np.diff(text_offsets)[text_idx])
        for bound in raw_bounds
    )
    ends = np.maximum.accumulate(np.where(starts <= ends, ends, text_offsets[text_idx]))
    return np.clip(starts, np.append(0, ends)[:-1], ends), ends, counts


def _allocate_tokens(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return tokens per section and sections per token. Sections must be sorted and disjoint."""
    first_section = np.searchsorted(ends, token_starts, "right")
    n_overlaps = np.searchsorted(starts, token_ends, "left") - first_section
    non_crossing_counts = np.bincount(
        first_section[n_overlaps == 1], minlength=len(starts)
    )

    crossing = np.flatnonzero(n_overlaps > 1)
    n_parts = n_overlaps[crossing]
    token_idx = np.repeat(crossing, n_parts)
    section_idx = concat_ranges(first_section[crossing], n_parts)
    offsets = lengths_to_offsets(n_parts)
    overlap = np.minimum(token_ends[token_idx], ends[section_idx])
    overlap -= np.maximum(token_starts[token_idx], starts[section_idx])
    if rule == "proportional":
        weights = overlap / np.repeat(
            reduce_segments(np.add, overlap, offsets), n_parts
        )
    else:
        section_idx = (
            section_idx[np.lexsort((-overlap, token_idx))]
            if rule == "majority"
            else section_idx
        )
        weights = change_mask(token_idx)
    return (
        non_crossing_counts + np.bincount(section_idx, weights, len(starts)),
        n_overlaps,
    )
