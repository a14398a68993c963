"""Detect and mask personal data (PII) using a conditional random field over word shapes.

Validated regex matches cover well-formed email addresses, IP addresses, card and phone numbers. The
tagger runs on every line of every text and adds PII detectable only from shape and context, such as
names, street addresses, local phone numbers, mistyped cards and passwords. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, xxhash64

from tantiem.llm.arrays import change_mask
from tantiem.llm.batches import Columns, add_computed_columns, sanitise_text
from tantiem.llm.crf import ChainCrf
from tantiem.llm.personal_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tantiem.llm.word_shapes import FeatureSpace, TokenBatch

MAX_EXAMPLES = 20_000

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class Tagger:
    """BIO tagger: label 0 is outside any span; 2k + 1 begins and 2k + 2 continues one of kind k."""

    kinds: Sequence[str]
    space: FeatureSpace
    crf: ChainCrf

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the predicted spans for each text."""
        tokens = TokenBatch(texts)
        labels = self.crf.decode(self.space.features(tokens), tokens.line_lengths)
        kind_ids = (labels - 1) // 2
        is_tagged = labels > 0
        is_start = change_mask(kind_ids) | (labels % 2 == 1) | change_mask(tokens.lines)
        starts = tokens.starts[is_tagged & is_start]
        ends = tokens.ends[is_tagged & np.roll(is_start, -1)]
        text_indices = np.searchsorted(tokens.text_bounds, starts, "right") - 1
        text_starts = tokens.text_bounds[text_indices]
        spans_by_text = [[] for _ in range(len(texts))]
        spans = np.transpose(
            [
                text_indices,
                kind_ids[is_tagged & is_start],
                starts - text_starts,
                ends - text_starts,
            ]
        )
        for text_idx, kind_id, start, end in spans.tolist():
            spans_by_text[text_idx].append((self.kinds[kind_id], start, end))
        return spans_by_text


def train_tagger(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on sentences in ``text`` with ``spans`` of ``kind``, ``start`` and ``end``.

    At most ``max_examples`` distinct rows are sampled by hash. Spans containing a null are ignored,
    and a tagger trained on no examples predicts no spans.
    """
    deduplicated = labelled.select(sanitise_text(), "spans").distinct()
    sample = (
        deduplicated.orderBy(xxhash64("text", "spans")).limit(max_examples).toArrow()
    )
    tokens = TokenBatch(sample["text"].combine_chunks())
    kinds, labels = _labels(tokens, sample["spans"].to_pylist())
    feature_space = FeatureSpace.of(tokens)
    shape = feature_space.size, 2 * len(kinds) + 1
    crf = ChainCrf.fit(
        feature_space.features(tokens), labels, tokens.line_lengths, shape
    )
    return Tagger(kinds, feature_space, crf)


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add the PII ``spans`` of each whole ``text``: ``kind``, ``start``, ``end``, ``by_pattern``.

    Offsets are in characters, end exclusive. Spans are sorted by start and then by kind, and may
    overlap; a tagger span is dropped only if a pattern span contains it. A null or empty text has
    no spans. Ties between labels resolve to the outside label, then to the alphabetically first
    kind. Rows are processed independently, empty input gives empty output, and an existing
    ``spans`` column is replaced.
    """

    def find_spans(texts: pa.Array) -> Columns:
        return [_find_all_spans(tagger, texts)]

    return add_computed_columns(
        documents, [sanitise_text()], find_spans, _SPANS_SCHEMA, _CHUNK_BYTES
    )


def mask_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span in ``text`` with its kind, e.g. ``[EMAIL]``, merging overlapping spans.

    All rows and other columns are preserved, and a null text stays null.
    """

    def mask_texts(texts: pa.Array, is_null: pa.Array) -> Columns:
        masked = map(_mask_spans, texts.to_pylist(), _find_all_spans(tagger, texts))
        return [pc.if_else(is_null, None, pa.array(masked, pa.string()))]

    return add_computed_columns(
        documents,
        [sanitise_text(), isnull("text")],
        mask_texts,
        "text string",
        _CHUNK_BYTES,
    )


def _labels(
    tokens: TokenBatch, spans_by_text: Sequence[list | None]
) -> tuple[list[str], np.ndarray]:
    """Return the distinct kinds and each token's BIO label. A span labels all tokens it overlaps."""
    spans = [
        (
            span["kind"],
            text_start + span["start"],
            min(text_start + span["end"], text_end),
        )
        for (text_start, text_end), text_spans in zip(
            pairwise(tokens.text_bounds), spans_by_text
        )
        for span in text_spans or ()
        if span and None not in span.values()
    ]
    kinds = sorted({kind for kind, _, _ in spans})
    labels = np.zeros(len(tokens.starts), int)
    for kind, start, end in spans:
        first_token = np.searchsorted(tokens.ends, start, "right")
        span_labels = labels[first_token : np.searchsorted(tokens.starts, end)]
        span_labels[:1], span_labels[1:] = (
            2 * kinds.index(kind) + 1,
            2 * kinds.index(kind) + 2,
        )
    return kinds, labels


def _find_all_spans(tagger: Tagger, texts: pa.Array) -> list[list[tuple]]:
    kind_rank = [*PATTERN_KINDS, *tagger.kinds].index
    candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    pattern_spans = (
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    )
    return [
        sorted(
            _merge_spans(*span_lists), key=lambda span: (span[1], kind_rank(span[0]))
        )
        for span_lists in zip(pattern_spans, tagger.spans(texts))
    ]


def _merge_spans(
    pattern_spans: Sequence[Span], tagger_spans: Sequence[Span]
) -> Iterator[tuple]:
    """Yield all pattern spans and any tagger spans they do not contain, with a ``by_pattern`` flag."""
    spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in tagger_spans
    ]
    max_pattern_end = 0
    for kind, start, end, by_pattern in sorted(spans, key=lambda span: span[1]):
        if by_pattern:
            max_pattern_end = max(max_pattern_end, end)
        if by_pattern or end > max_pattern_end:
            yield kind, start, end, by_pattern


def _mask_spans(text: str, spans: Sequence[tuple]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in spans:
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join(parts) + text[position:]
