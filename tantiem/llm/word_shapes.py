"""Split texts into lines of tokens and extract word, shape and coarse shape features.

A shape has one symbol per run of characters of the same class: "Aa" for "Anna" and "0.0" for
"3.14". The coarse shape generalises to unseen shapes by recording only a token's character classes
and approximate length. The run length of consecutive tokens with the same shape distinguishes a
name from a heading. All words in one of the :mod:`word_classes` are treated as the same word.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tantiem.llm.arrays import change_mask, hash_spans, segment_ids, reduce_segments
from tantiem.llm.texts import CASE_FOLD_TABLE, CHAR_SHAPES, code_points, is_alphanumeric
from tantiem.llm.word_classes import WORD_CLASSES

# Characters that do not split a token when they appear between letters or digits.
_CONNECTORS = b".-_@+/'"
# Maps a character shape to a bit flag: one for each listed class and one for all others.
_CHAR_CLASS_BITS = np.array(
    [1 << (b"aA0.-_@".find(shape) % 8) for shape in range(256)], np.uint8
)
# Maps a token length to its bucket index.
_LENGTH_BUCKETS = np.searchsorted(
    [2, 3, 4, 5, 6, 7, 9, 11, 13, 15, 16, 17, 20, 26], range(27), "right"
)
_LONG_SERIES_THRESHOLD = 8

# Context offsets around a token for the word, shape, coarse shape and run length features.
_CONTEXT_WINDOWS = (range(-3, 3), range(-2, 3), range(-1, 2), range(1))
_MAX_CONTEXT_OFFSET = max(
    abs(offset) for window in _CONTEXT_WINDOWS for offset in window
)
# Values that occur fewer times than this in the training data are treated as unknown.
_MIN_FREQUENCY = 6
_NO_TOKEN, _UNKNOWN, _FIRST_KNOWN = range(3)


def _hash_word_list(words: list[str]) -> pa.Array:
    codepoints, offsets = code_points(pa.array(words))
    return pa.array(
        hash_spans(
            CASE_FOLD_TABLE.take(codepoints, mode="clip"), offsets[:-1], offsets[1:] - 1
        )
    )


_CLASS_WORD_HASHES = _hash_word_list([word for words in WORD_CLASSES for word in words])
_WORD_CLASS_IDS = pa.array(
    segment_ids([len(words) for words in WORD_CLASSES]), pa.uint64()
)


class TokenBatch:
    """The tokens of a batch of texts, each a connected alphanumeric run or a single other symbol.

    Positions are character offsets from the start of the first text.
    """

    def __init__(self, texts: pa.Array) -> None:
        codepoints, self.text_bounds = code_points(texts)
        char_shapes = CHAR_SHAPES.take(codepoints, mode="clip")
        is_visible = char_shapes != ord(" ")
        is_continuation = _is_token_continuation(char_shapes)
        self.starts = np.flatnonzero(is_visible & ~is_continuation)
        self.ends = np.flatnonzero(is_visible & ~np.roll(is_continuation, -1)) + 1

        line_ends = np.searchsorted(
            self.starts, np.flatnonzero(codepoints == ord("\n"))
        )
        self.line_lengths = np.diff(np.union1d(0, line_ends))
        self.lines = segment_ids(self.line_lengths)

        symbol_idx = np.flatnonzero(
            is_visible & (change_mask(char_shapes) | ~is_continuation)
        )
        offsets = np.append(
            np.flatnonzero(~is_continuation[symbol_idx]), len(symbol_idx)
        )
        class_bits = reduce_segments(
            np.bitwise_or, _CHAR_CLASS_BITS[char_shapes[symbol_idx]], offsets
        )
        shape_hashes = hash_spans(char_shapes[symbol_idx], offsets[:-1], offsets[1:])
        run_lengths = np.diff(
            np.flatnonzero(change_mask(shape_hashes) | change_mask(self.lines)),
            append=len(shape_hashes),
        )
        word_hashes = hash_spans(
            CASE_FOLD_TABLE.take(codepoints, mode="clip"), self.starts, self.ends
        )
        self.attributes = (
            np.asarray(
                pc.coalesce(
                    _WORD_CLASS_IDS.take(pc.index_in(word_hashes, _CLASS_WORD_HASHES)),
                    word_hashes,
                )
            ),
            shape_hashes,
            256 * _LENGTH_BUCKETS.take(self.ends - self.starts, mode="clip")
            + class_bits,
            np.repeat(np.minimum(run_lengths, _LONG_SERIES_THRESHOLD), run_lengths),
        )


@dataclass(frozen=True)
class FeatureSpace:
    """The ``known`` values of each token attribute, with one feature per value and context offset."""

    known: Sequence[pa.Array]

    @classmethod
    def of(cls, examples: TokenBatch) -> FeatureSpace:
        """Build a feature space from the values that meet the minimum frequency in ``examples``."""
        value_counts = (
            np.unique(values, return_counts=True) for values in examples.attributes
        )
        return cls(
            [
                pa.array(values[counts >= _MIN_FREQUENCY])
                for values, counts in value_counts
            ]
        )

    @property
    def size(self) -> int:
        """The number of features."""
        cardinalities = (len(values) + _FIRST_KNOWN for values in self.known)
        return sum(
            len(window) * cardinality
            for window, cardinality in zip(_CONTEXT_WINDOWS, cardinalities)
        )

    def features(self, tokens: TokenBatch) -> np.ndarray:
        """Return feature indices, with one row per attribute and offset and one column per token."""
        positions = np.arange(len(tokens.lines)) + _MAX_CONTEXT_OFFSET * (
            tokens.lines + 1
        )
        padded = np.full(
            len(positions) + _MAX_CONTEXT_OFFSET * (len(tokens.line_lengths) + 1),
            _NO_TOKEN,
            np.int32,
        )
        rows, base_index = [], 0
        for values, known, window in zip(
            tokens.attributes, self.known, _CONTEXT_WINDOWS
        ):
            padded[positions] = pc.add(
                pc.index_in(values, known), _FIRST_KNOWN
            ).fill_null(_UNKNOWN)
            for offset in window:
                rows.append(padded.take(positions + offset) + base_index)
                base_index += len(known) + _FIRST_KNOWN
        return np.array(rows)


def _is_token_continuation(char_shapes: np.ndarray) -> np.ndarray:
    in_word = is_alphanumeric(char_shapes)
    is_enclosed = np.roll(in_word, 1) & np.roll(in_word, -1)
    symbol_idx = np.flatnonzero(is_enclosed & ~in_word & (char_shapes != ord(" ")))
    in_word[symbol_idx] = np.isin(char_shapes[symbol_idx], list(_CONNECTORS))
    return in_word & np.roll(in_word, 1)
