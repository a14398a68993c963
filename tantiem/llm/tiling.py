"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

Matches are never enumerated, since repetitive texts have one for nearly every pair of positions.
The longest remaining match length is found by binary search, comparing sets of window hashes. Each
pattern window is then paired with at most one text window.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from tantiem.llm.arrays import lengths_to_offsets, rolling_hashes

Tile = tuple[int, int, int]


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_length: int
) -> list[Tile]:
    """Return tiles as (pattern start, text start, length) tuples, longest first.

    The longest common run of unmarked tokens becomes a tile and is marked in both sequences, until
    no run of ``min_length`` tokens remains. Ties are broken by position in the pattern, then in the
    text. Tokens are unsigned 64-bit hashes. For a pattern of m tokens, the text's windows are
    sorted at most about sqrt(2m) * log2(m) times, regardless of content.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)
    tiles = []

    def is_too_long(length: int) -> bool:
        return not np.isin(
            pattern_seq.windows(length)[1], text_seq.windows(length)[1]
        ).any()

    lengths = range(min_length, min(len(pattern), len(text)) + 1)
    while num_matching := bisect_left(lengths, True, key=is_too_long):
        tiles += _mark_tiles(pattern_seq, text_seq, lengths[num_matching - 1])
        lengths = range(
            min_length, min(lengths[num_matching - 1], pattern_seq.free.sum() + 1)
        )
    return tiles


class _TokenSequence:
    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.free = np.ones(len(tokens), bool)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows with no marked tokens."""
        unmarked_before = lengths_to_offsets(self.free)
        starts = np.flatnonzero(
            unmarked_before[length:] - unmarked_before[:-length] == length
        )
        return starts, rolling_hashes(self.tokens, length)[starts]


def _mark_tiles(
    pattern: _TokenSequence, text: _TokenSequence, length: int
) -> Iterator[Tile]:
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.windows(
        length
    ), text.windows(length)
    order = np.argsort(text_hashes, kind="stable")
    text_starts, text_hashes = text_starts[order], text_hashes[order]
    bucket_starts, bucket_ends = (
        np.searchsorted(text_hashes, pattern_hashes, side) for side in ("left", "right")
    )
    # Marked text windows stay marked, so keep a cursor per hash bucket to skip each only once.
    cursors = {}
    for pattern_start, bucket_start, bucket_end in np.column_stack(
        [pattern_starts, bucket_starts, bucket_ends]
    )[bucket_starts < bucket_ends].tolist():
        pattern_span = slice(pattern_start, pattern_start + length)
        cursor = cursors.get(bucket_start, bucket_start)
        while (
            cursor < bucket_end
            and not text.free[text_starts[cursor] : text_starts[cursor] + length].all()
        ):
            cursor += 1
        cursors[bucket_start] = cursor
        for text_start in (
            text_starts[cursor:bucket_end] if pattern.free[pattern_span].all() else ()
        ):
            text_span = slice(text_start, text_start + length)
            if (
                text.free[text_span].all()
                and (pattern.tokens[pattern_span] == text.tokens[text_span]).all()
            ):
                pattern.free[pattern_span] = text.free[text_span] = False
                yield pattern_start, int(text_start), length
                break
