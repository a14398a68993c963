"""Word and sentence segmentation, and subsequence matching of obfuscated insults."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tantiem.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    reduce_segments,
    find_true_runs,
)
from tantiem.llm.texts import (
    CASE_FOLD_TABLE,
    CHAR_SHAPES,
    code_points,
    is_alphanumeric,
    find_sentence_ends,
)

# Bytes of text processed per chunk. Peak memory use is about a hundred times this.
TEXT_BYTES = 2**18
# A partial match is dropped once skipped letters outnumber matched ones by more than this.
MAX_EXTRA_LETTERS = 3
# Word sequences at least this probable, such as "worth less", are not treated as obfuscation.
_CHANCE_MATCH_PROBABILITY = 1e-9


class WordSpans(NamedTuple):
    """Spans of consecutive words, as start (inclusive) and end (exclusive) word indices."""

    firsts: np.ndarray
    ends: np.ndarray


class SentenceBatch:
    """A batch of tokenized texts, with all words concatenated into case-folded ``letters``.

    A word is a run of letters and digits, with repeated letters collapsed to two. A sentence ends
    at a line break, or at terminal punctuation that is followed by neither a lowercase letter nor
    the rest of a split word.

    Attributes:
        word_bounds: word offsets into ``letters``.
        sentence_bounds: sentence offsets, as word indices.
        text_bounds: text offsets, as word indices.
        broken_words: spans of words separated only by symbols, as in "cl.own", and runs of single
            letters, as in "c l o w n".
    """

    def __init__(self, texts: pa.Array) -> None:
        chars, text_starts = code_points(texts)
        shapes = CHAR_SHAPES.take(chars, mode="clip")
        in_word = is_alphanumeric(shapes)
        starts, ends = find_true_runs(in_word)
        folded = CASE_FOLD_TABLE.take(chars, mode="clip")
        self.letters, self.word_bounds = _collapse_repeated_letters(
            folded, in_word, starts, ends
        )
        self.text_bounds = np.searchsorted(starts, text_starts)

        sentence_ends = find_sentence_ends(chars)
        after_terminator, after_newline, is_joined = np.zeros(
            (3, len(starts) + 1), bool
        )
        after_terminator[np.searchsorted(starts, sentence_ends)] = True
        after_newline[
            np.searchsorted(
                starts, np.append(0, sentence_ends[chars[sentence_ends - 1] == 10])
            )
        ] = True
        spaces_before = np.cumsum(shapes == ord(" "), dtype=np.int32)[starts]
        is_single_char = ends - starts == 1
        is_joined[1:-1] = (
            (np.diff(spaces_before) == 0) | is_single_char[:-1] & is_single_char[1:]
        ) & ~after_newline[1:-1]
        continues_sentence = is_joined | np.append(shapes[starts] == ord("a"), False)
        self.sentence_bounds = np.flatnonzero(
            after_newline | after_terminator & ~continues_sentence
        )
        joined_starts, joined_ends = find_true_runs(is_joined)
        self.broken_words = WordSpans(joined_starts - 1, joined_ends)

    def words(self) -> pa.Array:
        """Return the letters of each word as a binary array."""
        return to_binary_array(self.letters, self.word_bounds)

    def closed_up(self, spans: WordSpans) -> pa.Array:
        """Return the letters of each span, concatenated without separators."""
        starts = self.word_bounds[spans.firsts]
        lengths = self.word_bounds[spans.ends] - starts
        return to_binary_array(
            self.letters[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sentence_numbers(self) -> np.ndarray:
        """Return the sentence index of each word."""
        return segment_ids(np.diff(self.sentence_bounds))


class SubsequenceMatcher:
    """Trie-based matcher for word spans of any length that contain an insult as a subsequence.

    An insult still matches after spaces, symbols or letters are inserted into it. Much harmless
    text matches too, and false positives are left to the classifier. Multi-word matches are
    dropped only if the words are likely to co-occur by chance, given their ``word_frequencies`` in
    clean text, and the insult is not one of the ``phrases``.
    """

    def __init__(
        self,
        insults: Sequence[bytes],
        phrases: Collection[bytes],
        word_frequencies: Mapping[bytes, float],
    ) -> None:
        self._is_phrase = np.array([insult in phrases for insult in insults], bool)
        self._shares = word_frequencies
        prefixes = sorted(
            {b"", *(insult[: i + 1] for insult in insults for i in range(len(insult)))}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._next = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix in prefixes[1:]:
            self._next[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
        self._reach = np.array(
            [2 * len(prefix) + MAX_EXTRA_LETTERS for prefix in prefixes], np.int32
        )
        self._insult = np.full(len(nodes), -1)
        self._insult[[nodes[insult] for insult in insults]] = np.arange(len(insults))

    def find(self, sentences: SentenceBatch) -> tuple[WordSpans, np.ndarray]:
        """Return matches that start at a word and stay in its sentence, with their insult IDs."""
        letters = sentences.letters
        bounds = sentences.word_bounds.astype(np.int32)
        sentence_end = bounds[sentences.sentence_bounds[1:]][
            sentences.sentence_numbers()
        ]
        previous = _previous_occurrences(letters)
        node = self._next[0].take(letters[bounds[:-1]])
        start_word = np.flatnonzero(node)
        node = node[start_word]
        cursor = bounds[start_word] + 1
        matches = [np.zeros((3, 0), int)]
        while len(start_word):
            limit = np.minimum(
                bounds[start_word] + self._reach[node], sentence_end[start_word]
            )
            complete = np.flatnonzero(self._insult[node] >= 0)
            ends = np.searchsorted(bounds, cursor[complete])
            candidates = np.array(
                [start_word[complete], ends, self._insult[node[complete]]]
            )
            matches.append(candidates[:, bounds[ends] <= limit[complete]])

            lookahead = np.minimum(limit + 1, sentence_end[start_word]) - cursor
            state = segment_ids(lookahead)
            position = concat_ranges(cursor, lookahead)
            next_node = self._next.take(
                (node.astype(np.int32) << 8)[state] | letters[position]
            )
            transitions = np.flatnonzero(next_node)
            # Follow only the first occurrence of a letter; later ones cannot yield other matches.
            transitions = transitions[
                previous[position[transitions]] < cursor[state[transitions]]
            ]
            start_word = start_word[state[transitions]]
            node = next_node[transitions]
            cursor = position[transitions] + 1
        starts, ends, insult_ids = np.hstack(matches)
        words = sentences.words().take(concat_ranges(starts, ends - starts)).to_pylist()
        frequencies = np.array([self._shares.get(word, 0.0) for word in words])
        is_chance_match = (
            reduce_segments(np.multiply, frequencies, lengths_to_offsets(ends - starts))
            >= _CHANCE_MATCH_PROBABILITY
        )
        keep_mask = (
            self._is_phrase[insult_ids] | ~is_chance_match | (ends - starts == 1)
        )
        return WordSpans(starts[keep_mask], ends[keep_mask]), insult_ids[keep_mask]


def _collapse_repeated_letters(
    folded: np.ndarray, in_word: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' concatenated letters and offsets, with repeats collapsed to two letters."""
    is_repeat = in_word & np.roll(in_word, 1) & (folded == np.roll(folded, 1))
    is_excess = is_repeat & np.roll(is_repeat, 1)
    bounds = lengths_to_offsets(ends - starts)
    bounds[1:] -= np.searchsorted(np.flatnonzero(is_excess), ends)
    return folded[in_word & ~is_excess], bounds


def _previous_occurrences(letters: np.ndarray) -> np.ndarray:
    """Return the index of each letter's previous occurrence, or -1 if there is none."""
    order = np.argsort(letters, kind="stable")
    previous = np.full(len(letters), -1, np.int32)
    sorted_letters = letters[order]
    previous[order[1:]] = np.where(
        sorted_letters[1:] == sorted_letters[:-1], order[:-1], -1
    )
    return previous
